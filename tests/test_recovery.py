"""Restarts, damaged and re-issued archives, and odd JSON, on made-up rows."""

import datetime
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from basinlake.jobs import archives as jobs
from basinlake.plans import bronze
from basinlake.plans.warehouse import VOLUMETRIC_COLUMNS
from basinlake.sources import archives
from basinlake.sources.tables import TableStore
from basinlake.streaming import common, warehouse_streams

ARCHIVES = "path string, modificationTime timestamp, length long, content binary"


def _archive(path, day, lines, cut=None):
    """An archive whose report has the given (month, activity, volume) lines; ``cut`` truncates it."""
    rows = [",".join(VOLUMETRIC_COLUMNS)]
    for month, activity, volume in lines:
        values = {"ProductionMonth": month, "ActivityID": activity, "Volume": volume, "ReportingFacilityID": "F1", "OperatorBAID": "B1"}
        rows.append(",".join(values.get(c, "") for c in VOLUMETRIC_COLUMNS))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("report.csv", "\n".join(rows) + "\n")
    data = buffer.getvalue()[:cut]
    return path, datetime.datetime(2025, 3, day), len(data), data


def _store(spark, folder):
    store = TableStore(spark, folder)
    empty = spark.createDataFrame([("2025-01",)], "ProductionMonth string")
    seed = empty.select(*[F.col(c) if c == "ProductionMonth" else F.lit(None).cast("string").alias(c) for c in [*VOLUMETRIC_COLUMNS, "source_path"]],
                        F.col("ProductionMonth").alias("load_month"))
    store.replace_by_part(seed, "volumetrics", "load_month", "initial")
    return store


def test_reissue_corrects_emissions_of_months_it_no_longer_names(spark, scratch_dir):
    store = _store(spark, scratch_dir)
    first = _archive("x/Vol_2025-02.zip", 1, [("2025-02", "FLARE", "5"), ("2025-01", "FLARE", "100")])
    again = _archive("x/Vol_2025-02.zip", 2, [("2025-02", "FLARE", "7")])
    jobs.reload_month(spark, store, spark.createDataFrame([first], ARCHIVES), "2025-02")
    jobs.reload_month(spark, store, spark.createDataFrame([first, again], ARCHIVES), "2025-02")
    found = {r.production_month: r.flare_volume for r in store.read("facility_emissions").collect()}
    assert found == {"2025-02": 7.0}


def test_damaged_archive_leaves_its_month_alone(spark, scratch_dir):
    store = _store(spark, scratch_dir)
    good = _archive("x/Vol_2025-02.zip", 1, [("2025-02", "FLARE", "5")])
    jobs.reload_month(spark, store, spark.createDataFrame([good], ARCHIVES), "2025-02")
    damaged = _archive("x/Vol_2025-02.zip", 2, [("2025-02", "FLARE", "5")], cut=60)
    with pytest.raises(ValueError, match="cannot be read"):
        jobs.reload_month(spark, store, spark.createDataFrame([good, damaged], ARCHIVES), "2025-02")
    assert store.read("volumetrics").where("ProductionMonth = '2025-02'").count() == 1


def test_stream_drops_lines_of_an_archive_reissued_without_any(spark, scratch_dir):
    table, work = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "work")
    lines = [("2025-02", "FLARE", "5")]
    batches = [[_archive("x/Vol_2025-02.zip", 1, lines), _archive("x/Vol_2025-03.zip", 1, lines)], [_archive("x/Vol_2025-02.zip", 2, [])]]
    for number, rows in enumerate(batches):
        warehouse_streams.apply_archive_batch(spark.createDataFrame(rows, ARCHIVES), number, table, work)
    assert [r.source_path for r in spark.read.parquet(table).collect()] == ["x/Vol_2025-03.zip"]


def test_damaged_reissue_keeps_the_lines_of_the_intact_copy(spark, scratch_dir):
    table, work = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "work")
    lines = [("2025-02", "FLARE", "5")]
    good, damaged = _archive("x/Vol_2025-02.zip", 1, lines), _archive("x/Vol_2025-02.zip", 2, lines, cut=60)
    for number, rows in enumerate([[good], [damaged]]):
        warehouse_streams.apply_archive_batch(spark.createDataFrame(rows, ARCHIVES), number, table, work)
    assert spark.read.parquet(table).count() == 1
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    load = lambda rows: jobs.load_reports(spark, spark.createDataFrame(rows, ARCHIVES), store, "Vol_", VOLUMETRIC_COLUMNS, "volumetrics")
    assert load([good, damaged]).count() == 1
    other = _archive("x/Vol_2025-03.zip", 1, lines)
    assert [r.source_path for r in load([damaged, other]).collect()] == ["x/Vol_2025-03.zip"]
    assert [r.path for r in store.read("volumetrics_manifest").where("member_path is null").collect()] == ["x/Vol_2025-02.zip"]


def test_reports_beside_a_damaged_nested_archive_are_staged(spark, scratch_dir):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("inner.zip", b"no archive, made up for the test")
        archive.writestr("report.csv", "ProductionMonth\n2025-02\n")
    rows = [("x/Vol_2025-02.zip", datetime.datetime(2025, 3, 1), 1, buffer.getvalue())]
    manifest = archives.unpack_archives(spark.createDataFrame(rows, ARCHIVES), scratch_dir).collect()
    assert {(r.member_path, r.data_lines) for r in manifest} == {(None, None), ("report.csv", 1)}
    table = os.path.join(scratch_dir, "lines")
    warehouse_streams.apply_archive_batch(spark.createDataFrame(rows, ARCHIVES), 0, table, os.path.join(scratch_dir, "work"))
    assert spark.read.parquet(table).count() == 1


def test_stream_progress_stays_where_it_is_when_the_checkpoint_folder_changes(spark, scratch_dir):
    before, folder = common.stream_checkpoint(spark, "job", "/data/x"), spark.sparkContext.getCheckpointDir()
    try:
        spark.sparkContext.setCheckpointDir(scratch_dir)
        assert common.stream_checkpoint(spark, "job", "/data/x") == before
    finally:
        spark.sparkContext.setCheckpointDir(os.path.dirname(folder))


@pytest.mark.parametrize("text,expected", [
    ("2025-03-01T10:00:00+05", "2025-03-01 05:00:00"), ("20250301T100000Z", "2025-03-01 10:00:00"), ("2025-03-01T10Z", "2025-03-01 10:00:00"),
    ("2025-03-01", "2025-03-01 00:00:00"), ("20250301T1000-0330", "2025-03-01 13:30:00"), ("2025-0301", None), ("2025-13-01", None), ("soon", None)])
def test_iso_dates(spark, text, expected):
    found = spark.createDataFrame([(text,)], "t string").select(bronze.iso_instant(F.col("t")).cast("string")).first()[0]
    assert found == expected


def test_repeated_keys_are_objects_and_trailing_values_are_not(spark):
    content = '"content":[{"text":"fine"}]'
    rows = [(1, '{"id":1,"id":2,%s}' % content), (2, '{%s} {%s}' % (content, content)), (3, '{%s},{}' % content), (4, '{%s}\n' % content)]
    found = bronze.screen_search_responses(bronze.parse_responses(spark.createDataFrame(rows, "response_id long, response string")))
    assert {r.response_id: r.reason for r in found.collect()} == {1: None, 2: "malformed", 3: "malformed", 4: None}
