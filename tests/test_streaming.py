"""Streams fed in several arrivals, with restarts, must end equal to the batch result."""

import os

import pyarrow.parquet as pq
import pytest

from basinlake.jobs import archives as archive_jobs
from basinlake.jobs import bronze as bronze_jobs
from basinlake.plans import market, warehouse
from basinlake.streaming import market_streams, warehouse_streams
from compare import assert_same, duck


def _land(table, landing, parts):
    os.makedirs(landing, exist_ok=True)
    for i, part in enumerate(parts):
        pq.write_table(table.take(part), os.path.join(landing, f"arrival-{i:03d}.parquet"))
        yield i


def _arrivals(src, name, key):
    """Split a table into a later-first arrival order so the second arrival carries late rows."""
    t = pq.read_table(os.path.join(src, f"{name}.parquet"))
    values = t.column(key).to_pylist()
    cut = sorted(v for v in values if v is not None)[len(values) // 2] if values else None
    late = [i for i, v in enumerate(values) if v is None or v < cut]
    early = [i for i, v in enumerate(values) if v is not None and v >= cut]
    return t, [early, late]


@pytest.fixture(params=["sf_small", "odd_dir"])
def src(request):
    return request.getfixturevalue(request.param)


def test_emissions_stream_equals_batch(spark, src, scratch_dir):
    table, parts = _arrivals(src, "volumetrics", "ProductionMonth")
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "emissions")
    ckpt = os.path.join(scratch_dir, "ckpt")
    for _ in _land(table, landing, parts):
        stream = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(landing)
        warehouse_streams.stream_facility_emissions_to(stream, out, os.path.join(scratch_dir, "work"), ckpt)
    stream = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(landing)
    warehouse_streams.stream_facility_emissions_to(stream, out, os.path.join(scratch_dir, "work"), ckpt)
    got = spark.read.parquet(out).select(*warehouse_streams.EMISSION_COLUMNS)
    assert_same(got, duck(src), warehouse.BUILD_FACILITY_EMISSIONS_SQL)


def test_daily_sentiment_stream_equals_batch(spark, src, scratch_dir):
    table, parts = _arrivals(src, "news_extracts", "reported_date")
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "daily")
    ckpt = os.path.join(scratch_dir, "ckpt")
    for _ in _land(table, landing, parts):
        stream = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(landing)
        market_streams.stream_daily_sentiment_to(stream, out, os.path.join(scratch_dir, "work"), ckpt)
    got = spark.read.parquet(out).selectExpr("cast(market_date as date) as market_date",
                                             *market_streams.SUMMARY_COLUMNS[1:])
    assert_same(got, duck(src), market.DAILY_SUMMARY_SQL)


def test_bronze_stream_equals_fetched_part(spark, src, scratch_dir):
    table, parts = _arrivals(src, "search_responses", "requested_at")
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "bronze")
    ckpt = os.path.join(scratch_dir, "ckpt")
    for _ in _land(table, landing, parts):
        stream = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(landing)
        market_streams.stream_bronze_ingest_to(stream, out, os.path.join(scratch_dir, "q"), ckpt)
    stream = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(landing)
    market_streams.stream_bronze_ingest_to(stream, out, os.path.join(scratch_dir, "q"), ckpt)
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("id", "text_data", "source_url").collect())
    batch = bronze_jobs.build_bronze_articles(spark, src, os.path.join(scratch_dir, "batch"))
    scraped = spark.read.parquet(os.path.join(src, "scraped_articles.parquet")).select("id")
    want = sorted(tuple(r) for r in batch.join(scraped, "id", "left_anti").select("id", "text_data",
                                                                                 "source_url").collect())
    assert got == want
    assert len({g[0] for g in got}) == len(got)


def test_volumetric_report_stream_equals_batch_load(spark, src, scratch_dir):
    table, parts = _arrivals(src, "report_archives", "modificationTime")
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "lines")
    ckpt = os.path.join(scratch_dir, "ckpt")
    for _ in _land(table, landing, [sorted(parts[1]), sorted(parts[0])]):
        stream = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(landing)
        warehouse_streams.stream_volumetric_reports_to(stream, out, os.path.join(scratch_dir, "work"), ckpt)
    got = spark.read.parquet(out).select(*warehouse.VOLUMETRIC_COLUMNS, "source_path")
    batch = archive_jobs.load_volumetric_reports(spark, src, os.path.join(scratch_dir, "batch"))
    def key(r):
        return tuple("" if v is None else str(v) for v in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(
        map(tuple, batch.select(*warehouse.VOLUMETRIC_COLUMNS, "source_path").collect()), key=key)


@pytest.mark.parametrize("job,sql", [
    (warehouse_streams.stream_facility_emissions, warehouse.BUILD_FACILITY_EMISSIONS_SQL),
    (market_streams.stream_daily_sentiment, market.DAILY_SUMMARY_SQL),
])
def test_registered_streams_resume_without_double_counting(spark, sf_small, job, sql):
    first = job(spark, sf_small)
    assert_same(first, duck(sf_small), sql)
    again = job(spark, sf_small)
    assert_same(again, duck(sf_small), sql)


def test_registered_archive_and_bronze_streams_resume(spark, sf_small):
    lines = warehouse_streams.stream_volumetric_reports(spark, sf_small)
    n_lines = lines.count()
    assert warehouse_streams.stream_volumetric_reports(spark, sf_small).count() == n_lines
    bronze_rows = market_streams.stream_bronze_ingest(spark, sf_small)
    ids = [r.id for r in bronze_rows.collect()]
    again = [r.id for r in market_streams.stream_bronze_ingest(spark, sf_small).collect()]
    assert sorted(ids) == sorted(again) and len(set(ids)) == len(ids)
