"""Archive unpacking and loading checked against a plain zipfile/csv reading of the same rows."""

import csv
import io
import os
import zipfile

import pandas as pd
import pytest

from basinlake.jobs import archives as jobs
from basinlake.plans.warehouse import NGL_COLUMNS, VOLUMETRIC_COLUMNS


def _archives(src):
    return pd.read_parquet(os.path.join(src, "report_archives.parquet"))


def _members(content):
    z = zipfile.ZipFile(io.BytesIO(content))
    for info in z.infolist():
        if info.filename.lower().endswith(".csv"):
            yield info.filename, z.read(info)
        elif info.filename.endswith(".zip"):
            inner = zipfile.ZipFile(io.BytesIO(z.read(info)))
            for i in inner.infolist():
                if i.filename.lower().endswith(".csv"):
                    yield f"{info.filename}/{i.filename}", inner.read(i)


def _records(data):
    rows = [r for r in csv.reader(io.StringIO(data.decode("latin-1"), newline="")) if r]
    return rows[0], rows[1:]


def expected_manifest(src):
    out = []
    for path, mtime, content in zip(*(_archives(src)[c] for c in ("path", "modificationTime", "content"))):
        for name, data in _members(content):
            out.append((path, pd.Timestamp(mtime).tz_convert("UTC").tz_localize(None).to_pydatetime(), name, len(data),
                        len(_records(data)[1])))
    return sorted(out, key=str)


def expected_lines(src, prefix, columns):
    a = _archives(src)
    a = a[a["path"].str.rsplit("/", n=1).str[-1].str.startswith(prefix)]
    a = a.sort_values("modificationTime").groupby("path").tail(1)
    out = []
    for path, content in zip(a["path"], a["content"]):
        for _, data in _members(content):
            header, rows = _records(data)
            for r in rows:
                rec = dict(zip(header, r))
                out.append(tuple((rec.get(c) or None) for c in columns) + (path,))
    return sorted(out, key=str)


@pytest.fixture(params=["sf_small", "odd_dir"])
def src(request):
    return request.getfixturevalue(request.param)


def test_manifest_lists_every_csv_member(spark, src, scratch_dir):
    got = jobs.unpack_report_archives(spark, src, scratch_dir).collect()
    rows = sorted(((r.path, r.modification_time.replace(tzinfo=None), r.member_path, r.member_bytes, r.data_lines)
                   for r in got), key=str)
    assert rows == expected_manifest(src)
    again = jobs.unpack_report_archives(spark, src, scratch_dir)
    assert again.count() == len(rows)
    staged = os.listdir(os.path.join(scratch_dir, "staging", "report_manifest"))
    assert len([f for f in staged if f.endswith(".csv")]) == len({(r[0], r[1], r[2]) for r in rows})


@pytest.mark.parametrize("prefix,columns,job", [("Vol_", VOLUMETRIC_COLUMNS, jobs.load_volumetric_reports),
                                                ("NGL_", NGL_COLUMNS, jobs.load_ngl_reports)])
def test_loaded_lines_bind_by_header(spark, src, scratch_dir, prefix, columns, job):
    df = job(spark, src, scratch_dir)
    got = sorted((tuple(r) for r in df.select(*columns, "source_path").collect()), key=str)
    assert got == expected_lines(src, prefix, columns)


def test_reload_month_is_idempotent(spark, src, scratch_dir):
    month = "2025-06"
    first = jobs.reload_production_month(spark, src, month, scratch_dir)
    rows1 = sorted((tuple(r) for r in first.collect()), key=str)
    vol = pd.read_parquet(os.path.join(src, "volumetrics.parquet"))
    kept = [tuple(None if pd.isna(v) else v for v in r) for r in vol[vol["ProductionMonth"] != month][
        VOLUMETRIC_COLUMNS].itertuples(index=False)]
    loaded = [r[:-1] for r in expected_lines(src, f"Vol_{month}", VOLUMETRIC_COLUMNS)]
    assert rows1 == sorted(kept + loaded, key=str)
    second = jobs.reload_production_month(spark, src, month, scratch_dir)
    assert sorted((tuple(r) for r in second.collect()), key=str) == rows1


def test_quoted_line_breaks_and_header_order_survive_loading(spark, scratch_dir):
    import datetime
    import zipfile as zf

    from basinlake.sources import archives as arc
    from basinlake.sources.tables import TableStore

    def zipped(members):
        buf = io.BytesIO()
        with zf.ZipFile(buf, "w") as z:
            for name, data in members:
                z.writestr(name, data)
        return buf.getvalue()

    # Made-up report files for the test: CRLF with a quoted CRLF, LF-only with reordered columns,
    # an inner zip, an upper-case .ZIP that must not be opened, and a readme.
    crlf = 'ProductionMonth,OperatorName,Volume\r\n2025-01,"Two\r\nLines",1\r\n2025-01,Énergie,\r\n'.encode("latin-1")
    lf = b"Volume,ProductionMonth,Extra\n7.5E3,2025-02,x\n"
    inner = zipped([("Vol_2025-02.CSV", lf)])
    rows = [("land/Vol_2025-01.zip", datetime.datetime(2025, 2, 1), zipped([("Vol_2025-01.csv", crlf),
                                                                            ("readme.txt", b"hi")])),
            ("land/Vol_2025-02.zip", datetime.datetime(2025, 3, 1), zipped([("Vol_2025-02.zip", inner),
                                                                            ("old/prev.ZIP", inner)]))]
    archives = spark.createDataFrame(rows, "path string, modificationTime timestamp, content binary")
    store = TableStore(spark, scratch_dir)
    manifest = store.replace(arc.unpack_archives(archives, scratch_dir + "/staging"), "m")
    assert sorted((r.member_path, r.data_lines) for r in manifest.collect()) == [
        ("Vol_2025-01.csv", 2), ("Vol_2025-02.zip/Vol_2025-02.CSV", 1)]
    lines = arc.read_staged_reports(spark, manifest, ["ProductionMonth", "OperatorName", "Volume"])
    got = sorted((tuple(r) for r in lines.collect()), key=str)
    assert got == sorted([("2025-01", "Two\r\nLines", "1", "land/Vol_2025-01.zip", None),
                          ("2025-01", "Énergie", None, "land/Vol_2025-01.zip", None),
                          ("2025-02", None, "7.5E3", "land/Vol_2025-02.zip", "x")], key=str)


def test_reload_keeps_lines_that_other_archives_report_for_the_month(spark, scratch_dir):
    import datetime
    import zipfile as zf

    from pyspark.sql import functions as F

    from basinlake.sources.tables import TableStore

    def zipped(name, text):
        buf = io.BytesIO()
        with zf.ZipFile(buf, "w") as z:
            z.writestr(name, text.encode("latin-1"))
        return buf.getvalue()

    # Made-up lines for the test; the February archive also carries one January line.
    header = ",".join(VOLUMETRIC_COLUMNS) + "\r\n"

    def line(month, vol):
        vals = {c: "" for c in VOLUMETRIC_COLUMNS}
        vals.update(ProductionMonth=month, ReportingFacilityID="ABBT0000001", ActivityID="PROD", ProductID="OIL",
                    Volume=vol)
        return ",".join(vals[c] for c in VOLUMETRIC_COLUMNS) + "\r\n"

    feb = zipped("Vol_2025-02.csv", header + line("2025-02", "20") + line("2025-01", "99"))
    jan = zipped("Vol_2025-01.csv", header + line("2025-01", "11"))
    archives = spark.createDataFrame(
        [("l/Vol_2025-02.zip", datetime.datetime(2025, 3, 1), feb), ("l/Vol_2025-01.zip", datetime.datetime(2025, 2, 1), jan)],
        "path string, modificationTime timestamp, content binary")
    seed_rows = [tuple((m if c == "ProductionMonth" else ("ABBT0000001" if c == "ReportingFacilityID" else
                  ("PROD" if c == "ActivityID" else ("OIL" if c == "ProductID" else (v if c == "Volume" else None)))))
                       for c in VOLUMETRIC_COLUMNS) for m, v in (("2025-01", "1"), ("2025-02", "2"), ("2025-03", "3"))]
    seed = spark.createDataFrame(seed_rows, ", ".join(f"{c} string" for c in VOLUMETRIC_COLUMNS)).select(
        *VOLUMETRIC_COLUMNS, F.lit(None).cast("string").alias("source_path"), F.col("ProductionMonth").alias("load_month"))
    store = TableStore(spark, scratch_dir)
    store.replace_by_part(seed, "volumetrics", "load_month", snapshot_key="initial")

    def months_volumes(df):
        return sorted((r.ProductionMonth, r.Volume) for r in df.collect())

    feb_done = jobs.reload_month(spark, store, archives, "2025-02")
    assert months_volumes(feb_done) == [("2025-01", "1"), ("2025-01", "99"), ("2025-02", "20"), ("2025-03", "3")]
    jan_done = jobs.reload_month(spark, store, archives, "2025-01")
    assert months_volumes(jan_done) == [("2025-01", "11"), ("2025-01", "99"), ("2025-02", "20"), ("2025-03", "3")]
    again = jobs.reload_month(spark, store, archives, "2025-01")
    assert months_volumes(again) == months_volumes(jan_done)
    assert sorted(store.parts("volumetrics")) == ["2025-01", "2025-02", "2025-03"]
    from basinlake.plans import warehouse
    stored = sorted(map(tuple, store.read("facility_emissions").select(*warehouse.build_facility_emissions(
        again).columns).collect()), key=str)
    assert stored == sorted(map(tuple, warehouse.build_facility_emissions(store.read("volumetrics")).collect()), key=str)
