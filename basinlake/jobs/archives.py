"""Runnable archive jobs: unpack landed ZIP extracts and load or reload the raw report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlake.plans import warehouse
from basinlake.plans.warehouse import NGL_COLUMNS, VOLUMETRIC_COLUMNS
from basinlake.session import store_root
from basinlake.sources import archives as arc
from basinlake.sources.tables import TableStore, read_input

MANIFEST_COLUMNS = ["path", "modification_time", "member_path", "member_bytes", "data_lines"]


def _store(spark, source_dir, target) -> TableStore:
    return TableStore(spark, target or store_root(spark, source_dir))


def stage_archives(archive_rows: DataFrame, store: TableStore, manifest_name: str) -> DataFrame:
    """Unpack archives into the store's staging folder and keep the manifest as a table."""
    manifest = arc.unpack_archives(archive_rows, f"{store.root}/staging/{manifest_name}")
    return store.replace(manifest, manifest_name)


def unpack_report_archives(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Stage the CSV members of every landed archive (re-issued copies included) and list them."""
    store = _store(spark, source_dir, target)
    manifest = stage_archives(read_input(spark, source_dir, "report_archives"), store, "report_manifest")
    return manifest.where(F.col("member_path").isNotNull()).select(*MANIFEST_COLUMNS)


def load_reports(spark: SparkSession, archive_rows: DataFrame, store: TableStore, prefix: str,
                 columns: list[str], table: str) -> DataFrame:
    """Latest whole copy of each archive of one family → staged CSVs → the raw table, replaced.

    Of an archive without a whole copy, what can be read of the latest one is loaded; the manifest table
    has a row without a member for every part that cannot.
    """
    family = archive_rows.where(F.element_at(F.split("path", "/"), -1).startswith(prefix))
    best = arc.checked_copies(family).groupBy("path").agg(F.max_by("modificationTime", F.struct("whole", "modificationTime")).alias("modificationTime"))
    manifest = stage_archives(family.join(best, ["path", "modificationTime"], "left_semi"), store, f"{table}_manifest")
    lines = arc.read_staged_reports(spark, manifest, columns)
    return store.replace(lines, table)


def load_volumetric_reports(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load the Vol_ archives into the raw volumetrics table (all text, bound by header name)."""
    return load_reports(spark, read_input(spark, source_dir, "report_archives"), _store(spark, source_dir, target),
                        "Vol_", VOLUMETRIC_COLUMNS, "volumetrics")


def load_ngl_reports(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load the NGL_ archives into the raw well-production table (all text, bound by header name)."""
    return load_reports(spark, read_input(spark, source_dir, "report_archives"), _store(spark, source_dir, target),
                        "NGL_", NGL_COLUMNS, "ngl_volumes")


def reload_month(spark: SparkSession, store: TableStore, archive_rows: DataFrame, month: str) -> DataFrame:
    """Replace month ``month`` of the stored volumetrics table with the lines of its latest archives.

    The table is kept as one folder per load month: the month of the archive a
    line was loaded from, or its own ProductionMonth for lines that were
    there before.  Reloading month M therefore writes only M's folder: the
    fresh load, whatever months its lines name.  Lines that other archives
    report for month M stay.  The folder is written first and then switched in
    one marker update, so readers never see a partial month, and a rerun (or a rerun after a stop)
    yields the same table.  Facilities, operators and facility emissions are
    rebuilt from the new table afterwards.
    """
    rows = arc.latest_copies(archive_rows, "Vol_", month)
    manifest = stage_archives(rows, store, f"reload_{month}_manifest")
    damaged = manifest.where(F.col("member_path").isNull()).select("path").first()
    if damaged is not None:
        raise ValueError(f"month {month} is kept as it is: archive {damaged.path} cannot be read")
    loaded = arc.read_staged_reports(spark, manifest, VOLUMETRIC_COLUMNS).select(*VOLUMETRIC_COLUMNS, "source_path")
    parts = store.parts("volumetrics")
    changed = loaded.select("ProductionMonth")
    if month in parts:
        changed = changed.unionByName(store.read_part("volumetrics", month).select("ProductionMonth"))
    table = store.replace_parts("volumetrics", {month: loaded}, snapshot_key=f"reload-{month}")
    store.replace(warehouse.build_facilities(table), "facilities", snapshot_key=f"reload-{month}")
    store.replace(warehouse.build_operators(table), "operators", snapshot_key=f"reload-{month}")
    refresh_emissions(store, table, month, changed)
    return table.select(*VOLUMETRIC_COLUMNS)


NULL_PART = "__HIVE_DEFAULT_PARTITION__"


def refresh_emissions(store: TableStore, table: DataFrame, month: str, changed: DataFrame) -> None:
    """Recompute facility-month emissions only for the months a reload can change.

    Those are month M and the months named by the lines that went or came (``changed``); their
    emission rows are rebuilt from the new table and their folders swapped,
    while every other month's folder is kept.  The first time, the whole
    table is written with one folder per month.
    """
    if not store.parts("facility_emissions"):
        full = warehouse.build_facility_emissions(table)
        store.replace_by_part(full.withColumn("_month_part", F.col("production_month")), "facility_emissions",
                              "_month_part", snapshot_key=f"reload-{month}")
        return
    named = {r[0] for r in changed.select("ProductionMonth").distinct().collect()}
    affected = {month} | named
    months = [m for m in affected if m is not None]
    lines = table.where(F.col("ProductionMonth").isin(*months) | (F.col("ProductionMonth").isNull()
                                                                    if None in affected else F.lit(False)))
    rebuilt = warehouse.build_facility_emissions(lines)
    parts = {}
    for m in affected:
        key = NULL_PART if m is None else m
        parts[key] = rebuilt.where(F.col("production_month").isNull() if m is None else
                                   F.col("production_month") == m)
    store.replace_parts("facility_emissions", parts, snapshot_key=f"reload-{month}")


def latest_archive_month(archive_rows: DataFrame) -> str:
    """Month of the newest Vol_ archive name (one value)."""
    name = F.element_at(F.split("path", "/"), -1)
    month = F.regexp_extract(name, r"^Vol_(\d{4}-\d{2})\.zip$", 1)
    return archive_rows.select(F.max(F.nullif(month, F.lit("")))).first()[0]


def reload_production_month(spark: SparkSession, source_dir: str, month: str | None = None,
                            target: str | None = None) -> DataFrame:
    """Replace one production month of the stored volumetrics table from the landed archives.

    The stored table starts as a copy of the input volumetrics table the first
    time; the default month is the newest Vol_ archive's month.
    """
    store = TableStore(spark, target or store_root(spark, source_dir) + "/monthly-reload")
    archive_rows = read_input(spark, source_dir, "report_archives")
    if not store.exists("volumetrics"):
        seed = read_input(spark, source_dir, "volumetrics").select(
            *VOLUMETRIC_COLUMNS, F.lit(None).cast("string").alias("source_path"),
            F.col("ProductionMonth").alias("load_month"))
        store.replace_by_part(seed, "volumetrics", "load_month", snapshot_key="initial")
    return reload_month(spark, store, archive_rows, month or latest_archive_month(archive_rows))
