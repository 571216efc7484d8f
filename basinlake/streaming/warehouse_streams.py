"""Streaming loads for the production warehouse.

* :func:`stream_volumetric_reports` turns landed archive files into report
  lines as they arrive.  The table is partitioned by archive path, so a
  re-issued archive replaces exactly its own lines through dynamic partition
  overwrite, and a replayed batch rewrites the same partitions.
* :func:`stream_facility_emissions` keeps facility-month emissions current.
  The aggregation state lives in the checkpoint and has no watermark, so a
  line amending a month long past still updates that month's row; each batch
  upserts only the rows it changed.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlake.functions.numbers import parse_number
from basinlake.plans.warehouse import EMISSION_ACTIVITIES, VOLUMETRIC_COLUMNS
from basinlake.session import store_root
from basinlake.sources import archives as arc
from basinlake.sources.tables import path_exists
from basinlake.streaming.common import run_until_caught_up, stream_checkpoint, table_stream, upsert_by_key

EMISSION_COLUMNS = ["facility_id", "facility_name", "operator_baid", "operator_name", "production_month",
                    "flare_volume", "vent_volume", "fuel_volume", "total_emissions_volume", "production_volume"]


def apply_archive_batch(batch: DataFrame, batch_id: int, table_path: str, work_dir: str) -> None:
    """Load one micro-batch of landed archives into the line table, newest readable copy of each path winning.

    What can be read of a damaged copy is loaded only while no whole copy of its path is known.
    """
    spark = batch.sparkSession
    landed = batch.where(F.element_at(F.split("path", "/"), -1).startswith("Vol_"))
    checked = arc.checked_copies(landed)
    whole, damaged = checked.where("whole"), checked.where("not whole").join(checked.where("whole"), "path", "left_anti")
    applied_path = f"{work_dir}/applied"
    if path_exists(spark, applied_path):
        done = spark.read.parquet(applied_path).where(F.col("batch_id") != batch_id)
        whole = whole.join(done, (whole["path"] == done["path"])
                           & (whole["modificationTime"] <= done["modificationTime"]), "left_anti")
        damaged = damaged.join(done, "path", "left_anti")
    newest = arc.latest_copies(landed.join(whole.unionByName(damaged), ["path", "modificationTime"], "left_semi"))
    loaded = arc.latest_copies(whole)
    manifest_path = f"{work_dir}/manifests/batch={batch_id}"
    arc.unpack_archives(newest, f"{work_dir}/staging").write.mode("overwrite").parquet(manifest_path)
    manifest = spark.read.parquet(manifest_path)
    lines = arc.read_staged_reports(spark, manifest, VOLUMETRIC_COLUMNS).select(*VOLUMETRIC_COLUMNS, "source_path")
    (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_path")
     .parquet(table_path))
    _clear_emptied(spark, table_path, loaded.join(manifest.where("data_lines > 0"), "path", "left_anti"))
    (loaded.select("path", "modificationTime", F.lit(batch_id).alias("batch_id"))
     .write.mode("overwrite").parquet(f"{applied_path}/batch={batch_id}"))


def _clear_emptied(spark: SparkSession, table_path: str, emptied: DataFrame) -> None:
    """Overwrite the partitions of re-issued archives that no longer hold lines, which a dynamic overwrite leaves alone."""
    if not path_exists(spark, table_path) or emptied.isEmpty():
        return
    stored = spark.read.schema(", ".join(f"`{c}` string" for c in [*VOLUMETRIC_COLUMNS, "source_path"])).parquet(table_path)
    folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "")
    stale = stored.select("source_path", folder.alias("folder")).distinct().join(
        emptied, F.col("source_path") == emptied["path"], "left_semi")
    nothing = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in VOLUMETRIC_COLUMNS))
    for row in stale.select("folder").collect():  # one row per emptied archive of this batch
        nothing.write.mode("overwrite").parquet(unquote(row.folder))


def stream_volumetric_reports_to(archive_stream: DataFrame, table_path: str, work_dir: str,
                                 checkpoint: str) -> None:
    """Run the archive stream (``path, modificationTime, content`` rows) until it has caught up."""
    writer = archive_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: apply_archive_batch(df, bid, table_path, work_dir))
    run_until_caught_up(writer)


def stream_volumetric_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed archive table into report lines and return the resulting table."""
    root = store_root(spark, source_dir)
    table_path = f"{root}/streams/volumetrics"
    stream_volumetric_reports_to(table_stream(spark, source_dir, "report_archives"), table_path,
                                 f"{root}/streams/volumetrics_work",
                                 stream_checkpoint(spark, "volumetric_reports", source_dir))
    return spark.read.parquet(table_path).select(*VOLUMETRIC_COLUMNS, "source_path")


def emissions_aggregate(lines: DataFrame) -> DataFrame:
    """Facility-month emission sums as a streaming-compatible aggregation."""
    a, v = F.col("ActivityID"), parse_number("Volume")

    def part(flag):
        return F.sum(F.when(flag, v).otherwise(F.lit(0.0)))

    return lines.where(a.isin(*EMISSION_ACTIVITIES)).groupBy(
        F.col("ReportingFacilityID").alias("facility_id"), F.col("ProductionMonth").alias("production_month")
    ).agg(
        F.max("ReportingFacilityName").alias("facility_name"), F.max("OperatorBAID").alias("operator_baid"),
        F.max("OperatorName").alias("operator_name"), part(a == "FLARE").alias("flare_volume"),
        part(a == "VENT").alias("vent_volume"), part(a == "FUEL").alias("fuel_volume"),
        part(a.isin("FLARE", "VENT", "FUEL")).alias("total_emissions_volume"),
        part(a == "PROD").alias("production_volume"),
    )


def stream_facility_emissions_to(line_stream: DataFrame, table_path: str, work_dir: str, checkpoint: str) -> None:
    """Maintain the emissions table from a stream of volumetric lines (update mode, keyed upserts)."""
    def upsert(changed: DataFrame, batch_id: int) -> None:
        upsert_by_key(changed.select(*EMISSION_COLUMNS), table_path, ["facility_id", "production_month"],
                      "production_month", f"{work_dir}/batch={batch_id}")

    writer = (emissions_aggregate(line_stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(upsert))
    run_until_caught_up(writer)


def stream_facility_emissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the volumetric lines into facility-month emissions and return the resulting table."""
    root = store_root(spark, source_dir)
    table_path = f"{root}/streams/facility_emissions"
    stream_facility_emissions_to(table_stream(spark, source_dir, "volumetrics"), table_path,
                                 f"{root}/streams/facility_emissions_work",
                                 stream_checkpoint(spark, "facility_emissions", source_dir))
    return spark.read.parquet(table_path).select(*EMISSION_COLUMNS)
