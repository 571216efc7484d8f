"""Shared pieces of the streaming jobs: sources, checkpoints and keyed upserts.

Every stream keeps its progress (and aggregation state) in a folder beside its
table, where a restarted application finds it again, and writes with ``foreachBatch`` in a
way that can be replayed: a batch either overwrites the partitions it owns or
replaces whole rows by key, so a batch that is re-run after a failure leaves
the table exactly as a single run would.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from basinlake.operators.broadcast import bounded_broadcast
from basinlake.session import store_root
from basinlake.sources.tables import path_exists


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def table_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Read table ``name`` of ``source_dir`` as an append-only stream of its Parquet files.

    A table stored as a folder (``<name>.parquet/part-*``) streams every file
    landing in it; a single ``<name>.parquet`` file is picked out of the
    source folder by name.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def stream_checkpoint(spark: SparkSession, job: str, source_dir: str) -> str:
    """Progress folder for one job reading one source: a fixed path beside the job's table.

    Spark adds a new folder to its own checkpoint path in every application, so progress kept there
    would be lost with the application.
    """
    return f"{store_root(spark, source_dir)}/streams/{job}_progress"


def run_until_caught_up(writer) -> None:
    """Start a ``DataStreamWriter`` that processes everything available, then stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert_by_key(changed: DataFrame, table_path: str, keys: list[str], partition_col: str,
                  staging_path: str) -> None:
    """Replace rows of ``table_path`` whose ``keys`` appear in ``changed`` with the changed rows.

    Only the partitions (values of ``partition_col``) that ``changed`` touches
    are rewritten, through dynamic partition overwrite.  The merged content of
    those partitions is first written to ``staging_path`` so the table is
    never read and overwritten by the same job.  Replaying the same changes
    gives the same table.
    """
    spark = changed.sparkSession
    # The changed rows feed a size check, a join and a union; keep them so the batch runs once.
    changed = changed.persist()
    try:
        _upsert(changed, table_path, keys, partition_col, staging_path)
    finally:
        changed.unpersist()


def _upsert(changed: DataFrame, table_path: str, keys: list[str], partition_col: str, staging_path: str) -> None:
    spark = changed.sparkSession
    if path_exists(spark, table_path):
        current = spark.read.parquet(table_path)
        touched = changed.select(partition_col).distinct()
        touched = bounded_broadcast(touched)
        in_touched = current.join(touched, current[partition_col].eqNullSafe(touched[partition_col]), "left_semi")
        cond = reduce(lambda a, b: a & b, [in_touched[k].eqNullSafe(changed[k]) for k in keys])
        merged = in_touched.join(changed, cond, "left_anti").unionByName(changed.select(*in_touched.columns))
    else:
        merged = changed
    merged.write.mode("overwrite").parquet(staging_path)
    (spark.read.parquet(staging_path).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(table_path))
