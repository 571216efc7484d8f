"""Reading input tables and replacing stored tables.

Inputs are Parquet tables named ``<name>.parquet`` inside a source folder.
Stored tables live under a store root as one Parquet folder per table; a
replacement writes a new snapshot folder and only then flips the table's
``_current`` marker, so readers see the old or the new version, never a mix.
"""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header-named, all-text read of Latin-1 report CSVs (no type inference)."""
    return (
        spark.read.option("header", True)
        .option("encoding", "ISO-8859-1")
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )


def read_snapshot_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read an exported layer snapshot; quoted line breaks stay inside their field."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def _write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Replace the file in one overwriting rename, so that readers always find the old or the new text."""
    fs, hpath, jvm = _hadoop_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(
        fs.makeQualified(tmp), fs.makeQualified(hpath), how)


def _unescape_part(value: str) -> str:
    from urllib.parse import unquote
    return unquote(value)


class TableStore:
    """A folder of named Parquet tables with snapshot-then-switch replacement."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, name: str) -> str:
        return f"{self.root}/{name}/_current"

    def _current(self, name: str) -> dict | None:
        text = _read_text(self.spark, self._marker(name))
        return None if text is None else json.loads(text)

    def location(self, name: str) -> str | None:
        """Folder of the table's current snapshot, or None when it was never written."""
        current = self._current(name)
        if current is None:
            return None
        return f"{self.root}/{name}" if "parts" in current else f"{self.root}/{name}/{current['snapshot']}"

    def exists(self, name: str) -> bool:
        return self.location(name) is not None

    def read(self, name: str) -> DataFrame:
        """The current version, with the schema it was written with (partition columns keep their type)."""
        current = self._current(name)
        if current is None:
            raise FileNotFoundError(f"table {name} has not been written under {self.root}")
        schema = T.StructType.fromJson(json.loads(current["schema"])) if current.get("schema") else None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if "parts" in current:
            folders = [f"{self.root}/{name}/{f}" for f in current["parts"].values()]
            return reader.parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        return reader.parquet(f"{self.root}/{name}/{current['snapshot']}")

    def parts(self, name: str) -> dict[str, str]:
        """Part value → folder of a table written with :meth:`replace_by_part`."""
        current = self._current(name) or {}
        return {k: f"{self.root}/{name}/{v}" for k, v in current.get("parts", {}).items()}

    def read_part(self, name: str, value: str) -> DataFrame:
        current = self._current(name)
        schema = T.StructType.fromJson(json.loads(current["schema"]))
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/{current['parts'][value]}")

    def replace_by_part(self, df: DataFrame, name: str, part_col: str, snapshot_key: str) -> DataFrame:
        """Write ``df`` as the table's new version with one folder per value of ``part_col``.

        Later, :meth:`replace_parts` can swap single parts without touching the
        others.  ``part_col`` must hold text values; it is not kept as a column.
        """
        folder = f"parts-{snapshot_key}"
        current = self._current(name) or {}
        if any(v.startswith(folder + "/") for v in current.get("parts", {}).values()):
            folder += "-b"
        path = f"{self.root}/{name}/{folder}"
        df.hint("rebalance", part_col).write.mode("overwrite").partitionBy(part_col).parquet(path)
        fs, hpath, jvm = _hadoop_fs(self.spark, path)
        prefix = f"{part_col}="
        parts = {}
        for status in fs.listStatus(hpath):
            dirname = status.getPath().getName()
            if status.isDirectory() and dirname.startswith(prefix):
                value = jvm.org.apache.hadoop.fs.Path.getPathWithoutSchemeAndAuthority(status.getPath()).getName()
                parts[_unescape_part(value[len(prefix):])] = f"{folder}/{dirname}"
        marker = {"parts": parts, "schema": df.drop(part_col).schema.json()}
        _write_text_atomically(self.spark, self._marker(name), json.dumps(marker))
        return self.read(name)

    def replace_parts(self, name: str, new_parts: dict[str, DataFrame], snapshot_key: str) -> DataFrame:
        """Write new folders for the given part values and switch all of them in one marker update."""
        current = self._current(name)
        schema = T.StructType.fromJson(json.loads(current["schema"]))
        parts = dict(current["parts"])
        for value, df in new_parts.items():
            tag = hashlib.sha1(value.encode()).hexdigest()[:10]
            folder = f"part-{tag}-{snapshot_key}"
            if parts.get(value) == folder:
                folder += "-b"
            df.select(*schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/{name}/{folder}")
            parts[value] = folder
        marker = {"parts": parts, "schema": current["schema"]}
        _write_text_atomically(self.spark, self._marker(name), json.dumps(marker))
        return self.read(name)

    def replace(self, df: DataFrame, name: str, snapshot_key: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the table's new version and switch readers to it.

        ``snapshot_key`` names the snapshot folder; passing a key derived from
        the inputs makes a rerun after a failure overwrite the same folder
        instead of leaving a second copy.  The previous snapshot folder is
        kept, so a reader that already resolved it can finish.
        """
        key = snapshot_key or hashlib.sha1(os.urandom(16)).hexdigest()[:16]
        current = self.location(name)
        snapshot = f"snap-{key}"
        if current is not None and current.endswith("/" + snapshot):
            snapshot = f"snap-{key}-b"
        path = f"{self.root}/{name}/{snapshot}"
        if partition_by:
            # Rebalance on the partition columns: adaptive execution splits large folders
            # into several files and merges small ones, instead of one file per task per folder.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        marker = {"snapshot": snapshot, "schema": df.schema.json()}
        _write_text_atomically(self.spark, self._marker(name), json.dumps(marker))
        return self.read(name)


def row_count_table(spark: SparkSession, counts: list[tuple[str, DataFrame]]) -> DataFrame:
    """One (table_name, row_count) row per table; each count runs as its own aggregate."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
