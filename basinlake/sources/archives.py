"""Monthly ZIP extracts → staged CSV files → raw report tables.

Archives arrive as binary rows (``path, modificationTime, length, content``),
the shape of Spark's ``binaryFile`` source.  Unpacking runs on executors with
``mapInPandas``: each task opens its archives with :mod:`zipfile`, writes every
CSV member to shared storage under a name derived from the archive and member
path (so a retried task rewrites the same file), and emits one manifest row per
member.  Spark's CSV reader then parses the staged files in parallel; files are
grouped by header line and line ending, so every value is bound to the column
its header names, whatever the column order of a given year, and quoted line
breaks stay exactly as written.
"""

from __future__ import annotations

import csv
import hashlib
import io
import os
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlake.session import checkpoint_root, ship_package

MANIFEST_SCHEMA = ("path string, mtime_us long, member_path string, member_bytes long, "
                   "data_lines long, staged_path string, header string, line_sep string")

ENCODING = "ISO-8859-1"

# What zipfile raises for damaged, cut off, encrypted or null archives.
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError, NotImplementedError, TypeError)

# The file-to-archive map is broadcast only up to this many staged files (its size is known from the listing).
MAX_BROADCAST_FILES = 200_000


def _staged_name(path: str, mtime_us: int, member_path: str) -> str:
    key = f"{path}\n{int(mtime_us)}\n{member_path}"
    return hashlib.sha256(key.encode("utf-8")).hexdigest()[:32] + ".csv"


def _csv_members(content: bytes | None, nested: bool = False) -> Iterator[tuple[str, bytes | None]]:
    """CSV members (any-case ``.csv``), including those inside members ending in lower-case ``.zip``.

    The archive, or a member of it, that cannot be read is given without data.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except UNREADABLE:
        yield "", None
        return
    for info in archive.infolist():
        name = info.filename
        is_csv = name.lower().endswith(".csv")
        if info.is_dir() or not (is_csv or name.endswith(".zip") and not nested):
            continue
        try:
            data = archive.read(info)
        except UNREADABLE:
            data = None
        if is_csv or data is None:
            yield name, data
        else:
            for inner_name, inner_data in _csv_members(data, nested=True):
                yield f"{name}/{inner_name}", inner_data


def _count_records(data: bytes) -> tuple[str, int, str]:
    """Header line, number of CSV records after it (quoted line breaks stay in their record) and line ending."""
    csv.field_size_limit(2**31 - 1)
    reader = csv.reader(io.StringIO(data.decode(ENCODING), newline=""))
    header = next(reader, None)
    lines = sum(1 for row in reader if row)
    first_break = data.find(b"\n")
    line_sep = "\r\n" if first_break > 0 and data[first_break - 1:first_break] == b"\r" else "\n"
    return (",".join(header) if header else ""), lines, line_sep


def _as_uri(path: str) -> str:
    """A URI pyarrow understands: ``file:/x`` and plain paths become ``file:///x``; other schemes stay."""
    if path.startswith("file:"):
        return "file:///" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return path
    return "file://" + os.path.abspath(path)


def _write_once(fs, directory: str, name: str, data: bytes) -> str:
    """Write ``data`` as ``directory/name`` via a temporary file and a rename."""
    target = f"{directory}/{name}"
    tmp = f"{directory}/.{name}.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(tmp) as out:
        out.write(data)
    fs.move(tmp, target)
    return target


def unpack_archives(archives: DataFrame, staging_dir: str) -> DataFrame:
    """Stage every CSV member of every archive row and return the manifest (one row per member).

    An archive, or a part of one, that cannot be read stages nothing and gets one row without a
    member; the parts beside it are staged.

    ``staging_dir`` must be reachable from every executor (a shared file
    system or object store URI).
    """
    from pyarrow import fs as pafs

    ship_package(archives.sparkSession)
    staging_dir = staging_dir.rstrip("/")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = pafs.FileSystem.from_uri(_as_uri(staging_dir))
        filesystem.create_dir(root, recursive=True)
        for batch in batches:
            rows = []
            for path, mtime, content in zip(batch["path"], batch["mtime_us"], batch["content"]):
                for member_path, data in _csv_members(content):
                    if data is None:
                        rows.append((path, int(mtime), None, None, None, None, None, None))
                        continue
                    header, lines, line_sep = _count_records(data)
                    staged = _write_once(filesystem, root, _staged_name(path, mtime, member_path), data)
                    uri = staging_dir + "/" + staged.rsplit("/", 1)[1]
                    rows.append((path, int(mtime), member_path, len(data), lines, uri, header, line_sep))
            yield pd.DataFrame(rows, columns=["path", "mtime_us", "member_path", "member_bytes",
                                              "data_lines", "staged_path", "header", "line_sep"]).astype(
                {"member_bytes": "Int64", "data_lines": "Int64"})

    staged = archives.select("path", F.unix_micros("modificationTime").alias("mtime_us"), "content").mapInPandas(
        run, MANIFEST_SCHEMA)
    return staged.select("path", F.timestamp_micros("mtime_us").alias("modification_time"), "member_path",
                         "member_bytes", "data_lines", "staged_path", "header", "line_sep")


def latest_copies(archives: DataFrame, name_prefix: str | None = None, month: str | None = None) -> DataFrame:
    """Archive rows of the given family (file name prefix) and month, latest copy of each path only."""
    name = F.element_at(F.split("path", "/"), -1)
    rows = archives
    if name_prefix:
        rows = rows.where(name.startswith(name_prefix))
    if month:
        rows = rows.where(name == F.lit(f"{name_prefix or ''}{month}.zip"))
    newest = rows.groupBy("path").agg(F.max("modificationTime").alias("modificationTime"))
    return rows.join(newest, ["path", "modificationTime"], "left_semi")


def checked_copies(archives: DataFrame) -> DataFrame:
    """``(path, modificationTime, whole)`` of every archive row, stored; ``whole`` if all of it can be read."""
    @F.pandas_udf("boolean")
    def whole(content: pd.Series) -> pd.Series:
        return pd.Series([all(data is not None for _, data in _csv_members(c)) for c in content], dtype=bool)

    ship_package(archives.sparkSession)
    checkpoint_root(archives.sparkSession)
    return archives.select("path", "modificationTime", whole("content").alias("whole")).checkpoint(eager=True)


def _basename(c):
    return F.element_at(F.split(c, "/"), -1)


def read_staged_reports(spark: SparkSession, manifest: DataFrame, columns: list[str]) -> DataFrame:
    """Parse staged CSVs into text columns bound by header name, plus ``source_path``.

    The manifest's file list and header lines go to the driver (one row per
    file, like a directory listing); the records themselves are read by
    executors.  Empty fields become NULL; any other text is kept exactly.
    """
    manifest = manifest.where(F.col("staged_path").isNotNull())
    files = manifest.select("staged_path", "header", "line_sep", "path").collect()
    if not files:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in [*columns, "source_path"]))
    by_layout: dict[tuple[str, str], list[str]] = {}
    for f in files:
        by_layout.setdefault((f.header, f.line_sep), []).append(f.staged_path)
    origin = manifest.select(_basename(F.col("staged_path")).alias("_file"), F.col("path").alias("source_path"))
    if len(files) <= MAX_BROADCAST_FILES:
        origin = F.broadcast(origin)
    parts = []
    for (_, line_sep), paths in by_layout.items():
        # The file's own line ending is given explicitly, so a quoted CRLF inside a value is kept as it is.
        df = (spark.read.option("header", True).option("encoding", ENCODING).option("multiLine", True).option("escape", '"')
              .option("lineSep", line_sep).option("inferSchema", False).option("mode", "PERMISSIVE").csv(paths))
        df = df.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns],
                       _basename(F.col("_metadata.file_path")).alias("_file"))
        parts.append(df)
    data = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    for c in columns:
        if c not in data.columns:
            data = data.withColumn(c, F.lit(None).cast("string"))
    joined = data.join(origin, "_file", "left")
    extras = [c for c in data.columns if c not in columns and c != "_file"]
    return joined.select(*columns, "source_path", *extras)
