"""WARC archives of web pages and the capture index over them.

Every page becomes a record of a gzip-compressed WARC file.  Pages with equal payloads share one
response; the others are revisits that refer to it.  Each archive has a run of index lines sorted by
URL key and time.  An external merge by loser trees joins the runs of a key range into capture
histories in global order, and the archives are read back in that order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlake.llm.common import checkpointed, read_table, utf8
from basinlake.session import checkpoint_root

#: Date of the records when a capture has no time of its own.
CAPTURED = "2025-01-01T00:00:00Z"
INDEX = "url_key string, captured string, page_id long, archive string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def url_key(url: str | None) -> str:
    """Host labels reversed, then the path in lower case without its fragment: ``com,example)/a?b=1``."""
    match = re.match(r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d+)?([^#]*)", (url or "").strip().lower())
    return ",".join(reversed(match[1].removeprefix("www.").split("."))) + ")" + (match[2] or "/")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record; a revisit keeps the digest and length of its payload but not the payload."""
    revisit = refers_to is not None
    body = b"" if revisit else payload
    address = re.sub(r"[\r\n]+", " ", url or "")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Date: {CAPTURED}", f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha1:{sha1}",
             f"X-Payload-Length: {len(payload)}", "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(body)}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The columns of ``RECORD`` from one record's bytes."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)", fields.get(name, ""))) else None
    body = rest[:int(fields["Content-Length"])]
    return (number("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], number("WARC-Refers-To"),
            int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), body)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (page_id, url, html, refers_to) and returns one ``INDEX`` row per record.

    Each task writes a file of a new name, so a task that runs again after a loss leaves the first file
    unused.  Index rows of one archive are sorted by URL key, time and page.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        name, at, lines = f"{uuid.uuid4().hex}.warc.gz", 0, []
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                ids, refers = batch["page_id"].astype("Int64"), batch["refers_to"].astype("Int64")
                for page, url, html, other in zip(ids, batch["url"], batch["html"], refers, strict=True):
                    page, other = (None if x is pd.NA else int(x) for x in (page, other))
                    payload = utf8(html)
                    member = gzip.compress(record(page, url, payload, digest(payload), other), 4, mtime=0)
                    out.write(member)
                    lines.append((url_key(url), CAPTURED, page, name, at, len(member)))
                    at += len(member)
        lines.sort(key=_order)
        for start in range(0, len(lines), 10_000):
            yield pd.DataFrame(lines[start:start + 10_000], columns=INDEX_COLUMNS).astype({"page_id": "Int64"})

    return checkpointed(pages.select(F.col("page_id").cast("long"), "url", "html", F.col("refers_to").cast("long")).mapInPandas(write, INDEX))


INDEX_COLUMNS = [c.split()[0] for c in INDEX.split(", ")]


def _order(line: tuple) -> tuple:
    return line[0], line[1], line[2] is not None, line[2] or 0, line[3], line[4]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merges sorted runs of index lines with a loser tree: each step replays one path of matches."""
    n = len(runs)
    if not n:
        return
    feeds = [iter(r) for r in runs]
    heads = [next(f, None) for f in feeds]
    keys = [None if h is None else _order(h) for h in heads]
    beats = lambda a, b: keys[b] is None or keys[a] is not None and keys[a] <= keys[b]
    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    top = winners[1] if n > 1 else 0
    while keys[top] is not None:
        yield heads[top]
        heads[top] = next(feeds[top], None)
        keys[top] = None if heads[top] is None else _order(heads[top])
        node = (top + n) // 2
        while node:
            if not beats(top, losers[node]):
                top, losers[node] = losers[node], top
            node //= 2


def merge_index(index: DataFrame) -> DataFrame:
    """Adds ``place`` to the index: ``(range, position)`` in the global order of URL key, time and page.

    Lines are dealt by ranges of URL key, time and page, so a URL captured very often is split.
    """
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            batch["page_id"] = batch["page_id"].astype("Int64").astype(object).where(batch["page_id"].notna(), None)
            for line in batch[INDEX_COLUMNS].itertuples(index=False, name=None):
                runs.setdefault(line[3], []).append(line)
        for run in runs.values():
            run.sort(key=_order)  # blocks of one run arrive in any order; sorted stretches cost little
        merged = list(merge_runs(list(runs.values())))
        for start in range(0, len(merged), 10_000):
            part = pd.DataFrame(merged[start:start + 10_000], columns=INDEX_COLUMNS).astype({"page_id": "Int64"})
            yield part.assign(position=np.arange(start, start + len(part)))

    ranged = index.repartitionByRange("url_key", "captured", "page_id")
    return ranged.mapInPandas(merge, INDEX + ", position long").withColumn("range", F.spark_partition_id())


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, as ``RECORD`` rows, read by offset and in the index's order within a range."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                found: dict[int, tuple] = {}
                for archive, lines in part.groupby("archive"):
                    with store.open_input_file(f"{root}/{archive}") as source:
                        for row, offset, length in zip(lines.index, lines["offset"], lines["length"], strict=True):
                            found[row] = parse_record(gzip.decompress(source.read_at(int(length), int(offset))))
                rows = pd.DataFrame([found[i] for i in part.index], columns=[c.split()[0] for c in RECORD.split(", ")])
                yield rows.astype({"page_id": "Int64", "refers_to": "Int64"})

    return index.mapInPandas(read, RECORD)


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds ``refers_to``: the smallest page id with the same payload, for all but that page.

    Payloads under ``least_bytes`` never refer to another.  Null html is an empty payload.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select(F.col("page_id"), "url", "html", F.sha1(html).alias("sha1"), F.octet_length(html).alias("bytes"))
    first = keyed.groupBy("sha1").agg(F.min("page_id").alias("first"))
    refers = F.when((F.col("bytes") >= least_bytes) & (F.col("page_id") != F.col("first")), F.col("first"))
    return keyed.join(first, "sha1").select("page_id", "url", "html", refers.alias("refers_to"))


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes all ``pages`` as WARC files into ``folder`` and returns the records read back, as ``RECORD`` rows.

    A repeated row gives a record of its own; a row with a null id is a response.
    """
    store, root = _store(folder)
    store.create_dir(root, recursive=True)
    return read_archives(merge_index(write_archives(with_revisits(pages, least_bytes), folder)), folder)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, size and digest of every page's record, after a round trip through WARC files."""
    folder = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    return archive_pages(read_table(spark, source_dir, "pages"), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
