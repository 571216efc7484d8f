"""Rearranging documents so that a model learns to fill in their middle.

A text is cut between lines into prefix, middle and suffix, and written with the middle last.  Texts travel as
pieces of whole lines, keyed by document and output position.  Each partition is sorted by that key, so every
document streams through its task piece by piece, however long it is.  Sorting the written pieces once more,
by their place in the text, restores it; digests of both directions show that nothing is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlake.llm.common import read_table, utf8

#: Marks before the prefix, the middle and the suffix.
MARKS = {b"<P>": 0, b"<M>": 1, b"<S>": 2}
#: A piece has whole lines up to so many bytes; a longer line is cut.
PIECE = 16_384
#: A piece, or at the end of each document its own columns.
PIECES = ("row long, at long, form string, data binary, doc_id string, n long, prefix_chars long, middle_chars long, "
          "output_sha256 string")
COLUMNS = [c.split()[0] for c in PIECES.split(", ")]


@dataclass(frozen=True)
class Rearrangement:
    """Which share of documents is rearranged, and which share of those has the suffix first."""
    seed: int = 7
    percent: int = 100
    suffix_first_percent: int = 50

    def cut(self, doc_id: str, text: bytes) -> tuple[str, int, list[bytes]]:
        """The form, the number of lines, and prefix, middle and suffix (for plain texts the whole text)."""
        ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
        edges = [0, *ends.tolist()]
        if edges[-1] < len(text):
            edges.append(len(text))
        n = len(edges) - 1
        digest = hashlib.sha256(f"{self.seed}:{doc_id}".encode()).digest()
        h = [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]
        if not text or any(mark in text for mark in MARKS) or h[2] % 100 >= self.percent:
            return "plain", n, [text]
        low, high = sorted((edges[h[0] % (n + 1)], edges[h[1] % (n + 1)]))
        return "spm" if h[3] % 100 < self.suffix_first_percent else "psm", n, [text[:low], text[low:high], text[high:]]


def pieces(part: bytes) -> list[bytes]:
    """``part`` in pieces that end with a line where one ends within reach; an empty part is one empty piece."""
    found, start = [], 0
    while len(part) - start > PIECE:
        end = part.rfind(b"\n", start, start + PIECE) + 1 or start + PIECE
        found.append(part[start:end])
        start = end
    return [*found, part[start:]]


def written(form: str, parts: list[bytes]) -> list[bytes]:
    """The output's pieces in order.  A mark always starts a piece."""
    if form == "plain":
        return pieces(parts[0])
    prefix, middle, suffix = ([mark + first, *rest] for mark, part in zip(MARKS, parts, strict=True) for first, *rest in [pieces(part)])
    return [*suffix, *prefix, *middle] if form == "spm" else [*prefix, *suffix, *middle]


def fill_in_middle(documents: DataFrame, how: Rearrangement = Rearrangement()) -> DataFrame:
    """``(row, at, form, data, ...)``: the rearranged documents in pieces, each document's sorted and in one partition.

    ``data`` of a document's rows, joined in order of ``at``, is its output.  Its last row has no data but the columns
    ``doc_id`` (as text), ``n`` lines, ``prefix_chars`` and ``middle_chars`` (null if plain).  Null texts count as empty,
    a null id as empty text.  Repeated rows are rearranged each.  ``documents`` must give its rows in the same order when
    a task is repeated, as stored tables do.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"], strict=True):
                form, n, parts = how.cut(doc_id or "", utf8(text))
                data = written(form, parts)
                rows += [(row, at, form, piece, None, None, None, None, None) for at, piece in enumerate(data)]
                chars = (None, None) if form == "plain" else (len(parts[0].decode()), len(parts[1].decode()))
                rows.append((row, len(data), form, None, doc_id, n, *chars, None))
            yield _frame(rows)

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string"), "text")
    return rows.mapInPandas(cut, PIECES).repartition("row").sortWithinPartitions("row", "at")


def restored(output: DataFrame) -> DataFrame:
    """One row per document of :func:`fill_in_middle` with the digests of its output and of the text rebuilt from it.

    The marks in the output tell which part a piece belongs to; the pieces are then sorted by their place in the text.
    They stay in their partition, so only the first order needs a shuffle.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest, part = hashlib.sha256(), 0
        for batch in batches:
            rows = []
            for row, at, form, data, *own in _values(batch):
                if data is None:
                    rows.append((row, 3 << 40, form, None, *own[:-1], digest.hexdigest()))
                    digest, part = hashlib.sha256(), 0
                    continue
                digest.update(data)
                if form != "plain" and data[:3] in MARKS:
                    part, data = MARKS[data[:3]], data[3:]
                rows.append((row, (part << 40) + at, form, data, *own))
            yield _frame(rows)

    def rebuild(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = hashlib.sha256()
        for batch in batches:
            rows = []
            for _, _, form, data, doc_id, n, prefix_chars, middle_chars, output_sha256 in _values(batch):
                if data is not None:
                    digest.update(data)
                    continue
                rows.append((doc_id, n, form, prefix_chars, middle_chars, output_sha256, digest.hexdigest()))
                digest = hashlib.sha256()
            found = pd.DataFrame(rows, columns=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"])
            yield found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return output.mapInPandas(read, PIECES).sortWithinPartitions("row", "at").mapInPandas(
        rebuild, "doc_id string, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=COLUMNS).astype({"n": "Int64", "prefix_chars": "Int64", "middle_chars": "Int64"})


def _values(batch: pd.DataFrame) -> Iterator[tuple]:
    """Rows of a batch; whole numbers stay whole and missing values are None."""
    return zip(*[batch[c].astype(object).where(batch[c].notna(), None).tolist() for c in COLUMNS], strict=True)


def rearranged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form, cut and digests of every document, rearranged and restored."""
    documents = read_table(spark, source_dir, "documents")
    return restored(fill_in_middle(documents)).withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))
