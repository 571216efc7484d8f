"""Benchmark passages in documents, found by q-gram filtering and banded alignment.

Texts are compared as lower-cased runs of letters and digits.  By the q-gram lemma, a copy of an
item of m characters with at most k edits shares at least m + 1 - q(k + 1) of its q-grams, all within
k diagonals.  Shared q-grams are counted in overlapping diagonal bands; bands that reach the bound
are verified by an alignment that stays inside the band.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlake.llm.common import read_table, utf8

Q = 10
#: Edits allowed per character of an item.
EDITS = 0.06
#: Benchmark items are searched for in blocks of so many, each block in one pass over the documents.
BLOCK = 5000
FILTER_BITS = 22
#: From this character on, scripts do not part words by spaces.
UNSPACED = "\u2e80"
#: Every byte but ASCII letters, digits and those of other scripts becomes a space; A-Z become lower case.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
MATCHES = "doc_id long, item_id long, first_byte long, edits int"


def folded(text: str | None) -> bytes:
    return b" ".join(utf8(text).translate(FOLD).split())


def grams(text: bytes) -> np.ndarray:
    """A 64-bit code for each run of ``Q`` bytes."""
    n = len(text) - Q + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    eights = np.ndarray((len(text) - 7,), np.uint64, buffer=text, strides=(1,))
    return eights[:n] * np.uint64(0x9E3779B97F4A7C15) + eights[Q - 8:Q - 8 + n] * np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class Items:
    """Benchmark items with their q-grams sorted by code."""
    ids: list[int]
    texts: list[bytes]
    codes: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    edits: np.ndarray
    least: np.ndarray
    present: np.ndarray
    #: Items that are too short for q-grams, with a space at either end unless their script has none.
    short: list[tuple[int, bytes]]

    @staticmethod
    def of(rows: list[tuple[int, str | None]]) -> Items:
        every = [(i, t) for i, t in ((i, folded(t)) for i, t in rows) if t]
        kept = [(i, t) for i, t in every if len(t) >= 2 * Q]
        short = [(i, t if min(t.decode("utf-8", "replace").replace(" ", "\uffff")) >= UNSPACED else b" " + t + b" ") for i, t in every if len(t) < 2 * Q]
        parts = [grams(t) for _, t in kept]
        codes = np.concatenate([np.zeros(0, np.uint64), *parts])
        owner = np.repeat(np.arange(len(kept)), [len(p) for p in parts])
        place = np.concatenate([np.zeros(0, int), *(np.arange(len(p)) for p in parts)])
        order = np.argsort(codes, kind="stable")
        length = np.array([len(t) for _, t in kept], int)
        edits = (length * EDITS).astype(int)
        present = np.zeros(1 << FILTER_BITS, bool)
        present[codes >> np.uint64(64 - FILTER_BITS)] = True
        return Items([i for i, _ in kept], [t for _, t in kept], codes[order], owner[order], place[order], edits,
                     length + 1 - Q * (edits + 1), present, short)


def banded_distance(item: bytes, text: bytes, slack: int) -> int:
    """Fewest edits that turn ``item`` into some part of ``text`` starting in its first ``slack`` + 1 places.

    Only cells whose diagonal lies in that range are filled.
    """
    a, b = np.frombuffer(item, np.uint8), np.frombuffer(text + bytes(slack + len(item) + 1), np.uint8)
    offsets = np.arange(slack + 1)
    row = np.zeros(slack + 1, int)
    for i, symbol in enumerate(a):
        change = row + (b[i:i + slack + 1] != symbol)
        change[:-1] = np.minimum(change[:-1], row[1:] + 1)
        row = np.minimum.accumulate(change - offsets) + offsets
    return int(row.min())


def passages(text: str | None, items: Items) -> Iterator[tuple[int, int, int]]:
    """``(item number, first byte, edits)`` of each item that the whole text holds, at its best place."""
    text = folded(text)
    codes = grams(text)
    at = np.flatnonzero(items.present[codes >> np.uint64(64 - FILTER_BITS)])
    low, high = np.searchsorted(items.codes, codes[at], "left"), np.searchsorted(items.codes, codes[at], "right")
    times = high - low
    if times.sum() < 1:
        return
    at = np.repeat(at, times)
    entry = np.repeat(low - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(len(at))
    owner = items.owner[entry]
    busy = np.bincount(owner, minlength=len(items.ids)) >= items.least
    chosen = busy[owner]
    owner, diagonal = owner[chosen], at[chosen] - items.place[entry[chosen]]
    width = items.edits[owner] + 1
    shift = 1 << 40
    band = diagonal // width
    bands, counts = np.unique(np.r_[owner * shift + band + shift // 2, owner * shift + band - 1 + shift // 2], return_counts=True)
    best: dict[int, tuple[int, int]] = {}
    for code in bands[counts >= items.least[bands // shift]]:
        k = int(code // shift)
        if best.get(k, (1, 0))[0] == 0:
            continue
        edits, item = int(items.edits[k]), items.texts[k]
        first = int(code % shift - shift // 2) * (edits + 1)
        begin, slack = first - edits, 4 * edits + 2
        region = bytes(max(0, -begin)) + text[max(0, begin):max(0, begin + len(item) + slack)]
        exact = region.find(item)
        distance = 0 if exact >= 0 else banded_distance(item, region, slack)
        if distance <= edits and distance < best.get(k, (edits + 1, 0))[0]:
            best[k] = (distance, max(0, begin + max(exact, 0)))
    for k, (distance, begin) in best.items():
        yield k, begin, distance


def short_passages(text: str | None, items: Items) -> Iterator[tuple[int, int]]:
    """``(item id, first byte)`` of each short item that the text holds word for word."""
    if items.short:
        padded = b" " + folded(text) + b" "
        for item, wanted in items.short:
            if (at := padded.find(wanted)) >= 0:
                yield item, at - (wanted[:1] != b" ")


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, first_byte, edits)``: the benchmark items that each document holds.

    ``first_byte`` counts in the folded text and is exact where ``edits`` is 0, else where the search
    began.  Items under 20 folded bytes are found as whole words without edits.  Null and empty items match nothing,
    nor do null texts.
    """
    found = [_search(documents, items) for items in item_blocks(benchmark)]
    return reduce(DataFrame.unionByName, found)


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark's items in blocks, at least one."""
    rows, some = [], False
    for row in benchmark.select("item_id", "text").distinct().toLocalIterator():
        rows.append((row["item_id"], row["text"]))
        if len(rows) == BLOCK:
            yield Items.of(rows)
            rows, some = [], True
    if rows or not some:
        yield Items.of(rows)


def _search(documents: DataFrame, block: Items) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(block)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = shared.value
        for batch in batches:
            found = [(doc, items.ids[k], first, edits) for doc, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True)
                     for k, first, edits in passages(text, items)]
            found += [(doc, item, first, 0) for doc, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True) for item, first in short_passages(text, items)]
            yield pd.DataFrame(found, columns=["doc_id", "item_id", "first_byte", "edits"]).astype("Int64")

    return documents.select("doc_id", "text").mapInPandas(scan, MATCHES)


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, each judged where it is read; all columns stay."""
    for block in item_blocks(benchmark):
        documents = documents.where(~_holds_any(documents, block)(F.col("text")))
    return documents


def _holds_any(documents: DataFrame, block: Items) -> Callable[[Column], Column]:
    shared = documents.sparkSession.sparkContext.broadcast(block)

    @F.pandas_udf("boolean")
    def holds(texts: pd.Series) -> pd.Series:
        return pd.Series([next(passages(t, shared.value), None) is not None or next(short_passages(t, shared.value), None) is not None for t in texts], dtype=bool)

    return holds


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the number of edits."""
    return find_passages(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
