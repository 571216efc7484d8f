"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

A fingerprint holds one bit per position that is set in more than half of the document's shingle
hashes.  Two documents are linked when their fingerprints differ in few bits.  To find such pairs
without comparing all, a fingerprint is cut into three segments and each is decoded with the
perfect binary Golay code of length 23.  Words that differ in one bit always share a codeword
within distance four, so a segment has one to six codeword indices as keys.  With at most three
differing bits over three segments, either one segment is equal and another differs in at most one
bit, or each differs in exactly one: the keys below cover both cases, and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlake.llm.common import ASCII_LOWER, checkpointed, read_table, sorted_runs, utf8
from basinlake.operators.graph import connected_components

#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011
#: First bit and length of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MOST_BITS = 3
#: Groups up to this size are compared by shifted arrays, larger ones by search from row to row.
SMALL_GROUP = 8


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the lower-cased words; zero for a text without words."""
    words = utf8(text).translate(ASCII_LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fp)`` for every row, ``fp`` being the fingerprint as a signed long."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fp": prints.view(np.int64)})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(scan, "doc_id long, fp long")


@cache
def _decoder() -> tuple[np.ndarray, np.ndarray]:
    """Syndrome of each bit, and per syndrome the error patterns of up to four bits (-1: none).

    The first pattern leads to the nearest codeword.
    """
    bits = []
    for i in range(23):
        value = 1 << i
        for shift in range(i, 10, -1):
            if value >> shift & 1:
                value ^= GOLAY << (shift - 11)
        bits.append(value)
    patterns: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            syndrome = 0
            for i in places:
                syndrome ^= bits[i]
            patterns[syndrome].append(sum(1 << i for i in places))
    return np.array(bits), np.array([p + [-1] * (6 - len(p)) for p in patterns])


def codewords(words: np.ndarray) -> np.ndarray:
    """Indices of the one to six codewords near each 23-bit word, the nearest first, padded with -1."""
    bits, patterns = _decoder()
    syndrome = np.zeros(len(words), np.int64)
    for i in range(23):
        syndrome ^= (words >> i & 1) * bits[i]
    errors = patterns[syndrome]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def _keys(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row numbers, keys) such that fingerprints within three bits share a key."""
    raw = [(prints.view(np.uint64) >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    near = [codewords(x) for x in raw]
    for table, (same, other) in enumerate(permutations(range(3), 2)):
        rows, column = np.nonzero(near[other] >= 0)
        yield rows, (table << 40) | (raw[same][rows] << 12) | near[other][rows, column]
    for i in range(6):
        for j in range(6):
            rows = np.flatnonzero((near[0][:, i] >= 0) & (near[1][:, j] >= 0))
            yield rows, (6 << 40) | (near[0][rows, i] << 12) | near[1][rows, j]


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["fp"].to_numpy(np.int64)
        for rows, keys in _keys(prints):
            yield pd.DataFrame({"key": keys, "fp": prints[rows]})


def _forest(prints: np.ndarray, most_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all of a group's fingerprints that chains of near pairs connect."""
    left = prints
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            close = np.bitwise_count((left ^ at).view(np.uint64)) <= most_bits
            for other in left[close]:
                yield at, other
            queue.extend(left[close])
            left = left[~close]


def _link(batches: Iterator[pd.DataFrame], most_bits: int) -> Iterator[pd.DataFrame]:
    for group in sorted_runs(batches, "key"):
        keys, prints = group["key"].to_numpy(np.int64), group["fp"].to_numpy(np.int64)
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        found = []
        for step in range(1, min(SMALL_GROUP, len(keys))):
            i = np.flatnonzero(keys[step:] == keys[:-step])
            i = i[np.bitwise_count((prints[i] ^ prints[i + step]).view(np.uint64)) <= most_bits]
            found.append(np.stack([prints[i], prints[i + step]], 1))
        for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
            pairs = list(_forest(np.unique(prints[start:start + size]), most_bits))
            found.append(np.array(pairs, np.int64).reshape(-1, 2))
        if found and len(links := np.unique(np.concatenate(found), axis=0)):
            yield pd.DataFrame({"x": links[:, 0], "y": links[:, 1]})


def near_duplicates(documents: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``component_id`` is the smallest id that links of at most ``most_bits`` (up to 3) differing bits
    reach.  Equal fingerprints are compared once, so exact copies cost one row each.  Null and empty
    texts have fingerprint zero and are linked like others; a row with a null id keeps its
    fingerprint's component, which is null if no row of it has an id.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be 0 to {MOST_BITS}")
    prints = checkpointed(with_fingerprints(documents, shingle))
    distinct = checkpointed(prints.groupBy("fp").agg(F.min("doc_id").alias("least")))
    links = (distinct.select("fp").mapInPandas(_expand, "key long, fp long")
             .repartition("key").sortWithinPartitions("key")
             .mapInPandas(partial(_link, most_bits=most_bits), "x long, y long").distinct())
    # Fingerprints are grouped, not ids, as ids may be missing or repeated.
    parts = connected_components(distinct.select(F.col("fp").alias("node")), links.select(F.col("x").alias("a"), F.col("y").alias("b")))
    parts = parts.join(distinct.withColumnRenamed("fp", "node"), "node")
    least = parts.groupBy("component").agg(F.min("least").alias("component_id"))
    named = parts.select(F.col("node").alias("fp"), "component").join(least, "component").drop("component")
    return prints.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near-duplicates it belongs to."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
