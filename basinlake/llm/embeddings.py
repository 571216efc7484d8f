"""Near-duplicate embeddings by lattice hashing.

Vectors are scaled to length one and projected at random to eight dimensions, several times.  Each
projection is decoded to the nearest point of the E8 lattice, which is its cell; a vector also looks
into the neighbouring cells it lies closest to.  Vectors that meet in a cell are compared on byte-sized
copies, and pairs that may reach the bound are verified by their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlake.llm.common import checkpointed, read_table, sorted_runs
from basinlake.operators.graph import connected_components

COSINE = 0.9
TABLES, PROBES, SCALE = 6, 8, 1.8
BLOCK = 1024


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Nearest E8 points, doubled to be whole: the better of the nearest points of D8 and of D8 shifted by a half."""
    def even(v: np.ndarray) -> np.ndarray:
        near = np.rint(v)
        odd = np.flatnonzero(near.sum(1) % 2)
        worst = np.abs(v - near)[odd].argmax(1)
        step = v[odd, worst] - near[odd, worst]
        near[odd, worst] += np.where(step >= 0, 1, -1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    closer = np.square(x - whole).sum(1) <= np.square(x - half).sum(1)
    return np.rint(2 * np.where(closer[:, None], whole, half)).astype(np.int64)


@cache
def shortest() -> np.ndarray:
    """The 240 shortest vectors of E8, doubled."""
    found = [[2 * s if k == i else 2 * t if k == j else 0 for k in range(8)] for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    return np.array(found + [list(s) for s in product((1, -1), repeat=8) if s.count(-1) % 2 == 0])


def cells(unit: np.ndarray, table: int, probes: int = PROBES, scale: float = SCALE) -> np.ndarray:
    """Keys of each vector's own cell and of the ``probes`` neighbours nearest to it."""
    random = np.random.default_rng([11, table, unit.shape[1]])
    x = unit @ random.normal(size=(unit.shape[1], 8)) * (scale / np.sqrt(8))
    own = nearest_e8(x)
    side = (x - own / 2) @ shortest().T
    near = np.argpartition(-side, probes, axis=1)[:, :probes]
    points = np.concatenate([own[:, None], own[:, None] + shortest()[near]], 1)
    return ((points + 64) * (1 << 7 * np.arange(8))).sum(2) + (table << 56)


def _spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        vectors = batch["v"].map(len)
        for size in vectors.unique():
            part = batch[vectors == size]
            unit = np.stack(part["v"]).astype(float)
            unit /= np.abs(unit).max(1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            peak = np.abs(unit).max(1, keepdims=True)
            small = [row.tobytes() for row in np.rint(unit / peak * 127).astype(np.int8)]
            for table in range(TABLES):
                keys = cells(unit, table)
                for column in range(keys.shape[1]):
                    yield pd.DataFrame({"key": keys[:, column] ^ (int(size) << 48), "node": part["node"].to_numpy(), "own": column == 0, "small": small})


def _compare(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    for group in sorted_runs(batches, "key"):
        keys, own, nodes = (group[c].to_numpy() for c in ("key", "own", "node"))
        starts = np.r_[np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]), len(keys)]
        found = [np.zeros((0, 2), np.int64)]
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            if end - start < 2 or not own[start:end].any():
                continue
            unit = np.stack([np.frombuffer(s, np.int8) for s in group["small"].iloc[start:end]]).astype(np.float32)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            mine = np.flatnonzero(own[start:end])
            for at in range(0, len(mine), BLOCK):
                for other in range(0, len(unit), BLOCK):
                    i, j = np.nonzero(unit[mine[at:at + BLOCK]] @ unit[other:other + BLOCK].T >= least - 0.02)
                    pairs = np.stack([nodes[start + mine[at + i]], nodes[start + other + j]], 1)
                    found.append(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1))
        if len(pairs := np.unique(np.concatenate(found), axis=0)):
            yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def _verify(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            x, y = (np.stack(batch[c]).astype(float) for c in ("va", "vb"))
            cosine = (x * y).sum(1) / np.sqrt(np.square(x).sum(1)) / np.sqrt(np.square(y).sum(1))
            yield batch.loc[cosine >= least, ["a", "b", "na", "nb"]]


def link_vectors(vectors: DataFrame, least: float = COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``vectors`` (vec_id, embedding).

    Equal vectors are compared once and count as linked to each other, also where their ids are missing or repeated.
    Vectors that are null, empty or zero, or hold null or non-finite components, link with nothing, nor do vectors of
    different lengths.
    """
    usable = F.coalesce(F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
                               "and exists(embedding, x -> x != 0)"), F.lit(False))
    rows = vectors.select("vec_id", "embedding", usable.alias("usable"))
    distinct = checkpointed(rows.where("usable").groupBy(F.col("embedding").alias("v")).agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("n"))
                            .withColumn("node", F.monotonically_increasing_id()))
    pairs = (distinct.select("node", "v").mapInPandas(_spread, "key long, node long, own boolean, small binary")
             .repartition("key").sortWithinPartitions("key").mapInPandas(partial(_compare, least=least), "a long, b long").distinct())
    side = lambda k: distinct.select(F.col("node").alias(k), F.col("v").alias(f"v{k}"), F.col("n").alias(f"n{k}"))
    links = checkpointed(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "va", "vb", "na", "nb")
                         .mapInPandas(partial(_verify, least=least), "a long, b long, na long, nb long"))
    others = links.select(F.col("a").alias("node"), F.col("nb").alias("m")).unionAll(links.select("b", "na")).groupBy("node").agg(F.sum("m").alias("m"))
    parts = connected_components(distinct.select("node"), links.select("a", "b"))
    placed = distinct.join(others, "node", "left").join(parts, "node")
    known = placed.join(placed.groupBy("component").agg(F.min("least").alias("component_id")), "component").select(
        "v", (F.col("n") - 1 + F.coalesce("m", F.lit(0))).alias("n_links"), "component_id")
    linked = rows.where("usable").join(known, F.col("embedding") == F.col("v")).select("vec_id", "n_links", "component_id")
    return linked.unionByName(rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and group of every embedding; the first of each group is kept."""
    found = link_vectors(read_table(spark, source_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
