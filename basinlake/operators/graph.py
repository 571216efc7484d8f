"""Graph operators on edge DataFrames: connected components and upstream reach.

Both are iterative DataFrame programs.  The Spark driver only loops and checks
for convergence; every step is a distributed join or aggregate, and the
working set is checkpointed each round (to the session's reliable checkpoint
folder) so lineage stays short and a lost executor only costs the current
round.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
which converge in O(log^2 n) rounds: each round is one aggregate of the
minimum neighbour per node plus one join, and a node with many neighbours is
combined map-side like any other key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinlake.operators.broadcast import bounded_broadcast
from basinlake.operators.ranking import value_positions
from basinlake.session import checkpoint_root

#: A search for upstream nodes runs for 64 times so many targets at once.
WORDS = 16


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where(F.col("v") > F.col("u")).join(least, "u").select(
        F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them (edges are stored larger-first)."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    spokes = edges.join(least, "a").where(F.col("b") != F.col("m")).select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    centre = least.select(F.col("a"), F.col("m").alias("b"))
    return spokes.unionByName(centre).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` where component is the smallest node connected to it.

    ``nodes`` has a ``node`` column; ``edges`` has ``a`` and ``b`` (direction
    ignored).  Nodes without edges are their own component.
    """
    e = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    e = e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    e = _checkpoint(e)
    count = e.count()
    while True:
        nxt = _checkpoint(_small_star(_large_star(e)))
        nxt_count = nxt.count()
        if nxt_count == count and nxt.join(e, ["a", "b"], "left_anti").isEmpty():
            e = nxt
            break
        e, count = nxt, nxt_count
    # At convergence every edge joins a node to its component's smallest node.
    labels = e.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component"))


def _any_bit(columns) -> Column:
    return reduce(lambda a, b: a | b, [c != 0 for c in columns])


def _search_upstream(targets: DataFrame, edges: DataFrame) -> list[DataFrame]:
    """``(node, hops, bits0, ...)`` of every round of one search, the bits being those targets first reached then."""
    seen, fresh = ([f"{kind}{i}" for i in range(WORDS)] for kind in ("seen", "bits"))
    none = F.lit(0).cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
    state = _checkpoint(targets.select(F.col("target").alias("node"), F.lit(0).alias("hops"), *[
        F.when(F.floor(F.col("place") / 64) == i, bit).otherwise(none).alias(name) for i, name in enumerate(fresh)]).select(
        "*", *[F.col(name).alias(old) for name, old in zip(fresh, seen)]))
    rounds = [state.drop(*seen)]
    while True:
        frontier = bounded_broadcast(rounds[-1].select(F.col("node").alias("dst"), *fresh))
        step = edges.join(frontier, "dst").groupBy(F.col("src").alias("node")).agg(*[F.bit_or(name).alias(name) for name in fresh])
        both = step.select("node", *fresh, *[none.alias(name) for name in seen]).unionByName(
            state.select("node", *seen, *[none.alias(name) for name in fresh])).groupBy("node").agg(*[F.bit_or(name).alias(name) for name in (*fresh, *seen)])
        state = _checkpoint(both.select("node", F.lit(len(rounds)).alias("hops"), *[
            F.col(name).bitwiseAND(F.bitwise_not(F.col(old))).alias(name) for name, old in zip(fresh, seen)], *[
            F.col(name).bitwiseOR(F.col(old)).alias(old) for name, old in zip(fresh, seen)]))
        found = state.where(_any_bit(map(F.col, fresh))).drop(*seen)
        if found.isEmpty():
            return rounds[1:]
        rounds.append(found)


def upstream_reach(targets: DataFrame, edges: DataFrame) -> DataFrame:
    """For each target, every node with a directed path to it and the fewest hops on such a path.

    ``targets`` has a ``target`` column; ``edges`` has ``src`` and ``dst``.
    A breadth-first search runs backwards from many targets at once.  Each
    target is one bit of a node's row, so a round follows every edge once for
    all of them, and where all nodes reach all targets the pairs are only
    made in the end.  Returns ``(target, node, hops)`` without the target
    itself.
    """
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst").distinct()
    # Edges of a node stay together, so that a task combines what it finds for the node.
    e = _checkpoint(e.repartition("src"))
    distinct = targets.where(F.col("target").isNotNull()).select("target").distinct()
    numbered = _checkpoint(value_positions(distinct, "target").select("target", F.col("_before").alias("place")))
    at_once = 64 * WORDS
    searches = []
    for first in range(0, numbered.count(), at_once):
        batch = numbered.where(F.col("place").between(first, first + at_once - 1)).withColumn("place", F.col("place") - first)
        searches += [found.withColumn("first", F.lit(first).cast("long")) for found in _search_upstream(batch, e)]
    if not searches:
        return targets.select("target", F.col("target").alias("node"), F.lit(0).alias("hops")).where("false")
    words = F.posexplode(F.array(*[f"bits{i}" for i in range(WORDS)])).alias("word", "bits")
    places = F.explode(F.filter(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit("bits", bit) == 1))
    reached = reduce(DataFrame.unionByName, searches).select("node", "hops", "first", words).where("bits <> 0").select(
        "node", "hops", "first", "word", places.alias("bit"))
    return reached.withColumn("place", F.col("first") + F.col("word") * 64 + F.col("bit")).join(bounded_broadcast(numbered), "place").where(
        F.col("node") != F.col("target")).select("target", "node", "hops")
