"""Similar sets: rows whose word sets overlap almost completely, grouped without comparing all pairs.

Two similar sets differ in a few words only.  Dealt by their hashes into one part more than that, the words of both
have at least one part in common, and equal parts are the join keys.  A part of a near copy is rarely found elsewhere,
however common each of its words is.  Sketches of the sets, in which every differing word flips a bit, then tell most
other pairs apart before any words are compared.

Many slightly different copies of one text share the same keys, though, and comparing them all would grow with the
square of their number.  So every member of a key is first compared with a few pivots only, which joins such copies into
one group.  What is left to compare are the members outside each key's largest group, with the members of other groups.
The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinlake.operators.graph import connected_components
from basinlake.session import checkpoint_root

#: Two sets are similar when they share at least this many tenths of all the words that either has.
SHARED_TENTHS = 9
#: Every member of a key is compared with so many of them.
PIVOTS = 3
#: Sets are dealt into as many parts as others of their size class; the largest size of a class is so many times the smallest.
SIZE_CLASS = 1.25
SKETCH = ["odd_low", "odd_high"]


def _stored(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _size_class(size: Column) -> Column:
    return F.floor(F.log(size) / F.log(F.lit(SIZE_CLASS))).cast("int")


def _odd_bits(half: int) -> Column:
    """One half of the sketch of the hashed ``words``: each word flips one bit of one half."""
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate("words", F.lit(0).cast("long"), lambda odd, w: F.when(F.getbit(w, F.lit(6)) == half, odd.bitwiseXOR(bit(w))).otherwise(odd))


def shared_keys(sets: DataFrame, tenths: int = SHARED_TENTHS) -> DataFrame:
    """``(key, node, size, odd_low, odd_high)``: keys of each set, of which similar sets have at least one in common.

    The last two columns are the set's sketch: 128 bits, each telling whether an odd number of words fell on it.
    """
    sketched = sets.select("node", F.size("words").alias("size"), F.transform("words", lambda w: F.xxhash64(w)).alias("words")).select(
        "*", *[_odd_bits(half).alias(name) for half, name in enumerate(SKETCH)])
    # Similar sets may be of neighbouring classes, so a set also gets the keys of the class that its largest partner can have.
    classes = sketched.withColumn("class", F.explode(F.sequence(_size_class(F.col("size")), _size_class(F.col("size") * 10 / tenths))))
    largest = F.ceil(F.pow(F.lit(SIZE_CLASS), F.col("class") + 1))
    parts = (F.floor(2 * largest * (10 - tenths) / (10 + tenths)) + 1).cast("int")
    dealt = classes.withColumn("parts", parts).select("node", "size", *SKETCH, "class", F.explode(F.concat(
        F.transform("words", lambda w: F.struct(F.pmod(F.shiftright(w, 7), F.col("parts")).cast("int").alias("part"), w.alias("word"))),
        # Parts without words are equal, too.
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(p.alias("part"), F.lit(0).cast("long").alias("word"))))).alias("w"))
    keys = dealt.select("node", "size", *SKETCH, "class", "w.*").groupBy("node", "size", *SKETCH, "class", "part").agg(F.bit_xor("word").alias("word"))
    return keys.select(F.xxhash64("class", "part", "word").alias("key"), "node", "size", *SKETCH)


def _may_be_similar(tenths: int) -> Column:
    """Whether a pair's sketches (``a_size``, ``a_odd_low``, ... and ``size``, ``odd_low``, ...) leave room for similarity."""
    differing = sum(F.bit_count(F.col(f"a_{c}").bitwiseXOR(F.col(c))) for c in SKETCH)
    return differing * (10 + tenths) <= (F.col("a_size") + F.col("size")) * (10 - tenths)


def similar_pairs(sets: DataFrame, pairs: DataFrame, tenths: int = SHARED_TENTHS) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b) whose sets are similar."""
    a, b = (sets.select(F.col("node").alias(side), F.col("words").alias(f"{side}_words")) for side in "ab")
    shared = F.size(F.array_intersect("a_words", "b_words"))
    return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().join(a, "a").join(b, "b").where(
        shared * 10 >= (F.size("a_words") + F.size("b_words") - shared) * tenths).select("a", "b")


def similar_groups(sets: DataFrame, tenths: int = SHARED_TENTHS, pivots: int = PIVOTS) -> DataFrame:
    """``(node, component)``: sets linked directly or through others, named by the smallest node.

    ``sets`` has a unique ``node`` and ``words``, a non-empty array without repeats, different for every node.
    """
    sets = _stored(sets.select("node", "words"))
    keys = _stored(shared_keys(sets, tenths))
    member = ["node", "size", *SKETCH]
    chosen = keys.groupBy("key").agg(F.array_distinct(F.array(*[F.min_by(F.struct(*member), F.xxhash64("node", F.lit(i))) for i in range(pivots)])).alias("pivots"))
    stars = keys.select("key", *[F.col(c).alias(f"a_{c}") for c in member]).join(chosen, "key").select("*", F.inline("pivots"))
    near = _stored(similar_pairs(sets, stars.where(_may_be_similar(tenths)).select(F.col("a_node").alias("a"), F.col("node").alias("b")), tenths))
    placed = _stored(keys.join(connected_components(sets.select("node"), near), "node"))
    largest = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("key").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    open_keys = placed.join(largest.select("key", "main"), "key")
    outside = open_keys.where("component <> main").select("key", *[F.col(c).alias(f"a_{c}") for c in [*member, "component"]])
    rest = outside.join(open_keys, "key").where((F.col("a_component") != F.col("component")) & _may_be_similar(tenths)).select(
        F.col("a_node").alias("a"), F.col("node").alias("b"))
    return connected_components(sets.select("node"), near.unionByName(similar_pairs(sets, rest, tenths)))
