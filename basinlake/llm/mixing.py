"""Mixing sources to target weights by entropy balancing.

A mix repeats or leaves out documents so that every source supplies a target number of words, while each
language keeps the words it has in the corpus, and else stays as near as possible, in relative entropy over
words, to the corpus as it is.  The convex dual of that problem has one multiplier per source and one per
language; a document's rate is the exponential of the two that apply to it, up to the most copies allowed.
Newton's method solves the dual: each step gathers gradient and Hessian in one aggregate.  Rates are then
rounded into whole copies so that each source's words stay at its target.  All work on rows is done by
DataFrame expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basinlake.llm.common import checkpointed, read_table

#: No document is taken more often than this.
MOST_COPIES = 3
#: A document with over 1/HEAVY of its source's words is rounded by itself, so there are fewer than HEAVY in a source.
HEAVY = 500
#: Newton's method stops when no multiplier moves by more than CLOSE, or after so many steps.
NEWTON_STEPS, CLOSE = 20, 1e-6
#: Languages may miss their words by this share times their multiplier, as sources can make it impossible to meet them all.
SLACK = 0.01


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; null counts as empty."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to ``(source, source_size, weight)``.

    Targets share the sum of all sizes by weight.  None exceeds ``most`` times its source's size; what is
    cut goes to the others by weight.  With sources in order of that limit over weight, the first whose
    share of the rest fits its limit settles the level for all after it.  Sources are few: one row each.
    """
    limit = most * F.col("source_size")
    level = Window.orderBy(limit / F.col("weight"), "rank")
    rows = sources.withColumns({
        "total": F.sum("source_size").over(Window.partitionBy()),
        "spent": F.coalesce(F.sum(limit).over(level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "open": F.sum("weight").over(level.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
    }).withColumn("level", (F.col("total") - F.col("spent")) / F.col("open"))
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.struct(limit / F.col("weight"), "rank", "level"))
    return (rows.withColumn("level", F.min(fits).over(Window.partitionBy())["level"])
            .withColumn("target", F.coalesce(F.least(F.col("level") * F.col("weight"), limit.cast("double")), F.lit(0.0)))
            .drop("total", "spent", "open", "level"))


def _source_level(most: int) -> Column:
    """exp of a source's multiplier: its cells' tilts times this, up to ``most``, give the target.

    Cells over the limit are set to it and the others share what is left, until no more pass the limit.
    """
    total = lambda term: F.aggregate("cells", F.lit(0.0), lambda sum_, cell: sum_ + term(cell))

    def settle(level: Column, _: Column) -> Column:
        full = total(lambda c: F.when(c["tilt"] * level >= most, c["words"]).otherwise(F.lit(0.0)))
        open_ = total(lambda c: F.when(c["tilt"] * level >= most, F.lit(0.0)).otherwise(c["words"] * c["tilt"]))
        return F.greatest(level, F.when(open_ > 0, (F.col("target") - most * full) / open_))

    return F.aggregate(F.sequence(F.lit(0), F.size("cells")), F.lit(0.0), settle)


def balanced_rates(cells: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``cells`` (source, source_size, target, group, words) with the ``rate`` of each source's documents of each group.

    Sources meet their targets exactly, whatever the groups' multipliers are, so Newton's method runs on the latter.
    Groups are few, such as languages: the driver holds one number for each two of them.
    """
    wanted = {r["group"]: r["words"] for r in cells.groupBy("group").agg(F.sum("words").alias("words")).collect() if r["words"]}
    names = sorted(wanted)
    place, goal, multipliers = {g: i for i, g in enumerate(names)}, np.array([wanted[g] for g in names], float), np.zeros(len(names))

    def rated() -> DataFrame:
        tilts = F.create_map(*[F.lit(x) for g, m in zip(names, np.exp(multipliers), strict=True) for x in (g, float(m))]) if names else F.create_map()
        tilt = F.coalesce(tilts[F.col("group")], F.lit(1.0)) if names else F.lit(1.0)
        by_source = cells.groupBy("source", "source_size", "target").agg(F.collect_list(F.struct("group", F.col("words").cast("double").alias("words"), tilt.alias("tilt"))).alias("cells"))
        rate = lambda c: F.least(F.lit(float(most)), c["tilt"] * F.col("level"))
        return by_source.withColumn("level", _source_level(most)).select(
            "source", "source_size", "target", F.transform("cells", lambda c: F.struct(c["group"].alias("group"), rate(c).alias("rate"), (c["words"] * rate(c)).alias("taken"),
                                                             F.when(rate(c) < most, c["words"] * rate(c)).otherwise(F.lit(0.0)).alias("free"))).alias("cells"))

    for _ in range(NEWTON_STEPS if len(names) > 1 else 0):
        free = F.aggregate("cells", F.lit(0.0), lambda sum_, c: sum_ + c["free"])
        pairs = rated().withColumn("all", free).select("all", F.explode("cells").alias("a"), "cells").select("all", "a", F.explode("cells").alias("b"))
        same = F.col("a.group") == F.col("b.group")
        # A source gives back what its groups gain together, hence the second term.
        bend = F.when(same, F.col("a.free")).otherwise(F.lit(0.0)) - F.when(F.col("all") > 0, F.col("a.free") * F.col("b.free") / F.col("all")).otherwise(F.lit(0.0))
        sums = pairs.groupBy(F.col("a.group").alias("a"), F.col("b.group").alias("b")).agg(
            F.sum(bend).alias("bend"), F.sum(F.when(same, F.col("a.taken"))).alias("taken")).collect()
        gradient, hessian = SLACK * goal * multipliers - goal, np.diag(SLACK * goal)
        for row in sums:
            if row["a"] in place and row["b"] in place:
                hessian[place[row["a"]], place[row["b"]]] += row["bend"]
                gradient[place[row["a"]]] += row["taken"] or 0.0
        step = np.clip(np.linalg.solve(hessian, gradient), -1, 1)
        multipliers = multipliers - step
        if np.abs(step).max() < CLOSE:
            break
    return rated().select("source", "source_size", "target", F.explode("cells").alias("c")).select("source", "source_size", "target", "c.group", "c.rate")


def mix_sources(documents: DataFrame, weights: Column, most: int = MOST_COPIES, keep: str | None = None) -> DataFrame:
    """``(doc_id, source, size, source_size, target, rate, copies)`` for every row of ``documents``.

    ``weights`` is an expression over ``rank``, the source's place by code point from 0, null last.  ``keep`` names a
    column with few values, such as the language, each of which keeps its words as far as the sources' targets allow;
    null counts as empty text there.  Null and empty texts have size 0 and are kept once if their source is taken at all.
    Repeated rows count each.  Ties are broken by a hash of the id, so reruns agree; equal rows may swap copies.
    """
    group = F.coalesce(F.col(keep).cast("string"), F.lit("")) if keep else F.lit("")
    sized = checkpointed(documents.select("doc_id", "source", group.alias("group"), word_count("text").alias("size")))
    cells = checkpointed(sized.groupBy("source", "group").agg(F.sum("size").alias("words")))
    totals = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    ranked = totals.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    targets = checkpointed(capped_targets(ranked.withColumn("weight", weights), most).select(F.col("source").alias("of"), "source_size", "target"))
    aimed = checkpointed(cells.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of"))
    rates = checkpointed(balanced_rates(aimed, most).select(F.col("source").alias("of"), F.col("group").alias("g"), "rate", "source_size", "target"))
    rows = sized.join(rates, F.col("source").eqNullSafe(F.col("of")) & (F.col("group") == F.col("g"))).drop("of", "g")
    heavy = F.col("size") * HEAVY > F.col("source_size")
    return _round_heavy(rows.where(heavy), most).unionByName(_round_light(rows.where(~heavy), most))


def _round_heavy(rows: DataFrame, most: int) -> DataFrame:
    """Rounds from the largest document down, each making up for what those before it left over."""
    ordered = F.reverse(F.array_sort(F.collect_list(F.struct("size", F.xxhash64("doc_id").alias("tie"), "doc_id", "rate"))))
    sources = rows.groupBy("source", "source_size", "target").agg(ordered.alias("docs"))

    def step(state: Column, doc: Column) -> Column:
        wanted = state["left"] + doc["size"] * doc["rate"]
        copies = F.least(F.lit(most), F.greatest(F.lit(0), F.round(wanted / doc["size"]))).cast("int")
        return F.struct((wanted - copies * doc["size"]).alias("left"), F.concat(state["copies"], F.array(copies)).alias("copies"))

    start = F.struct(F.lit(0.0).alias("left"), F.array().cast("array<int>").alias("copies"))
    done = sources.withColumn("copies", F.aggregate("docs", start, step, lambda s: s["copies"]))
    return done.select("source", "source_size", "target", F.explode(F.arrays_zip("docs", "copies")).alias("d")).select(
        F.col("d.docs.doc_id").alias("doc_id"), "source", F.col("d.docs.size").alias("size"), "source_size", "target", F.col("d.docs.rate").alias("rate"),
        F.col("d.copies").alias("copies"))


def _round_light(rows: DataFrame, most: int) -> DataFrame:
    """Takes the whole part of the rate, and one copy more at even steps through each size's documents.

    Within one source, group and size, the n-th document gets the extra copy when n times the rate's fraction
    passes a whole number; the offset of each size follows from the counts of the smaller ones, so the
    steps run on from size to size.  Documents of a size are numbered in slices by hash, not all in one task.
    """
    keyed = rows.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    cells = keyed.groupBy("source", "group", "size", "slice").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source", "group").orderBy("size", "slice").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(F.col("source").alias("s"), F.col("group").alias("g"), F.col("size").alias("z"), F.col("slice").alias("l"),
                         F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = keyed.join(cells, F.col("source").eqNullSafe(F.col("s")) & (F.col("group") == F.col("g")) & (F.col("size") == F.col("z")) & (F.col("slice") == F.col("l")))
    number = F.col("before") + F.row_number().over(Window.partitionBy("source", "group", "size", "slice").orderBy(F.xxhash64("doc_id"), "doc_id"))
    part = F.col("rate") - F.floor("rate")
    extra = F.floor(number * part + 0.5) - F.floor((number - 1) * part + 0.5)
    copies = F.when(F.col("size") == 0, (F.col("rate") > 0).cast("int")).otherwise(
        F.least(F.lit(most), F.floor("rate") + extra).cast("int"))
    return placed.select("doc_id", "source", "size", "source_size", "target", "rate", copies.alias("copies"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words taken from every document when sources weigh 1, 2, 3 in turn and languages keep their words."""
    return mix_sources(read_table(spark, source_dir, "documents"), F.col("rank") % 3 + 1, keep="lang").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
