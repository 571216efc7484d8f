"""Ranks and positions over an ordering, without sending a group or a value through one task.

``Window.partitionBy(g).orderBy(x)`` places every row of a group in a single
task, and a window with no partition places the whole table there.  Here the
rows are first collapsed to distinct (group, value) pairs with a count (a
partial aggregate, so even a value shared by a third of the rows is reduced
in every task).  The distinct pairs are range-partitioned on (group, value),
which spreads a large group over many slices; each slice adds up its counts
locally, and a small table of per-slice totals (one row per slice and group)
supplies each slice's offset.  The result says, for every distinct value, how
many rows of its group come strictly before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinlake.session import checkpoint_root


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def value_positions(df: DataFrame, order_col: str, group_cols: list[str] | tuple[str, ...] = (),
                    ascending: bool = True, num_partitions: int | None = None) -> DataFrame:
    """Distinct (group, value) rows with ``_cnt`` (rows holding it), ``_before`` (rows of the group
    strictly before it in the order) and ``_n`` (rows in the group).  NULL values sort last."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(group_cols)
    order = F.col(order_col).asc_nulls_last() if ascending else F.col(order_col).desc_nulls_last()
    values = df.groupBy(*groups, order_col).agg(F.count(F.lit(1)).alias("_cnt"))
    # Slices are fixed once, in a reliable checkpoint: range bounds come from sampling, so
    # recomputing the slicing for the totals could place rows differently than for the local sums.
    checkpoint_root(spark)
    sliced = values.repartitionByRange(n, *[F.col(g).asc_nulls_first() for g in groups], order).withColumn(
        "_slice", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.partitionBy("_slice", *groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    totals = sliced.groupBy("_slice", *groups).agg(F.sum("_cnt").alias("_slice_cnt"))
    by_group = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    offsets = totals.select(
        "_slice", *groups,
        F.coalesce(F.sum("_slice_cnt").over(by_group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_slice_cnt").over(by_group).alias("_n"),
    )
    keys = ["_slice", *groups]
    joined = local.join(offsets, _null_safe(local, offsets, keys))
    return joined.select(*[local[g] for g in groups], local[order_col], local["_cnt"],
                         (F.col("_offset") + F.col("_local_before")).cast("long").alias("_before"),
                         F.col("_n").cast("long").alias("_n"))


def rank_within(df: DataFrame, order_col: str, group_cols: list[str] | tuple[str, ...] = (),
                ascending: bool = True, name: str = "rank", size_name: str | None = None,
                num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` rank by ``order_col`` within ``group_cols``; ties share the lowest rank.

    ``size_name`` optionally adds the number of rows in the group.  The ranks of
    distinct values are joined back to the rows on (group, value).
    """
    groups = list(group_cols)
    # Stored once: a value computed anew may differ in its last digit and miss its own rank.
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    pos = value_positions(df, order_col, groups, ascending, num_partitions)
    ranked = pos.select(*groups, order_col, (F.col("_before") + 1).alias(name),
                        *([F.col("_n").alias(size_name)] if size_name else []))
    cond = _null_safe(df, ranked, [*groups, order_col])
    return df.join(ranked, cond).drop(*[ranked[c] for c in [*groups, order_col]])


def exact_percentiles(df: DataFrame, value_col: str, group_cols: list[str], probs: dict[str, float],
                      count_name: str = "n") -> DataFrame:
    """Linear-interpolated quantiles per group: position h = (n - 1) * p over sorted values.

    Works on distinct values and their counts from :func:`value_positions`: the
    value at 0-based position k is the one with ``_before <= k < _before + _cnt``.
    """
    pos = value_positions(df.where(F.col(value_col).isNotNull()), value_col, group_cols)
    start, stop = F.col("_before"), F.col("_before") + F.col("_cnt")
    aggs = []
    for out, p in probs.items():
        h = (F.col("_n") - 1) * F.lit(p)
        lo = F.floor(h)
        aggs += [
            F.max(F.when((start <= lo) & (lo < stop), F.col(value_col))).alias(f"_{out}_lo"),
            F.max(F.when((start <= lo + 1) & (lo + 1 < stop), F.col(value_col))).alias(f"_{out}_hi"),
            F.max(h - lo).alias(f"_{out}_frac"),
        ]
    agg = pos.groupBy(*group_cols, "_n").agg(*aggs)
    cols = [*group_cols, F.col("_n").alias(count_name)]
    for out in probs:
        lo, hi, frac = F.col(f"_{out}_lo"), F.col(f"_{out}_hi"), F.col(f"_{out}_frac")
        cols.append(F.when(hi.isNull(), lo).otherwise(lo + frac * (hi - lo)).alias(out))
    return agg.select(*cols)
