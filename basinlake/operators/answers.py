"""Store model answers once and reuse them on reruns.

A model call is slow, costs money and is not repeatable, so each answer is
kept in an append-only Parquet folder keyed by a digest of the inputs that
formed the prompt.  A run only asks about keys the folder does not hold yet;
everything else is an equi-join against stored answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinlake.sources.tables import path_exists


def input_digest(*cols: Column) -> Column:
    """Stable key for a set of prompt inputs (NULL-aware)."""
    return F.sha2(F.to_json(F.struct(*[c.alias(f"c{i}") for i, c in enumerate(cols)])), 256)


def with_cached_answers(df: DataFrame, key: Column, answer_name: str, answer: Column,
                        cache_path: str) -> DataFrame:
    """Add ``answer_name`` to ``df``, evaluating ``answer`` only for keys not yet in ``cache_path``.

    ``answer`` is an expression over ``df``'s column names; it is evaluated on
    one row per new key.  New answers are appended to the cache before they
    are joined back, so a rerun reuses them.
    """
    spark = df.sparkSession
    keyed = df.withColumn("_answer_key", key)
    if path_exists(spark, cache_path):
        known = spark.read.parquet(cache_path).groupBy("_answer_key").agg(F.min("_answer").alias("_answer"))
    else:
        known = spark.createDataFrame([], "_answer_key string, _answer string")
    missing = keyed.dropDuplicates(["_answer_key"]).join(known, "_answer_key", "left_anti")
    fresh = missing.select("_answer_key", answer.alias("_answer"))
    fresh.write.mode("append").parquet(cache_path)
    stored = spark.read.parquet(cache_path).groupBy("_answer_key").agg(F.min("_answer").alias("_answer"))
    return keyed.join(stored, "_answer_key", "left").withColumnRenamed("_answer", answer_name).drop("_answer_key")
