"""Prepares the documents table for training: filter, remove duplicates and benchmark text, mix.

Every stage takes the documents its predecessor kept, reads nothing else of them, and is written as
Parquet into the session's shared folder before the next one starts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlake.llm import decontaminate, mixing, quality, simhash, toxicity
from basinlake.llm.common import checkpointed, read_table
from basinlake.session import checkpoint_root


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.scorer(spark, model)(F.col("text")) >= quality.KEEP_FROM)


def harmless_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity model rejects."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.scorer(spark, model)(F.col("text")) < toxicity.TOXIC_FROM)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates, the one with the smallest id if any has an id.

    Rows are told apart by a stored number, as ids may be missing or repeated.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    rows = checkpointed(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(F.min(order)[row].alias(row))
    return rows.join(first, row, "left_semi").select(docs.columns)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The number of copies of each document in a mix whose sources weigh 1, 2, 3 in turn and whose languages, if known, keep their words."""
    return mixing.mix_sources(docs, F.col("rank") % 3 + 1, keep="lang" if "lang" in docs.columns else None)


STAGES = [
    ("quality", good_documents),
    ("toxicity", harmless_documents),
    ("near-duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("mixing", mixed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the mix."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
