"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlake.session import checkpoint_root, ship_package

#: Lower-cases A-Z only, as bytes.translate takes it.
ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder, so a lost executor costs no rerun."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def id_remainder(doc_id: str, modulus: int) -> Column:
    """CRC-32 of the id as text, modulo ``modulus``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % modulus


def utf8(text: str | None) -> bytes:
    """The text in UTF-8; null becomes empty."""
    return text.encode("utf-8", "replace") if isinstance(text, str) else b""


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """``(doc_id, text, y)``: about ``bound`` labelled documents, chosen by a hash of their id, stored.

    Rows whose id has CRC-32 remainder 0 modulo 5 are held out and never chosen.  A document with
    several labels takes the largest; null ids and labels are left out.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .where(id_remainder("doc_id", 5) != 0)
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("y")))
    share = min(1.0, bound / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The choice has about ``bound`` rows for any number of documents, so it goes to them instead of their texts to it.
    return checkpointed(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def sorted_runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroups batches sorted by ``key`` so that no key spans two of them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut:
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = [batch.iloc[cut:]]
        elif held and held[0][key].iloc[0] != keys[-1]:
            yield pd.concat(held, ignore_index=True)
            held = [batch]
        else:
            held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)
