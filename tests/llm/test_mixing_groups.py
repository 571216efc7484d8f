"""Mixes that keep each language's words while sources move to their targets."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basinlake.llm import mixing

SCHEMA = "doc_id long, text string, source string, lang string"


def made_up_documents(count):
    """Made-up documents: source a is mostly English, b mostly German, c has both."""
    random.seed(4)
    rows = []
    for i in range(count):
        source = random.choice("aaaabbc")
        lang = random.choices(["en", "de", None], {"a": [8, 1, 1], "b": [2, 7, 1], "c": [4, 4, 2]}[source])[0]
        rows.append((i, "w " * random.randint(1, 60), source, lang))
    return rows


def test_languages_keep_their_words(spark):
    documents = spark.createDataFrame(made_up_documents(6000), SCHEMA)
    mix = mixing.mix_sources(documents, F.lit(1), keep="lang").join(documents.select("doc_id", "lang"), "doc_id").toPandas().fillna({"lang": ""})
    mix["taken"] = mix["copies"] * mix["size"]
    assert len(mix) == 6000 and mix["copies"].between(0, 3).all()
    source = mix.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (abs(source["taken"] - source["target"]) <= 0.01 * source["target"]).all()
    language = mix.groupby("lang")[["taken", "size"]].sum()
    assert (abs(language["taken"] - language["size"]) <= 0.03 * language["size"]).all()
    # Rates are products of a factor per source and one per language wherever they are under the limit.
    rate = np.log(mix.groupby(["source", "lang"])["rate"].first().unstack())
    free = rate[(rate < np.log(2.999)).all(axis=1)]
    assert len(free) >= 2 and np.allclose(free.sub(free["en"], axis=0).std(), 0, atol=1e-6)
    assert abs(free["de"] - free["en"]).min() > 0.05


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(1, "a b", "a", "en"), (1, "a b", "a", "en"), (2, "c", "b", "de"), (3, "", "c", None)]])
def test_few_rows(spark, rows):
    assert mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), F.lit(1), keep="lang").count() == len(rows)
