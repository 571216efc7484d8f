"""Sentiment of articles by a naive Bayes model, learned from articles that are already labelled.

The model is a table: one row per word or pair of neighbouring words, with its log-probability under each sentiment.
Training is one grouped count and labelling one join and sum, so both spread over the cluster like any other query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinlake.functions.text import norm, utc_month
from basinlake.operators.broadcast import bounded_broadcast

SENTIMENTS = ("negative", "neutral", "positive")
#: Stands for the labels themselves in the model table; no word is empty.
PRIOR = ""


def text_terms(text: str) -> Column:
    """Distinct lower-cased words of a text and pairs of neighbours, and :data:`PRIOR`."""
    words = F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"(?U)\w+"), F.lit(0))
    but_one = F.greatest(F.size(words) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(words, F.lit(1), but_one), F.slice(words, F.lit(2), but_one), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(F.array(F.lit(PRIOR)), words, pairs))


def labelled_articles(extracts: DataFrame) -> DataFrame:
    """``(id, month, text_data, label)`` of the extracted articles with text, creation date and one of the three sentiments."""
    return extracts.where(F.col("text_data").isNotNull() & F.col("creation_date").isNotNull()).select(
        "id", utc_month("creation_date").alias("month"), "text_data", norm("sentiment").alias("label")).where(F.col("label").isin(*SENTIMENTS))


def train_sentiment(labelled: DataFrame) -> DataFrame:
    """``(term, negative, neutral, positive)``: log-probability of each term under each sentiment, with add-one smoothing.

    The row of the term :data:`PRIOR` holds the logarithms of the sentiments' shares.
    """
    counts = labelled.select(F.explode(text_terms("text_data")).alias("term"), "label").groupBy("term").agg(
        *[F.count_if(F.col("label") == s).alias(s) for s in SENTIMENTS])
    articles = labelled.agg(*[F.count_if(F.col("label") == s).alias(s) for s in SENTIMENTS]).first()

    def log_share(s: str) -> Column:
        return F.when(F.col("term") == PRIOR, F.ln((F.col(s) + 1) / (sum(articles) + len(SENTIMENTS)))).otherwise(F.ln((F.col(s) + 1) / (articles[s] + 2)))

    return counts.select("term", *[log_share(s).alias(s) for s in SENTIMENTS])


def predict_sentiment(articles: DataFrame, model: DataFrame, key: str, text: str = "text_data") -> DataFrame:
    """``(key, predicted_sentiment)``: the likeliest sentiment for each ``key``, over the terms of all its rows.

    Terms that the model does not know say nothing.  Ties go to the first of negative, neutral, positive.
    """
    scores = articles.select(key, F.explode(text_terms(text)).alias("term")).join(bounded_broadcast(model), "term").groupBy(key).agg(
        *[F.sum(s).alias(s) for s in SENTIMENTS])
    best = F.greatest(*SENTIMENTS)
    return scores.select(key, F.coalesce(*[F.when(F.col(s) == best, F.lit(s)) for s in SENTIMENTS]).alias("predicted_sentiment"))
