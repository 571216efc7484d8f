"""Articles that tell the same story in nearly the same words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinlake.operators.similarity import similar_groups


def article_words(articles: DataFrame) -> DataFrame:
    """``(id, words)``: the distinct lower-cased words of all rows of an id, sorted; ids without words are left out."""
    words = articles.select("id", F.explode(F.array_distinct(F.split(F.lower("text_data"), "[ \\t\\n\\r]+"))).alias("word"))
    return words.where("word <> ''").groupBy("id").agg(F.sort_array(F.collect_set("word")).alias("words"))


def group_news_stories(articles: DataFrame) -> DataFrame:
    """``(id, story_id, story_articles)``: articles linked by sharing at least 90 % of their words, directly or through others.

    Articles with the very same words are compared once, however many there are.
    """
    keyed = article_words(articles).withColumn("key", F.sha2(F.array_join("words", "\n"), 256))
    texts = keyed.groupBy("key").agg(F.min("id").alias("node"), F.any_value("words").alias("words"), F.count(F.lit(1)).alias("articles"))
    groups = similar_groups(texts).join(texts.select("node", "key", "articles"), "node")
    stories = groups.groupBy("component").agg(F.sum("articles").alias("story_articles"))
    return keyed.select("id", "key").join(groups.select("key", "component"), "key").join(stories, "component").select(
        "id", F.col("component").alias("story_id"), "story_articles")
