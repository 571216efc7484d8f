"""Story groups against brute force, and sentiment labels on the latest month."""

import itertools
import os
import random

from pyspark.sql import functions as F

from basinlake.jobs import market
from basinlake.operators import similarity
from basinlake.plans import stories


def plain_stories(rows):
    words = {}
    for i, text in rows:
        words.setdefault(i, set()).update((text or "").lower().split())
    words = {i: w for i, w in words.items() if w}
    story = {i: i for i in words}
    for a in words:
        for b in words:
            if 10 * len(words[a] & words[b]) >= 9 * len(words[a] | words[b]) and story[a] != story[b]:
                low, high = sorted((story[a], story[b]))
                story = {i: low if s == high else s for i, s in story.items()}
    return {(i, s, sum(x == s for x in story.values())) for i, s in story.items()}


def made_up_articles():
    """Made-up articles for the test: stories with edited copies, chains of edits, short texts, repeats and missing texts."""
    random.seed(11)
    words = [f"w{i}" for i in range(300)]
    rows = [("none", None), ("blank", " \\n"), ("one", "w1"), ("One", "W1 w1"), ("two", "w1 w2")]
    for s in range(12):
        text = random.sample(words, random.choice([9, 10, 11, 20, 40]))
        for copy in range(random.randint(1, 14)):
            for _ in range(random.choice([0, 1, 1, 2])):
                text[random.randrange(len(text))] = random.choice(words)
            rows.append((f"{s}-{copy}", " ".join(random.sample(text, len(text)))))
    return rows + rows[-5:] + [("0-0", "w7 w8")]


def test_stories_equal_brute_force(spark):
    rows = made_up_articles()
    found = stories.group_news_stories(spark.createDataFrame(rows, "id string, text_data string"))
    assert {tuple(r) for r in found.collect()} == plain_stories([(i, t) for i, t in rows if i != "blank"]) | plain_stories([("blank", "\\n")])


def test_stories_of_no_articles(spark):
    assert stories.group_news_stories(spark.createDataFrame([], "id string, text_data string")).count() == 0


def test_many_edited_copies_are_not_compared_pair_by_pair(spark, monkeypatch):
    compared = []
    plain = similarity.similar_pairs
    monkeypatch.setattr(similarity, "similar_pairs", lambda sets, pairs, tenths=9: compared.append(pairs.count()) or plain(sets, pairs, tenths))
    shared = " ".join(f"w{i}" for i in range(60))
    rows = [(f"{i:04}", f"{shared} own{i}") for i in range(1500)] + [("x", "w0 w1 w2")]
    found = stories.group_news_stories(spark.createDataFrame(rows, "id string, text_data string"))
    assert {(r.story_id, r.story_articles) for r in found.collect()} == {("0000", 1500), ("x", 1)}
    assert sum(compared) < 60 * len(rows)  # all pairs would be over a million


def test_articles_of_the_same_few_sentences_are_told_apart_before_their_words_are_compared(spark, monkeypatch):
    compared = []
    plain = similarity.similar_pairs
    monkeypatch.setattr(similarity, "similar_pairs", lambda sets, pairs, tenths=9: compared.append(pairs.where("a <> b").count()) or plain(sets, pairs, tenths))
    sentences = [" ".join(f"s{i}w{j}" for j in range(8)) for i in range(12)]
    rows = [(f"{i:04}", " ".join([*chosen, f"${i}"])) for i, chosen in enumerate(itertools.combinations(sentences, 4))] + [("copy", " ".join([*sentences[:4], "$x"]))]
    found = stories.group_news_stories(spark.createDataFrame(rows, "id string, text_data string"))
    assert {(r.id, r.story_id) for r in found.collect()} == {(i, "0000" if i == "copy" else i) for i, _ in rows}
    assert sum(compared) < len(rows)


def test_sentiment_of_the_latest_month_beats_the_most_frequent_label(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "sf0.1")
    found = market.label_article_sentiment(spark, src, scratch_dir)
    labelled = spark.read.parquet(f"{src}/news_extracts.parquet").where("text_data is not null and creation_date is not null").select(
        "id", F.date_format("creation_date", "yyyy-MM").alias("month"), F.lower(F.trim("sentiment")).alias("label")).where("label in ('positive', 'negative', 'neutral')")
    latest = labelled.agg(F.max("month")).first()[0]
    test, usual = labelled.where(F.col("month") == latest), labelled.where(F.col("month") < latest).groupBy("label").count().orderBy(F.desc("count")).first().label
    judged = test.join(found, "id")
    assert found.count() == test.select("id").distinct().count() and judged.count() == test.count() >= 100
    assert judged.where("label = predicted_sentiment").count() > judged.where(F.col("label") == usual).count() + 0.2 * judged.count()
    stored = market.TableStore(spark, scratch_dir)
    texts = spark.read.parquet(f"{src}/scraped_articles.parquet").where("text_data <> ''")
    assert stored.read("labelled_articles").drop("predicted_sentiment").exceptAll(texts).isEmpty() and stored.read("labelled_articles").count() == texts.count()
    assert stored.read("sentiment_model").columns == ["term", "negative", "neutral", "positive"]
