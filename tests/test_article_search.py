"""Article search against a plain scoring of every article for every topic."""

import math
import random
import re

import pytest

from basinlake.jobs import market


def plain_search(topics, rows):
    texts = {}
    for i, text in rows:
        if text is not None:
            texts[i] = max(texts.get(i, text), text)
    split = lambda text: re.findall(r"[^\W_]+", text.lower())
    words = {i: w for i, t in texts.items() if (w := split(t))}
    mean = sum(map(len, words.values())) / max(1, len(words))
    found = set()
    for topic in set(topics):
        scores = []
        for i, w in words.items():
            score = 0.0
            for word in sorted(set(split(topic))):
                n, f = sum(word in v for v in words.values()), w.count(word)
                score += math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(w) / mean)
            if round(score, 6) > 0:
                scores.append((-round(score, 6), i))
        found |= {(topic, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1)}
    return found


def made_up_articles():
    """Made-up articles for the test: common and rare words, ties, repeated ids and texts without words."""
    random.seed(5)
    rows = [("none", None), ("blank", " -- "), ("tie-b", "Crude oil"), ("tie-a", "oil CRUDE"), ("two", "gas"), ("two", "plant gas"), ("two", None)]
    for i in range(150):
        common = random.choices(["crude", "oil", "gas", "plant", "unit"], [9, 9, 5, 3, 2], k=random.randint(1, 30))
        rows.append((f"{i:03}", " ".join([*common, *random.choices([f"w{k}" for k in range(60)], k=random.randint(0, 9))])))
    return rows + rows[-3:]


TOPICS = ["Crude oil", "crude oil gas plant w3", "W1 w2", "unit 12 w9, gas", "crude oil", "crude oil", "unheard of", "", "--", "oil oil w5"]


def test_pairs_of_topic_and_article_are_not_dealt_anew(spark, sf_small):
    plan = market.search_stored_articles(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(topic#" in plan and not re.search(r"hashpartitioning\(topic#\d+, id#", plan)
