"""Toxicity by gradient-boosted trees over a few dense features of a text.

The features are densities of insulting words, how near they stand to a second-person pronoun,
capitals, punctuation and obfuscation rates.  The lexicon holds words that labelled toxic documents
use far more often than others, so it follows the languages of the corpus.  Isotonic regression
turns the trees' sum into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlake.llm.common import id_remainder, labelled_sample, read_table

#: About so many labelled documents are used to fit the model.
SAMPLE = 20_000
TOXIC_FROM = 0.5
WORD = re.compile(r"[^\W\d_]+")
#: Letters hidden behind digits or signs, as in "1d10t" or "l*ser".
HIDDEN = re.compile(r"(?<!\S)[^\W\d_]*(?:[0134578@$*][^\W\d_]+)+(?!\w)")
PLAIN = str.maketrans("0134578@$", "oieastbas")
#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours du dich dir dein deine euch tu te toi ton ta vous votre ti usted ustedes vosotros".split())
PROXIMITY = 10


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if isinstance(text, str) else []


@dataclass
class Lexicon:
    """Document frequencies of words in toxic and other documents."""
    toxic: dict[str, int] = field(default_factory=dict)
    clean: dict[str, int] = field(default_factory=dict)
    n_toxic: int = 0
    n_clean: int = 0

    def terms(self, without: int | None = None) -> frozenset[str]:
        """Words at least 20 times as frequent in toxic documents; ``without`` leaves out one document of that class.

        A training document is judged by what the others show, else its own words would give its label away.
        """
        less = {w: n - (without == 1) for w, n in self.toxic.items()}
        return frozenset(w for w, n in less.items() if n >= 3 and
                         n / max(1, self.n_toxic) >= 20 * (self.clean.get(w, 0) + 0.2) / max(1, self.n_clean))


def features(text: str | None, terms: frozenset[str]) -> list[float]:
    """Dense features of the whole text; all zero for null and empty texts."""
    words = words_of(text)
    if not text:
        return [0.0] * 11
    hits = [i for i, w in enumerate(words) if w in terms]
    near = 0
    for i in hits:
        near += not SECOND_PERSON.isdisjoint(words[max(0, i - PROXIMITY):i + PROXIMITY + 1])
    hidden = HIDDEN.findall(text) if not text.isalpha() else []
    unmasked = sum(w.lower().translate(PLAIN) in terms for w in hidden)
    n, chars = max(1, len(words)), len(text)
    capitals = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = text.count("!") + text.count("?")
    other = sum(map(text.count, ".,;:*#$%&|"))
    return [len(hits), len(hits) / n, len({words[i] for i in hits}), near, near / n, unmasked, len(hidden) / n,
            capitals / chars, marks / chars, other / chars, float(np.log1p(n))]


@dataclass
class Trees:
    """Boosted trees of equal depth: a node's children follow it as in a heap."""
    depth: int
    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    start: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for columns, cuts, leaves in zip(self.columns, self.cuts, self.leaves, strict=True):
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, columns[node]] > cuts[node])
            total += leaves[node - (2 ** self.depth - 1)]
        return total


def boost(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64) -> Trees:
    """Gradient boosting of the logistic loss with second-order gains over binned features."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    for i, column in enumerate(x.T):  # rare values of a mostly constant feature get cuts of their own
        rare = column[column > np.median(column)]
        if len(rare) and len(edges[i]) < bins // 2:
            edges[i] = np.unique(np.r_[np.median(column), edges[i], np.quantile(rare, np.linspace(0, 1, bins // 2))])
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)], 1)
    share, inner = (y.sum() + 0.5) / (len(y) + 1), 2 ** depth - 1
    start = float(np.log(share / (1 - share)))
    model = Trees(depth, np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    total = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight, node = y - p, p * (1 - p), np.zeros(len(y), int)
        for at in range(inner):
            rows = np.flatnonzero(node == at)
            best = 1e-6
            g_all, h_all = slope[rows].sum(), weight[rows].sum()
            for c, cuts in enumerate(edges):
                g = np.cumsum(np.bincount(binned[rows, c], slope[rows], len(cuts) + 1))[:-1]
                h = np.cumsum(np.bincount(binned[rows, c], weight[rows], len(cuts) + 1))[:-1]
                gain = g**2 / (h + 1) + (g_all - g)**2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
                if len(gain) and gain.max() > best:
                    best, k = gain.max(), int(gain.argmax())
                    model.columns[t, at], model.cuts[t, at] = c, cuts[k]
            node[rows] = 2 * at + 1 + (x[rows, model.columns[t, at]] > model.cuts[t, at])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, weight, inner + 1)
        model.leaves[t] = rate * g / (h + 1)
        total += model.leaves[t][leaf]
    return model


def isotonic(margins: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing curve nearest to the labels, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for value in np.unique(margins):
        rows = y[margins == value]
        pools.append([float(rows.sum()), float(len(rows)), value, value])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            good, n, _, high = pools.pop()
            pools[-1] = [pools[-1][0] + good, pools[-1][1] + n, pools[-1][2], high]
    at = np.array([v for p in pools for v in p[2:]])
    height = np.array([p[0] / p[1] for p in pools for _ in range(2)])
    return at, np.clip(height, 0.0, 1.0)


@dataclass
class ToxicityModel:
    terms: frozenset[str]
    trees: Trees
    at: np.ndarray
    height: np.ndarray

    def scores(self, texts: pd.Series) -> np.ndarray:
        """Probability that each text is toxic."""
        if not len(texts):
            return np.zeros(0)
        return np.interp(self.trees.margin(np.array([features(t, self.terms) for t in texts])), self.at, self.height)


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """A model of ``labels.toxic`` from about ``sample`` labelled documents that are not held out.

    Without labels it scores every text zero.
    """
    chosen = labelled_sample(documents, labels, "toxic", sample).withColumn("y", (F.col("y") > 0).cast("int"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = [Counter(), Counter()]
            for text, y in zip(batch["text"], batch["y"], strict=True):
                seen[y].update({"", *words_of(text)})  # the empty word counts documents
            yield pd.DataFrame([(w, y, n) for y in (0, 1) for w, n in seen[y].items()], columns=["word", "y", "n"])

    n_toxic, n_clean = chosen.agg(F.count_if(F.col("y") == 1), F.count_if(F.col("y") == 0)).first()
    # The lexicon's own rule, before a document is left out: only words that can become its terms reach the driver.
    frequent = F.col("toxic") * max(1, n_clean) >= 20 * (F.col("clean") + 0.2) * max(1, n_toxic)
    counts = (chosen.select("text", "y").mapInPandas(count, "word string, y int, n long").groupBy("word")
              .agg(F.sum(F.expr("if(y = 1, n, 0)")).alias("toxic"), F.sum(F.expr("if(y = 0, n, 0)")).alias("clean"))
              .where((F.col("word") == "") | ((F.col("toxic") >= 3) & frequent)).toPandas())
    size = counts[counts["word"] == ""]
    lexicon = Lexicon(dict(zip(counts["word"], counts["toxic"], strict=True)), dict(zip(counts["word"], counts["clean"], strict=True)),
                      int(size["toxic"].sum()), int(size["clean"].sum()))
    terms = (lexicon.terms(0), lexicon.terms(1))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "y": batch["y"],
                                "x": [features(t, terms[y]) for t, y in zip(batch["text"], batch["y"], strict=True)]})

    found = chosen.mapInPandas(scan, "doc_id long, y int, x array<double>").toPandas()
    if not len(found):
        return ToxicityModel(frozenset(), boost(np.zeros((1, 11)), np.zeros(1), trees=1), np.zeros(1), np.zeros(1))
    x, y = np.stack(found["x"]), found["y"].to_numpy(float)
    order = np.lexsort((*x.T, found["doc_id"]))
    x, y = x[order], y[order]
    half = np.arange(len(y)) % 2 == 1
    if len(y) < 4:
        half[:] = False
    margins = np.zeros(len(y))
    for part in (half, ~half):  # calibrated on margins of trees that have not seen the document
        if part.any():
            margins[part] = boost(x[~part] if (~part).any() else x, y[~part] if (~part).any() else y).margin(x[part])
    return ToxicityModel(lexicon.terms(), boost(x, y), *isotonic(margins, y))


def scorer(spark: SparkSession, model: ToxicityModel) -> Callable[[Column], Column]:
    """A function of a text column that gives each text's score from 0 to 1; null and empty texts are scored too."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts), dtype="float64")

    return score


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """All rows and columns of ``documents`` with ``toxicity`` added, which replaces a column of that name."""
    return documents.withColumn("toxicity", scorer(documents.sparkSession, model)(F.col("text")))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = train(documents, read_table(spark, source_dir, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))
