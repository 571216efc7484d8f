"""Text quality by naive-Bayes support vectors.

Character n-gram indicators are scaled by their log-count ratio between the classes, and a linear
hinge-loss model over them is fitted by dual coordinate descent.  Characters rather than words let
one model judge any language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlake.llm.common import id_remainder, labelled_sample, read_table, utf8

#: N-grams of three bytes share 2**18 columns by hash; the columns behind them tell length and variety.
GRAM_BITS = 18
EXTRA = 64
COLUMNS = (1 << GRAM_BITS) + EXTRA
#: About so many labelled documents are used to fit the model.
SAMPLE = 6000
KEEP_FROM = 0.3


def indicators(text: str | None) -> np.ndarray:
    """Sorted columns of the n-grams in the whole text, one for its length and one for its variety."""
    codes = np.frombuffer(utf8(text), np.uint8)
    seen = np.zeros(1 << GRAM_BITS, bool)
    for start in range(0, max(0, len(codes) - 2), 1 << 20):
        part = codes[start:start + (1 << 20) + 2].astype(np.uint32)
        grams = part[:-2] | part[1:-1] << np.uint32(8) | part[2:] << np.uint32(16)
        seen[grams * np.uint32(2654435761) >> np.uint32(32 - GRAM_BITS)] = True
    found = np.flatnonzero(seen)
    length = min(31, len(codes).bit_length())
    variety = int(31 * len(found) / max(1, min(len(codes), 4000)))
    return np.r_[found, (1 << GRAM_BITS) + length, (1 << GRAM_BITS) + 32 + min(31, variety)].astype(np.int32)


@dataclass
class QualityModel:
    weights: np.ndarray
    scale: np.ndarray
    slope: float
    offset: float

    def score(self, text: str | None) -> float:
        """Probability that the text is of good quality."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(indicators(text)) + self.offset, -30, 30))))

    def margin(self, columns: np.ndarray) -> float:
        norm = np.sqrt(np.square(self.scale[columns]).sum()) or 1.0
        return float(self.weights[columns].sum() / norm)


def fit(rows: list[np.ndarray], y: np.ndarray, cost: float = 1.0, rounds: int = 12) -> QualityModel:
    """Fits the model; without examples of both classes it gives the share of good ones for any text."""
    share = (y.sum() + 1) / (len(y) + 2)
    flat = QualityModel(np.zeros(COLUMNS, np.float32), np.zeros(COLUMNS, np.float32), 0.0, float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return flat
    counts = [np.bincount(np.concatenate([r for r, t in zip(rows, y, strict=True) if t == k]), minlength=COLUMNS) + 1.0 for k in (0, 1)]
    ratio = np.log(counts[1] / (y == 1).sum()) - np.log(counts[0] / (y == 0).sum())
    calibration = np.arange(len(y)) % 4 == 3
    if len(np.unique(y[calibration])) < 2 or len(np.unique(y[~calibration])) < 2:
        calibration[:] = True
    train = np.flatnonzero(~calibration) if not calibration.all() else np.arange(len(y))
    values = {i: ratio[rows[i]] / (np.linalg.norm(ratio[rows[i]]) or 1.0) for i in train}
    weights, alpha, sign = np.zeros(COLUMNS), np.zeros(len(y)), 2 * y - 1
    random = np.random.default_rng(7)
    for _ in range(rounds):
        for i in random.permutation(train):
            at, x = rows[i], values[i]
            new = min(cost, max(0.0, alpha[i] - (sign[i] * (weights[at] @ x) - 1)))
            if new != alpha[i]:
                weights[at] += (new - alpha[i]) * sign[i] * x
                alpha[i] = new
    model = QualityModel((weights * ratio).astype(np.float32), ratio.astype(np.float32), 1.0, 0.0)
    held = np.flatnonzero(calibration)
    margins = np.array([model.margin(rows[i]) for i in held])
    model.slope, model.offset = _sigmoid(margins, y[held])
    return model


def _sigmoid(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the margins, by Newton's method with a slight penalty."""
    design, beta = np.stack([x, np.ones_like(x)], 1), np.array([1.0, 0.0])
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        beta -= np.linalg.solve(hessian, design.T @ (p - target) + 1e-3 * beta)
    return float(beta[0]), float(beta[1])


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """A model of ``labels.quality`` from about ``sample`` labelled documents that are not held out."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "y": batch["y"], "columns": [indicators(t).tobytes() for t in batch["text"]]})

    found = (labelled_sample(documents, labels, "quality", sample)
             .mapInPandas(scan, "doc_id long, y int, columns binary").toPandas().sort_values(["doc_id", "columns"]))
    return fit([np.frombuffer(c, np.int32) for c in found["columns"]], (found["y"].to_numpy() > 0).astype(int))


def scorer(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """A function of a text column that gives each text's score from 0 to 1; null and empty texts are scored too."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """All rows and columns of ``documents`` with ``quality_score`` added, which replaces a column of that name."""
    return documents.withColumn("quality_score", scorer(documents.sparkSession, model)(F.col("text")))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = train(documents, read_table(spark, source_dir, "labels"))
    return score_quality(documents, model).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_FROM).cast("int").alias("predicted"))
