"""Text quality by a naive-Bayes support vector classifier.

A text is a set of byte 3-grams, plus marks for the share of words that repeat
the word before them. Every indicator is scaled by the log-count ratio of the
two classes, the vector is brought to unit length, and a linear model is fitted
to the hinge loss by dual coordinate descent. Margins from models that have not
seen the text turn margins into probabilities.

The model is fitted on at most ``SAMPLE_ROWS`` labelled documents, chosen by a
hash of their id; scoring covers every document and its whole text. Null texts
count as empty. Without labels of both classes every score is the share of
good labels (0.5 without any). An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows used for fitting.
SAMPLE_ROWS = 8_000
_BUCKETS = 1 << 18
_REPEAT_LEVELS = 8
PENALTY, PASSES = 1.0, 12


def indicators(text: str | None) -> np.ndarray:
    """Ids of the distinct indicators that a text shows."""
    raw = (text or "").encode()
    b = np.frombuffer(b" " + raw + b"  ", np.uint8).astype(np.uint32)
    grams = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    grams = np.unique((grams * np.uint32(2654435761)) >> np.uint32(32 - 18)).astype(np.int32)
    words = raw.split()
    again = sum(map(bytes.__eq__, words, words[1:])) / max(1, len(words) - 1)
    level = min(_REPEAT_LEVELS - 1, int(again * 2 * _REPEAT_LEVELS))
    return np.append(grams, np.arange(_BUCKETS, _BUCKETS + level, dtype=np.int32))


@dataclass
class QualityModel:
    """Scaled weights of all indicators, and the map from margin to probability."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, ids: np.ndarray) -> float:
        r = self.ratio[ids]
        return float(self.weight[ids] @ r / np.sqrt(r @ r + 1e-9)) + self.bias

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(indicators(text)) + self.shift, -30, 30))))


def _fit_margin(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Log-count ratios and the dual coordinate descent for the hinge loss."""
    size = _BUCKETS + _REPEAT_LEVELS
    seen = np.ones((2, size))
    for ids, label in zip(rows, good):
        seen[int(label), ids] += 1
    ratio = np.log(seen[1] / (good.sum() + 2)) - np.log(seen[0] / ((~good).sum() + 2))
    weight, bias = np.zeros(size), 0.0
    units = [ratio[ids] / np.sqrt(ratio[ids] @ ratio[ids] + 1e-9) for ids in rows]
    dual, order = np.zeros(len(rows)), np.random.default_rng(7)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            sign = 1.0 if good[i] else -1.0
            slope = sign * (weight[rows[i]] @ units[i] + bias) - 1
            step = min(max(dual[i] - slope / 2, 0.0), PENALTY) - dual[i]
            if step:
                weight[rows[i]] += sign * step * units[i]
                bias += sign * step
                dual[i] += step
    return QualityModel(ratio, weight, bias, 1.0, 0.0)


def fit_quality(rows: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    good = labels.astype(bool)
    if len(rows) == 0 or good.all() or not good.any():
        share = float(np.clip(good.mean(), 0.01, 0.99)) if len(rows) else 0.5
        blank = np.zeros(_BUCKETS + _REPEAT_LEVELS)
        return QualityModel(blank, blank, 0.0, 0.0, float(np.log(share / (1 - share))))
    model = _fit_margin(rows, good)
    half = np.arange(len(rows)) % 2 == 0
    unseen = np.zeros(len(rows))
    for part in (half, ~half):
        other = _fit_margin([r for r, p in zip(rows, part) if not p], good[~part])
        unseen[part] = [other.margin(r) for r, p in zip(rows, part) if p]
    # Logistic regression on the unseen margins, with a light pull towards slope 1.
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * unseen + b, -30, 30)))
        grad = np.array([(p - good) @ unseen + (a - 1) * 0.1, (p - good).sum() + b * 0.1])
        v = p * (1 - p)
        hess = np.array([[v @ unseen**2 + 0.1, v @ unseen], [v @ unseen, v.sum() + 0.1]])
        a, b = np.array([a, b]) - np.linalg.solve(hess, grad)
    model.slope, model.shift = float(a), float(b)
    return model


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on a bounded sample of the labelled documents; only indicator ids reach the driver."""
    picked = (
        labels.where(F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64(F.col("id").cast("string"), F.lit("sample")), "id")
        .limit(SAMPLE_ROWS)
    )
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")

    def shown(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"].astype(str), "label": batch["label"], "ids": [indicators(t) for t in batch["text"]]})

    found = rows.mapInPandas(shown, "id string, label int, ids array<int>").toPandas().sort_values("id")
    return fit_quality([np.asarray(i, dtype=np.int32) for i in found["ids"]], found["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` as struct ``row`` with its ``score``, the probability of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), score(F.col(text_col)).alias("score"))
