"""Learn text quality from trusted good examples and unlabelled text.

A small network is fitted by positive-unlabelled learning. Unlabelled text
holds good texts too, with a known share, so the risk of calling good what is
bad is the unlabelled risk less the good examples' part of it. That difference
is kept from going below zero, which would be overfitting.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.quality_rules import Measures

MOST_EXAMPLES = 20_000   # of good and of unlabelled texts each, drawn at random, that a fit uses
HIDDEN = 16
STEPS = 1500
BATCH = 512
RATE = 0.01
SHRINK = 1e-4


def features(text: str | None) -> list[float]:
    """Rates of a text's signs, words and repetitions; all finite, also for an empty text."""
    m = Measures(text)
    chars, words, lines = max(1, len(m.text)), max(1, m.n_words), max(1, len(m.lines))
    count = m.text.count
    return [
        math.log1p(m.n_words), m.word_chars / words, 10 * m.n_symbols / chars, 5 * m.n_upper / chars, m.n_dup_lines / lines,
        m.n_repeat_words / words, len(set(m.words)) / words, sum(a == b for a, b in zip(m.words, m.words[1:])) / words,
        10 * count("!") / chars, 10 * count("|") / chars, 10 * count(".") / words, 10 * count(",") / words,
        10 * sum(map(count, "0123456789")) / chars, math.log1p(lines),
    ]


N_FEATURES = len(features(None))


@dataclass
class QualityModel:
    """A fitted network with one hidden layer."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row of features belongs to a good text."""
        return 1 / (1 + np.exp(-np.clip(_forward(self.weights, self.standard(x))[1], -30, 30)))

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)


def _forward(weights: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ weights[0] + weights[1])
    return hidden, hidden @ weights[2] + weights[3][0]


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 0) -> QualityModel:
    """Minimise the non-negative unbiased risk under the given share of good texts in unlabelled text."""
    rng = np.random.default_rng(seed)
    model = QualityModel(unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3, [
        rng.normal(0, 0.3, (good.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)])
    good, unlabelled = model.standard(good), model.standard(unlabelled)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights]
    for step in range(1, STEPS + 1):
        p = good[rng.integers(len(good), size=BATCH)]
        x = np.concatenate([p, unlabelled[rng.integers(len(unlabelled), size=BATCH)]])
        hidden, out = _forward(model.weights, x)
        chance = 1 / (1 + np.exp(-np.clip(out, -30, 30)))
        loss_if_bad = np.logaddexp(0, out)
        bad_risk = loss_if_bad[BATCH:].mean() - prior * loss_if_bad[:BATCH].mean()
        # Gradients by output of: good examples called bad; and bad texts called good, turned round once below zero.
        slope = np.concatenate([np.full(BATCH, -prior), np.ones(BATCH)]) * chance / BATCH
        slope = slope if bad_risk >= 0 else -slope
        if bad_risk >= 0:
            slope[:BATCH] += prior * (chance[:BATCH] - 1) / BATCH
        inner = np.outer(slope, model.weights[2]) * (1 - hidden ** 2)
        slopes = [x.T @ inner, inner.sum(axis=0), hidden.T @ slope, np.array([slope.sum()])]
        for w, g, (m1, m2) in zip(model.weights, slopes, moments):
            g = g + SHRINK * w
            m1 += 0.1 * (g - m1)
            m2 += 0.001 * (g * g - m2)
            w -= RATE * (m1 / (1 - 0.9 ** step)) / (np.sqrt(m2 / (1 - 0.999 ** step)) + 1e-8)
    return model


def _sample(rows: DataFrame, id_column: str, text: str, most: int) -> np.ndarray:
    """Features of at most about ``most`` rows, drawn by a hash of the id."""
    share = min(1.0, most / max(1, rows.count()))

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts], dtype=object)

    drawn = rows.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) < int(share * (1 << 20)))
    found = drawn.select(id_column, of(F.col(text)).alias("x")).toPandas().sort_values(id_column)["x"]
    return np.array(found.tolist(), dtype=float).reshape(-1, N_FEATURES)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality",
          most: int = MOST_EXAMPLES) -> QualityModel:
    """Fit on docs with label 1 as good examples and all of docs as unlabelled text.

    The share of good texts is estimated from the labelled rows. With no good
    example or no labels at all, every text scores the prior.
    """
    labels = labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull()).groupBy(id_column).agg(F.max(label).alias("_label"))
    counts = docs.select(id_column).join(labels, id_column).agg(F.count("*"), F.sum("_label")).first()
    prior = ((counts[1] or 0) + 1) / (counts[0] + 2)
    good = _sample(docs.join(labels.where("_label = 1").select(id_column), id_column, "left_semi"), id_column, text, most)
    unlabelled = _sample(docs, id_column, text, most)
    if len(good) == 0:
        flat = [np.zeros((N_FEATURES, 1)), np.zeros(1), np.zeros(1), np.array([math.log(prior / (1 - prior))])]
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), flat)
    return fit(good, unlabelled, prior)


def scored(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a text is good; a null text counts as an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(t) for t in texts]).reshape(-1, N_FEATURES)))

    return score(text)
