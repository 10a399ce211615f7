"""Text quality with a factorisation machine.

Features are hashed words and symbol runs, statistics of the text's structure, and metadata. Every
feature has a weight and a short vector; the product of two features counts by the dot product of their
vectors. The sum over all pairs is half of (square of the sum - sum of the squares), so a text is scored
in time linear in its features.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 1 << 16
STATISTICS = 10
PIECES = re.compile(r"\w+|[^\w\s]+")


class WordBuckets(dict):
    """Bucket of each word, remembered while few enough."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = bucket = zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS
        return bucket


BUCKET_OF = WordBuckets()


def features(text: str | None, n_chars: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values. A null text is empty; a null length counts as zero."""
    text = text or ""
    words = PIECES.findall(text)
    counts = Counter(map(BUCKET_OF.__getitem__, map(str.lower, words)))
    lines = text.split("\n")
    n, chars = max(len(words), 1), max(len(text), 1)
    letters = sum(len(w) for w in words if w[0].isalpha())
    statistics = [
        1.0, np.log1p(len(words)) / 10, letters / chars, sum(len(w) for w in words if w.isupper()) / chars,
        sum(not w[0].isalnum() for w in words) / n, sum(w.isdigit() for w in words) / n,
        len(counts) / n, 1 - len(set(lines)) / len(lines), max(counts.values(), default=0) / n,
        np.log1p(0 if n_chars is None or n_chars != n_chars else max(n_chars, 0)) / 10,
    ]
    return (np.r_[np.fromiter(counts.keys(), np.int64, len(counts)), np.arange(BUCKETS, BUCKETS + STATISTICS)],
            np.r_[np.sqrt(np.fromiter(counts.values(), float, len(counts)) / n), statistics].astype(np.float32))


@dataclass(frozen=True)
class FactorisationMachine:
    weights: np.ndarray  # one for each feature
    vectors: np.ndarray  # one row for each feature

    def scores(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return np.array([_sigmoid(self._raw(*row)) for row in rows])

    def _raw(self, at: np.ndarray, x: np.ndarray) -> float:
        parts = self.vectors[at] * x[:, None]
        return float(self.weights[at] @ x + ((parts.sum(axis=0) ** 2).sum() - (parts ** 2).sum()) / 2)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 8, epochs: int = 8,
        rate: float = 0.1, decay: float = 1e-4, seed: int = 1) -> FactorisationMachine:
    """Stochastic gradient descent with step sizes by feature (AdaGrad) on the logistic loss.

    Without any row the machine knows nothing, and every text scores a half.
    """
    rng = np.random.default_rng(seed)
    weights = np.zeros(BUCKETS + STATISTICS, np.float32)
    vectors = rng.normal(0, 0.05, (len(weights), rank)).astype(np.float32)
    seen_w, seen_v = np.full(len(weights), 1e-3, np.float32), np.full(len(weights), 1e-3, np.float32)
    model = FactorisationMachine(weights, vectors if rows else np.zeros_like(vectors))
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at, x = rows[i]
            miss = _sigmoid(model._raw(at, x)) - labels[i]
            own = vectors[at]
            grad_w = miss * x + decay * weights[at]
            grad_v = miss * (x[:, None] * (x @ own) - own * x[:, None] ** 2) + decay * own
            seen_w[at] += grad_w ** 2
            seen_v[at] += (grad_v ** 2).mean(axis=1)
            weights[at] -= rate * grad_w / np.sqrt(seen_w[at])
            vectors[at] -= rate / 4 * grad_v / np.sqrt(seen_v[at])[:, None]
    return model


def fit_on_sample(sample: pd.DataFrame) -> FactorisationMachine:
    """Fit on columns text, n_chars and label (1 for good)."""
    rows = [features(t, n) for t, n in zip(sample["text"], sample["n_chars"])]
    return fit(rows, sample["label"].to_numpy(float))


def quality(text: Column, n_chars: Column, model: FactorisationMachine) -> Column:
    """Probability that a text is good; null and empty texts are scored by their statistics."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([model.scores([features(t, n)])[0] for t, n in zip(texts, sizes)], dtype=float)

    return scored(text, n_chars)
