"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the mean of the embeddings of its hashed byte n-grams. Because the softmax layer is linear,
embeddings and layer fold into one table of class scores for each n-gram once training is over, so
scoring a text is a table look-up and a mean. Training is stochastic gradient descent in numpy on a
bounded sample; the temperature of the probabilities and the rejection threshold come from a part of
the sample that training does not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.training import MOST_CHARS

BUCKETS = 1 << 14
GRAMS = (2, 3, 4)
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """classes: label values; scores: (BUCKETS, classes); bias: (classes,); a prediction whose calibrated
    probability is below ``threshold`` is rejected."""

    classes: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def posteriors(self, texts: Iterator[str | None]) -> np.ndarray:
        """Calibrated class probabilities, one row for each text; a text without n-grams gets the bias only."""
        out = np.empty((len(texts), len(self.classes)), np.float32)
        for i, text in enumerate(texts):
            total, n = np.zeros(len(self.classes), np.float32), 0
            for part in gram_parts(text):
                total += np.bincount(part, minlength=BUCKETS).astype(np.float32) @ self.scores
                n += len(part)
            out[i] = total / max(n, 1) + self.bias
        return softmax(out / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def gram_parts(text: str | None, part: int = 1 << 20) -> Iterator[np.ndarray]:
    """Hash buckets of all byte n-grams of the lower-cased text, in parts that bound the memory."""
    octets = np.frombuffer(f" {(text or '').lower()} ".encode(), np.uint8).astype(np.uint32)
    for at in range(0, len(octets), part):
        own = octets[at:at + part + max(GRAMS) - 1]
        value = own
        for n in range(2, max(GRAMS) + 1):
            value = (value[:-1] << np.uint32(8)) | own[n - 1:]
            if n in GRAMS and len(value):
                mixed = (value[:part] + np.uint32(n)) * np.uint32(2654435761)
                yield (mixed >> np.uint32(18)).astype(np.int64)


def _gram_shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a text uses and their shares."""
    counts = sum((np.bincount(part, minlength=BUCKETS) for part in gram_parts(text)), np.zeros(BUCKETS, np.int64))
    used = np.flatnonzero(counts)
    return used, (counts[used] / max(counts.sum(), 1)).astype(np.float32)


def fit(texts: list[str | None], labels: list[str], dimension: int = 16, epochs: int = 12, rate: float = 2.0,
        precision: float = 0.99, seed: int = 1) -> LanguageModel:
    """Train on labelled texts; every fifth one sets the temperature and the rejection threshold.

    The threshold is the smallest one above which ``precision`` of those predictions are right. With one
    label only, every text gets it; without any text, the model knows no language but ``und``.
    """
    if not len(texts):
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1, np.float32), 1.0, 2.0)
    rng = np.random.default_rng(seed)
    classes, target = np.unique(np.array(labels, dtype=str), return_inverse=True)
    grams = [_gram_shares(text) for text in texts]
    held = np.arange(len(texts)) % 5 == 4
    train = np.flatnonzero(~held)
    embedding = rng.normal(0, 1, (BUCKETS, dimension)).astype(np.float32)
    layer, bias = np.zeros((dimension, len(classes)), np.float32), np.zeros(len(classes), np.float32)
    one_hot = np.eye(len(classes), dtype=np.float32)[target]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(train), max(1, len(train) // 32)):
            x = np.zeros((len(batch), BUCKETS), np.float32)
            for row, i in zip(x, batch):
                row[grams[i][0]] = grams[i][1]
            mean = x @ embedding
            error = (softmax(mean @ layer + bias) - one_hot[batch]) / len(batch)
            back = error @ layer.T
            layer -= step * mean.T @ error
            bias -= step * error.sum(axis=0)
            embedding -= step * 20 * x.T @ back
    scores = embedding @ layer
    if not held.any():
        return LanguageModel(classes.tolist(), scores, bias, 1.0, 0.0)
    raw = np.array([share @ scores[at] for (at, share), out in zip(grams, held) if out]) + bias
    loss = {t: -np.log(softmax(raw / t)[np.arange(held.sum()), target[held]] + 1e-9).mean()
            for t in np.geomspace(0.1, 10, 41)}
    temperature = float(min(loss, key=loss.get))
    p = softmax(raw / temperature)
    order = np.argsort(-p.max(axis=1))
    right = np.cumsum((p.argmax(axis=1) == target[held])[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    threshold = float(p.max(axis=1)[order[good[-1]]]) if len(good) else 1.0
    return LanguageModel(classes.tolist(), scores, bias, temperature, threshold)


def fit_on_table(docs: DataFrame, label_col: str = "lang", text_col: str = "text", rows: int = 2000,
                 least_rows: int = 100, most_chars: int = MOST_CHARS) -> LanguageModel:
    """:func:`fit` on about ``rows`` different texts of ``docs`` with a label, drawn by a hash of the text.

    A rare label gets ``least_rows`` texts, or all that it has. Copies of a text with the same label count
    once, so a very frequent text can't crowd out the others. Texts of more than ``most_chars`` characters
    are not learnt from, which bounds the sample in memory.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label")).dropna().filter(
        F.length("text") <= most_chars)
    sizes = {r.label: max(r.n, 1) for r in labelled.groupBy("label").agg(
        F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return fit([], [])
    per_million = {label: int(1_000_000 * max(rows / sum(sizes.values()), least_rows / n)) + 1 for label, n in sizes.items()}
    share = F.create_map(*[F.lit(x) for pair in per_million.items() for x in pair])[F.col("label")]
    drawn = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)
    most = 2 * (rows + least_rows * len(sizes))
    sample = drawn.distinct().limit(most).toPandas().sort_values(["text", "label"])
    return fit(sample["text"].tolist(), sample["label"].tolist())


def predict(text: Column, model: LanguageModel) -> Column:
    """Struct (lang_pred, score, accepted).

    A null text or one without a letter is ``und`` with score 0. ``accepted`` is false where the score is
    below the model's threshold, for instance for a text in a language that it never saw.
    """
    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        p = model.posteriors(texts.tolist())
        letters = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        names = np.where(letters, np.array(model.classes, object)[p.argmax(axis=1)], UNKNOWN)
        score = np.where(names != UNKNOWN, p.max(axis=1), 0.0).astype(float)
        return pd.DataFrame({"lang_pred": names, "score": score, "accepted": letters & (score >= model.threshold)})

    return predicted(text)
