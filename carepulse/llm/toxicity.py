"""Toxicity by a weighted lexicon that an Aho-Corasick automaton matches.

Texts are folded first: lower case, look-alike letters of other scripts and digits or signs that stand
for letters become plain letters, everything else a space. Terms match at the start of a word, so
endings don't hide them. A phrase on the exception list that starts with a term cancels that match. The
summed weights, as they are and relative to the length of the text, give the score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cyrillic and Greek letters beside the Latin ones they look like.
LOOK_ALIKES = dict(zip("абвгеёикмнорстухіјѕԁһԛԝαβεηικνορτυχω", "a6breeukmhopctyxijsdhqwaBenikvoptuxw".lower()))
#: Digits and signs beside the letters they stand for.
STAND_INS = dict(zip("013456789@$!", "oieasgtbgasi"))
FULL_WIDTH = {chr(0xFF21 + 32 * case + i): chr(97 + i) for case in (0, 1) for i in range(26)}
FOLDED = str.maketrans(FULL_WIDTH | LOOK_ALIKES | STAND_INS)
NO_LETTERS = re.compile(r"[\W\d_]+")


def fold(text: str | None) -> str:
    """The folded text, with a space before, between and after its words."""
    return f" {NO_LETTERS.sub(' ', (text or '').lower().translate(FOLDED))} "


@dataclass(frozen=True)
class Lexicon:
    """terms: (term, weight); exceptions: phrases; coefficients: of 1, log weight and log weight for 100 words."""

    terms: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...]
    coefficients: tuple[float, ...] = (0.0, 0.0, 0.0)

    def measures(self, text: str | None) -> tuple[float, float, float]:
        folded = fold(text)
        hits, cancelled = {}, set()
        if self.terms:
            for end, (size, weight) in automaton(self).iter(folded):
                start = end - size
                if weight is None:
                    cancelled.add(start)
                else:
                    hits[start] = max(weight, hits.get(start, 0.0))
        total = sum(weight for start, weight in hits.items() if start not in cancelled)
        return 1.0, float(np.log1p(total)), float(np.log1p(total * 100 / (folded.count(" ") + 20)))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.coefficients, self.measures(text)), -30, 30))))


@lru_cache(2)
def automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for term, weight in lexicon.terms:
        words.add_word(f" {term}", (len(term), weight))
    for phrase in lexicon.exceptions:
        words.add_word(f" {phrase}", (len(phrase), None))
    words.make_automaton()
    return words


def without_near_copies(texts: list[str | None], labels: np.ndarray, overlap: float = 0.8) -> list[int]:
    """Places of the texts that are no near copy of an earlier one kept with the same label.

    Near copies share at least ``overlap`` of all words that either holds. Each word flips one of 512 bits of
    its text, so two texts differ in at least as many words as bits; only texts with few differing bits
    have their words compared.
    """
    number: dict[str, int] = {}
    sets = [np.array(sorted({number.setdefault(w, len(number)) for w in fold(text).split()}), np.int64) for text in texts]
    bits = np.array([np.packbits(np.bincount(own % 512, minlength=512) & 1) for own in sets], np.uint8)
    bits, size = bits.reshape(-1, 64).view(np.uint64), np.array([len(own) for own in sets])
    kept = np.zeros(len(sets), bool)
    for i, own in enumerate(sets):
        most = (size[:i] + size[i]) * (1 - overlap) / (1 + overlap) + 1e-9
        near = kept[:i] & (labels[:i] == labels[i]) & (np.bitwise_count(bits[:i] ^ bits[i]).sum(axis=1) <= most)
        kept[i] = not any(_shared(own, sets[j]) >= overlap for j in np.flatnonzero(near))
    return np.flatnonzero(kept).tolist()


def _shared(a: np.ndarray, b: np.ndarray) -> float:
    """Words in both sets as a share of the words in either; two empty sets are alike."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


def learn(texts: list[str | None], toxic: np.ndarray, exceptions: tuple[str, ...] = (), least_texts: int = 5,
          least_weight: float = 3.0) -> Lexicon:
    """Learn terms, weights, exceptions and coefficients from labelled texts.

    Candidates are words and beginnings of words of at least four letters; the weight is the logarithm of
    how much likelier a toxic text holds one. Near copies count once. Of two candidates that start alike
    the shorter stays, unless the longer is clearly stronger or nearly all of the shorter's matches. Words that
    start with a term and are mostly harmless become exceptions, beside those given, and so do such words
    together with the next, like "trash can", if two harmless texts and no toxic one hold both. Without toxic or
    without harmless texts, no term is learnt.
    """
    held = {0: Counter(), 1: Counter()}
    whole = {0: Counter(), 1: Counter()}
    different = without_near_copies(texts, toxic)
    for i in different:
        label, words = toxic[i], set(fold(texts[i]).split())
        whole[label].update(words)
        held[label].update({w[:n] for w in words for n in range(4, min(len(w), 12) + 1)} | {w for w in words if len(w) > 3})
    n = Counter(toxic[i] for i in different)
    weights = {t: np.log((k + 0.5) / (n[1] + 1)) - np.log((held[0][t] + 0.5) / (n[0] + 1))
               for t, k in held[1].items() if k >= least_texts and n[0]}
    # A beginning that nearly always continues in one way gives way to that longer one.
    cut = {t[:-1] for t in weights if held[1][t] >= 0.9 * held[1][t[:-1]] > 0}
    terms: dict[str, float] = {}
    for term in sorted((t for t, w in weights.items() if w >= least_weight and t not in cut), key=lambda t: (len(t), t)):
        if not any(term[:k] in terms and weights[term] < terms[term[:k]] + 1 for k in range(4, len(term))):
            terms[term] = float(weights[term])
    harmless = {w for w, k in whole[0].items() if k > whole[1][w] and any(w[:i] in terms for i in range(4, len(w) + 1))}
    phrases = {0: Counter(), 1: Counter()}
    for i in different:
        words = fold(texts[i]).split()
        phrases[toxic[i]].update({f"{a} {b}" for a, b in zip(words, words[1:])
                                  if a not in harmless and any(a[:n] in terms for n in range(4, len(a) + 1))})
    harmless |= {phrase for phrase, k in phrases[0].items() if k > 1 and phrase not in phrases[1]}
    lexicon = Lexicon(tuple(terms.items()), tuple(sorted({*exceptions, *harmless} - terms.keys())))
    x = np.array([lexicon.measures(t) for t in texts]).reshape(-1, 3)
    return Lexicon(lexicon.terms, lexicon.exceptions, tuple(_logistic(x, toxic.astype(float)).tolist()))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 30) -> np.ndarray:
    """Coefficients of a logistic regression by Newton's method."""
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = x.T @ (x * (p * (1 - p))[:, None]) + penalty * np.eye(len(beta))
        beta -= np.linalg.solve(curve, x.T @ (p - y) + penalty * beta)
    return beta


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Probability that a text is toxic; a null or empty text has no match."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.score(t) for t in texts], dtype=float)

    return scored(text)
