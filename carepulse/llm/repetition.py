"""Quality rules on repetition inside a document, found with a suffix array over its words.

Neighbours in the suffix array share a prefix; the runs of neighbours that share at least n words
are the intervals of the longest-common-prefix array, and the longest interval that holds a position
is a maximal repeated passage starting there. Their union gives the repeated share of the text.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_passage_words long, longest_repeat long")


def repetition(text: Column, passage_words: int = 10, batch_words: int = 500_000) -> Column:
    """Struct of counts for one text; a null text has no words.

    n_words: words between ASCII white space; word_chars: characters in them; n_symbols: characters
    of ``#*$%&|<>``; n_dup_lines: lines with a word that equal an earlier line; n_repeat_words: words
    in three-word windows that occur again; n_passage_words: words in passages of at least
    ``passage_words`` words that occur again; longest_repeat: words in the longest such passage of any
    length. ``batch_words`` bounds the words handled at once, but for a single longer text.
    """
    @F.pandas_udf(MEASURES)
    def measure(texts: pd.Series) -> pd.DataFrame:
        parts, batch, size = [], [], 0
        for text in texts:
            batch.append(text or "")
            size += len(batch[-1]) // 5
            if size >= batch_words:
                parts.append(measures(batch, passage_words))
                batch, size = [], 0
        return pd.concat([*parts, measures(batch, passage_words)], ignore_index=True)

    return measure(text)


def base_failed(m: Column) -> Column:
    """Too short, or more than half of the words in repeated three-word windows."""
    return (m["n_words"] < 50) | (m["n_repeat_words"] * 100 > m["n_words"] * 50)


def passes(m: Column, max_share: float = 0.3, max_longest: int = 100) -> Column:
    """Whether a text passes: at most ``max_share`` of its words lie in repeated passages, and no
    passage of more than ``max_longest`` words occurs again.

    Words in repeated passages are also in repeated three-word windows, so a ``max_share`` of a half or
    more would reject nothing beyond :func:`base_failed`.
    """
    return ~base_failed(m) & (m["n_passage_words"] <= m["n_words"] * max_share) & (m["longest_repeat"] <= max_longest)


def measures(texts: list[str], passage_words: int) -> pd.DataFrame:
    number = defaultdict(count().__next__)
    words = [text.encode("utf-8", "surrogatepass").split() for text in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    ids = np.fromiter((number[w] for own in words for w in own), np.int64, int(sizes.sum()))
    doc = np.repeat(np.arange(len(texts)), sizes)
    longest = longest_repeats(ids, doc, np.repeat(np.cumsum(sizes), sizes))
    top = np.zeros(len(texts), np.int64)
    np.maximum.at(top, doc, longest)
    return pd.DataFrame({
        "n_words": sizes,
        "word_chars": [len(t) - sum(map(t.count, SPACES)) for t in texts],
        "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
        "n_dup_lines": [len(own) - len(set(own)) for own in
                        ([x for x in t.split("\n") if x.strip(SPACES)] for t in texts)],
        "n_repeat_words": np.bincount(doc[covered(longest, 3)], minlength=len(texts)),
        "n_passage_words": np.bincount(doc[covered(longest, passage_words)], minlength=len(texts)),
        "longest_repeat": top,
    }).astype("int64")


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which positions lie in the union of the repeated passages of at least ``least`` words."""
    at = np.arange(len(longest))
    return np.maximum.accumulate(np.where(longest >= least, at + longest, 0)) > at if len(at) else at > 0


def longest_repeats(ids: np.ndarray, doc: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest passage from there that occurs again in its text.

    ids: a number for each word; doc: its text; end: where that text ends. The suffix array of all
    texts is built by prefix doubling, sorting only suffixes that are still tied.
    """
    n = len(ids)
    longest = np.zeros(n, np.int64)
    if not n:
        return longest
    word = doc * (ids.max() + 1) + ids
    order = np.argsort(word, kind="stable")
    rank = np.empty(n, np.int32)
    active = np.arange(n)  # places in the suffix array that are still tied
    tied = _rerank(order, word[order], active, rank)
    # After k doublings, equal ranks mean that the first 2 ** k words agree. Earlier ranks are needed
    # again below, so each doubling notes whose rank it changed and what it was.
    changes: list[tuple[np.ndarray, np.ndarray]] = []
    while len(active := active[tied]):
        suffix = order[active]
        before, then = rank[suffix], suffix + 2 ** len(changes)
        key = before.astype(np.int64) * (n + 1) + np.where(then < end[suffix], rank[np.minimum(then, n - 1)] + 1, 0)
        by = np.argsort(key, kind="stable")
        order[active] = suffix[by]
        tied = _rerank(suffix[by], key[by], active, rank)
        changed = rank[suffix] != before
        changes.append((suffix[changed].astype(np.int32), before[changed]))

    pairs = np.flatnonzero(word[order[1:]] == word[order[:-1]])
    a, b = order[pairs], order[pairs + 1]
    common = np.zeros(len(pairs), np.int64)
    for k in reversed(range(len(changes) + 1)):
        x, y = a + common, b + common
        same = (x < end[a]) & (y < end[b])
        same &= rank[np.minimum(x, n - 1)] == rank[np.minimum(y, n - 1)]
        common[same] += 2 ** k
        if k:
            suffix, before = changes.pop()
            rank[suffix] = before
    longest[a] = common
    longest[b] = np.maximum(longest[b], common)
    return longest


def _rerank(suffix: np.ndarray, key: np.ndarray, places: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Rank sorted suffixes by the last place of their key; tells which are still tied.

    Of a passage repeated over and over, the suffixes that end first sort first, so the others keep their rank.
    """
    last = np.r_[key[1:] != key[:-1], True]
    at = np.where(last, np.arange(len(key)), len(key))
    rank[suffix] = places[np.minimum.accumulate(at[::-1])[::-1]]
    return ~(last & np.r_[True, last[:-1]])
