"""Spelling variants of the words of a corpus, found through an index of grams of variable length.

A gram grows while it is frequent, so its list of words stays short. It is told by its own letters
alone: one edit can change only the grams that hold the edited place. Each word has a bound on how
many that are, so two words one edit apart have one of their rarest grams in common, as many as the
bound and one more. Only these short lists are merged, and what they bring together is verified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.session import saved

LETTER = "[A-Za-zÀ-ÿ]"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n) of all runs of Latin letters in ``docs``, A-Z in lower case; a null text has none."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"{LETTER}{{{least_length},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("run")).groupBy("run").count()
            .groupBy(lower_ascii(F.col("run")).alias("word")).agg(F.sum("count").alias("n"))
            .filter(F.col("n") >= least_count))


def spelling_variants(words: DataFrame, least_ratio: int = 5, shortest: int = 2, longest: int = 6) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n), whose words differ.

    Near words are one inserted, deleted or replaced character apart. The most frequent of them, the
    first in code-point order of several, is the word's form if it is at least ``least_ratio`` times as
    frequent; else form and form_n are null. ``root`` follows forms to the last, and is the word itself
    without one. Words must have ``longest`` characters or more. An empty table gives an empty result.
    """
    words = saved(words.select("word", "n"), "words")
    pairs = near_pairs(words, shortest, longest)
    both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("n_b").alias("n_a"), F.col("a").alias("b"),
                                       F.col("n_a").alias("n_b")))
    best = both.groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("word"))).alias("best"))
    wins = -F.col("best.n") >= F.col("n") * least_ratio
    formed = saved(words.join(best, "word", "left").select(
        "word", F.when(wins, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(wins, -F.col("best.n")).alias("form_n")), "word_forms")
    root = _last(formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return formed.join(root, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last(links: DataFrame) -> DataFrame:
    """``links`` (word, root) followed to their ends; each round doubles the steps taken."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = saved(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        if links.filter("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def near_pairs(words: DataFrame, shortest: int = 2, longest: int = 6) -> DataFrame:
    """(a, n_a, b, n_b) once for every two words of ``words`` (word, n) that are one edit apart, a before b."""
    frequent = frequent_grams(words, shortest, longest)

    def decompose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(word, n, bound, gram, start, start - len(word))
                    for word, n in zip(batch["word"], batch["n"])
                    for grams, bound in [variable_grams(word, frequent, shortest, longest)]
                    for start, gram in enumerate(grams)]
            yield pd.DataFrame(rows, columns=["word", "n", "bound", "gram", "start", "to_end"])

    grams = saved(words.mapInPandas(decompose, "word string, n long, bound int, gram string, start int, to_end int"), "grams")
    lists = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("size"))
    rarest = F.rank().over(Window.partitionBy("word").orderBy("size", "gram"))
    # A gram before the edit keeps its distance from the start of the word, one behind it that from the end.
    index = saved(
        grams.join(lists, "gram").withColumn("rank", rarest).filter(F.col("rank") <= F.col("bound") + 1)
        .select("word", "n", "gram", F.explode(F.create_map(F.lit("start"), "start", F.lit("end"), "to_end"))
                .alias("side", "place")), "gram_index")
    a = index.withColumnsRenamed({"word": "a", "n": "n_a"})
    b = index.withColumnsRenamed({"word": "b", "n": "n_b"})
    return a.join(b, ["gram", "side", "place"]).filter(
        (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)).select("a", "n_a", "b", "n_b").distinct()


def frequent_grams(words: DataFrame, shortest: int, longest: int, most: int = 1 << 16) -> frozenset[str]:
    """Grams shorter than ``longest`` that make up more than one in ``most`` of all: fewer than ``most``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter(text[i:i + size] for text in map(_marked, batch["word"]) for size in range(shortest, longest)
                             for i in range(len(text) - size + 1))
            yield pd.DataFrame({"gram": list(counts), "n": list(counts.values())})

    counts = saved(words.select("word").mapInPandas(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n")),
                   "gram_counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return frozenset(r.gram for r in counts.filter(F.col("n") * most > total).select("gram").collect())


def variable_grams(word: str, frequent: frozenset[str], shortest: int, longest: int) -> tuple[list[str], int]:
    """The gram that starts at each place of ``word``, and how many one edit can change at most."""
    text = _marked(word)
    grams, holding = [], [0] * (len(text) + longest)
    for start in range(len(text) - shortest + 1):
        end = start + shortest
        while end < min(start + longest, len(text)) and text[start:end] in frequent:
            end += 1
        grams.append(text[start:end])
        for place in range(start, end):
            holding[place] += 1
    return grams, max(holding[1:len(text) - 1], default=0)


def _marked(word: str) -> str:
    """The word between marks for its start and end, which no edit touches."""
    return f"\x02{word}\x03"
