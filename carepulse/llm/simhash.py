"""Near-duplicate groups by SimHash and pigeonhole blocks.

A fingerprint has 64 bits. Cut into more blocks than two close fingerprints may differ in bits, at
least ``blocks - max_distance`` blocks of a close pair agree, so joining on every choice of that many
blocks finds all close pairs; the Hamming distance then verifies them. Equal fingerprints are joined
once, as one. A group of agreeing fingerprints yields a spanning forest of its close pairs, not all
pairs, and a large group is dealt out in pairs of chunks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.rows import keep_rows, row_key, text_digest
from carepulse.operators.components import connected_components
from carepulse.session import saved

BITS = 64


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """64-bit fingerprint as a signed long.

    Words are what ASCII white space separates, with A-Z in lower case. Each shingle of
    ``shingle_words`` words, repeats included, votes with its XXH64 (seed 42); a bit is set if more
    than half of the shingles set it. A shorter text is one shingle; a text without words, or a null
    text, has fingerprint zero.
    """
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x or b"", shingle_words) for x in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 4096):  # bounds the memory of a very long text
        octets = hashes[part:part + 4096].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, blocks: int | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id, component, digest) for every row.

    Rows are linked when their fingerprints differ in at most ``max_distance`` bits; ``component_id``
    is the smallest id reachable over links (null if no row of the group has an id) and ``component``
    names the group. ``blocks`` sets how finely fingerprints are cut: the default makes chance
    agreements about as many as there are distinct fingerprints, and any value gives the same result.
    An empty table gives an empty result.
    """
    rows = saved(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("fingerprint"),
                             text_digest(F.col(text_col)).alias("digest")), "fingerprints")
    distinct = saved(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct_fingerprints")
    links = close_pairs(distinct.select("fingerprint"), max_distance, blocks or _blocks(distinct.count(), max_distance))
    component = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    named = distinct.join(component, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Saved, so that the last join has one shuffle on either side and a very frequent text can be split.
    groups = saved(named.join(saved(first, "first_ids"), "component").select("fingerprint", "component", "component_id"),
                   "near_duplicate_groups")
    return rows.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id", "component", "digest")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id, columns as they were."""
    rows = near_duplicates(docs, shingle_words, max_distance, id_col=id_col, text_col=text_col)
    first = rows.filter(F.col(id_col).eqNullSafe(F.col("component_id")))
    # Several texts may share the smallest id if ids repeat: the smallest key of the group decides.
    keys = first.groupBy("component").agg(F.min(row_key(F.col(id_col), F.col("digest"))).alias("key"))
    return keep_rows(docs, keys, id_col, text_col)


def _blocks(n: int, max_distance: int) -> int:
    """Fewest blocks for which the agreeing ones hold enough bits to tell ``n`` fingerprints apart."""
    return next(b for b in range(max_distance + 1, BITS) if 2 ** (BITS * (b - max_distance) / b) >= n)


def _masks(blocks: int, agreeing: int) -> list[int]:
    """For every choice of ``agreeing`` blocks, the signed long whose bits are those blocks."""
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    block = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [int(np.uint64(sum(chosen)).view(np.int64)) for chosen in combinations(block, agreeing)]


def close_pairs(fingerprints: DataFrame, max_distance: int, blocks: int, chunk: int = 8192) -> DataFrame:
    """Pairs (a, b) within ``max_distance`` bits that connect all such pairs of distinct ``fingerprint``.

    A group of more than ``chunk`` fingerprints that agree in the same blocks is dealt into chunks, and
    every two chunks meet in a task of their own, so no task holds more than about two chunks.
    """
    keyed = fingerprints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
        for i, mask in enumerate(_masks(blocks, blocks - max_distance))])).alias("k")).select("fingerprint", "k.*")
    shared = keyed.groupBy("choice", "bits").count().filter("count > 1")
    chunks = F.ceil(F.col("count") / chunk)
    own = F.pmod(F.xxhash64("fingerprint"), chunks)
    dealt = keyed.join(shared, ["choice", "bits"]).select(
        "fingerprint", "choice", "bits", chunks.alias("chunks"), own.alias("own"),
        F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"),
    ).filter("chunks = 1 OR own <> other")
    group = ["choice", "bits", "low", "high"]
    return (
        dealt.select("fingerprint", "choice", "bits", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"))
        .repartition(*group).sortWithinPartitions(*group)
        .mapInPandas(lambda batches: _linked(batches, group, max_distance), "a long, b long").distinct()
    )


def _linked(batches: Iterator[pd.DataFrame], group: list[str], max_distance: int) -> Iterator[pd.DataFrame]:
    """Links within each group of sorted rows; a group may go over several batches."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch])
        last = (rows[group] == rows[group].iloc[-1]).all(axis=1).to_numpy()
        rest = rows[last]
        yield _links(rows[~last], group, max_distance)
    if rest is not None:
        yield _links(rest, group, max_distance)


def _links(rows: pd.DataFrame, group: list[str], max_distance: int, small: int = 8) -> pd.DataFrame:
    values, keys = rows["fingerprint"].to_numpy(), rows[group].to_numpy()
    starts = np.flatnonzero(np.r_[len(keys) > 0, (keys[1:] != keys[:-1]).any(axis=1)])
    sizes = np.diff(np.r_[starts, len(keys)])
    number = np.repeat(np.arange(len(starts)), sizes)
    number[np.repeat(sizes > small, sizes)] = -1
    found = []
    for step in range(1, small):  # small groups, all at once
        at = np.flatnonzero((number[step:] == number[:-step]) & (number[step:] >= 0))
        at = at[np.bitwise_count((values[at] ^ values[at + step]).view(np.uint64)) <= max_distance]
        found.append((values[at], values[at + step]))
    for start, size in zip(starts[sizes > small], sizes[sizes > small]):
        found += _forest(np.unique(values[start:start + size]), max_distance)
    return pd.DataFrame({"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])})


def _forest(left: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Spanning forest: each value is compared only with those that no earlier value has reached."""
    found = []
    reached: list[int] = []
    while len(left):
        if reached:
            at = reached.pop()
        else:
            at, left = left[0], left[1:]
        near = np.bitwise_count((left ^ at).view(np.uint64)) <= max_distance
        found.append((np.full(near.sum(), at, np.int64), left[near]))
        reached.extend(left[near])
        left = left[~near]
    return found
