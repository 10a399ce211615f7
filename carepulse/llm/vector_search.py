"""Exact search for the vectors with the greatest inner product.

A vector is summed up by the mean and the deviation of its segments, at several resolutions. These
bound the distance of two vectors from below, and so their inner product from above. Candidates that
can't reach the best ones found so far go at the coarsest resolution that shows it; only the survivors'
products are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.session import saved


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, query_rows: int = 2048,
                candidate_rows: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``k`` best of ``vectors``, itself left out.

    Both tables are (id long, vector array<long>), and queries are rows of ``vectors``. The score is the inner
    product; ties go to the smaller id. Shorter vectors count as padded with zeros. Rows with a null id or
    vector take no part; of rows that repeat an id, the greatest vector counts. Products must stay below 2^63.
    With fewer than ``k`` others, all are returned; an empty table gives an empty result. Queries and candidates
    meet in tiles of about ``query_rows`` by ``candidate_rows``, which bounds the memory of a task.
    """
    asked = saved(_one_per_id(queries), "asked")
    # Of equal vectors, only so many with the smallest ids can be among the best.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = saved(_one_per_id(vectors).withColumn("copy", copy).filter(F.col("copy") <= k + 1).drop("copy"), "candidates")
    different = saved(asked.groupBy("vector").agg(F.min("id").alias("id")), "different_queries")
    across, down = (max(1, -(-t.count() // n)) for t, n in ((different, query_rows), (candidates, candidate_rows)))

    def dealt(table: DataFrame, own: str, parts: int, other: str, other_parts: int) -> DataFrame:
        return table.select(
            "id", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_parts - 1).cast("long"))).alias(other),
        ).repartition(across * down, "tile_q", "tile_c").groupBy("tile_q", "tile_c")

    found = (dealt(different, "tile_q", across, "tile_c", down)
             .cogroup(dealt(candidates, "tile_c", down, "tile_q", across))
             .applyInArrow(lambda left, right: _search_tile(left, right, k + 1), "id long, vec_id long, score long"))
    order = [F.desc("score"), F.asc("vec_id")]
    best = saved(found.withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy(*order)))
                 .filter(F.col("place") <= k + 1).join(different, "id").select("vector", "vec_id", "score"), "best")
    hits = asked.join(best, "vector").filter(F.col("id") != F.col("vec_id"))
    return hits.select(F.col("id").alias("query_id"), F.row_number().over(Window.partitionBy("id").orderBy(*order)).alias("rank"),
                       "vec_id", "score").filter(F.col("rank") <= k)


def _one_per_id(rows: DataFrame) -> DataFrame:
    return rows.select("id", "vector").dropna().groupBy("id").agg(F.max("vector").alias("vector"))


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    q, x = _matrix(queries["vector"]), _matrix(candidates["vector"])
    width = max(q.shape[1], x.shape[1])
    q, x = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (q, x))
    ids = candidates["id"].to_numpy()
    rows = [(at + row, col, score) for at in range(0, len(q), 64) for row, col, score in [search(q[at:at + 64], x, ids, k)]]
    row, col, score = (np.concatenate([r[i] for r in rows]) if rows else np.zeros(0, np.int64) for i in range(3))
    return pa.table({"id": queries["id"].to_numpy()[row], "vec_id": ids[col], "score": score})


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """One row for each vector, shorter ones padded with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def search(queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, candidate, product) of the ``k`` best candidates of each query, ties to the smaller id.

    A candidate goes as soon as no query can have it among its best; ``left`` holds the others' places.
    """
    k, left = min(k, len(candidates)), np.arange(len(candidates))
    if not k or not len(queries):
        return (np.zeros(0, np.int64),) * 3
    levels = list(zip(segment_statistics(queries), segment_statistics(candidates)))
    longest = float(np.sqrt((levels[0][0] ** 2).sum(axis=1).max() * (levels[0][1] ** 2).sum(axis=1).max()))
    slack = 1e-9 * (1 + longest)  # rounding must not push a bound below the product that it bounds
    bound = levels[0][0] @ levels[0][1].T
    likely = np.argpartition(-bound, k - 1, axis=1)[:, :k]
    least = np.einsum("qd,qkd->qk", queries, candidates[likely]).min(axis=1, keepdims=True)
    for q, x in levels:
        left = left[(q @ x[left].T + slack >= least).any(axis=0)]
    exact = float if longest < 2 ** 53 else np.int64  # whole numbers up to there have a float of their own
    score = queries.astype(exact) @ candidates[left].astype(exact).T
    row, col = np.nonzero(score >= np.partition(score, len(left) - k, axis=1)[:, len(left) - k, None])
    score, col = score[row, col].astype(np.int64), left[col]
    order = np.lexsort((ids[col], -score, row))
    row, col, score = row[order], col[order], score[order]
    best = np.arange(len(row)) - np.searchsorted(row, np.arange(len(queries)))[row] < k
    return row[best], col[best], score[best]


def segment_statistics(vectors: np.ndarray, segments: tuple[int, ...] = (4, 16, 32)) -> Iterator[np.ndarray]:
    """For each number of segments, coarse to fine, the scaled means and deviations of every vector.

    The squared distance of two such rows is at most that of their vectors, and each row is as long as its
    vector, so the product of two rows is at least that of their vectors.
    """
    for n in segments:
        size = max(1, -(-vectors.shape[1] // n))
        parts = np.pad(vectors, ((0, 0), (0, size * n - vectors.shape[1]))).reshape(len(vectors), n, size).astype(float)
        mean = parts.mean(axis=2)
        yield np.hstack([mean * np.sqrt(size), np.sqrt(((parts - mean[:, :, None]) ** 2).sum(axis=2))])
