"""The vector search against products with every vector, on made-up vectors."""

import numpy as np

from carepulse.llm import vector_search

SCHEMA = "id long, vector array<long>, score long"  # the last clashes with a result column


def rows_of(vectors, start=0):
    return [(start + i, v if v is None else [int(x) for x in v], 0) for i, v in enumerate(vectors)]


def best(rows, queries, k):
    def product(a, b):
        return sum(x * y for x, y in zip(a, b))

    out = set()
    for i, q, _ in queries:
        scores = sorted((-product(q, v), j) for j, v, _ in rows if v is not None and j != i)[:k] if q is not None else []
        out |= {(i, place + 1, j, -score) for place, (score, j) in enumerate(scores)}
    return out


def test_best_products(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(0, 60, (5, 24))
    vectors = [c + draw.normal(0, 20, 24) for c in centres for _ in range(60)]
    vectors += [vectors[0]] * 40 + [np.zeros(24)] * 3 + [None] + [vectors[5][:7], [], [10 ** 8] * 24]
    rows = rows_of(vectors)
    queries = rows[::6]
    frame = spark.createDataFrame(rows + rows[:3] + [(None, [1, 2], 0)], SCHEMA).repartition(3)
    asked = spark.createDataFrame(queries, SCHEMA)
    for size in (16, 10_000):
        got = vector_search.top_matches(frame, asked, 5, query_rows=size, candidate_rows=4 * size)
        got = list(map(tuple, got.collect()))
        assert len(got) == len(set(got)) and set(got) == best(rows, queries, 5)


def test_few_and_no_vectors(spark):
    rows = rows_of([[1, 2], [3, -4], [5, 6]])
    frame = spark.createDataFrame(rows, SCHEMA)
    assert set(map(tuple, vector_search.top_matches(frame, frame, 5).collect())) == best(rows, rows, 5)
    assert vector_search.top_matches(frame.limit(0), frame.limit(0)).count() == 0


def test_bounds_hold_at_every_resolution():
    draw = np.random.default_rng(5)
    a, b = draw.integers(-200, 200, (2, 50, 61))
    for q, x in zip(vector_search.segment_statistics(a), vector_search.segment_statistics(b)):
        assert (q @ x.T >= a @ b.T - 1e-6).all()
        assert np.allclose((q ** 2).sum(axis=1), (a ** 2).sum(axis=1))
