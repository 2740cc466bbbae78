"""Clustering and nearest neighbours of invented vectors against brute force."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adplan.llm import clustering, neighbours

SCHEMA = "vec_id long, embedding array<float>"


def invented(n: int, groups: int = 7) -> list[tuple]:
    """Vectors around a few centres, with whole groups of equal ones."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(groups, 64))
    vectors = centres[draw.integers(groups, size=n)] + draw.normal(size=(n, 64)) / 3
    vectors[n // 2 : n // 2 + n // 4] = vectors[0]
    return [(7 * i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]


ODD = [(-1, None), (-2, []), (-3, [1.0] * 63), (-4, [1.0] * 63 + [None]), (-5, [math.nan] + [1.0] * 63), (-6, [math.inf] + [1.0] * 63)]


def table(spark, rows: list[tuple]):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumns({c: F.lit("x") for c in ("cluster", "distance", "block", "chunk", "rank", "score", "cell", "lists")})


def lloyd(rows: list[tuple], clusters: int = 40, rounds: int = 5) -> set:
    ids = [r[0] for r in rows]
    x = np.floor(256 * np.array([r[1] for r in rows], np.float64)).astype(int)
    centroids = x[sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:clusters]]
    for left in range(rounds, -1, -1):
        distances = np.stack([((x - c) ** 2).sum(1) for c in centroids], 1)
        own = distances.argmin(1)
        if left:
            centroids = np.array([x[own == j].sum(0) // (own == j).sum() if (own == j).any() else c for j, c in enumerate(centroids)])
    least = distances.min(1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return {(ids[i], own[i], least[i], least[own == own[i]].sum(), least.sum(), digest[own[i]]) for i in range(len(x))}


@pytest.mark.parametrize("n", [1, 12, 400])
def test_clusters_equal_plain_lloyd(spark, n):
    rows = invented(n)
    got = clustering.cluster(table(spark, rows + ODD).repartition(5)).collect()
    assert len(got) == n and set(map(tuple, got)) == lloyd(rows)


def test_no_usable_vectors(spark):
    assert clustering.cluster(table(spark, ODD)).count() == 0
    odd = table(spark, ODD + [(-7, [0.0] * 64)])
    assert neighbours.nearest(odd, odd).count() == 0


def brute_force(rows: list[tuple], queries: list[tuple], k: int = 10) -> dict:
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    found = {}
    for own, vector in queries:
        distance = np.where(ids == own, np.inf, np.sqrt(((x - vector) ** 2).sum(1)))
        found[own] = [(ids[i], distance[i]) for i in np.lexsort((ids, distance))[: min(k, len(ids) - 1)]]
    return found


def neighbours_by_query(rows) -> dict:
    found: dict = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert len(found[r["query_id"]]) == r["rank"]
    return found


@pytest.mark.parametrize("n", [2, 9, 100])
def test_few_vectors_are_searched_exactly(spark, n):
    rows = invented(n)
    df = table(spark, rows + ODD + rows[:1])
    got = neighbours_by_query(neighbours.nearest(df, df).collect())
    want = brute_force(rows, rows)
    assert {q: [i for i, _ in x] for q, x in got.items()} == {q: [i for i, _ in x] for q, x in want.items()}
    assert all(a[1] == pytest.approx(b[1], abs=1e-12) for q in want for a, b in zip(got[q], want[q], strict=True))


def test_most_neighbours_are_found_in_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHELF_ROWS", 500)
    rows = invented(6000)
    df = table(spark, rows)
    queries = rows[::100]
    got = neighbours_by_query(neighbours.nearest(df, df.where("vec_id % 700 = 0")).collect())
    want = brute_force(rows, queries)
    assert got.keys() == want.keys() and all(len(x) == 10 for x in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 10 * len(want)
