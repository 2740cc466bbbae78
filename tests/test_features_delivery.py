"""Splits, indices, one-hot vectors and the delivery models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adplan.operators.metrics import classification_metrics, regression_metrics
from adplan.plans import features


def test_split_share_is_about_a_fifth(spark, odd):
    marks = features.split_interactions(spark, odd)
    share = marks.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert 0.15 < share < 0.25


def test_dense_index_is_stable_under_repartitioning(spark):
    from adplan.operators.indexing import dense_index

    rows = [(f"id{i:03d}", i % 7) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, w bigint")
    a = {r.id: r.idx for r in dense_index(df.repartition(1), "id", "w").collect()}
    b = {r.id: r.idx for r in dense_index(df.repartition(13), "id", "w").collect()}
    assert a == b
    assert sorted(a.values()) == list(range(300))
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [a[r[0]] for r in expected] == list(range(300))


def _newton_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Minimise 0.5 w^2 + sum(log(1 + exp(c + w x)) - y (c + w x)) by Newton steps."""
    c = w = 0.0
    for _ in range(100):
        z = c + w * x
        p = 1.0 / (1.0 + np.exp(-z))
        g = np.array([np.sum(p - y), np.sum((p - y) * x) + w])
        s = p * (1 - p)
        h = np.array([[np.sum(s), np.sum(s * x)], [np.sum(s * x), np.sum(s * x * x) + 1.0]])
        step = np.linalg.solve(h, g)
        c, w = c - step[0], w - step[1]
        if np.max(np.abs(step)) < 1e-13:
            break
    return c, w


def test_classification_metrics_hand_case(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0), (1.0, 0.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0)], "y double, prediction double"
    )
    m = classification_metrics(df).first()
    assert (m.n_test, m.accuracy, m.precision) == (5, 40.0, 0.5)
    assert m.recall == pytest.approx(1 / 3)
    none_predicted = classification_metrics(df.withColumn("prediction", F.lit(0.0))).first()
    assert none_predicted.precision == 0.0
    empty = classification_metrics(df.limit(0)).first()
    assert empty.n_test == 0 and empty.accuracy is None and empty.precision is None and empty.recall is None


def test_regression_metrics_hand_case(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 3.0)], "y double, raw_prediction double")
    m = regression_metrics(df).first()
    assert (m.n_test, m.mse, m.mse_x100) == (2, 0.625, 62.5)
    assert regression_metrics(df.limit(0)).first().mse is None


def test_grouped_dense_index_numbers_each_group_from_zero(spark):
    from adplan.operators.indexing import dense_index

    rows = [("a", f"id{i:03d}", i % 5) for i in range(120)] + [("b", f"k{i:02d}", i % 3) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, id string, w bigint")
    got = {}
    for parts in (1, 7):
        got[parts] = {(r.g, r.id): r.idx for r in dense_index(df.repartition(parts), "id", "w", group_col="g").collect()}
    assert got[1] == got[7]
    for g in ("a", "b"):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        assert [got[1][(g, r[1])] for r in members] == list(range(len(members)))
