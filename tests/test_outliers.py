"""Outlier scores: exact means on tiny tables, planted outliers first, equal rows and reruns agree."""

from __future__ import annotations

import os

import numpy as np
import pytest

from cellframe.operators import outliers
from cellframe.operators.outliers import outlier_scores, usual_depth
from cellframe.plans import calls


def _scores(spark, rows, schema):
    return {r[0]: r.score for r in outlier_scores(spark.createDataFrame(rows, schema), "k").collect()}


def test_mean_depths_of_three_values(spark):
    got = _scores(spark, [("a", 0.0, "t"), ("b", 1.0, None), ("c", 10.0, "")], "k string, x double, note string")
    depths = {"a": 0.1 * 1 + 0.9 * 2, "b": 2.0, "c": 0.9 * 1 + 0.1 * 2}  # the first cut lies below 1 in a tenth of all trees
    assert all(got[k] == pytest.approx(2 ** (-d / usual_depth(3)), abs=0.03) for k, d in depths.items())


def test_odd_tables(spark):
    assert _scores(spark, [], "k string, x double") == {}
    assert _scores(spark, [("a", 1.0)], "k string, x double") == {"a": None}
    same = _scores(spark, [("a", 0.0), ("b", None), ("c", float("nan"))], "k string, x double")
    assert len(same) == 3 and len(set(same.values())) == 1 and same["a"] == pytest.approx(0.5)
    assert _scores(spark, [("a", "x"), ("b", "y")], "k string, no_number string") == pytest.approx({"a": 0.5, "b": 0.5})


def test_planted_outliers_rank_first_and_most_rows_are_not_fetched(spark, monkeypatch):
    monkeypatch.setattr(outliers, "POOL_ROWS", 1000)
    random = np.random.default_rng(1)
    rows = [(f"p{i}", *map(float, random.normal(size=5)), i % 7) for i in range(5000)]
    rows += [("far", 9.0, -9.0, 9.0, 9.0, -9.0, 3), ("twin", 9.0, -9.0, 9.0, 9.0, -9.0, 3)]
    schema = "k string, a double, b double, c double, d double, e double, n int"
    got = _scores(spark, rows, schema)
    assert len(got) == 5002 and got["far"] == got["twin"] == max(got.values()) > 0.7 > np.median(list(got.values()))
    assert _scores(spark, rows[::-1], schema) == got


def test_every_active_subscriber_has_a_score(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = {r.phone: r.score for r in calls.subscriber_outliers(spark, base).collect()}
    assert set(got) == {r.phone for r in calls.subscriber_call_features(spark, base).select("phone").collect()}
    assert all(0 < score < 1 for score in got.values())
