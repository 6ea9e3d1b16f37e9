"""Segments: planted groups are found, few distinct rows are their own segments, real rows lie in the nearest one."""

from __future__ import annotations

import os

import numpy as np

from cellframe.operators.segments import segments, standard_points
from cellframe.plans import calls


def test_planted_groups_are_found(spark):
    rows = [(f"p{g}-{i}", 100.0 * (g % 4) + i % 3, None if g < 4 else 900 + i % 2, 7) for g in range(8) for i in range(20)]
    got = segments(spark.createDataFrame(rows, "phone string, a double, b long, constant int"), "phone").toPandas()
    groups = got.groupby(got.phone.str[:2]).segment.agg(["nunique", "first"])
    assert (groups["nunique"] == 1).all() and groups["first"].nunique() == 8


def test_few_distinct_rows(spark):
    rows = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 2.0), ("d", None)], "phone string, x double")
    got = {r.phone: (r.segment, r.distance) for r in segments(rows, "phone").collect()}
    assert got["a"] == got["b"] and len(set(got.values())) == 3 and {d for _, d in got.values()} == {0.0}
    assert segments(rows.limit(0), "phone").count() == 0


def test_subscribers_lie_in_their_nearest_segment(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    found = calls.subscriber_segments(spark, base).toPandas().set_index("phone")
    points = standard_points(calls.subscriber_call_features(spark, base), "phone").toPandas().set_index("phone").point
    assert found.index.is_unique and set(found.index) == set(points.index) and set(found.segment) == set(range(8))
    x = np.stack(points.loc[found.index])
    centres = np.stack([x[found.segment == s].mean(axis=0) for s in range(8)])
    to_all = np.linalg.norm(x[:, None] - centres, axis=2)
    own = to_all[np.arange(len(x)), found.segment]
    assert (to_all.min(axis=1) < own - 1e-9).sum() <= max(1, len(x) // 100)
    assert np.allclose(own, found.distance, rtol=0.01, atol=1e-6)
