"""Metric decoding and rollups against the SQL statements of their results, plus hand cases and the cascade law."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from cellframe.streaming import metrics as m


def _decoded(spark, rows):
    schema = "device_id decimal(20,0), tag decimal(20,0), event_ts timestamp, value double, received_at timestamp"
    return spark.createDataFrame([(Decimal(d), Decimal(t), *rest) for d, t, *rest in rows], schema)


def test_decode_rejects_and_defaults(spark):
    # Made-up messages for the test, including malformed ones.
    lines = [
        '{"deviceId": "18446744073709551615", "tag": 7, "time": "1704067200", "value": "1.5"}',
        '{"deviceId": 1, "tag": 7, "time": 1704067200}',
        '{"deviceId": 1, "time": 1704067200, "value": 2}',
        '{"deviceId": 1.5, "tag": 7, "time": 1704067200}',
        '{"deviceId": 1, "tag": 7, "time": 17040',
    ]
    df = spark.createDataFrame([(f"p", i, dt.datetime(2024, 1, 1), x) for i, x in enumerate(lines)],
                               "path string, line_no bigint, received_at timestamp, line string")
    out = m.decode_metrics(df)
    rows = out.rows.orderBy("value").collect()
    assert [(int(r["device_id"]), r["value"], r["tag_type"]) for r in rows] == [(1, 0.0, 0), (18446744073709551615, 1.5, 0)]
    assert sorted(r["reason"] for r in out.rejects.collect()) == [
        "missing or invalid deviceId", "missing or invalid tag", "not a JSON object"]


def test_cascade_hand_case(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 1)
    rows = [(1, 1, t0, -3.0, t0), (2, 1, t0, -1.0, t0), (2, 1, t0 + dt.timedelta(minutes=10), -2.0, t0)]
    hour = m.cascade_rollup(_decoded(spark, rows)).where("grain = 'hour'").collect()[0]
    assert (hour["min_value"], hour["max_value"], hour["sum_value"], hour["n"], hour["n_devices"]) == (-3.0, -1.0, -6.0, 3, 2)


def test_local_days_split_at_16_utc(spark):
    a, b = dt.datetime(2024, 1, 1, 15, 59, 59), dt.datetime(2024, 1, 1, 16, 0, 0)
    days = m.local_day_stats(_decoded(spark, [(1, 1, a, 1.0, a), (1, 1, b, 1.0, b)])).select("day").collect()
    assert sorted(r["day"] for r in days) == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def test_emit_every_second_event(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0)
    rows = [(1, 1, t0 + dt.timedelta(seconds=i), float(i + 1), t0) for i in range(5)]
    out = m.emit_every_n(_decoded(spark, rows), n=2).orderBy("k").collect()
    assert [(r["k"], r["sum_value"]) for r in out] == [(2, 3.0), (4, 10.0)]


def test_emit_every_n_across_minute_buckets(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0)
    # Made-up rows: one window, rows spread over several minutes, a repeated device and negative values.
    rows = [(i % 3, 1, t0 + dt.timedelta(seconds=37 * i), float(5 - i), t0) for i in range(14)]
    out = m.emit_every_n(_decoded(spark, rows), n=3, bucket="1 minute").orderBy("k").collect()
    values = [float(5 - i) for i in range(14)]
    want = [(k, min(values[:k]), max(values[:k]), sum(values[:k]), min(k, 3)) for k in (3, 6, 9, 12)]
    assert [(r["k"], r["min_value"], r["max_value"], r["sum_value"], r["n_devices"]) for r in out] == want
