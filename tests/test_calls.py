"""Call and roaming jobs against the SQL statements of their results, plus hand-computed cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cellframe.operators import calls as ops
from cellframe.operators import roaming as rops
from cellframe.plans import calls as P
from compare import assert_same, duck

PAIRS = [
    ("canonical_calls", P.CANONICAL_CALLS_SQL),
    ("active_subscribers", P.ACTIVE_SUBSCRIBERS_SQL),
    ("classify_numbers", P.CLASSIFY_NUMBERS_SQL),
    ("home_subscribers", P.HOME_SUBSCRIBERS_SQL),
    ("scan_trailing_days", P.SCAN_TRAILING_DAYS_SQL),
    ("subscriber_case_extract", P.SUBSCRIBER_CASE_EXTRACT_SQL),
    ("scan_slice", P.SCAN_SLICE_SQL),
    ("call_volume", P.CALL_VOLUME_SQL),
    ("call_outcomes", P.CALL_OUTCOMES_SQL),
    ("peer_class_mix", P.PEER_CLASS_MIX_SQL),
    ("peer_diversity", P.PEER_DIVERSITY_SQL),
    ("location_footprint", P.LOCATION_FOOTPRINT_SQL),
    ("usual_values", P.USUAL_VALUES_SQL),
    ("daily_activity", P.DAILY_ACTIVITY_SQL),
    ("rapid_redials", P.RAPID_REDIALS_SQL),
    ("canonical_roaming", P.CANONICAL_ROAMING_SQL),
    ("roaming_call_volume", P.ROAMING_CALL_VOLUME_SQL),
    ("destination_cities", P.DESTINATION_CITIES_SQL),
    ("watchlist_hits", P.WATCHLIST_HITS_SQL),
]


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql(spark, sf, name, sql):
    assert_same(getattr(P, name)(spark, sf), duck(sf), sql)


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(P, name)(spark, odd), duck(odd), sql)


def _calls(spark, rows):
    schema = "phone string, peer string, direction string, start_ts timestamp, end_ts timestamp, duration_ms bigint, day date"
    return spark.createDataFrame(rows, schema)


def test_number_classes(spark):
    df = spark.createDataFrame([("13800000002",), ("025-00000007",), ("950000",), ("10010",), (None,), (" 13800000002",)], "rphone string")
    got = {r["number"]: r["class"] for r in ops.classify_numbers(df).collect()}
    assert got == {"13800000002": "m", "025-00000007": "f", "950000": "f", "10010": "o", None: "o", " 13800000002": "o"}


def test_short_call_buckets(spark):
    t = dt.datetime(2024, 1, 30, 8)
    rows = [("13800000001", "13800000002", "out", t, t, d, dt.date(2024, 1, 30)) for d in (0, 2000, 2001, 10000, 10001)]
    r = ops.call_volume(_calls(spark, rows)).collect()[0]
    assert (r["dura_2s"], r["dura_3to10s"]) == (1, 2)
    roam = _calls(spark, rows).withColumnRenamed("duration_ms", "duration_s")
    roam = roam.withColumn("duration_s", F.col("duration_s") / 1000)
    r2 = rops.roaming_call_volume(roam.withColumn("duration_s", F.col("duration_s").cast("bigint"))).collect()[0]
    assert r2["dura_2s"] == 3  # 0, 2 and 2 seconds (2001 ms truncates to 2)


def test_peer_spread(spark):
    t = dt.datetime(2024, 1, 30, 8)
    rows = [("13800000001", p, "out", t, t, 1, dt.date(2024, 1, 30)) for p in ("a", "a", "a", "b")]
    r = ops.peer_diversity(_calls(spark, rows)).collect()[0]
    assert r["opp_phone_sum"] == 2 and r["call_per_phone"] == 2.0 and r["opp_phone_std"] == 1.0


def test_idle_days_count_as_zero(spark):
    rows = [("13800000001", "x", "out", dt.datetime(2024, 1, 29, h), dt.datetime(2024, 1, 29, h), 1, dt.date(2024, 1, 29)) for h in (8, 9, 10)]
    rows.append(("13800000001", "x", "out", dt.datetime(2024, 1, 30, 8), dt.datetime(2024, 1, 30, 8), 1, dt.date(2024, 1, 30)))
    r = ops.daily_activity(_calls(spark, rows), days=4).collect()[0]
    assert (r["call_max"], r["call_min"], r["active_rate"]) == (3, 0, 0.5)
    assert abs(r["call_std"] - 1.5 ** 0.5) < 1e-12
    assert r["worktime_sum"] == 2.0


def test_redial_gaps(spark):
    base = dt.datetime(2024, 1, 30, 8)
    ends = [base]
    starts = [base - dt.timedelta(seconds=10)]
    # gaps of 119 s, 120 s and -5 s after each previous end
    s, e = base, base
    for gap, length in ((119, 30), (120, 30), (-5, 30)):
        s = e + dt.timedelta(seconds=gap)
        e = s + dt.timedelta(seconds=length)
        starts.append(s)
        ends.append(e)
    rows = [("13800000001", "x", "out", a, b, 1, dt.date(2024, 1, 30)) for a, b in zip(starts, ends)]
    assert ops.rapid_redials(_calls(spark, rows)).collect()[0]["call_gap_less2m"] == 2


def test_redials_across_buckets_equal_plain_window(spark, sf):
    """The bucketed neighbour equals a single per-phone window."""
    from pyspark.sql import Window

    out = P._out(P._window_calls(spark, sf, P.AS_OF, P.DAYS)).where("start_ts is not null and end_ts is not null")
    w = Window.partitionBy("phone").orderBy("start_ts", "end_ts")
    plain = out.withColumn("prev_end_ts", F.lag("end_ts").over(w))
    gap = F.unix_seconds("start_ts") - F.unix_seconds("prev_end_ts")
    want = plain.groupBy("phone").agg(F.count_if(gap < 120).alias("k"))
    got = ops.rapid_redials(out).withColumnRenamed("call_gap_less2m", "k")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_call_features_shape(spark, sf):
    df = P.subscriber_call_features(spark, sf)
    assert len(df.columns) == 88
    assert df.columns[0] == "phone" and df.columns[-1] == "called_per_call"
    rows = df.collect()
    assert rows and all(r["call_sum"] > 0 for r in rows)
    # The feature table equals its blocks computed on their own.
    vol = {r["phone"]: tuple(r) for r in P.call_volume(spark, sf).collect()}
    for r in rows:
        assert tuple(r[c] for c in P.call_volume(spark, sf).columns) == vol[r["phone"]]
        break


def test_roaming_features_have_active_rows(spark, sf):
    rows = P.roaming_call_features(spark, sf).collect()
    assert rows and all(r["call_sum"] > 0 for r in rows)


def test_backfill_writes_one_partition_per_day_and_reruns_in_place(spark, sf, scratch_dir):
    import os

    out = os.path.join(scratch_dir, "features")
    first = P.daily_feature_backfill(spark, sf, start="2024-01-29", end="2024-01-30", output=out)
    n = first.count()
    P.daily_feature_backfill(spark, sf, start="2024-01-29", end="2024-01-30", output=out)
    back = spark.read.parquet(out)
    assert back.count() == n
    assert sorted(r[0] for r in back.select(F.col("as_of").cast("string")).distinct().collect()) == [
        "2024-01-29", "2024-01-30"]
    single = P.subscriber_call_features(spark, sf, as_of="2024-01-30")
    day = back.where("as_of = '2024-01-30'").drop("as_of").select(*single.columns)
    assert sorted(map(tuple, day.collect()), key=repr) == sorted(map(tuple, single.collect()), key=repr)


def test_redials_do_not_depend_on_bucket_size(spark, sf):
    out = P._out(P._window_calls(spark, sf, P.AS_OF, P.DAYS))
    hourly = sorted(map(tuple, ops.rapid_redials(out, bucket="hour").collect()))
    minutely = sorted(map(tuple, ops.rapid_redials(out, bucket="minute").collect()))
    daily = sorted(map(tuple, ops.rapid_redials(out, bucket="day").collect()))
    assert hourly == minutely == daily


def test_canonical_call_rules(spark):
    cols = ops.RAW_CALL_COLUMNS
    base = {c: None for c in cols}

    def row(**kw):
        r = dict(base, day="20240130", minute="0815", **kw)
        return tuple(r[c] for c in cols)

    # Made-up signalling rows.
    raw = spark.createDataFrame([
        row(phone="13800000001", subevttype="65536", starttime="2024-01-30 08:15:00-000001", talklen=""),
        row(phone="NULL", subevttype="65536"),
        row(phone="", subevttype="65538"),
        row(phone="10010123", subevttype="65538", talklen="5"),
        row(phone="10010123", subevttype="65536", starttime="2024-01-30 08:15:00", talklen="12x"),
        row(phone="13800000002", subevttype="65540"),
    ], ", ".join(f"{c} string" for c in cols))
    got = {(r["phone"], r["direction"]): r for r in ops.canonical_calls(raw).collect()}
    assert set(got) == {("13800000001", "out"), ("10010123", "out")}
    first = got[("13800000001", "out")]
    assert first["duration_ms"] == 0 and first["start_ts"] == dt.datetime(2024, 1, 30, 8, 15, 0, 1)
    assert first["day"] == dt.date(2024, 1, 30)
    service = got[("10010123", "out")]
    assert service["start_ts"] is None and service["duration_ms"] == 0


def test_equal_working_spans_on_all_days_do_not_deviate(spark):
    days = [f"2024-01-{d:02d}" for d in range(1, 16)]
    rows = [("p", d, f"{d} {t}") for d in days for t in ("08:00:00", "15:18:00")]
    calls = spark.createDataFrame(rows, "phone string, day string, start_ts string").selectExpr("phone", "date(day) day", "timestamp(start_ts) start_ts")
    assert ops.daily_activity(calls, 15).first().worktime_std < 1e-12


def test_feature_exports_are_stored_by_day_and_equal_their_blocks(spark, odd, scratch_dir):
    for job, width, blocks in [
        (P.subscriber_call_features, 88, [P.call_volume, P.call_outcomes, P.daily_activity, P.rapid_redials]),
        (P.roaming_call_features, 66, [P.roaming_call_volume, P.destination_cities]),
    ]:
        folder = os.path.join(scratch_dir, job.__name__)
        for _ in range(2):
            features = job(spark, odd, output=folder)
        stored = spark.read.parquet(folder).drop("as_of")
        assert stored.columns == features.columns and len(stored.columns) == width
        want = {r.phone: r.asDict() for r in features.collect()}
        assert {r.phone: r.asDict() for r in stored.collect()} == want and stored.count() == len(want) > 0
        for block in blocks:
            rows = {r.phone: r.asDict() for r in block(spark, odd).collect()}
            shared = [c for c in next(iter(rows.values())) if c in stored.columns]
            assert len(shared) > 1
            for phone, row in want.items():
                if phone in rows:
                    assert [row[c] for c in shared] == pytest.approx([rows[phone][c] for c in shared], nan_ok=True), block
