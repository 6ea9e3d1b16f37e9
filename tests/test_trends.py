"""Jobs over neighbouring rows and days: as-of matches, trailing windows, sessions, rankings and sketches."""

from __future__ import annotations

import datetime as dt

import pytest

from cellframe.functions.times import day_keys
from cellframe.operators.sequence import with_last_known
from cellframe.plans import calls, security
from compare import assert_same, duck


def test_last_known_state_is_carried_over(spark):
    at = lambda hour, minute=0, day=1: dt.datetime(2024, 1, day, hour, minute)
    states = spark.createDataFrame([("a", at(9), "x"), ("a", at(10), "y"), ("b", at(1), "z")], "k string, t timestamp, v string")
    times = [("a", at(8, 59)), ("a", at(9)), ("a", at(9, 59)), ("a", at(10)), ("a", at(7, 0, 20)), ("b", at(0)), ("b", at(23)), ("c", at(9)), ("a", None), (None, at(9))]
    found = with_last_known(spark.createDataFrame(times, "k string, t timestamp"), states, "k", "t", ["v"]).collect()
    assert {(x.k, x.t): x.last and x.last.v for x in found} == dict(zip(times, [None, "x", "x", "y", "y", None, "z", None, None, None], strict=True))


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_ranking_is_in_order_over_its_files(spark, request, tables, scratch_dir):
    base = request.getfixturevalue(tables)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled"))
    found = security.traffic_ranking(spark, base, f"{scratch_dir}/ranking")
    assert_same(found, duck(base), security.TRAFFIC_RANKING_SQL)
    places = found.selectExpr("_metadata.file_name as file", "position").groupBy("file").agg({"position": "min"}).collect()
    assert len(places) > 1 and [x[1] for x in sorted(places)] == sorted(x[1] for x in places)


def test_reach_is_near_the_exact_count(spark, sf, scratch_dir):
    want = {(x[0], x[1]): x[2:] for x in duck(sf).execute(calls.PEER_REACH_TREND_SQL).fetchall()}
    folder = f"{scratch_dir}/summaries"
    calls.update_peer_summaries(spark, sf, day_keys("2024-01-29", 29), folder)
    calls.update_peer_summaries(spark, sf, ["20240130"], folder)  # a later day is added on its own
    for summaries in (None, folder):
        found = {(x.phone, x.as_of): (x.calls, x.peers) for x in calls.peer_reach_trend(spark, sf, summaries=summaries).collect()}
        assert found.keys() == want.keys() and all(found[k][0] == want[k][0] for k in want)
        off = [abs(found[k][1] - want[k][1]) / max(want[k][1], 20) for k in want]
        assert max(off) <= 0.15 and sum(x > 0.05 for x in off) <= 0.01 * len(off)


def test_percentiles_are_near_the_exact_ranks(spark, sf):
    totals: dict[int, list] = {}
    for hour, total in duck(sf).execute(f"WITH {security._TRAFFIC_ROWS} SELECT hour, total FROM r WHERE day IN ({security._HISTORY_DAYS_SQL}) AND hour IS NOT NULL").fetchall():
        totals.setdefault(hour, []).append(total)
    found = security.traffic_percentiles(spark, sf).collect()
    assert {x.hour: x.n for x in found} == {k: len(v) for k, v in totals.items()}
    for row in found:
        for p, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            own = totals[row.hour]
            assert sum(x < value for x in own) <= (p + 0.005) * len(own) and sum(x <= value for x in own) >= (p - 0.005) * len(own)
