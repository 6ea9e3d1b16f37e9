"""Rail-trip steps against the SQL statements of their results, plus hand-computed cases for speeds, matching and votes."""

from __future__ import annotations

import datetime as dt

import pytest

from cellframe.operators import mobility as mob
from cellframe.plans import mobility as M
from compare import assert_same, duck

NAMES = [
    "complete_samples", "distinct_samples", "attach_distance", "hop_speeds", "fast_movers", "cohort_samples",
    "station_visits", "classify_visits", "split_turnarounds", "rail_line_load",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf, name):
    assert_same(getattr(M, name)(spark, sf), duck(sf), getattr(M, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["attach_distance", "station_visits", "classify_visits"])
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(M, name)(spark, odd), duck(odd), getattr(M, name.upper() + "_SQL"))


def test_speed_cases(spark):
    rows = [(25.0, 300), (25.0, 299), (40.0, 300), (None, 600)]
    pairs = spark.createDataFrame(rows, "km double, gap_s bigint")
    assert [r["kmh"] for r in mob.hop_speeds(pairs).collect()] == [300.0, 0.0, 0.0, 0.0]


def _classified(spark, rows):
    schema = ("msisdn string, day date, visit_no int, station string, stationnum string, ps timestamp, "
              "pe timestamp, ss timestamp, se timestamp, kind string, dir_in string, dir_out string")
    return spark.createDataFrame(rows, schema)


def _timetable(spark, rows):
    schema = ("direction string, traincodel string, traincodes string, stationnum string, stationname string, "
              "arrive_time string, leave_time string, stay_duration string, day string")
    return spark.createDataFrame(rows, schema)


def test_probe_across_midnight_matches_only_inside(spark):
    probes = spark.createDataFrame(
        [("r", dt.date(2024, 1, 1), 2, "甲城东", "arrive", dt.datetime(2024, 1, 1, 23, 55), dt.datetime(2024, 1, 2, 0, 5), "P")],
        "msisdn string, day date, visit_no int, station3 string, event string, p_start timestamp, p_end timestamp, direction string",
    )
    tt = _timetable(spark, [("P", "G1", "G1", "3", "甲城东", "00:02", "00:04", "2", "20240101"),
                            ("P", "G2", "G2", "3", "甲城东", "12:00", "12:02", "2", "20240101"),
                            ("N", "G3", "G3", "3", "甲城东", "00:03", "00:05", "2", "20240101")])
    got = [r["train"] for r in mob.match_timetable(probes, tt).collect()]
    assert got == ["G1"]


def test_votes_pick_top_train_with_share(spark):
    t = dt.datetime(2024, 1, 1, 8)
    visits = _classified(spark, [
        ("r", dt.date(2024, 1, 1), 1, "甲城东站", "1", t, t, None, None, "start", None, "P"),
        ("r", dt.date(2024, 1, 1), 2, "乙城西站", "2", t, t, None, None, "end", "P", None),
    ])
    votes = spark.createDataFrame([("r", dt.date(2024, 1, 1), "P", g) for g in ("G1", "G1", "G2")],
                                  "msisdn string, day date, direction string, train string")
    trip = mob.rail_trips(visits, votes).collect()[0]
    assert trip["train"] == "G1" and abs(trip["possibility"] - 2 / 3) < 1e-12
    assert (trip["start_station"], trip["end_station"]) == ("甲城东站", "乙城西站")


def test_reversal_serves_both_directions(spark):
    t = dt.datetime(2024, 1, 1, 8)
    visits = _classified(spark, [("r", dt.date(2024, 1, 1), 2, "甲城东站", "3", t, t, None, None, "middle", "P", "N")])
    assert sorted(r["direction"] for r in mob.split_turnarounds(visits).collect()) == ["N", "P"]


def test_trips_end_to_end(spark, sf):
    trips = M.rail_trips(spark, sf).collect()
    assert trips
    assert all(r["n_visits"] >= 2 for r in trips)
    assert all((r["train"] is None) == (r["votes"] == 0) for r in trips)


def test_probe_cases(spark):
    def t(h, m):
        return dt.datetime(2024, 1, 1, h, m)

    rows = [
        # middle visit, neither end inside: arrive [ps, se] and leave [ss, pe]
        ("r", dt.date(2024, 1, 1), 2, "甲城东站", "3", t(8, 0), t(8, 30), t(8, 5), t(8, 25), "middle", "P", "P"),
        # transfer, neither end inside: arrive [ps, ss] (10 min) but not leave [se, pe] (30 min)
        ("r", dt.date(2024, 1, 1), 3, "乙城西站", "4", t(9, 0), t(10, 40), t(9, 10), t(10, 10), "transfer", "P", "N"),
        # a border name probes nothing
        ("r", dt.date(2024, 1, 1), 4, "甲省乙省", "5", t(11, 0), t(11, 30), t(11, 5), t(11, 25), "middle", "N", "N"),
    ]
    got = sorted(
        (r["visit_no"], r["event"], r["p_start"], r["p_end"], r["direction"])
        for r in mob.visit_probes(_classified(spark, rows)).collect()
    )
    assert got == [
        (2, "arrive", t(8, 0), t(8, 25), "P"),
        (2, "leave", t(8, 5), t(8, 30), "P"),
        (3, "arrive", t(9, 0), t(9, 10), "P"),
    ]
