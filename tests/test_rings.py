"""People tied together: groups of shared handsets, and riders who travel together."""

from __future__ import annotations

import datetime as dt

import pytest

from cellframe.operators.devices import device_groups, device_uses
from cellframe.operators.mobility import travel_companions
from cellframe.plans import calls, mobility
from compare import assert_same, duck


@pytest.mark.parametrize("tables", ["sf", "odd"])
@pytest.mark.parametrize("jobs,name", [(calls, "shared_device_groups"), (mobility, "travel_companions")])
def test_matches_sql(spark, request, tables, jobs, name):
    base = request.getfixturevalue(tables)
    assert_same(getattr(jobs, name)(spark, base), duck(base), getattr(jobs, name.upper() + "_SQL"))


def test_groups_reach_over_chains_and_busy_devices(spark):
    chain = [(f"c{i:02}", f"d{i + j}") for i in range(40) for j in (0, 1)]
    busy = [(f"b{i:03}", "hot") for i in range(300)] + [("b007", "own")]
    rows = chain + busy * 2 + [("alone", "x"), (None, "hot"), ("none", None)]
    got = {r.phone: tuple(r)[1:] for r in device_groups(spark.createDataFrame(rows, "phone string, device string")).collect()}
    want = {f"c{i:02}": ("c00", 40, 41, 2) for i in range(40)} | {f"b{i:03}": ("b000", 300, 2, 1) for i in range(300)}
    assert got == want | {"b007": ("b000", 300, 2, 2), "alone": ("alone", 1, 1, 1)}


def test_only_imeis_of_digits_name_devices(spark):
    imeis = ["12345678901234", "12345678901234567", "1234567890123", "1234567890123\n", "1234567890123x", "", None, "١٢٣٤٥٦٧٨٩٠١٢٣٤"]
    rows = spark.createDataFrame(list(enumerate(imeis)), "phone int, imei string")
    assert {(r.phone, r.device) for r in device_uses(rows).collect()} == {(0, "12345678901234"), (1, "12345678901234")}


def test_companions_share_stays_at_two_stations(spark):
    at = lambda hour, minute: dt.datetime(2024, 1, 1, hour, minute)
    rows = [
        ("a", "x", at(9, 0), at(9, 10)), ("b", "x", at(9, 10), at(9, 30)),  # they touch at 9:10
        ("a", "y", at(10, 0), at(13, 0)), ("b", "y", at(12, 0), at(12, 5)), ("b", "y", at(12, 30), at(12, 40)),
        ("c", "x", at(9, 11), at(9, 12)), ("c", "y", at(13, 1), at(13, 2)),  # meets b only, at one station
        ("d", "y", at(12, 0), at(12, 5)), ("d", "x", at(9, 10), at(9, 10)),  # arrives with b both times
    ]
    visits = spark.createDataFrame([(dt.date(2024, 1, 1), *r) for r in rows], "day date, msisdn string, station string, ps timestamp, pe timestamp")
    got = {tuple(r)[1:] for r in travel_companions(visits).collect()}
    assert got == {("a", "b", 2, at(9, 10), at(12, 30)), ("a", "d", 2, at(9, 10), at(12, 0)), ("b", "d", 2, at(9, 10), at(12, 0))}
    assert travel_companions(visits.limit(0)).count() == 0
