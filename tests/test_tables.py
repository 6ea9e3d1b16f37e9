"""Registry, inventory, counting and lineage jobs: SQL statements of their results, a brute-force walk and table laws."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellframe.operators import tables as tb
from cellframe.plans import lineage as L
from cellframe.plans import prepare as PR
from cellframe.plans import tables as T
from cellframe.sources.files import append_partitions, read_partitioned
from compare import assert_same, duck

CASES = [
    (T, "asset_inventory_upsert"), (T, "asset_history"), (T, "classify_keys"), (T, "salted_count"), (T, "token_counts"),
    (L, "finished_applications"), (L, "log_lineage"), (L, "job_lineage_report"),
    (PR, "normalize_times"), (PR, "derive_intervals"), (PR, "pseudonymize"), (PR, "clean_columns"),
    (PR, "reshape_nested"),
]


@pytest.mark.parametrize("mod,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf, mod, name):
    assert_same(getattr(mod, name)(spark, sf), duck(sf), getattr(mod, name.upper() + "_SQL"))


@pytest.mark.parametrize("mod,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, mod, name):
    assert_same(getattr(mod, name)(spark, odd), duck(odd), getattr(mod, name.upper() + "_SQL"))


def _walk(snapshot: pd.DataFrame, changes: pd.DataFrame) -> set:
    """Apply changes one at a time, in order, to a dict of key -> set of rows."""
    state: dict[str, set] = {}
    for r in snapshot.itertuples(index=False):
        state.setdefault(r.asset_id, set()).add((r.asset_id, r.asset_name, r.asset_type, r.date))
    ops = changes[changes.asset_id.notna()].copy()
    ops["norm"] = ops.op.str.strip().str.lower()
    ops = ops[ops.norm.isin(["insert", "update", "delete"])].sort_values(["changed_at", "change_id"])
    for r in ops.itertuples(index=False):
        row = (r.asset_id, r.asset_name, r.asset_type, r.date)
        if r.norm == "insert":
            state[r.asset_id] = {row}
        elif r.norm == "update":
            if state.get(r.asset_id):
                state[r.asset_id] = {row}
        else:
            state.pop(r.asset_id, None)
    return {row for rows in state.values() for row in rows}


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_change_apply_equals_sequential_walk(spark, sf, odd, which):
    base = sf if which == "sf" else odd
    snap = spark.read.parquet(os.path.join(base, "assets.parquet")).where("pt_d = '20240130' and pt_h = '21'")
    changes = spark.read.parquet(os.path.join(base, "asset_changes.parquet"))
    want = _walk(snap.distinct().toPandas(), changes.toPandas())
    want = {tuple(_none(x) for x in r) for r in want}
    got_rows = T.registry_change_apply(spark, base).collect()
    got = {tuple(r) for r in got_rows}
    assert len(got_rows) == len(got)
    assert got == want


def test_change_apply_is_idempotent(spark, sf):
    snap = spark.read.parquet(os.path.join(sf, "assets.parquet")).where("pt_d = '20240130' and pt_h = '21'")
    changes = spark.read.parquet(os.path.join(sf, "asset_changes.parquet"))
    once = tb.apply_changes(snap, changes).rows
    twice = tb.apply_changes(once, changes).rows
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_upsert_hand_case(spark):
    snap = spark.createDataFrame([("1", "a", "t", "d"), ("2", "b", "t", "d")], "asset_id string, asset_name string, asset_type string, date string")
    upd = spark.createDataFrame([("2", "c", "t", "d"), ("3", "d", "t", "d")], "asset_id string, asset_name string, asset_type string, date string")
    got = {(r["asset_id"], r["asset_name"]) for r in tb.upsert_assets(snap, upd, "20240130", "21").collect()}
    assert got == {("1", "a"), ("2", "c"), ("3", "d")}


def test_upsert_twice_leaves_same_slice_and_others(spark, sf, scratch_dir):
    out = os.path.join(scratch_dir, "inventory")
    other = spark.createDataFrame([("X", "x", "t", "d", "20240101", "00")],
                                  "asset_id string, asset_name string, asset_type string, date string, pt_d string, pt_h string")
    other.write.partitionBy("pt_d", "pt_h").parquet(out)
    first = T.asset_inventory_upsert(spark, sf, output=out)
    n1 = spark.read.parquet(out).where("pt_d = '20240130' and pt_h = '21'").count()
    T.asset_inventory_upsert(spark, sf, output=out)
    back = spark.read.parquet(out)
    assert back.where("pt_d = '20240130' and pt_h = '21'").count() == n1 == first.count()
    assert back.where("pt_d = '20240101'").count() == 1


def test_salted_equals_plain_with_found_hot_keys(spark, sf):
    calls = spark.read.parquet(os.path.join(sf, "call_records.parquet"))
    plain = {(r[0], r[1]) for r in calls.groupBy("phone").count().collect()}
    for buckets in (1, 3, 16):
        got = {(r[0], r[1]) for r in tb.salted_count(calls, "phone", None, buckets, top=5).collect()}
        assert got == plain


def test_top_per_group_ties_to_lowest(spark):
    df = spark.createDataFrame([("r", "G2", 2), ("r", "G1", 2), ("r", "G3", 1), ("s", "G9", 0)],
                               "rider string, train string, votes bigint")
    got = {r["rider"]: (r["train"], r["share"]) for r in tb.top_per_group(df, ["rider"], "votes", "train").collect()}
    assert got == {"r": ("G1", 0.4), "s": ("G9", None)}


def test_change_apply_with_another_key(spark):
    snap = spark.createDataFrame([("sys-a", "1")], "sys_name string, archive_level string")
    changes = spark.createDataFrame(
        [(1, "update", "sys-a", "2", "2024-01-01 00:00:00"), (2, "insert", "sys-b", "3", "2024-01-01 00:00:01"),
         (3, "DELETE ", "sys-b", None, "2024-01-01 00:00:02")],
        "change_id bigint, op string, sys_name string, archive_level string, changed_at string",
    ).withColumn("changed_at", F.col("changed_at").cast("timestamp"))
    rows = tb.apply_changes(snap, changes, key="sys_name", payload=("archive_level",)).rows.collect()
    assert [tuple(r) for r in rows] == [("sys-a", "2")]


def test_device_feed_layouts(spark):
    import datetime as dt

    from cellframe.operators import ingest

    lines = spark.createDataFrame(
        [("p", 1, dt.datetime(2024, 1, 30), ",".join(str(i) for i in range(10))),
         ("p", 2, dt.datetime(2024, 1, 30), "1,2")],
        "path string, line_no bigint, received_at timestamp, line string")
    parsed = ingest.load_device_feed(lines, "nat_sessions")
    assert parsed.rows.columns == ingest.DEVICE_FEEDS["nat_sessions"][2]
    assert parsed.rows.count() == 1 and parsed.rejects.count() == 1


def test_dataset_impact_follows_all_links(spark):
    runs = [("1", ["a"], ["b"]), ("2", ["b", "x"], ["c"]), ("3", ["c"], ["b", "d"]), ("4", ["s"], ["s"]), ("5", ["d"], [])]
    lineage = spark.createDataFrame(runs, "app_id string, sources array<string>, sinks array<string>")
    got = {tuple(r) for r in L.lin.dataset_impact(lineage).collect()}
    assert got == {
        ("a", "b", 1), ("a", "c", 2), ("a", "d", 3), ("b", "c", 1), ("b", "b", 2), ("b", "d", 2), ("c", "b", 1),
        ("c", "d", 1), ("c", "c", 2), ("x", "c", 1), ("x", "b", 2), ("x", "d", 2), ("s", "s", 1)}
    assert L.lin.dataset_impact(lineage.limit(0)).count() == 0


def test_many_small_partitions_are_listed_by_few_tasks(spark, tmp_path):
    path = str(tmp_path / "slices")
    rows = spark.range(100).selectExpr("id", "'20240101' AS day", "lpad(id, 4, '0') AS minute")
    append_partitions(rows, path, ["day", "minute"], small=True)
    context = spark.sparkContext
    context.setJobGroup("listing", "list the partitions")
    stored = read_partitioned(spark, path, rows.schema)
    context.setJobGroup("reading", "read the rows")
    tracker = context.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < sum(tracker.getStageInfo(stage).numTasks for stage in stages) <= context.defaultParallelism
    assert sorted(stored.collect()) == sorted(rows.collect())
