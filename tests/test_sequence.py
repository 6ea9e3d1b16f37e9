"""The bucketed neighbour and run-number helpers equal plain per-key windows, including for a hot key."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cellframe.operators.sequence import with_neighbor, with_run_number


def _rows(seed: int = 7):
    # Made-up events: one hot key with most rows, several small keys, repeated times and a null key.
    rnd = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        ts = start + dt.timedelta(minutes=rnd.randrange(0, 60 * 72))
        rows.append((key, ts, rnd.randrange(0, 5), rnd.choice(["x", "y"])))
    return rows


def test_neighbor_equals_plain_lag_and_lead(spark):
    df = spark.createDataFrame(_rows(), "k string, ts timestamp, v int, s string")
    for direction, fn in (("prev", F.lag), ("next", F.lead)):
        got = with_neighbor(df, ["k"], ["ts", "v"], ["ts", "v"], F.date_trunc("hour", "ts"), direction=direction)
        w = Window.partitionBy("k").orderBy("ts", "v")
        want = df.select("k", "ts", "v", fn("ts").over(w).alias("prev_ts"), fn("v").over(w).alias("prev_v"))
        a = sorted(map(tuple, got.select("k", "ts", "v", "prev_ts", "prev_v").collect()), key=repr)
        b = sorted(map(tuple, want.collect()), key=repr)
        assert a == b


def test_run_numbers_equal_plain_running_sum(spark):
    df = spark.createDataFrame(_rows(11), "k string, ts timestamp, v int, s string")
    d = df.withColumn("ord", F.monotonically_increasing_id())
    with_prev = with_neighbor(d, ["k"], ["ts", "ord"], ["s"], F.date_trunc("hour", "ts"))
    change = F.col("prev_s").isNotNull() & (F.col("prev_s") != F.col("s"))
    got = with_run_number(with_prev, ["k"], ["ts", "ord"], change, F.date_trunc("hour", "ts"), name="run")
    w = Window.partitionBy("k").orderBy("ts", "ord")
    plain = d.withColumn("p", F.lag("s").over(w)).withColumn(
        "c", (F.col("p").isNotNull() & (F.col("p") != F.col("s"))).cast("int"))
    want = plain.withColumn("run", (1 + F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0))).cast("int"))
    a = sorted(map(tuple, got.select("ord", "run").collect()))
    b = sorted(map(tuple, want.select("ord", "run").collect()))
    assert a == b


def test_value_runs_equal_plain_running_sum(spark):
    from cellframe.operators.sequence import with_value_runs

    df = spark.createDataFrame(_rows(13), "k string, ts timestamp, v int, s string")
    d = df.withColumn("ord", F.monotonically_increasing_id())
    got = with_value_runs(d, ["k"], ["ts", "ord"], "s", F.date_trunc("hour", "ts"), name="run")
    w = Window.partitionBy("k").orderBy("ts", "ord")
    plain = d.withColumn("p", F.lag("s").over(w)).withColumn(
        "c", (F.col("p").isNotNull() & (F.col("p") != F.col("s"))).cast("int"))
    want = plain.withColumn("run", (1 + F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0))).cast("int"))
    assert sorted(map(tuple, got.select("ord", "run").collect())) == sorted(map(tuple, want.select("ord", "run").collect()))
