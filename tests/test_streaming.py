"""Streaming metric jobs: equal to the batch rollup on one batch, late-row bounds over several, restart safety."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from cellframe.streaming import jobs as J
from cellframe.streaming import metrics as m
from compare import assert_same, duck


@pytest.mark.parametrize("name", ["metric_source", "metric_rollup_stream", "metric_rollup_v1_stream"])
def test_matches_sql(spark, sf, name):
    assert_same(getattr(J, name)(spark, sf), duck(sf), getattr(J, name.upper() + "_SQL"))


def _landing_zone(spark, sf, parts: int) -> str:
    """The metric lines split by arrival order into ``parts`` files, oldest first (a landing folder)."""
    from pyspark.sql import Window

    base = tempfile.mkdtemp(prefix="landing-")
    folder = os.path.join(base, "log_lines.parquet")
    lines = spark.read.parquet(os.path.join(sf, "log_lines.parquet")).where("feed = 'metrics'")
    ranked = lines.withColumn("q", F.ntile(parts).over(Window.orderBy("received_at", "path", "line_no")))
    for i in range(1, parts + 1):
        before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
        ranked.where(F.col("q") == i).drop("q").coalesce(1).write.mode("append").parquet(folder)
        for f in set(os.listdir(folder)) - before:
            if f.startswith("part-"):
                stamp = 1_700_000_000 + i * 100  # file streams list files in modification-time order
                os.utime(os.path.join(folder, f), (stamp, stamp))
    return base


def test_restart_from_checkpoint_adds_nothing(spark, sf):
    root, ck = tempfile.mkdtemp(), tempfile.mkdtemp()
    first = J.metric_rollup_stream(spark, sf, root=root, checkpoint=ck)
    rows1 = sorted(map(tuple, first.collect()), key=repr)
    again = J.metric_rollup_stream(spark, sf, root=root, checkpoint=ck)
    rows2 = sorted(map(tuple, again.collect()), key=repr)
    assert rows1 == rows2
    assert again.groupBy("f_data_point_id", "f_time", "f_data_code").count().where("count > 1").count() == 0


def test_published_envelopes_one_per_identity(spark, sf):
    env = J.publish_metrics(spark, sf)
    assert env.count() == env.select("f_data_point_id", "f_time", "f_time_type").distinct().count() > 0


def test_progressive_results_emit_each_closed_hour_once(spark, sf):
    got = J.metric_progressive_stream(spark, _landing_zone(spark, sf, 3))
    hours = got.where("grain = 'hour'")
    assert hours.count() == hours.select("tag", "window_start").distinct().count() > 0
    reached = got.where("grain = '10min'").groupBy("batch").agg(F.max("window_start").alias("reached"))
    assert hours.join(reached, "batch").where("window_end > reached").count() == 0
    assert {tuple(r) for r in got.select("step", "grain").distinct().collect()} == {(1, "10min"), (2, "hour"), (3, "day")}


def test_state_has_few_partitions_for_the_cores(spark, sf):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 100)
    try:
        sums = J.base_summaries(m.decode_metrics(J.metric_lines_stream(spark, sf)).rows, "10 minutes")
        writer = sums.writeStream.outputMode("update").format("noop").option("checkpointLocation", tempfile.mkdtemp())
        reports = J.run_stream(spark, writer, "few_partitions")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {p["stateOperators"][0]["numShufflePartitions"] for p in reports} == {2 * spark.sparkContext.defaultParallelism}


def test_summaries_merge_without_a_broadcast(spark):
    at = "timestamp'2024-01-01'"
    rows = [f"(1, {at}, 1D, 5D, 9D, 3L, array('a', 'b'))", f"(1, {at}, 0D, 2D, 2D, 2L, array('b'))", f"(1, {at}, 3D, 3D, 3D, 1L, null)"]
    names = "tag, window_start, min_value, max_value, sum_value, n, devices"
    merged = m.merge_summaries([spark.sql(f"select * from values {row} as t({names})") for row in rows])
    assert [tuple(r)[2:] for r in merged.collect()] == [(0.0, 5.0, 14.0, 6, 2)]
    assert "Broadcast" not in merged._jdf.queryExecution().executedPlan().toString()


def test_stored_windows_are_read_in_the_given_session(spark, scratch_dir):
    stream = spark.newSession()  # a stream's own session has adaptive execution off
    stream.conf.set("spark.sql.adaptive.enabled", "false")
    batch = stream.sql("select 1 as tag, timestamp'2024-01-01' as window_start, array('a') as devices")
    sink = J.RollupSink(spark, scratch_dir, J.V2_GRAINS, publish=False)
    changed = sink.store_changed(batch, 0)
    for rows in (changed, sink.latest_base(changed, {r.day for r in changed.collect()})):
        assert rows.count() == 1 and rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"


def test_metric_lines_are_read_by_path_uri_and_single_file(spark, sf, scratch_dir):
    table = spark.read.parquet(os.path.join(sf, "log_lines.parquet")).where("feed = 'metrics'").limit(60)
    table.repartition(3).write.parquet(os.path.join(scratch_dir, "log_lines.parquet"))

    def rows(base):
        folder = tempfile.mkdtemp(prefix="cellframe-stream-")
        lines = J.metric_lines_stream(spark, base)
        lines.writeStream.trigger(availableNow=True).option("checkpointLocation", folder + "/state").start(folder + "/out").awaitTermination()
        return spark.read.parquet(folder + "/out").count()

    assert rows(scratch_dir) == rows("file://" + scratch_dir) == 60
    whole = spark.read.parquet(os.path.join(sf, "log_lines.parquet")).where("feed = 'metrics'").count()
    assert rows(sf) == rows("file://" + sf) == whole
