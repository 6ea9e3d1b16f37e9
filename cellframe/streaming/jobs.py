"""Structured Streaming jobs for the device metric feed.

Source
------
Metric messages arrive as text: from Kafka (``value``) in production, or as rows of a landing table of log lines.
:func:`metric_lines_stream` reads the landing table as a file stream from the earliest file; :func:`kafka_lines`
is the Kafka equivalent (it needs the Kafka connector on the classpath).

Rollup
------
:func:`run_rollup` keeps one stateful aggregation: per tag and base window (10 minutes, or 3 in the first
variant) with a zero-delay event-time watermark, in update mode, so every micro-batch emits the base windows it
changed and rows of already closed windows are dropped by the watermark. Its ``foreachBatch`` sink

1. stores the changed base summaries (with their device sets) under ``changed/batch=<id>`` and by UTC day under
   ``base/day=<day>/batch=<id>``; everything after that reads the stored rows, so the aggregation runs once per
   micro-batch, and only the folders of the days nearby, however long the stream has run;
2. merges, per grain, all windows of the days that the batch touched from the latest stored base summaries;
3. replaces these days in the grain's summaries, coded records and envelopes.

Each output so holds one row per identity at any time. A replayed batch (after a failure or a restart from the
checkpoint) rewrites its own folders and derives the same days again: nothing twice, nothing lost.

Messages that cannot be decoded go to ``rejects``, and each run adds the number of rows that every micro-batch
dropped as late to ``late``.
"""

from __future__ import annotations

import json
import os
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from cellframe.session import run_folder
from cellframe.sources.files import overwrite_partitions
from cellframe.streaming import metrics as m

V2_GRAINS = {"10min": ("10 minutes", None), "hour": ("1 hour", None), "day": ("1 day", "16 hours")}
V1_GRAINS = {"3min": ("3 minutes", None), "6min": ("6 minutes", None), "day": ("1 day", "16 hours")}
SUMMARY_COLUMNS = ["tag", "grain", "window_start", "window_end", "min_value", "max_value", "sum_value", "n",
                   "n_devices"]


# ---------------------------------------------------------------------------------------------------------------
# Sources
# ---------------------------------------------------------------------------------------------------------------


def metric_lines_stream(spark: SparkSession, base: str, table: str = "log_lines", feed: str = "metrics",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing table's metric lines as a stream (see :func:`log_lines_stream`)."""
    return log_lines_stream(spark, base, [feed], table, max_files_per_trigger)


def log_lines_stream(spark: SparkSession, base: str, feeds: list[str], table: str = "log_lines",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing table's lines of some feeds as a stream, from its earliest file.

    The table is ``<base>/<table>.parquet``: a folder of files (a landing zone, read file by file in arrival
    order) or a single file.
    """
    path = os.path.join(base, f"{table}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # a pattern is resolved by the file system of the path, to the folder or to the single file
    return reader.parquet(os.path.join(base, f"{table}.parque[t]")).where(F.col("feed").isin(feeds))


def kafka_lines(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Metric messages from Kafka, from the earliest offset, as ``value`` text plus arrival metadata."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        F.col("value").cast("string").alias("line"),
        F.col("timestamp").alias("received_at"),
        F.concat(F.col("topic"), F.lit("/"), F.col("partition").cast("string")).alias("path"),
        F.col("offset").alias("line_no"),
    )


def write_kafka(envelopes: DataFrame, servers: str, topic: str) -> None:
    """Send envelopes to a Kafka topic, keyed by record identity so a compacted topic keeps the latest.

    Works on a batch DataFrame (``foreachBatch`` passes one per micro-batch); needs the Kafka connector.
    """
    key = F.concat_ws(":", F.col("f_data_point_id").cast("string"), F.col("f_time").cast("string"),
                      F.col("f_time_type").cast("string"))
    (
        envelopes.select(key.alias("key"), F.col("envelope").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def start_stream(spark: SparkSession, query_writer, name: str) -> StreamingQuery:
    """Start a stream over what is available now, its state in two partitions for each core, or fewer if the session says so.

    Each micro-batch writes files for every partition of the state, and every task reports on all of them to the driver, so
    with many partitions small micro-batches would do little else. A stream keeps the number that it first started with.
    """
    partitions = "spark.sql.shuffle.partitions"
    before = spark.conf.get(partitions)
    spark.conf.set(partitions, min(int(before), 2 * spark.sparkContext.defaultParallelism))
    try:
        return query_writer.trigger(availableNow=True).queryName(name).start()
    finally:
        spark.conf.set(partitions, before)


def run_stream(spark: SparkSession, query_writer, name: str) -> list[dict]:
    """Run a stream over what is available now and return the progress report of every micro-batch.

    A query remembers only its latest reports, so they are gathered while it runs.
    """
    q = start_stream(spark, query_writer, name)
    reports = {}
    done = False
    while not done:
        done = q.awaitTermination(1)
        reports.update((p.batchId, json.loads(p.json)) for p in q.recentProgress)
    return [reports[batch] for batch in sorted(reports)]


def metric_source(spark: SparkSession, base: str, output: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Copy the metric messages as text (``value``) with their arrival metadata; progress is checkpointed."""
    output = output or run_folder(spark, "metric-source")
    checkpoint = checkpoint or run_folder(spark, "metric-source-checkpoint")
    lines = metric_lines_stream(spark, base).select(
        F.col("line").alias("value"), "received_at", "path", "line_no"
    )
    run_stream(spark, lines.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint),
         "metric_source")
    return spark.read.schema(lines.schema).parquet(output)


# ---------------------------------------------------------------------------------------------------------------
# Rollup
# ---------------------------------------------------------------------------------------------------------------


def _grain_window(col: str, size: str, offset: str | None):
    return F.window(col, size, size, offset) if offset else F.window(col, size)


def base_summaries(decoded: DataFrame, size: str) -> DataFrame:
    """Streaming per (tag, base window) summary carrying its device set."""
    g = decoded.withWatermark("event_ts", "0 seconds").groupBy("tag", F.window("event_ts", size).alias("w")).agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("sum_value"),
        F.count(F.lit(1)).alias("n"),
        F.collect_set("device_id").alias("devices"),
    )
    return g.select("tag", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "min_value", "max_value", "sum_value", "n", "devices")


def latest_per_key(df: DataFrame, keys: list[str], order: str = "batch") -> DataFrame:
    """The row with the highest ``order`` per key (the latest emission of each identity)."""
    cols = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("__r"))
    return latest.select(*keys, "__r.*")


def _merge(base: DataFrame, grain: str, size: str, offset: str | None) -> DataFrame:
    """Base summaries merged into the windows of one grain."""
    start = _grain_window("window_start", size, offset).start
    merged = m.merge_summaries([base.withColumn("window_start", start)])
    end = F.col("window_start") + F.expr(f"INTERVAL {size}")
    return merged.withColumn("grain", F.lit(grain)).withColumn("window_end", end).select(*SUMMARY_COLUMNS)


class RollupSink:
    """``foreachBatch`` target: store changed base windows, then replace the days they touch in each grain's outputs.

    A stream's own session has adaptive execution off, so only the stateful aggregation runs in it. What is stored is read
    in ``spark``, where tasks follow the size of the data.
    """

    def __init__(self, spark: SparkSession, root: str, grains: dict[str, tuple[str, str | None]], publish: bool):
        self.spark = spark
        self.root = root
        self.grains = grains
        self.publish = publish

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        changed = self.store_changed(batch, batch_id)
        touched = {row.day for row in changed.select("day").distinct().collect()}
        if not touched:
            return
        base = self.latest_base(changed, touched)
        for grain, (size, offset) in self.grains.items():
            start = F.to_date(_grain_window("window_start", size, offset).start)
            days = [row.day for row in changed.select(start.alias("day")).distinct().collect()]
            self.replace_days(days, _merge(base.withColumn("day", start).where(F.col("day").isin(days)), grain, size, offset), grain)

    def store_changed(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's base windows as stored, so that the stateful aggregation is not run again."""
        folder = self.path("changed", f"batch={batch_id}")
        rows = batch.withColumn("day", F.to_date("window_start"))
        rows.write.mode("overwrite").parquet(folder)
        changed = self.spark.read.schema(rows.schema).parquet(folder)
        overwrite_partitions(changed.withColumn("batch", F.lit(batch_id).cast("bigint")), self.path("base"), ["day", "batch"])
        return changed

    def latest_base(self, changed: DataFrame, days: set[date]) -> DataFrame:
        """The latest version of each base window of these days and the ones beside them; no other folders are listed."""
        near = sorted({str(day + timedelta(days=n)) for day in days for n in (-1, 0, 1)})
        schema = StructType([*changed.drop("day").schema, StructField("day", DateType()), StructField("batch", LongType())])
        reader = self.spark.read.schema(schema).option("basePath", self.path("base"))
        versions = reader.parquet(self.path("base", f"day={{{','.join(near)}}}"))
        return latest_per_key(versions.drop("day"), ["tag", "window_start"])

    def replace_days(self, days: list[date], rows: DataFrame, grain: str) -> None:
        """Put all summaries of some days in place, and the records and envelopes made from them."""
        target = self.path("summaries", f"grain={grain}")
        dated = rows.withColumn("day", F.to_date("window_start"))
        overwrite_partitions(dated.drop("grain"), target, ["day"])
        if self.publish:
            time_type = m.RECORD_CODES[grain][0]
            stored = self.spark.read.schema(dated.drop("grain").schema).parquet(target).where(F.col("day").isin(days))
            records = m.metric_records(stored.withColumn("grain", F.lit(grain)))
            day = F.to_date(F.timestamp_millis("f_time"))
            for name, published in {"records": records, "envelopes": m.metric_envelopes(records)}.items():
                place = self.path(name, f"time_type={time_type}")
                overwrite_partitions(published.withColumn("day", day).drop("time_type"), place, ["day"])


class ProgressiveSink(RollupSink):
    """``foreachBatch`` target for early results. Each micro-batch emits, in this order (``step``),

    1. the 10-minute windows it changed,
    2. the hours that closed with it: an event at or after their end has been seen; each hour comes once,
    3. the running totals of the local days that it changed.

    A base window that had closed before the batch changes only by late rows; such changes are left out.
    """

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        reached = lambda number: self.path("reached", f"batch={number}")
        # event time that earlier batches reached, to the base window; hours end where base windows start
        before = self.spark.read.schema("until timestamp").parquet(reached(batch_id - 1)).first().until if batch_id else None
        is_open = F.col("window_end") > before if before else F.lit(True)
        changed = self.store_changed(batch.where(is_open), batch_id)
        now = changed.agg(F.max("window_start")).first()[0]
        until = max(filter(None, (before, now)), default=None)
        self.spark.createDataFrame([(until,)], "until timestamp").coalesce(1).write.mode("overwrite").parquet(reached(batch_id))
        if now is None:
            return
        touched = {row.day for row in changed.select("day").distinct().collect()}
        base = self.latest_base(changed, touched | ({before.date()} if before else set()))
        (ten, ten_at), (hour, hour_at), (day, day_at) = self.grains.items()
        running = changed.select("tag", _grain_window("window_start", *day_at).start.alias("window_start")).distinct()
        steps = [
            _merge(changed, ten, *ten_at),
            _merge(base, hour, *hour_at).where(is_open & (F.col("window_end") <= now)),
            _merge(base, day, *day_at).join(running.hint("merge"), ["tag", "window_start"], "left_semi").select(*SUMMARY_COLUMNS),
        ]
        emitted = [rows.withColumn("step", F.lit(i)) for i, rows in enumerate(steps, 1)]
        emitted[0].unionByName(emitted[1]).unionByName(emitted[2]).write.mode("overwrite").parquet(
            self.path("emitted", f"batch={batch_id}"))


def run_rollup(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    checkpoint: str,
    grains: dict[str, tuple[str, str | None]] = V2_GRAINS,
    publish: bool = True,
    sink: type[RollupSink] = RollupSink,
) -> dict:
    """Run the streaming rollup over the available input; returns watermark drop counts and batch count."""
    decoded = m.decode_metrics(lines)
    base_size = next(iter(grains.values()))[0]
    summaries = base_summaries(decoded.rows, base_size)
    writer = summaries.writeStream.outputMode("update").foreachBatch(sink(spark, root, grains, publish))
    progress = run_stream(spark, writer.option("checkpointLocation", os.path.join(checkpoint, "rollup")), "metric_rollup")
    rejects = decoded.rejects.writeStream.format("parquet").option("path", os.path.join(root, "rejects"))
    run_stream(spark, rejects.option("checkpointLocation", os.path.join(checkpoint, "rejects")), "metric_rejects")
    late = [(p["batchId"], sum(op.get("numRowsDroppedByWatermark", 0) for op in p["stateOperators"])) for p in progress]
    if late:
        report = spark.createDataFrame(late, "batch bigint, dropped bigint")
        report.coalesce(1).write.mode("append").parquet(os.path.join(root, "late"))
    return {"batches": len(progress), "rows_dropped_by_watermark": sum(n for _, n in late)}


def _summaries(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "summaries")).select(*SUMMARY_COLUMNS)


def metric_rollup_stream(spark: SparkSession, base: str, root: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """The streaming rollup (10 minutes, hour, local day) with published records; returns the final records."""
    root = root or run_folder(spark, "metric-rollup")
    checkpoint = checkpoint or run_folder(spark, "metric-rollup-checkpoint")
    run_rollup(spark, metric_lines_stream(spark, base), root, checkpoint, V2_GRAINS, publish=True)
    return spark.read.parquet(os.path.join(root, "records")).select(*m.RECORD_COLUMNS)


def metric_rollup_v1_stream(spark: SparkSession, base: str, root: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """The first variant: 3-minute, 6-minute and local-day summaries, one output per grain."""
    root = root or run_folder(spark, "metric-rollup-v1")
    checkpoint = checkpoint or run_folder(spark, "metric-rollup-v1-checkpoint")
    run_rollup(spark, metric_lines_stream(spark, base), root, checkpoint, V1_GRAINS, publish=False)
    return _summaries(spark, root)


def publish_metrics(spark: SparkSession, base: str, root: str | None = None,
                    checkpoint: str | None = None) -> DataFrame:
    """Envelopes per grain, each grain in its own output with one envelope per identity; the union of the outputs."""
    root = root or run_folder(spark, "metric-publish")
    checkpoint = checkpoint or run_folder(spark, "metric-publish-checkpoint")
    run_rollup(spark, metric_lines_stream(spark, base), root, checkpoint, V2_GRAINS, publish=True)
    return spark.read.parquet(os.path.join(root, "envelopes")).select("f_data_point_id", "f_time", "f_time_type", "envelope")


def metric_progressive_stream(spark: SparkSession, base: str, root: str | None = None,
                              checkpoint: str | None = None, max_files_per_trigger: int = 1) -> DataFrame:
    """Every emission of the progressive rollup: per micro-batch, the changed 10-minute buckets, then the hours that
    closed, then the running local-day totals (``batch`` and ``step`` order the emissions)."""
    root = root or run_folder(spark, "metric-progressive")
    checkpoint = checkpoint or run_folder(spark, "metric-progressive-checkpoint")
    lines = metric_lines_stream(spark, base, max_files_per_trigger=max_files_per_trigger)
    run_rollup(spark, lines, root, checkpoint, V2_GRAINS, publish=False, sink=ProgressiveSink)
    return spark.read.parquet(os.path.join(root, "emitted")).select("batch", "step", *SUMMARY_COLUMNS)


# ---------------------------------------------------------------------------------------------------------------
# Running summaries at every n-th event (streaming)
# ---------------------------------------------------------------------------------------------------------------

EVERY_N_OUTPUT = (
    "tag decimal(20,0), window_start timestamp, k bigint, min_value double, max_value double, sum_value double, "
    "n_devices bigint"
)
EVERY_N_STATE = "k bigint, min_value double, max_value double, sum_value double, devices array<string>"


def _every_n(n: int):
    import pandas as pd

    order = ["event_ts", "device_id", "value", "received_at"]

    def step(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        if state.exists:
            k, lo, hi, total, devices = state.get
            devices = set(devices)
        else:
            k, lo, hi, total, devices = 0, float("inf"), float("-inf"), 0.0, set()
        tag, window_start = key
        out = []
        end_ms = None
        for pdf in batches:
            # Rows of one micro-batch arrive unordered; take them in event order.
            pdf = pdf.sort_values(order, kind="mergesort")
            end_ms = int(pd.Timestamp(pdf["window_end"].iloc[0]).value // 1_000_000)
            for value, device in zip(pdf["value"].tolist(), pdf["device_id"].astype(str).tolist()):
                k += 1
                lo, hi, total = min(lo, value), max(hi, value), total + value
                devices.add(device)
                if k % n == 0:
                    out.append((tag, window_start, k, lo, hi, total, len(devices)))
        state.update((k, lo, hi, total, sorted(devices)))
        if end_ms is not None:
            state.setTimeoutTimestamp(end_ms)
        if out:
            yield pd.DataFrame(out, columns=["tag", "window_start", "k", "min_value", "max_value", "sum_value",
                                             "n_devices"])

    return step


def emit_every_n_stream(decoded: DataFrame, n: int = 50, size: str = "10 minutes") -> DataFrame:
    """Streaming running summary of each (tag, window) at every n-th event; no purge and no firing at window end.

    State per (tag, window) holds the count, min, max, sum and device set; it is dropped by an event-time timeout
    when the watermark passes the window's end.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    w = F.window("event_ts", size)
    rows = decoded.withWatermark("event_ts", "0 seconds").select(
        "tag", w.start.alias("window_start"), w.end.alias("window_end"), "event_ts", "device_id", "value",
        "received_at",
    )
    return rows.groupBy("tag", "window_start").applyInPandasWithState(
        _every_n(n), EVERY_N_OUTPUT, EVERY_N_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


# ---------------------------------------------------------------------------------------------------------------
# Late rows
# ---------------------------------------------------------------------------------------------------------------


def late_rows(decoded: DataFrame, size: str = "10 minutes", bucket: str = "1 minute") -> DataFrame:
    """Rows a zero-delay watermark may drop: the end of the row's window is at or before the greatest event time
    among rows received before it (arrival order: received_at, path, line_no).

    The running maximum over arrival order is computed per arrival bucket (one minute by default, so one task
    orders at most a minute of arrivals) and offset by the maximum of all earlier buckets, taken from a table with
    one row per bucket, so the whole feed is never ordered in one task.
    """
    d = decoded.withColumn("window_end", F.window("event_ts", size).end).withColumn(
        "bucket", F.window("received_at", bucket).start
    )
    order = [F.col("received_at"), F.col("path"), F.col("line_no")]
    w = Window.partitionBy("bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("seen_in_bucket", F.max("event_ts").over(w))
    per_bucket = d.groupBy("bucket").agg(F.max("event_ts").alias("bucket_max"))
    w2 = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select("bucket", F.max("bucket_max").over(w2).alias("seen_before"))
    d = d.join(prior, "bucket", "left")
    watermark = F.greatest(F.col("seen_in_bucket"), F.col("seen_before"))
    return d.where(F.col("window_end") <= watermark).select(
        "tag", "device_id", "event_ts", "value", "received_at", "path", "line_no", "window_end",
        watermark.alias("watermark"),
    )


def late_metric_drops(spark: SparkSession, base: str) -> DataFrame:
    """The metric rows that arrive after their 10-minute window closed under a zero-delay watermark."""
    lines = spark.read.parquet(os.path.join(base, "log_lines.parquet")).where(F.col("feed") == "metrics")
    return late_rows(m.decode_metrics(lines, extra=("path", "line_no")).rows)


# ---------------------------------------------------------------------------------------------------------------
# The results stated in SQL (valid when no row arrives after its window closed, as in a single micro-batch)
# ---------------------------------------------------------------------------------------------------------------


def _results_sql():
    from cellframe.plans import metrics as mp

    grains = []
    for grain, seconds, offset in (("3min", 180, 0), ("6min", 360, 0), ("day", 86400, 16 * 3600)):
        body = mp._stats_sql(mp._bucket(seconds, offset), seconds, grain)
        grains.append(body)
    v1 = f"WITH d AS ({mp.DECODE_METRICS_SQL}) " + " UNION ALL ".join(grains)
    return mp.METRIC_RECORDS_SQL, v1


METRIC_SOURCE_SQL = "SELECT line AS value, received_at, path, line_no FROM log_lines WHERE feed = 'metrics'"
METRIC_ROLLUP_STREAM_SQL, METRIC_ROLLUP_V1_STREAM_SQL = _results_sql()
