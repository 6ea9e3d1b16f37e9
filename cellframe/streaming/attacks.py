"""Streaming job: failed VPN negotiations tied to intrusion alerts from the same remote address.

A negotiation failure is a block of several lines, which may arrive in different files, and an alert may come before or
after it. Each micro-batch therefore stores its lines and alerts under its batch id, and derives the failures of the
touched log files again. A replayed batch rewrites its own folders, so nothing is lost or counted twice, whatever the
cut of the files. Matches are a join over what is stored, up to date after every micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.operators.ingest import IPS_FIELDS, parse_delimited_lines, parse_ike_blocks
from cellframe.session import run_folder
from cellframe.sources.files import overwrite_partitions
from cellframe.streaming.jobs import log_lines_stream, run_stream

#: Log files are divided by path into so many parts; a micro-batch reads those it touches.
PARTS = 64
HOURS = 24
LINES = "path string, line_no bigint, line string, received_at timestamp"
FAILURES = "path string, line_no bigint, failed_at timestamp, remote_ip string"
ALERTS = "path string, line_no bigint, alerted_at timestamp, source_address string, event_name string, action string"


def failures_of(lines: DataFrame) -> DataFrame:
    """The blocks of failed negotiations: place and arrival of their first labelled line, and the remote address."""
    return parse_ike_blocks(lines, placed=True).select("path", "line_no", F.col("received_at").alias("failed_at"), "remote_ip")


def alerts_of(lines: DataFrame) -> DataFrame:
    """Intrusion alerts with their place and arrival; lines of the wrong width are left out."""
    rows = parse_delimited_lines(lines, IPS_FIELDS, "\t", None, keep=["path", "line_no", "received_at"]).rows
    return rows.select("path", "line_no", F.col("received_at").alias("alerted_at"), "source_address", "event_name", "action")


def match_attacks(failures: DataFrame, alerts: DataFrame, hours: int = HOURS) -> DataFrame:
    """Each failure with every alert from its remote address at most ``hours`` apart, or once without any.

    Both sides meet per address and span of ``hours``, so an address with a long history is spread over many tasks.
    """
    def span(c: str):
        return F.floor(F.unix_micros(c) / (hours * 3_600_000_000))

    found = alerts.where("source_address <> ''").select(
        F.col("source_address").alias("address"), F.col("path").alias("alert_path"), F.col("line_no").alias("alert_line_no"),
        "alerted_at", "event_name", "action", F.explode(F.array(*[span("alerted_at") + i for i in (-1, 0, 1)])).alias("near"))
    apart = F.abs(F.unix_micros("failed_at") - F.unix_micros("alerted_at"))
    same = (F.col("remote_ip") == F.col("address")) & (span("failed_at") == F.col("near")) & (apart <= hours * 3_600_000_000)
    return failures.join(found, same, "left").select(
        "path", "line_no", "remote_ip", "failed_at", "alert_path", "alert_line_no", "alerted_at", "event_name", "action")


class AttackSink:
    """``foreachBatch`` target: stores the alerts of a batch, and the failures of the log files that it adds to."""

    def __init__(self, root: str):
        self.root = root

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        alerts_of(batch.where("feed = 'ips'")).write.mode("overwrite").parquet(self.path("alerts", f"batch={batch_id}"))
        part = F.pmod(F.xxhash64("path"), F.lit(PARTS)).cast("int").alias("part")
        lines = batch.where("feed = 'ike'").select("path", "line_no", "line", "received_at", part)
        lines.write.mode("overwrite").partitionBy("part").parquet(self.path("lines", f"batch={batch_id}"))
        schema = f"{LINES}, batch bigint, part int"
        stored = spark.read.schema(schema).parquet(self.path("lines"))
        touched = [x.part for x in stored.where(F.col("batch") == batch_id).select("part").distinct().collect()]
        if touched:
            failures = failures_of(stored.where(F.col("part").isin(touched)))
            overwrite_partitions(failures.select("*", part), self.path("failures"), ["part"])


def vpn_attack_matches(spark: SparkSession, base: str, root: str | None = None, checkpoint: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the log lines as a stream and tie VPN failures to intrusion alerts that arrive within a day of them.

    ``root`` holds the stored lines, failures and alerts, ``checkpoint`` the stream's progress; a run with both goes on
    where the last one ended.
    """
    root = root or run_folder(spark, "vpn-attacks")
    checkpoint = checkpoint or run_folder(spark, "vpn-attacks-checkpoint")
    lines = log_lines_stream(spark, base, ["ike", "ips"], max_files_per_trigger=max_files_per_trigger)
    run_stream(spark, lines.writeStream.foreachBatch(AttackSink(root)).option("checkpointLocation", checkpoint), "vpn_attack_matches")
    stored = [spark.read.schema(schema).option("ignoreMissingFiles", True) for schema in (FAILURES, ALERTS)]
    return match_attacks(stored[0].parquet(os.path.join(root, "failures*")), stored[1].parquet(os.path.join(root, "alerts")))
