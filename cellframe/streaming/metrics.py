"""Device metric messages: decoding and event-time rollups per tag.

Every function takes and returns DataFrames and works on batch input; the decoding and the window summaries are
also valid on streaming input (see :mod:`cellframe.streaming.jobs`), so one definition serves both.

Messages are JSON objects ``{deviceId, tag, regionId, tagType, time (epoch s), value}``; ids are whole numbers up
to 2^64-1 and are held as ``decimal(20,0)``.

Grains
------
``10min`` and ``hour`` windows align to the epoch in UTC; ``day`` windows start at 16:00 UTC (midnight UTC+8).
Upper grains are merged from 10-minute summaries. Distinct devices are never added across windows: batch jobs
carry the distinct (tag, 10-minute window, device) rows in long form and count them per upper window, which keeps
every step a partial aggregate instead of a per-window collection.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellframe.operators.sequence import trailing_windows, with_neighbor, with_run_number

ID_TYPE = "decimal(20,0)"
WHOLE = r"^-?[0-9]+\z"
RAW_FIELDS = ["deviceId", "tag", "regionId", "tagType", "time", "value"]
_CORRUPT = "_corrupt_record"
RAW_SCHEMA = ", ".join(f"{f} string" for f in RAW_FIELDS) + f", {_CORRUPT} string"

GRAINS = {"10min": ("10 minutes", None), "hour": ("1 hour", None), "day": ("1 day", "16 hours")}
# Record codes: '7' + two digits + '4321' for min, avg, max and sum at each grain, with the grain's time type.
RECORD_CODES = {
    "10min": (1, {"min": "01", "avg": "04", "max": "07", "sum": "19"}),
    "hour": (2, {"min": "02", "avg": "05", "max": "08", "sum": "20"}),
    "day": (3, {"min": "03", "avg": "06", "max": "09", "sum": "21"}),
}
RECORD_TABLE = "t_data_point_record"
RECORD_COLUMNS = [
    "f_data_point_id", "f_time", "f_data_code", "f_value", "f_original_data_number", "f_effect_data_number",
    "f_time_type",
]
STAT_COLUMNS = ["min_value", "max_value", "sum_value", "n", "n_devices"]


class Decoded(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def _whole_id(text: Column) -> Column:
    return F.when(text.rlike(WHOLE), text.try_cast(ID_TYPE))


def decode_metrics(lines: DataFrame, extra: tuple[str, ...] = ()) -> Decoded:
    """JSON messages to typed rows; lines that are not objects or lack a whole device id, tag or time are rejected.

    Fields are read as text first, so a number written as a quoted string reads as that number. Missing
    ``tagType`` and ``value`` become 0; a missing ``regionId`` is null. ``extra`` columns of the input (such as
    ``path`` and ``line_no``) are carried through.
    """
    j = F.from_json(F.col("line"), RAW_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"})
    origin = ["path", "line_no"] if {"path", "line_no"} <= set(lines.columns) else []
    parsed = lines.select("line", "received_at", *origin, *[c for c in extra if c not in origin], j.alias("j"))
    device, tag, time = _whole_id(F.col("j.deviceId")), _whole_id(F.col("j.tag")), F.col("j.time")
    epoch = F.when(time.rlike(WHOLE), time.try_cast("bigint"))
    reason = (
        F.when(F.col("j").isNull() | F.col(f"j.{_CORRUPT}").isNotNull(), "not a JSON object")
        .when(device.isNull(), "missing or invalid deviceId")
        .when(tag.isNull(), "missing or invalid tag")
        .when(epoch.isNull(), "missing or invalid time")
    )
    checked = parsed.withColumn("reason", reason)
    rows = checked.where(F.col("reason").isNull()).select(
        device.alias("device_id"),
        tag.alias("tag"),
        _whole_id(F.col("j.regionId")).alias("region_id"),
        F.coalesce(F.col("j.tagType").try_cast("tinyint"), F.lit(0).cast("tinyint")).alias("tag_type"),
        F.timestamp_seconds(epoch).alias("event_ts"),
        F.coalesce(F.col("j.value").try_cast("double"), F.lit(0.0)).alias("value"),
        "received_at",
        *extra,
    )
    rejects = checked.where(F.col("reason").isNotNull()).select(*origin, "received_at", "line", "reason")
    return Decoded(rows, rejects)


def _window(grain: str, ts: str = "event_ts") -> Column:
    size, offset = GRAINS[grain]
    return F.window(ts, size, size, offset) if offset else F.window(ts, size)


def _distinct_devices(df: DataFrame) -> Column:
    """Exact distinct devices: a two-phase count in batch; a device set in streaming (which rejects count_distinct)."""
    if df.isStreaming:
        return F.size(F.collect_set("device_id")).cast("bigint")
    return F.count_distinct("device_id")


def tumbling_stats(decoded: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Per tag and epoch-aligned tumbling window: min, max, sum, rows and exact distinct devices."""
    g = decoded.groupBy("tag", F.window("event_ts", size).alias("w")).agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("sum_value"),
        F.count(F.lit(1)).alias("n"),
        _distinct_devices(decoded).alias("n_devices"),
    )
    return g.select("tag", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *STAT_COLUMNS)


def local_day_stats(decoded: DataFrame, utc_offset_hours: int = 8) -> DataFrame:
    """Per tag and local day (midnight UTC+offset): window start and the same statistics."""
    shift = F.make_dt_interval(F.lit(0), F.lit(utc_offset_hours))
    g = decoded.groupBy("tag", F.to_date(F.col("event_ts") + shift).alias("day")).agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("sum_value"),
        F.count(F.lit(1)).alias("n"),
        _distinct_devices(decoded).alias("n_devices"),
    )
    start = F.to_timestamp(F.col("day")) - shift
    return g.select("tag", "day", start.alias("window_start"), *STAT_COLUMNS)


def cascade_rollup(decoded: DataFrame) -> DataFrame:
    """10-minute summaries merged upward into hour and local-day summaries (batch).

    Upper grains take min of mins, max of maxes and sums of sums and counts from the 10-minute summaries; distinct
    devices come from the distinct (tag, 10-minute window, device) rows, so they are exact and never summed.
    """
    ten = decoded.groupBy("tag", _window("10min").alias("w")).agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("sum_value"),
        F.count(F.lit(1)).alias("n"),
    ).select("tag", F.col("w.start").alias("t10"), "min_value", "max_value", "sum_value", "n")
    devices = decoded.select("tag", _window("10min").start.alias("t10"), "device_id").distinct()

    def grain(name: str) -> DataFrame:
        if name == "10min":
            w = F.window("t10", "10 minutes")
        else:
            size, offset = GRAINS[name]
            w = F.window("t10", size, size, offset) if offset else F.window("t10", size)
        stats = ten.groupBy("tag", w.alias("w")).agg(
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.sum("sum_value").alias("sum_value"),
            F.sum("n").alias("n"),
        )
        devs = devices.groupBy("tag", w.alias("w")).agg(F.count_distinct("device_id").alias("n_devices"))
        return stats.join(devs, ["tag", "w"]).select(
            "tag", F.lit(name).alias("grain"), F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"), *STAT_COLUMNS,
        )

    return grain("10min").unionByName(grain("hour")).unionByName(grain("day"))


def merge_summaries(parts: list[DataFrame]) -> DataFrame:
    """Combine partial window summaries that carry their device sets (``devices`` array) into whole summaries.

    Mins, maxes, sums and counts merge directly; distinct devices are the size of the union of the sets.
    """
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    devices = union.select("tag", "window_start", F.explode("devices").alias("device_id")).distinct()
    devs = devices.groupBy("tag", "window_start").agg(F.count(F.lit(1)).alias("n_devices"))
    stats = union.groupBy("tag", "window_start").agg(
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("sum_value").alias("sum_value"),
        F.sum("n").alias("n"),
    )
    # broadcasting the counts would send all of them to the driver for each micro-batch
    return stats.join(devs.hint("merge"), ["tag", "window_start"], "left").select(
        "tag", "window_start", "min_value", "max_value", "sum_value", "n",
        F.coalesce(F.col("n_devices"), F.lit(0)).cast("bigint").alias("n_devices"),
    )


def partial_summaries(decoded: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Tumbling summaries that carry their device set, so they can be merged later with :func:`merge_summaries`."""
    g = decoded.groupBy("tag", F.window("event_ts", size).alias("w")).agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("sum_value"),
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_set("device_id")).alias("devices"),
    )
    return g.select("tag", F.col("w.start").alias("window_start"), "min_value", "max_value", "sum_value", "n",
                    "devices")


def emit_every_n(decoded: DataFrame, n: int = 50, size: str = "10 minutes", bucket: str = "1 minute") -> DataFrame:
    """Running summary of each (tag, window) at every n-th row, without a final firing for the remainder.

    Rows are ordered by (event_ts, device_id, value, received_at). A device counts from its first row in that
    order (a window per tag, window and device). The running count, min, max, sum and device count are computed
    per (tag, window, ``bucket`` of event time) and offset by the totals of the earlier buckets, taken from a table
    with one row per bucket, so no single task orders a whole window.
    """
    d = decoded.withColumn("window_start", F.window("event_ts", size).start).withColumn(
        "__rid", F.monotonically_increasing_id()
    )
    order = [F.col("event_ts"), F.col("device_id"), F.col("value"), F.col("received_at"), F.col("__rid")]
    first_seen = Window.partitionBy("tag", "window_start", "device_id").orderBy(*order)
    d = d.withColumn("new_device", (F.row_number().over(first_seen) == 1).cast("long"))
    d = d.withColumn("__b", F.window("event_ts", bucket).start)
    keys = ["tag", "window_start", "__b"]
    local = Window.partitionBy(*keys).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = d.select(
        *keys,
        F.row_number().over(local).cast("bigint").alias("local_k"),
        F.min("value").over(upto).alias("local_min"),
        F.max("value").over(upto).alias("local_max"),
        F.sum("value").over(upto).alias("local_sum"),
        F.sum("new_device").over(upto).alias("local_devices"),
    )
    per_bucket = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bk"),
        F.min("value").alias("bmin"),
        F.max("value").alias("bmax"),
        F.sum("value").alias("bsum"),
        F.sum("new_device").alias("bdev"),
    )
    before = Window.partitionBy("tag", "window_start").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys,
        F.coalesce(F.sum("bk").over(before), F.lit(0)).alias("pk"),
        F.min("bmin").over(before).alias("pmin"),
        F.max("bmax").over(before).alias("pmax"),
        F.coalesce(F.sum("bsum").over(before), F.lit(0.0)).alias("psum"),
        F.coalesce(F.sum("bdev").over(before), F.lit(0)).alias("pdev"),
    )
    out = rows.join(offsets, keys).select(
        "tag",
        "window_start",
        (F.col("pk") + F.col("local_k")).cast("bigint").alias("k"),
        F.least("pmin", "local_min").alias("min_value"),
        F.greatest("pmax", "local_max").alias("max_value"),
        (F.col("psum") + F.col("local_sum")).alias("sum_value"),
        (F.col("pdev") + F.col("local_devices")).cast("bigint").alias("n_devices"),
    )
    return out.where(F.col("k") % n == 0)


def metric_records(stats: DataFrame) -> DataFrame:
    """Each (tag, grain, window) summary as four coded records: minimum, average, maximum and sum."""
    items = []
    for grain, (time_type, codes) in RECORD_CODES.items():
        is_grain = F.col("grain") == grain
        values = {
            "min": F.col("min_value"),
            "avg": F.col("sum_value") / F.col("n"),
            "max": F.col("max_value"),
            "sum": F.col("sum_value"),
        }
        for stat, digits in codes.items():
            items.append(F.when(is_grain, F.struct(
                F.lit(f"7{digits}4321").alias("f_data_code"),
                values[stat].cast("double").alias("f_value"),
                F.lit(time_type).alias("f_time_type"),
            )))
    exploded = stats.select(
        F.col("tag").alias("f_data_point_id"),
        F.unix_millis("window_start").alias("f_time"),
        F.col("n").alias("f_original_data_number"),
        F.col("n_devices").alias("f_effect_data_number"),
        F.explode(F.array_compact(F.array(*items))).alias("r"),
    )
    return exploded.select(
        "f_data_point_id", "f_time", "r.f_data_code", "r.f_value", "f_original_data_number",
        "f_effect_data_number", F.col("r.f_time_type").cast("int").alias("f_time_type"),
    )


ENVELOPE_SQL_TEXT = (
    f"REPLACE INTO {RECORD_TABLE} ({', '.join(RECORD_COLUMNS)}) VALUES ({', '.join('?' for _ in RECORD_COLUMNS)})"
)


def _record_json() -> Column:
    """One record as a JSON array of its seven values, in column order (codes are digits, so quoting suffices)."""
    return F.concat(
        F.lit("["),
        F.concat_ws(
            ",",
            F.col("f_data_point_id").cast("string"),
            F.col("f_time").cast("string"),
            F.concat(F.lit('"'), F.col("f_data_code"), F.lit('"')),
            F.col("f_value").cast("string"),
            F.col("f_original_data_number").cast("string"),
            F.col("f_effect_data_number").cast("string"),
            F.col("f_time_type").cast("string"),
        ),
        F.lit("]"),
    )


def metric_envelopes(records: DataFrame) -> DataFrame:
    """One JSON message per summary: the replace-on-insert statement and its four records (min, avg, max, sum)."""
    per = records.withColumn("rec", F.struct(F.col("f_data_code").alias("code"), _record_json().alias("json")))
    g = per.groupBy("f_data_point_id", "f_time", "f_time_type").agg(F.array_sort(F.collect_list("rec")).alias("recs"))
    paras = F.concat(F.lit("["), F.array_join(F.transform("recs", lambda r: r["json"]), ","), F.lit("]"))
    head = F.to_json(F.struct(F.lit("").alias("dbName"), F.lit(ENVELOPE_SQL_TEXT).alias("sql"),
                              F.lit("{}").alias("defaultKV")))
    # The head object without its closing brace, then the record lists.
    envelope = F.concat(head.substr(F.lit(1), F.length(head) - 1), F.lit(',"paras":'), paras, F.lit("}"))
    return g.select("f_data_point_id", "f_time", "f_time_type", envelope.alias("envelope"))


PANE_SECONDS = 600


def trailing_hour(decoded: DataFrame) -> DataFrame:
    """Per tag and every ten minutes, the summary of the last hour.

    Messages are summarised once in panes of ten minutes, which all windows over them share.
    """
    pane = (F.floor(F.unix_seconds("event_ts") / PANE_SECONDS) + 1).alias("pane")
    panes = decoded.groupBy("tag", pane).agg(
        F.min("value").alias("least"), F.max("value").alias("most"), F.sum("value").alias("total"),
        F.count("*").alias("rows"), F.collect_set("device_id").alias("devices"))
    found = trailing_windows(panes, ["tag"], "pane", 6, {
        "min_value": F.min("least"), "max_value": F.max("most"), "sum_value": F.sum("total"), "n": F.sum("rows"),
        "devices": F.collect_list("devices")})
    n_devices = F.size(F.array_distinct(F.flatten("devices"))).cast("bigint").alias("n_devices")
    return found.select("tag", F.timestamp_seconds(F.col("pane") * PANE_SECONDS).alias("window_end"), *STAT_COLUMNS[:-1], n_devices)


def sessions(decoded: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of messages per tag: a silence of ``gap_minutes`` or more ends a session. The order of arrival doesn't matter.

    Sessions are found on the distinct times of each tag, hour by hour, so a busy tag is spread over many tasks.
    """
    times = decoded.select("tag", "event_ts").distinct()
    hour = F.date_trunc("hour", "event_ts")
    before = with_neighbor(times, ["tag"], ["event_ts"], ["event_ts"], hour)
    silent = F.unix_micros("event_ts") - F.unix_micros("prev_event_ts") >= gap_minutes * 60_000_000
    numbered = with_run_number(before, ["tag"], ["event_ts"], silent, hour, "session").select("tag", "event_ts", "session")
    fine = decoded.groupBy("tag", "event_ts", "device_id").agg(
        F.min("value").alias("least"), F.max("value").alias("most"), F.sum("value").alias("total"), F.count("*").alias("rows"))
    return fine.join(numbered, ["tag", "event_ts"]).groupBy("tag", "session").agg(
        F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"), F.min("least").alias("min_value"),
        F.max("most").alias("max_value"), F.sum("total").alias("sum_value"), F.sum("rows").alias("n"),
        F.count_distinct("device_id").alias("n_devices")).drop("session")
