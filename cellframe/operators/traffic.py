"""Reports over all DPI flows: totals with subtotals, percentiles per hour and the ranking by bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellframe.functions.text import whole_number
from cellframe.functions.times import day_keys, parse_plain_time

# Size of the quantile sketches: a rank is off by less than 0.2 %.
QUANTILE_SKETCH_K = 2000
RANKING_COLUMNS = ["day", "minute", "taskid", "srcip", "dstip"]


def flow_bytes() -> Column:
    """Bytes of a flow in both directions; null unless both are whole numbers."""
    return whole_number("utraffic") + whole_number("dtraffic")


def traffic_totals(flows: DataFrame) -> DataFrame:
    """Flows, bytes and distinct sources by day, protocol and device type, with all subtotals and the grand total.

    ``by_*`` tell what a row is grouped by, so a null value differs from a subtotal. Flows are first added up for each
    source, so only these sums are copied to the eight groupings.
    """
    dims = ["day", "protocol", "devtype"]
    fine = flows.groupBy(*dims, "srcip").agg(F.count("*").alias("flows"), F.sum(flow_bytes()).alias("bytes"))
    found = fine.cube(*dims).agg(
        *[(F.grouping(d) == 0).alias(f"by_{d}") for d in dims], F.sum("flows").alias("flows"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"), F.count_distinct("srcip").alias("sources"))
    return found.select(*[f"by_{d}" for d in dims], *dims, "flows", "bytes", "sources")


def daily_quantiles(flows: DataFrame) -> DataFrame:
    """Per day and hour of day, the number of flows and a mergeable sketch of their bytes."""
    rows = flows.select("day", F.hour(parse_plain_time("starttime")).alias("hour"), flow_bytes().alias("total")).dropna()
    return rows.groupBy("day", "hour").agg(F.count("*").alias("n"), F.kll_sketch_agg_bigint("total", QUANTILE_SKETCH_K).alias("sketch"))


def traffic_percentiles(daily: DataFrame) -> DataFrame:
    """Merge the days' sketches: per hour of day, the flows and the median, 95th and 99th percentile of their bytes."""
    merged = daily.groupBy("hour").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    shares = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    found = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(v)).cast("double").alias(k) for k, v in shares.items()]
    return merged.select("hour", "n", *found)


def history(flows: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Flows of the trailing days, the current one included."""
    return flows.where(F.col("day").isin(day_keys(as_of, days)))


def rank_all(rows: DataFrame, order: list[Column], amount: str, staging: str) -> DataFrame:
    """Number all rows in ``order``, from 1, with the share of ``amount`` that falls to this and all earlier rows.

    Rows are dealt out by ranges of the order and stored under ``staging``. Each range starts where the ones before it
    end, so no task holds more than a range. The result's partitions continue one another: written as they are, the
    files are in order by name. Rows equal in ``order`` may stand in any order.
    """
    spread = F.xxhash64(*rows.columns)
    rows.repartitionByRange(*order, spread).withColumn("range", F.spark_partition_id()).write.parquet(staging)
    held = rows.sparkSession.read.parquet(staging)
    sums = held.groupBy("range").agg(F.count("*").alias("n"), F.sum(amount).alias("part"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    everything = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = sums.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                         F.coalesce(F.sum("part").over(earlier), F.lit(0)).alias("amount_before"), F.sum("part").over(everything).alias("all"))
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    dealt = held.join(F.broadcast(starts), "range").repartitionByRange("range")
    running = (F.col("amount_before") + F.sum(amount).over(within)).cast("double")
    number = F.count(F.lit(1)).over(within)
    return dealt.select((F.col("before") + number).alias("position"), *rows.columns, F.try_divide(running, F.col("all").cast("double")).alias("running_share"))


def traffic_ranking(flows: DataFrame, staging: str) -> DataFrame:
    """All flows by bytes, the most first, with the running share of the total."""
    sized = flows.select(*RANKING_COLUMNS, flow_bytes().alias("bytes")).where("bytes is not null")
    ranked = rank_all(sized, [F.desc("bytes"), *[F.asc_nulls_first(c) for c in RANKING_COLUMNS]], "bytes", staging)
    return ranked.select("position", "bytes", "running_share", *RANKING_COLUMNS)
