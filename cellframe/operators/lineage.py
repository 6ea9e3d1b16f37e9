"""Dataset lineage mined from cluster application logs.

One scan of all log lines yields, per application, the datasets it read (input splits) and wrote (committed
outputs); the application id comes from the log file's path. Warehouse paths are reported as ``db.table``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellframe.session import run_folder

SOURCE_MARKER = "Input split: "
SINK_MARKER = "Saved output"
SINK_TARGET = " to "
TEMPORARY = "/_temporary"
WAREHOUSE = "/warehouse/"
APP_PATH = r"/logs/[^/]+/logs/([^/]+)"


def finished_applications(apps: DataFrame, start: str, hours: int) -> DataFrame:
    """Applications whose finish time (epoch ms) lies in [start, start + hours); running ones (0) never do."""
    lo = F.unix_millis(F.lit(start).cast("timestamp"))
    hi = lo + F.lit(hours * 3_600_000)
    return apps.where((F.col("finished_time") >= lo) & (F.col("finished_time") < hi)).select(
        "app_id", "user", "name", "state", "final_status", "started_time", "finished_time"
    )


def _dataset(path: Column) -> Column:
    """A warehouse path as db.table (without the '.db' suffix); any other path whole."""
    m = r"/warehouse/([^/]+)/([^/]+)"
    db = F.regexp_replace(F.regexp_extract(path, m, 1), r"\.db\z", "")
    table = F.regexp_extract(path, m, 2)
    return F.when(path.rlike(m), F.concat(db, F.lit("."), table)).otherwise(path)


def log_lineage(lines: DataFrame) -> DataFrame:
    """Per application: sorted distinct source and sink datasets from its INFO lines."""
    line = F.col("line")
    info = lines.where(line.contains(" INFO ")).select(
        F.regexp_extract("path", APP_PATH, 1).alias("app_id"), "line"
    ).where(F.col("app_id") != "")
    src_text = F.regexp_replace(F.regexp_extract(line, "Input split: (.*)", 1), r":[^:]*\z", "")
    sink_text = F.regexp_replace(F.regexp_extract(line, "Saved output.*? to (.*)", 1), "/_temporary.*", "")
    is_src = line.contains(SOURCE_MARKER)
    is_sink = line.rlike("Saved output.*? to ")
    marked = info.select(
        "app_id",
        F.when(is_src, _dataset(src_text)).alias("source"),
        F.when(is_sink, _dataset(sink_text)).alias("sink"),
    ).where(F.col("source").isNotNull() | F.col("sink").isNotNull())
    return marked.groupBy("app_id").agg(
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.array_sort(F.collect_set("sink")).alias("sinks"),
    )


def job_lineage(finished: DataFrame, lineage: DataFrame) -> DataFrame:
    """Finished applications with the datasets each read and wrote (empty lists when none)."""
    empty = F.array().cast("array<string>")
    return finished.join(lineage, "app_id", "left").select(
        "app_id", "user", "name", "state", "final_status", "started_time", "finished_time",
        F.coalesce(F.col("sources"), empty).alias("sources"),
        F.coalesce(F.col("sinks"), empty).alias("sinks"),
    )


def dataset_impact(lineage: DataFrame) -> DataFrame:
    """(dataset, affected, hops): everything derived from a dataset, directly or through others, and the fewest links.

    Each application links its sources to its sinks. Every pass follows one more link from the pairs that the pass
    before it found, and keeps the new ones. Passes are stored, so none is computed again; there are as many as the
    longest of the shortest ways, and one more.
    """
    spark = lineage.sparkSession
    folder = run_folder(spark, "dataset-impact")
    source = lineage.select(F.explode("sources").alias("dataset"), "sinks")
    source.select("dataset", F.explode("sinks").alias("affected")).distinct().write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    onward = links.select(F.col("dataset").alias("via"), F.col("affected").alias("next"))
    new, hops = links, 1
    schema = "dataset string, affected string, hops int"
    while True:
        new.withColumn("hops", F.lit(hops)).write.parquet(f"{folder}/pairs/pass={hops}")
        found = spark.read.schema(schema).parquet(f"{folder}/pairs/pass=*")
        last = spark.read.schema(schema).parquet(f"{folder}/pairs/pass={hops}")
        if last.isEmpty():
            return found
        reached = last.join(onward, F.col("affected") == F.col("via")).select("dataset", F.col("next").alias("affected"))
        new = reached.distinct().join(found, ["dataset", "affected"], "left_anti")
        hops += 1
