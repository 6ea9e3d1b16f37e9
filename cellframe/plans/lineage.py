"""Application lineage jobs over the cluster's application list and aggregated logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.operators import lineage as lin
from cellframe.sources.tables import read_table

START = "2024-01-15 00:00:00"
HOURS = 24


def finished_applications(spark: SparkSession, base: str, start: str = START, hours: int = HOURS) -> DataFrame:
    return lin.finished_applications(read_table(spark, base, "app_runs"), start, hours)


def log_lineage(spark: SparkSession, base: str) -> DataFrame:
    return lin.log_lineage(read_table(spark, base, "log_lines").where(F.col("feed") == "app"))


def dataset_impact(spark: SparkSession, base: str) -> DataFrame:
    """All datasets that a change of a dataset affects, over the lineage of all applications."""
    return lin.dataset_impact(log_lineage(spark, base))


def job_lineage_report(spark: SparkSession, base: str, start: str = START, hours: int = HOURS) -> DataFrame:
    """Finished applications in the window with the datasets each read and wrote (one scan of all logs)."""
    return lin.job_lineage(finished_applications(spark, base, start, hours), log_lineage(spark, base))


_START_MS = 1705276800000  # 2024-01-15 00:00:00 UTC
FINISHED_APPLICATIONS_SQL = f"""
SELECT app_id, "user", name, state, final_status, started_time, finished_time FROM app_runs
WHERE finished_time >= {_START_MS} AND finished_time < {_START_MS + HOURS * 3_600_000}
"""

_WH = "'/warehouse/([^/]+)/([^/]+)'"


def _dataset_sql(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, {_WH}) THEN regexp_replace(regexp_extract({c}, {_WH}, 1), '\\.db$', '') "
            f"|| '.' || regexp_extract({c}, {_WH}, 2) ELSE {c} END")


LOG_LINEAGE_SQL = f"""
WITH l AS (SELECT regexp_extract(path, '/logs/[^/]+/logs/([^/]+)', 1) AS app_id, line
           FROM log_lines WHERE feed = 'app' AND contains(line, ' INFO ')),
m AS (SELECT app_id,
             CASE WHEN contains(line, 'Input split: ')
                  THEN regexp_replace(regexp_extract(line, 'Input split: (.*)', 1), ':[^:]*$', '') END AS src,
             CASE WHEN regexp_matches(line, 'Saved output.*? to ')
                  THEN regexp_replace(regexp_extract(line, 'Saved output.*? to (.*)', 1), '/_temporary.*', '') END AS snk
      FROM l WHERE app_id <> ''),
d AS (SELECT app_id, {_dataset_sql('src')} AS src, {_dataset_sql('snk')} AS snk FROM m
      WHERE src IS NOT NULL OR snk IS NOT NULL)
SELECT app_id,
       coalesce(list_sort(list(DISTINCT src) FILTER (WHERE src IS NOT NULL)), []::VARCHAR[]) AS sources,
       coalesce(list_sort(list(DISTINCT snk) FILTER (WHERE snk IS NOT NULL)), []::VARCHAR[]) AS sinks
FROM d GROUP BY app_id
"""

JOB_LINEAGE_REPORT_SQL = f"""
WITH f AS ({FINISHED_APPLICATIONS_SQL}), g AS ({LOG_LINEAGE_SQL})
SELECT f.app_id, f."user", f.name, f.state, f.final_status, f.started_time, f.finished_time,
       coalesce(g.sources, []::VARCHAR[]) AS sources, coalesce(g.sinks, []::VARCHAR[]) AS sinks
FROM f LEFT JOIN g ON f.app_id = g.app_id
"""
