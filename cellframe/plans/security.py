"""Security jobs over DPI flows, asset scans, the advisory catalogue and raw device logs.

Each job reads the tables under ``base``. Jobs that store a table write to ``output``, or to a new folder under the session's checkpoint folder; the
returned DataFrame is the stored content. ``*_SQL`` constants state the results in plain SQL for DuckDB.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.functions.times import day_keys
from cellframe.operators import ingest
from cellframe.operators import security as sec
from cellframe.operators import traffic
from cellframe.session import run_folder
from cellframe.sources import files
from cellframe.sources.tables import read_table

AS_OF = "2024-01-30"
HISTORY_DAYS = 7
FLOW_TASK = "task-00-003"
SCAN_TASK = "scan-00-003"


def _flows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "dpi_flows")


def _advisories(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "advisories")


def _feed(spark: SparkSession, base: str, feed: str) -> DataFrame:
    return read_table(spark, base, "log_lines").where(F.col("feed") == feed)


# ---------------------------------------------------------------------------------------------------------------
# Advisory enrichment
# ---------------------------------------------------------------------------------------------------------------


def flow_vulnerability_enrichment(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Every DPI flow with its best advisory; stored by (day, minute), replacing only the slices present."""
    enriched = sec.enrich_flows(_flows(spark, base), _advisories(spark, base))
    return files.store(enriched, "enriched-flows", output, lambda rows, path: files.overwrite_partitions(rows, path, ["day", "minute"]))


def scan_vulnerability_enrichment(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Every asset scan result with its best advisory; stored by (day, minute), replacing only those slices."""
    enriched = sec.enrich_scans(read_table(spark, base, "asset_scans"), _advisories(spark, base))
    return files.store(enriched, "enriched-scans", output, lambda rows, path: files.overwrite_partitions(rows, path, ["day", "minute"]))


def best_advisory_per_fingerprint(spark: SparkSession, base: str) -> DataFrame:
    return sec.best_advisory_per_fingerprint(_flows(spark, base), _advisories(spark, base))


def advisories_by_product(spark: SparkSession, base: str) -> DataFrame:
    return sec.advisories_by_product(_advisories(spark, base))


def vulnerable_flow_summary(spark: SparkSession, base: str) -> DataFrame:
    return sec.vulnerable_flow_summary(sec.enrich_flows(_flows(spark, base), _advisories(spark, base)))


def flow_findings(
    spark: SparkSession,
    base: str,
    taskid: str = FLOW_TASK,
    start: str = "2024-01-30 00:00:00",
    end: str = "2024-01-30 23:59:59",
    match: str = "range",
) -> DataFrame:
    """One task's flows within (or exactly at) the given times, with their advisories; only these flows are matched."""
    flows = sec.flows_of_task(_flows(spark, base), taskid, start, end, match)
    return sec.enrich_flows(flows, _advisories(spark, base)).select(*sec.FLOW_FINDING_COLUMNS)


def scan_findings(spark: SparkSession, base: str, taskid: str = SCAN_TASK) -> DataFrame:
    """One task's asset scan results with their advisories; only these results are matched."""
    scans = read_table(spark, base, "asset_scans").where(F.col("taskid") == taskid)
    return sec.enrich_scans(scans, _advisories(spark, base))


# ---------------------------------------------------------------------------------------------------------------
# Traffic
# ---------------------------------------------------------------------------------------------------------------


def traffic_baseline(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = HISTORY_DAYS) -> DataFrame:
    return sec.traffic_baseline(_flows(spark, base), as_of, days).select("hour", "n", "mean", "sigma", "upper")


def abnormal_traffic_report(
    spark: SparkSession, base: str, as_of: str = AS_OF, days: int = HISTORY_DAYS, output: str | None = None
) -> DataFrame:
    """Daily excess-traffic report; written over the as-of day's slice (an empty report clears it)."""
    report = sec.traffic_anomalies(_flows(spark, base), as_of, days)
    day = {"day": as_of.replace("-", "")}
    return files.store(report, "traffic-report", output, lambda rows, path: files.overwrite_slice(rows, path, day))


def traffic_totals(spark: SparkSession, base: str) -> DataFrame:
    """Traffic by day, protocol and device type, with all subtotals and the grand total."""
    return traffic.traffic_totals(_flows(spark, base))


def traffic_percentiles(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = HISTORY_DAYS) -> DataFrame:
    """Median and upper percentiles of flow bytes per hour of day, as alarm limits that single huge flows don't move."""
    return traffic.traffic_percentiles(traffic.daily_quantiles(traffic.history(_flows(spark, base), as_of, days)))


def traffic_ranking(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """All flows ranked by bytes, stored in order over files that continue one another by name."""
    output = output or run_folder(spark, "traffic-ranking")
    ranked = traffic.traffic_ranking(_flows(spark, base), run_folder(spark, "traffic-ranges"))
    ranked.write.mode("overwrite").parquet(output)
    return spark.read.schema(ranked.schema).parquet(output)


def distinct_flows(spark: SparkSession, base: str) -> DataFrame:
    return _flows(spark, base).distinct()


def log_slice_preview(spark: SparkSession, base: str) -> DataFrame:
    return sec.log_slice_preview(_flows(spark, base))


# ---------------------------------------------------------------------------------------------------------------
# Raw device logs
# ---------------------------------------------------------------------------------------------------------------


def firewall_log_ingest(spark: SparkSession, base: str, output: str | None = None,
                        rejects: str | None = None) -> DataFrame:
    """Packet-filter syslog to the firewall table, appended by (pt_d, pt_h); short records set aside."""
    parsed = ingest.parse_firewall(_feed(spark, base, "firewall"))
    files.store(parsed.rejects, "firewall-log-rejects", rejects, lambda rows, path: rows.write.mode("append").parquet(path))
    return files.store(parsed.rows, "firewall-log", output, lambda rows, path: files.append_partitions(rows, path, ["pt_d", "pt_h"]))


def firewall_block_summary(spark: SparkSession, base: str) -> DataFrame:
    return ingest.firewall_block_summary(ingest.parse_firewall(_feed(spark, base, "firewall")).rows)


def dpi_file_ingest(spark: SparkSession, base: str, output: str | None = None,
                    rejects: str | None = None) -> DataFrame:
    """Raw comma-separated DPI records to flow rows, appended by day; wrong-width lines set aside."""
    parsed = ingest.parse_dpi(_feed(spark, base, "dpi"))
    files.store(parsed.rejects, "dpi-records-rejects", rejects, lambda rows, path: rows.write.mode("append").parquet(path))
    return files.store(parsed.rows, "dpi-records", output, lambda rows, path: files.append_partitions(rows, path, ["day"]))


def device_feed_load(spark: SparkSession, base: str, output: str | None = None,
                     rejects: str | None = None) -> DataFrame:
    """Intrusion-prevention lines loaded into a declared table by pt_d; wrong-width lines set aside."""
    parsed = ingest.parse_ips(_feed(spark, base, "ips"))
    files.store(parsed.rejects, "intrusion-log-rejects", rejects, lambda rows, path: rows.write.mode("append").parquet(path))
    return files.store(parsed.rows, "intrusion-log", output, lambda rows, path: files.append_partitions(rows, path, ["pt_d"]))


def device_files_load(spark: SparkSession, landing: str, feeds: dict[str, str], output: str | None = None,
                      rejects: str | None = None) -> DataFrame:
    """Raw device files under ``<landing>/<folder>/pt_d=<day>/`` into one table per feed; malformed lines set aside.

    ``feeds`` maps each folder to its layout in ``DEVICE_FEEDS``. Tables are folders of ``output`` with the layout's
    columns, appended by ``pt_d``. Returns all loaded rows as (feed, pt_d, fields), feed being the folder's name.
    """
    output, rejects = output or run_folder(spark, "device-files"), rejects or run_folder(spark, "device-files-rejects")
    loaded = []
    for folder, layout in feeds.items():
        files_read = spark.read.option("recursiveFileLookup", True).text(f"{landing}/{folder}")
        parsed = ingest.split_device_file_lines(files_read.select("value", F.col("_metadata.file_path").alias("file")), layout)
        parsed.rejects.withColumn("feed", F.lit(folder)).write.mode("append").parquet(rejects)
        rows = files.store(parsed.rows, f"device-{folder}", f"{output}/{folder}",
                           lambda found, path: files.append_partitions(found, path, ["pt_d"]))
        loaded.append(rows.select(F.lit(folder).alias("feed"), "pt_d", F.array(*rows.drop("pt_d").columns).alias("fields")))
    return reduce(DataFrame.unionByName, loaded)


def ike_failure_ingest(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Multi-line IKE failure blocks to one row per block, stored by pt_d."""
    rows = ingest.parse_ike_blocks(_feed(spark, base, "ike"))
    return files.store(rows, "ike-failures", output, lambda found, path: files.overwrite_partitions(found, path, ["pt_d"]))


def ssl_vpn_ingest(spark: SparkSession, base: str) -> DataFrame:
    return ingest.parse_ssl_vpn(_feed(spark, base, "sslvpn"))


# ---------------------------------------------------------------------------------------------------------------
# The results stated in SQL
# ---------------------------------------------------------------------------------------------------------------

_ADVISORY_CTES = """
cat AS (SELECT DISTINCT * FROM advisories),
tok AS (
  SELECT number, t AS token, count(*) AS weight
  FROM (SELECT number, unnest(string_split_regex(p, '[ ' || chr(1) || ']')) AS t
        FROM (SELECT number, unnest(product) AS p FROM cat))
  WHERE t <> '' GROUP BY number, t)"""


def _enrichment_sql(table: str, fp_cols: tuple[str, ...], head: str) -> str:
    fp = " || ".join(f"coalesce({c}, '')" for c in fp_cols)
    return f"""
WITH {_ADVISORY_CTES},
f AS (SELECT *, {fp} AS fp FROM {table}),
fps AS (SELECT DISTINCT fp FROM f WHERE fp <> ''),
sc AS (SELECT fp, number, sum(weight) AS score FROM fps JOIN tok ON contains(fp, token) GROUP BY fp, number),
best AS (SELECT fp, number FROM (
           SELECT *, row_number() OVER (PARTITION BY fp ORDER BY score DESC, number) AS rk FROM sc)
         WHERE rk = 1 AND score >= 1)
SELECT {head}, a.number, a.title, a.serverity AS severity, array_to_string(a.product, chr(1)) AS products,
       a.isevent, a.submittime, a.opentime, a.discoverername, a.formalway, a.description, a.patchname,
       a.patchdescription, f.day, f.minute
FROM f LEFT JOIN best b ON f.fp = b.fp LEFT JOIN cat a ON a.number = b.number
"""


FLOW_VULNERABILITY_ENRICHMENT_SQL = _enrichment_sql(
    "dpi_flows",
    sec.FLOW_FINGERPRINT,
    ", ".join(f"f.{c}" if c != "upackets" else "f.upacktes AS upackets" for c in sec.FLOW_OUTPUT_HEAD),
)
SCAN_VULNERABILITY_ENRICHMENT_SQL = _enrichment_sql(
    "asset_scans",
    sec.SCAN_FINGERPRINT,
    ", ".join(f"f.{c}" if c != "assettype" else "f.type AS assettype" for c in sec.SCAN_OUTPUT_HEAD),
)

BEST_ADVISORY_PER_FINGERPRINT_SQL = f"""
WITH {_ADVISORY_CTES},
fps AS (SELECT DISTINCT {' || '.join(f"coalesce({c}, '')" for c in sec.FLOW_FINGERPRINT)} AS fp FROM dpi_flows),
sc AS (SELECT fp, number, sum(weight) AS score FROM fps JOIN tok ON contains(fp, token) GROUP BY fp, number),
top AS (SELECT fp, number, score FROM (
          SELECT *, row_number() OVER (PARTITION BY fp ORDER BY score DESC, number) AS rk FROM sc) WHERE rk = 1),
tot AS (SELECT fp, sum(score) AS total FROM sc GROUP BY fp)
SELECT fps.fp AS fingerprint, CASE WHEN top.score > 0 THEN top.number END AS number,
       CAST(coalesce(top.score, 0) AS BIGINT) AS score, CAST(coalesce(tot.total, 0) AS BIGINT) AS total,
       CASE WHEN tot.total > 0 THEN top.score / tot.total END AS share
FROM fps LEFT JOIN top ON fps.fp = top.fp LEFT JOIN tot ON fps.fp = tot.fp
WHERE fps.fp <> ''
"""

ADVISORIES_BY_PRODUCT_SQL = """
SELECT array_to_string(product, chr(1)) AS products, list_sort(list(DISTINCT number)) AS numbers,
       count(DISTINCT number) AS n
FROM (SELECT DISTINCT * FROM advisories)
WHERE product IS NOT NULL AND len(product) > 0
GROUP BY 1
"""

VULNERABLE_FLOW_SUMMARY_SQL = f"""
WITH e AS ({FLOW_VULNERABILITY_ENRICHMENT_SQL})
SELECT day, number, count(*) AS flows, count(DISTINCT srcip) AS sources,
       CAST(coalesce(sum(try_cast(utraffic AS BIGINT) + try_cast(dtraffic AS BIGINT)), 0) AS BIGINT) AS bytes
FROM e WHERE number IS NOT NULL GROUP BY day, number
"""

FLOW_FINDINGS_SQL = f"""
WITH e AS ({FLOW_VULNERABILITY_ENRICHMENT_SQL})
SELECT {', '.join(sec.FLOW_FINDING_COLUMNS)} FROM e
WHERE taskid = '{FLOW_TASK}'
  AND try_strptime(starttime, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2024-01-30 00:00:00'
  AND try_strptime(endtime, '%Y-%m-%d %H:%M:%S') <= TIMESTAMP '2024-01-30 23:59:59'
"""

SCAN_FINDINGS_SQL = f"""
SELECT * FROM ({SCAN_VULNERABILITY_ENRICHMENT_SQL}) WHERE taskid = '{SCAN_TASK}'
"""

_TRAFFIC_ROWS = """
r AS (SELECT day, starttime, try_cast(utraffic AS BIGINT) + try_cast(dtraffic AS BIGINT) AS total,
             hour(CASE WHEN regexp_full_match(starttime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN try_strptime(starttime, '%Y-%m-%d %H:%M:%S') END) AS hour
      FROM dpi_flows
      WHERE try_cast(utraffic AS BIGINT) IS NOT NULL AND try_cast(dtraffic AS BIGINT) IS NOT NULL)"""
_HISTORY_DAYS_SQL = ", ".join(f"'{d}'" for d in day_keys(AS_OF, HISTORY_DAYS))

TRAFFIC_BASELINE_SQL = f"""
WITH {_TRAFFIC_ROWS}
SELECT CAST(hour AS INTEGER) AS hour, count(*) AS n, avg(total) AS mean, stddev_pop(total) AS sigma,
       2 * stddev_pop(total) AS upper
FROM r WHERE day IN ({_HISTORY_DAYS_SQL}) AND hour IS NOT NULL GROUP BY hour
"""

ABNORMAL_TRAFFIC_REPORT_SQL = f"""
WITH {_TRAFFIC_ROWS},
cur AS (SELECT * FROM r WHERE day = '20240130'),
st AS (SELECT hour, 2 * stddev_pop(total) AS upper FROM r
       WHERE day IN ({_HISTORY_DAYS_SQL}) AND hour IS NOT NULL GROUP BY hour),
b AS (SELECT cur.starttime, cur.total, coalesce(st.upper, (SELECT avg(total) FROM cur)) AS upper
      FROM cur LEFT JOIN st ON cur.hour = st.hour WHERE cur.hour IS NOT NULL)
SELECT starttime, sum(CASE WHEN total > upper THEN total - upper ELSE 0.0 END) AS abnormal_traffic
FROM b GROUP BY starttime
"""

_BYTES = "try_cast(utraffic AS BIGINT) + try_cast(dtraffic AS BIGINT)"

TRAFFIC_TOTALS_SQL = f"""
SELECT grouping(day) = 0 AS by_day, grouping(protocol) = 0 AS by_protocol, grouping(devtype) = 0 AS by_devtype,
       day, protocol, devtype, count(*) AS flows, CAST(coalesce(sum({_BYTES}), 0) AS BIGINT) AS bytes,
       count(DISTINCT srcip) AS sources
FROM dpi_flows GROUP BY CUBE (day, protocol, devtype)
"""

TRAFFIC_RANKING_SQL = f"""
WITH r AS (SELECT {_BYTES} AS bytes, day, minute, taskid, srcip, dstip FROM dpi_flows WHERE {_BYTES} IS NOT NULL)
SELECT row_number() OVER w AS position, bytes, sum(bytes) OVER w / nullif(sum(bytes) OVER (), 0) AS running_share,
       day, minute, taskid, srcip, dstip
FROM r WINDOW w AS (ORDER BY bytes DESC, day, minute, taskid NULLS FIRST, srcip NULLS FIRST, dstip NULLS FIRST
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

DISTINCT_FLOWS_SQL = "SELECT DISTINCT * FROM dpi_flows"

LOG_SLICE_PREVIEW_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day, minute
                               ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in sec.FLOW_COLUMNS)}) AS rank,
         count(*) OVER (PARTITION BY day, minute) AS n
  FROM dpi_flows)
SELECT day, minute, CAST(rank AS INTEGER) AS rank, n, {', '.join(sec.FLOW_COLUMNS)} FROM ranked WHERE rank <= 5
"""

_FW_SELECT = ", ".join(
    (f"trim(f[{ingest.FIREWALL_FIELDS[c] + 1}]) AS {c}" if c in ingest.FIREWALL_FIELDS else
     "regexp_replace(trim(lft), ' [^ ]*$', '') AS timestamp" if c == "timestamp" else
     "strftime(received_at, '%Y%m%d') AS pt_d" if c == "pt_d" else
     "strftime(received_at, '%H') AS pt_h")
    for c in ingest.FIREWALL_COLUMNS
)
FIREWALL_LOG_INGEST_SQL = f"""
WITH l AS (SELECT received_at, string_split(line, 'filterlog:') AS parts FROM log_lines WHERE feed = 'firewall'),
m AS (SELECT received_at, parts[1] AS lft, string_split(parts[2], ',') AS f FROM l WHERE len(parts) = 2)
SELECT DISTINCT {_FW_SELECT} FROM m WHERE len(f) >= 17
"""

FIREWALL_BLOCK_SUMMARY_SQL = f"""
WITH fw AS ({FIREWALL_LOG_INGEST_SQL})
SELECT pt_d, pt_h, action, protoname, count(*) AS events, count(DISTINCT srcip) AS sources,
       count(DISTINCT dstip || chr(0) || dstport) AS targets
FROM fw GROUP BY pt_d, pt_h, action, protoname
"""


def _split_sql(feed: str, sep_sql: str, names: list[str], part: str, distinct: bool) -> str:
    cols = ", ".join(f"f[{i + 1}] AS {n}" for i, n in enumerate(names))
    return f"""
WITH s AS (SELECT received_at, string_split(line, {sep_sql}) AS f FROM log_lines WHERE feed = '{feed}')
SELECT {'DISTINCT ' if distinct else ''}{cols}, strftime(received_at, '%Y%m%d') AS {part}
FROM s WHERE len(f) = {len(names)}
"""


DPI_FILE_INGEST_SQL = _split_sql("dpi", "','", ingest.DPI_FIELDS, "day", distinct=True)
DEVICE_FEED_LOAD_SQL = _split_sql("ips", "chr(9)", ingest.IPS_FIELDS, "pt_d", distinct=False)

IKE_FAILURE_INGEST_SQL = f"""
WITH l AS (SELECT path, line_no, line, regexp_full_match(line, '-+') AS sep FROM log_lines WHERE feed = 'ike'),
b AS (SELECT *, sum(CASE WHEN sep THEN 1 ELSE 0 END) OVER (PARTITION BY path ORDER BY line_no
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block
      FROM l),
kv AS (SELECT path, block, line_no,
              replace(lower(trim(substr(line, 1, strpos(line, ':') - 1))), ' ', '_') AS label,
              trim(substr(line, strpos(line, ':') + 1)) AS value
       FROM b WHERE NOT sep AND strpos(line, ':') > 0),
firsts AS (SELECT path, block, label, arg_min(value, line_no) AS value FROM kv GROUP BY path, block, label),
blocks AS (SELECT path, block,
                  {', '.join(f"max(CASE WHEN label = '{lab}' THEN value END) AS {lab}" for lab in ingest.IKE_LABELS)}
           FROM firsts GROUP BY path, block)
SELECT try_strptime(time, '%b %-d %H:%M:%S:%g %Y') AS time, {', '.join(ingest.IKE_LABELS[1:])},
       strftime(try_strptime(time, '%b %-d %H:%M:%S:%g %Y'), '%Y%m%d') AS pt_d
FROM blocks
"""


def _found_sql(pattern: str, group: int = 1) -> str:
    return f"CASE WHEN regexp_matches(line, '{pattern}') THEN regexp_extract(line, '{pattern}', {group}) END"


SSL_VPN_INGEST_SQL = f"""
WITH x AS (
  SELECT {_found_sql('([0-9]{2}:[0-9]{2}:[0-9]{2})')} AS time,
         {_found_sql('sem id = ([0-9]+)')} AS sem_id,
         {_found_sql('ip (\\S+) port ([0-9]+)', 1)} AS ip_source,
         {_found_sql('ip (\\S+) port ([0-9]+)', 2)} AS port,
         {_found_sql('url=(\\S*)')} AS url,
         {_found_sql('language=([^;]*);')} AS language,
         {_found_sql('EA_port=([^;]*);')} AS ea_port,
         {_found_sql('LoginMode=([^;]*);')} AS login_mode,
         {_found_sql('(^|[^A-Za-z0-9_])AppCount=([^;]*);', 2)} AS app_count,
         {_found_sql('remoteAppCount=([^;]*);')} AS remote_app_count
  FROM log_lines WHERE feed = 'sslvpn')
SELECT * FROM x
WHERE coalesce(sem_id, ip_source, port, url, language, ea_port, login_mode, app_count, remote_app_count) IS NOT NULL
"""


VPN_ATTACK_MATCHES_SQL = """
WITH l AS (SELECT path, line_no, received_at, line, regexp_full_match(line, '-+') AS sep FROM log_lines WHERE feed = 'ike'),
b AS (SELECT *, sum(CASE WHEN sep THEN 1 ELSE 0 END) OVER (PARTITION BY path ORDER BY line_no) AS block FROM l),
kv AS (SELECT path, block, line_no, received_at, replace(lower(trim(substr(line, 1, strpos(line, ':') - 1))), ' ', '_') AS label,
              trim(substr(line, strpos(line, ':') + 1)) AS value
       FROM b WHERE NOT sep AND strpos(line, ':') > 0),
f AS (SELECT path, min(line_no) AS line_no, arg_min(received_at, line_no) AS failed_at,
             arg_min(value, line_no) FILTER (WHERE label = 'remote_ip') AS remote_ip
      FROM kv GROUP BY path, block),
a AS (SELECT path AS alert_path, line_no AS alert_line_no, received_at AS alerted_at, string_split(line, chr(9)) AS x
      FROM log_lines WHERE feed = 'ips' AND len(string_split(line, chr(9))) = 20)
SELECT path, line_no, remote_ip, failed_at, alert_path, alert_line_no, alerted_at, x[4] AS event_name, x[6] AS action
FROM f LEFT JOIN a ON remote_ip = x[5] AND remote_ip <> '' AND abs(epoch_us(failed_at) - epoch_us(alerted_at)) <= 86400000000
"""
