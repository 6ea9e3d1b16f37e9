"""Call-record jobs: each function reads the tables under ``base`` and returns the job's DataFrame.

Defaults are the daily job's parameters (as-of day 2024-01-30, a 15-day window). The ``*_SQL`` constants state
the same results in plain SQL over the raw tables (for DuckDB); the tests compare each job with its statement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.functions.times import day_keys
from cellframe.operators import calls as ops
from cellframe.operators import mobility
from cellframe.operators import roaming as rops
from cellframe.operators.devices import device_groups, device_uses
from cellframe.operators.outliers import outlier_scores
from cellframe.operators.segments import segments
from cellframe.plans.mobility import SIGHTINGS_SQL
from cellframe.session import run_folder
from cellframe.sources import files
from cellframe.sources.tables import read_table, scan_slice as _scan_slice

AS_OF = "2024-01-30"
DAYS = 15
CASE_NUMBER = "17100000000"


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "call_records")


def _window_calls(spark: SparkSession, base: str, as_of: str, days: int) -> DataFrame:
    return ops.canonical_calls(ops.scan_trailing_days(_raw(spark, base), as_of, days))


def _out(df: DataFrame) -> DataFrame:
    return df.where(F.col("direction") == "out")


# ---------------------------------------------------------------------------------------------------------------
# SQL statements of the results: building blocks
# ---------------------------------------------------------------------------------------------------------------

_CALL_TIME = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}-[0-9]{{6}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S-%f') END"
_MOBILE = "coalesce(regexp_full_match({c}, '1[3-9][0-9]{{9}}'), false)"
_CLASS = (
    "CASE WHEN regexp_full_match({c}, '1[3-9][0-9]{{9}}') THEN 'm' "
    "WHEN regexp_full_match({c}, '0[1-9][0-9]{{1,2}}-?[0-9]{{7,8}}') OR regexp_full_match({c}, '[1-9][0-9]{{5,8}}') "
    "THEN 'f' ELSE 'o' END"
)

CANONICAL_CALLS_SQL = f"""
SELECT phone, rphone AS peer,
       CASE subevttype WHEN '65536' THEN 'out' ELSE 'in' END AS direction,
       {_CALL_TIME.format(c='starttime')} AS start_ts,
       {_CALL_TIME.format(c='endtime')} AS end_ts,
       coalesce(try_cast(talklen AS BIGINT), 0) AS duration_ms,
       result, reldirection, roamtype, imei, lai, cgi, msc, mscip, vcity, vcountry, hprovince,
       CAST(try_strptime(day, '%Y%m%d') AS DATE) AS day, minute
FROM call_records
WHERE subevttype IN ('65536', '65538')
  AND phone IS NOT NULL AND phone NOT IN ('', 'null', 'NULL')
  AND NOT (subevttype = '65538' AND starts_with(phone, '10010'))
"""

_WINDOW = f"""c AS ({CANONICAL_CALLS_SQL}),
w AS (SELECT * FROM c WHERE day > DATE '2024-01-15' AND day <= DATE '2024-01-30'),
o AS (SELECT * FROM w WHERE direction = 'out')"""

ACTIVE_SUBSCRIBERS_SQL = f"""
WITH c AS ({CANONICAL_CALLS_SQL})
SELECT DISTINCT phone FROM c WHERE day = DATE '2024-01-30' AND {_MOBILE.format(c='phone')}
"""

CLASSIFY_NUMBERS_SQL = f"""
SELECT number, {_CLASS.format(c='number')} AS class, regexp_matches(number, '[A-Za-z]') AS has_letter
FROM (SELECT DISTINCT rphone AS number FROM call_records)
"""

HOME_SUBSCRIBERS_SQL = """
SELECT * FROM call_records
WHERE phone IS NOT NULL AND rphone IS NOT NULL AND (hprovince IS NULL OR hprovince = '130')
"""

SCAN_TRAILING_DAYS_SQL = """
SELECT * FROM call_records
WHERE CAST(try_strptime(day, '%Y%m%d') AS DATE) > DATE '2024-01-15'
  AND CAST(try_strptime(day, '%Y%m%d') AS DATE) <= DATE '2024-01-30'
"""

SUBSCRIBER_CASE_EXTRACT_SQL = f"""
SELECT * FROM ({SCAN_TRAILING_DAYS_SQL})
WHERE phone IS NOT NULL AND rphone IS NOT NULL AND (hprovince IS NULL OR hprovince = '130')
  AND (phone = '{CASE_NUMBER}' OR rphone = '{CASE_NUMBER}')
"""

SCAN_SLICE_SQL = "SELECT * FROM call_records WHERE day = '20240130' AND minute = '1200'"

CALL_VOLUME_SQL = f"""
WITH {_WINDOW}
SELECT phone, count(*) AS call_sum, CAST(sum(duration_ms) AS BIGINT) AS dura_sum,
       sum(duration_ms) / count(*) AS dura_avg,
       count(*) FILTER (WHERE duration_ms > 0 AND duration_ms <= 2000) AS dura_2s,
       count(*) FILTER (WHERE duration_ms > 2000 AND duration_ms <= 10000) AS dura_3to10s,
       count(*) FILTER (WHERE duration_ms > 0 AND duration_ms <= 2000) / count(*) AS dura_2s_rate,
       count(*) FILTER (WHERE duration_ms > 2000 AND duration_ms <= 10000) / count(*) AS dura_3to10s_rate
FROM o GROUP BY phone
"""

CALL_OUTCOMES_SQL = f"""
WITH {_WINDOW},
g AS (
  SELECT phone, count(*) AS n,
         count(*) FILTER (WHERE roamtype = '1') AS roamtype1,
         count(*) FILTER (WHERE roamtype = '2') AS roamtype2,
         count(*) FILTER (WHERE duration_ms <> 0) AS con,
         count(*) FILTER (WHERE result = '1') AS usr,
         count(*) FILTER (WHERE result = '2') AS net,
         count(*) FILTER (WHERE reldirection = '1') AS rb,
         count(*) FILTER (WHERE reldirection = '2') AS rr,
         count(*) FILTER (WHERE reldirection = '1' AND {_MOBILE.format(c='peer')}) AS rbm,
         count(*) FILTER (WHERE reldirection = '2' AND {_MOBILE.format(c='peer')}) AS rrm,
         count(*) FILTER (WHERE {_MOBILE.format(c='peer')}) AS mrows
  FROM o GROUP BY phone)
SELECT phone, roamtype1, roamtype2, con AS call_con_sum, con / n AS call_con_rate, n - con AS call_uncon_sum,
       usr AS call_uncon_user_sum, net AS call_uncon_net_sum,
       usr / nullif(n - con, 0) AS call_uncon_user_rate, net / nullif(n - con, 0) AS call_uncon_net_rate,
       n - con - usr - net AS call_uncon_other_sum,
       rb AS rel_b_sum, rr AS rel_r_sum, rbm AS rel_b_m_sum, rrm AS rel_r_m_sum,
       rb / n AS rel_b_rate, rbm / nullif(mrows, 0) AS rel_b_m_rate
FROM g
"""

PEER_CLASS_MIX_SQL = f"""
WITH {_WINDOW},
k AS (SELECT phone, direction, duration_ms, {_CLASS.format(c='peer')} AS cls FROM w)
SELECT phone, direction, count(*) AS n,
       count(*) FILTER (WHERE cls = 'm') AS m_sum, count(*) FILTER (WHERE cls = 'f') AS f_sum,
       count(*) FILTER (WHERE cls = 'o') AS o_sum,
       CAST(coalesce(sum(duration_ms) FILTER (WHERE cls = 'm'), 0) AS BIGINT) AS dura_m_sum,
       CAST(coalesce(sum(duration_ms) FILTER (WHERE cls = 'f'), 0) AS BIGINT) AS dura_f_sum,
       CAST(coalesce(sum(duration_ms) FILTER (WHERE cls = 'o'), 0) AS BIGINT) AS dura_o_sum,
       avg(duration_ms) FILTER (WHERE cls = 'm') AS dura_m_avg,
       avg(duration_ms) FILTER (WHERE cls = 'f') AS dura_f_avg,
       avg(duration_ms) FILTER (WHERE cls = 'o') AS dura_o_avg,
       count(*) FILTER (WHERE cls = 'm') / count(*) AS m_rate,
       count(*) FILTER (WHERE cls = 'f') / count(*) AS f_rate
FROM k GROUP BY phone, direction
"""

PEER_DIVERSITY_SQL = f"""
WITH {_WINDOW},
p AS (SELECT phone, direction, peer, {_CLASS.format(c='peer')} AS cls, count(*) AS cnt
      FROM w GROUP BY phone, direction, peer)
SELECT phone, direction, count(*) AS opp_phone_sum, sum(cnt) / count(*) AS call_per_phone,
       stddev_pop(cnt) AS opp_phone_std,
       count(*) FILTER (WHERE cls = 'm') AS opp_m_phone_sum,
       count(*) FILTER (WHERE cls = 'f') AS opp_f_phone_sum,
       count(*) FILTER (WHERE cls = 'o') AS opp_o_phone_sum,
       sum(cnt) FILTER (WHERE cls = 'm') / nullif(count(*) FILTER (WHERE cls = 'm'), 0) AS call_per_m_phone,
       sum(cnt) FILTER (WHERE cls = 'f') / nullif(count(*) FILTER (WHERE cls = 'f'), 0) AS call_per_f_phone,
       sum(cnt) FILTER (WHERE cls = 'o') / nullif(count(*) FILTER (WHERE cls = 'o'), 0) AS call_per_o_phone,
       count(*) FILTER (WHERE cls = 'm') / count(*) AS opp_m_phone_rate,
       count(*) FILTER (WHERE cls = 'f') / count(*) AS opp_f_phone_rate,
       count(*) FILTER (WHERE cls = 'o') / count(*) AS opp_o_phone_rate
FROM p GROUP BY phone, direction
"""


def _nd_null(c: str, flt: str = "") -> str:
    where = f" FILTER (WHERE {flt})" if flt else ""
    cond = f"{flt} AND {c} IS NULL" if flt else f"{c} IS NULL"
    return f"(count(DISTINCT {c}){where} + max(CASE WHEN {cond} THEN 1 ELSE 0 END))"


LOCATION_FOOTPRINT_SQL = f"""
WITH {_WINDOW}
SELECT phone,
       {_nd_null('imei')} AS imei_sum, {_nd_null('vcity')} AS vcity_sum, {_nd_null('vcountry')} AS vcountry_sum,
       count(DISTINCT lai) AS vlai_sum, count(DISTINCT cgi) AS vcgi_sum, count(DISTINCT msc) AS vmsc_sum,
       count(DISTINCT mscip) AS vmscip_sum,
       {', '.join(f"count(*) FILTER (WHERE direction = 'out') / nullif({_nd_null(src, "direction = 'out'")}, 0) AS call_per_{name}"
                  for name, src in ops.PLACE_RATE.items())}
FROM w GROUP BY phone
"""

USUAL_VALUES_SQL = f"""
WITH {_WINDOW},
v AS (
  SELECT phone, 'imei' AS dim, imei AS val FROM w WHERE imei IS NOT NULL
  UNION ALL SELECT phone, 'vcity', vcity FROM w WHERE vcity IS NOT NULL AND vcity <> ''
  UNION ALL SELECT phone, 'vcountry', vcountry FROM w WHERE vcountry IS NOT NULL AND vcountry <> ''
  UNION ALL SELECT phone, 'cgi', CASE WHEN length(cgi) > 4 THEN substr(cgi, 5) ELSE cgi END FROM w
            WHERE cgi IS NOT NULL AND (CASE WHEN length(cgi) > 4 THEN substr(cgi, 5) ELSE cgi END) <> ''),
cnt AS (SELECT phone, dim, val, count(*) AS n FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY phone, dim ORDER BY n DESC, val ASC) AS rk FROM cnt)
SELECT p.phone,
       substr(max(val) FILTER (WHERE dim = 'imei'), 1, 14) AS com_imei,
       max(val) FILTER (WHERE dim = 'vcity') AS com_vcity,
       max(val) FILTER (WHERE dim = 'vcountry') AS com_vcountry,
       max(val) FILTER (WHERE dim = 'cgi') AS com_vcgi
FROM (SELECT DISTINCT phone FROM w) p LEFT JOIN r ON p.phone = r.phone AND r.rk = 1
GROUP BY p.phone
"""

DAILY_ACTIVITY_SQL = f"""
WITH {_WINDOW},
d AS (SELECT phone, day, count(*) AS cnt,
             coalesce(epoch_us(max(start_ts)) - epoch_us(min(start_ts)), 0) / 3600000000.0 AS span
      FROM o GROUP BY phone, day),
grid AS (SELECT phone, CAST(unnest(range(TIMESTAMP '2024-01-16', TIMESTAMP '2024-01-31', INTERVAL 1 DAY)) AS DATE) AS day
         FROM (SELECT DISTINCT phone FROM o)),
f AS (SELECT g.phone, g.day, coalesce(d.cnt, 0) AS cnt, coalesce(d.span, 0.0) AS span
      FROM grid g LEFT JOIN d ON g.phone = d.phone AND g.day = d.day)
SELECT phone, count(*) FILTER (WHERE cnt > 0) AS active_days, count(*) FILTER (WHERE cnt > 0) / 15 AS active_rate,
       max(cnt) AS call_max, min(cnt) AS call_min, stddev_pop(cnt) AS call_std,
       sum(span) AS worktime_sum, max(span) AS worktime_max, min(span) AS worktime_min,
       stddev_pop(span) AS worktime_std,
       CASE WHEN sum(span) = 0 THEN 0.0 ELSE sum(cnt) / sum(span) END AS call_per_workhour
FROM f GROUP BY phone
"""

RAPID_REDIALS_SQL = f"""
WITH {_WINDOW},
t AS (SELECT phone, start_ts, lag(end_ts) OVER (PARTITION BY phone ORDER BY start_ts, end_ts) AS prev_end
      FROM o WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL),
k AS (SELECT phone, count(*) FILTER (WHERE epoch(date_trunc('second', start_ts)) - epoch(date_trunc('second', prev_end)) < 120) AS hits
      FROM t GROUP BY phone)
SELECT p.phone, coalesce(k.hits, 0) AS call_gap_less2m
FROM (SELECT DISTINCT phone FROM o) p LEFT JOIN k ON p.phone = k.phone
"""


# ---------------------------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------------------------


def canonical_calls(spark: SparkSession, base: str) -> DataFrame:
    """Typed call rows seen from the subscriber, over the whole call table."""
    return ops.canonical_calls(_raw(spark, base))


def home_subscribers(spark: SparkSession, base: str) -> DataFrame:
    return ops.home_subscribers(_raw(spark, base))


def subscriber_case_extract(
    spark: SparkSession, base: str, number: str = CASE_NUMBER, as_of: str = AS_OF, days: int = DAYS
) -> DataFrame:
    """All home-network records of one number over the trailing window (a case file for one subscriber)."""
    return ops.subscriber_case(_raw(spark, base), number, as_of, days)


def scan_trailing_days(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    return ops.scan_trailing_days(_raw(spark, base), as_of, days)


def scan_slice(spark: SparkSession, base: str, day: str = "20240130", minute: str = "1200") -> DataFrame:
    return _scan_slice(_raw(spark, base), day=day, minute=minute)


def active_subscribers(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    return ops.active_subscribers(_window_calls(spark, base, as_of, 1), as_of)


def classify_numbers(spark: SparkSession, base: str) -> DataFrame:
    return ops.classify_numbers(_raw(spark, base))


def call_volume(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    return ops.call_volume(_out(_window_calls(spark, base, as_of, days)))


def call_outcomes(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    return ops.call_outcomes(_out(_window_calls(spark, base, as_of, days)))


def peer_class_mix(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    return ops.peer_class_mix(_window_calls(spark, base, as_of, days))


def peer_diversity(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    return ops.peer_diversity(_window_calls(spark, base, as_of, days))


def location_footprint(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    return ops.location_footprint(_window_calls(spark, base, as_of, days))


def usual_values(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    return ops.usual_values(_window_calls(spark, base, as_of, days))


def daily_activity(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    return ops.daily_activity(_out(_window_calls(spark, base, as_of, days)), days)


def rapid_redials(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    return ops.rapid_redials(_out(_window_calls(spark, base, as_of, days)))


def subscriber_call_features(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = DAYS,
                             output: str | None = None) -> DataFrame:
    """The daily wide feature export: one row per active mobile subscriber (88 columns), stored over its day's slice."""
    active = ops.active_subscribers(_window_calls(spark, base, as_of, 1), as_of)
    features = ops.call_features(_window_calls(spark, base, as_of, days), as_of, days, active)
    return files.store(features, "call-features", output, lambda rows, path: files.overwrite_slice(rows, path, {"as_of": as_of}))


def subscriber_segments(spark: SparkSession, base: str) -> DataFrame:
    """Active subscribers in eight groups of similar calling behaviour, to find unusual groups."""
    return segments(subscriber_call_features(spark, base), "phone")


def subscriber_outliers(spark: SparkSession, base: str) -> DataFrame:
    """How far each active subscriber's calling behaviour departs from the rest, to pick numbers for fraud review."""
    return outlier_scores(subscriber_call_features(spark, base), "phone")


def shared_device_groups(spark: SparkSession, base: str) -> DataFrame:
    """Subscribers tied together by shared handsets, to find rings of SIM cards behind nuisance calls."""
    return device_groups(device_uses(canonical_calls(spark, base)))


def call_last_station(spark: SparkSession, base: str) -> DataFrame:
    """Every call with the rail station where the phone was last seen before it, to place callers under investigation."""
    samples = mobility.distinct_samples(mobility.complete_samples(read_table(spark, base, "position_samples")))
    return ops.last_station(canonical_calls(spark, base), mobility.timed_samples(samples))


def update_peer_summaries(spark: SparkSession, base: str, days: list[str], folder: str) -> None:
    """Summarise the calls of these days (yyyyMMdd) by subscriber and store them by day; other days stay as they are."""
    calls = ops.canonical_calls(_raw(spark, base).where(F.col("day").isin(days)))
    files.overwrite_partitions(ops.peer_summaries(calls), folder, ["day"])


def peer_reach_trend(spark: SparkSession, base: str, start: str = "2024-01-15", end: str = AS_OF, days: int = DAYS,
                     summaries: str | None = None) -> DataFrame:
    """For every day, how many numbers each subscriber called over the trailing days, to spot mass callers early.

    ``summaries`` names a folder that ``update_peer_summaries`` keeps up to date; without it, all days are summarised
    anew. Calls are read for the summaries alone, each day once.
    """
    span = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + days
    if not summaries:
        summaries = run_folder(spark, "peer-summaries")
        update_peer_summaries(spark, base, day_keys(end, span), summaries)
    held = spark.read.schema("phone string, calls bigint, reached binary, day date").parquet(summaries)
    first = F.date_sub(F.lit(start).cast("date"), days - 1)
    return ops.peer_reach(held.where(F.col("day").between(first, F.lit(end))), days).where(F.col("as_of").between(start, end))


def daily_feature_backfill(
    spark: SparkSession,
    base: str,
    start: str = "2024-01-28",
    end: str = AS_OF,
    days: int = DAYS,
    output: str | None = None,
) -> DataFrame:
    """Feature rows for every as-of day in [start, end], tagged with ``as_of``.

    The raw records of the whole span are parsed once into canonical rows and checkpointed (in the session's
    checkpoint folder); each day's features are then computed from its window of those rows. The union is
    written in one job partitioned by ``as_of`` with dynamic partition overwrite, so rerunning a range replaces
    exactly those days.
    """
    from cellframe.session import checkpoint_root

    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    span = (last - first).days + days
    checkpoint_root(spark)
    canon = _window_calls(spark, base, end, span).checkpoint(eager=True)
    frames = []
    day = first
    while day <= last:
        iso = day.isoformat()
        window = canon.where(
            (F.col("day") > F.date_sub(F.lit(iso).cast("date"), days)) & (F.col("day") <= F.lit(iso).cast("date"))
        )
        frames.append(ops.call_features(window, iso, days).withColumn("as_of", F.lit(iso).cast("date")))
        day += dt.timedelta(days=1)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return files.store(out, "call-features", output, lambda rows, path: files.overwrite_partitions(rows, path, ["as_of"]))


# ---------------------------------------------------------------------------------------------------------------
# Roaming
# ---------------------------------------------------------------------------------------------------------------

CANONICAL_ROAMING_SQL = """
SELECT CASE record_type WHEN '20' THEN caller_isdn ELSE called_isdn END AS phone,
       CASE record_type WHEN '20' THEN called_isdn ELSE caller_isdn END AS peer,
       CASE record_type WHEN '20' THEN 'out' ELSE 'in' END AS direction,
       CAST(try_strptime(call_date, '%Y%m%d') AS DATE) AS day,
       CASE WHEN regexp_full_match(call_starttime, '[0-9]{6}') AND regexp_full_match(call_date, '[0-9]{8}')
            THEN try_strptime(call_date || call_starttime, '%Y%m%d%H%M%S') END AS start_ts,
       coalesce(try_cast(chargeunit AS BIGINT), 0) AS duration_s,
       imei, cell, cellularflag, lac, msc, roaming_cityid, roaming_city, called_cityid, called_city,
       CASE record_type WHEN '20' THEN caller_province ELSE called_province END AS province
FROM roaming_records
WHERE record_type IN ('20', '30')
  AND (CASE record_type WHEN '20' THEN caller_isdn ELSE called_isdn END) <> ''
"""

_ROAM_WINDOW = f"""c AS ({CANONICAL_ROAMING_SQL}),
w AS (SELECT * FROM c WHERE day > DATE '2024-01-15' AND day <= DATE '2024-01-30'),
o AS (SELECT * FROM w WHERE direction = 'out')"""

ROAMING_CALL_VOLUME_SQL = f"""
WITH {_ROAM_WINDOW}
SELECT phone, count(*) AS call_sum, CAST(sum(duration_s) AS BIGINT) AS dura_sum,
       sum(duration_s) / count(*) AS dura_avg,
       count(*) FILTER (WHERE duration_s <= 2) AS dura_2s,
       count(*) FILTER (WHERE duration_s > 2 AND duration_s <= 10) AS dura_3to10s,
       count(*) FILTER (WHERE duration_s <= 2) / count(*) AS dura_2s_rate,
       count(*) FILTER (WHERE duration_s > 2 AND duration_s <= 10) / count(*) AS dura_3to10s_rate
FROM o GROUP BY phone
"""

DESTINATION_CITIES_SQL = f"""
WITH {_ROAM_WINDOW},
a AS (SELECT phone, called_city AS val, count(*) AS n FROM o WHERE called_city IS NOT NULL GROUP BY ALL),
b AS (SELECT phone, called_cityid AS val, count(*) AS n FROM o WHERE called_cityid IS NOT NULL GROUP BY ALL),
ma AS (SELECT phone, val FROM (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY n DESC, val) rk FROM a) WHERE rk = 1),
mb AS (SELECT phone, val FROM (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY n DESC, val) rk FROM b) WHERE rk = 1),
g AS (SELECT phone, {_nd_null('called_city')} AS called_hcity_sum FROM o GROUP BY phone)
SELECT g.phone, g.called_hcity_sum, ma.val AS com_called_hcity, mb.val AS com_called_hcity_id
FROM g LEFT JOIN ma ON g.phone = ma.phone LEFT JOIN mb ON g.phone = mb.phone
"""

WATCHLIST_HITS_SQL = f"""
WITH {_ROAM_WINDOW}
SELECT phone, count(*) FILTER (WHERE province IN ({', '.join(f"'{p}'" for p in rops.HIGH_RISK_PROVINCES)})) AS high_risk_prov_sum
FROM w GROUP BY phone
"""


def _roaming_window(spark: SparkSession, base: str, as_of: str, days: int) -> DataFrame:
    raw = read_table(spark, base, "roaming_records")
    return rops.canonical_roaming(rops.roaming_window(raw, as_of, days))


def canonical_roaming(spark: SparkSession, base: str) -> DataFrame:
    return rops.canonical_roaming(read_table(spark, base, "roaming_records"))


def roaming_call_volume(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    return rops.roaming_call_volume(_out(_roaming_window(spark, base, as_of, days)))


def destination_cities(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    return rops.destination_cities(_out(_roaming_window(spark, base, as_of, days)))


def watchlist_hits(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    return rops.watchlist_hits(_roaming_window(spark, base, as_of, days))


def roaming_call_features(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = DAYS,
                          output: str | None = None) -> DataFrame:
    """The daily roaming feature export: one row per active subscriber (66 columns), stored over its day's slice."""
    active = ops.active_subscribers(_roaming_window(spark, base, as_of, 1), as_of)
    features = rops.roaming_features(_roaming_window(spark, base, as_of, days), as_of, days, active=active)
    return files.store(features, "roaming-features", output, lambda rows, path: files.overwrite_slice(rows, path, {"as_of": as_of}))

CALL_LAST_STATION_SQL = f"""
WITH c AS ({CANONICAL_CALLS_SQL}), s AS ({SIGHTINGS_SQL})
SELECT c.phone, c.peer, c.direction, c.start_ts, s.station, s.ts AS seen_at
FROM c ASOF LEFT JOIN s ON c.phone = s.msisdn AND c.start_ts >= s.ts
"""

# Exact counts; the job estimates peers.
PEER_REACH_TREND_SQL = f"""
WITH c AS ({CANONICAL_CALLS_SQL}),
d AS (SELECT CAST(unnest(generate_series(DATE '2024-01-15', DATE '2024-01-30', INTERVAL 1 DAY)) AS DATE) AS as_of)
SELECT phone, as_of, count(*) AS calls, count(DISTINCT peer) AS peers
FROM c JOIN d ON c.day > d.as_of - 15 AND c.day <= d.as_of
WHERE direction = 'out' AND peer IS NOT NULL GROUP BY phone, as_of
"""

SHARED_DEVICE_GROUPS_SQL = f"""
WITH RECURSIVE d AS (SELECT DISTINCT phone, substr(imei, 1, 14) AS device FROM ({CANONICAL_CALLS_SQL})
                     WHERE regexp_full_match(substr(imei, 1, 14), '[0-9]{{14}}')),
t AS (SELECT DISTINCT a.phone, b.phone AS other FROM d a JOIN d b USING (device)),
r AS (SELECT phone, phone AS reached FROM d UNION SELECT r.phone, t.other FROM r JOIN t ON r.reached = t.phone),
g AS (SELECT phone, min(reached) AS group_id FROM r GROUP BY phone),
n AS (SELECT group_id, count(DISTINCT phone) AS phones, count(DISTINCT device) AS devices FROM g JOIN d USING (phone) GROUP BY group_id)
SELECT phone, group_id, phones, devices, (SELECT count(*) FROM d WHERE d.phone = g.phone) AS own_devices
FROM g JOIN n USING (group_id)
"""
