"""Column-preparation jobs over the call feed, each a single pass over ``call_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellframe.operators import prepare as prep
from cellframe.sources.tables import read_table


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "call_records")


def normalize_times(spark: SparkSession, base: str) -> DataFrame:
    return prep.normalize_times(_raw(spark, base))


def derive_intervals(spark: SparkSession, base: str) -> DataFrame:
    return prep.derive_intervals(_raw(spark, base))


def pseudonymize(spark: SparkSession, base: str) -> DataFrame:
    return prep.pseudonymize(_raw(spark, base))


def clean_columns(spark: SparkSession, base: str) -> DataFrame:
    return prep.clean_columns(_raw(spark, base))


def reshape_nested(spark: SparkSession, base: str) -> DataFrame:
    return prep.reshape_nested(_raw(spark, base))


_TS = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}-[0-9]{{6}}') "
       "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S-%f') END")

NORMALIZE_TIMES_SQL = f"""
WITH t AS (SELECT phone, starttime, {_TS.format(c='starttime')} AS ts FROM call_records)
SELECT phone, starttime, ts AS start_ts, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
       hour(ts) + minute(ts) / 60.0 + second(ts) / 3600.0 AS hour_frac
FROM t
"""

DERIVE_INTERVALS_SQL = f"""
WITH t AS (SELECT phone, {_TS.format(c='starttime')} AS s, {_TS.format(c='endtime')} AS e FROM call_records)
SELECT phone, s AS start_ts, e AS end_ts,
       CAST(abs(epoch(date_trunc('second', e)) - epoch(date_trunc('second', s))) AS BIGINT) AS gap_s,
       CAST(floor(abs(epoch(date_trunc('second', e)) - epoch(date_trunc('second', s))) / 60) AS BIGINT) AS gap_min,
       s - INTERVAL 2 HOUR AS start_minus_2h, s + INTERVAL 90 MINUTE AS start_plus_90m,
       CAST(CAST(s AS DATE) + INTERVAL 1 MONTH AS DATE) AS month_after
FROM t
"""

PSEUDONYMIZE_SQL = """
SELECT CASE WHEN phone <> '' THEN upper(sha1(phone)) END AS phone,
       CASE WHEN rphone <> '' THEN upper(sha1(rphone)) END AS rphone,
       CASE WHEN imei <> '' THEN upper(sha1(imei)) END AS imei,
       subevttype, starttime, talklen, day, minute
FROM call_records
"""

CLEAN_COLUMNS_SQL = """
SELECT phone, nullif(regexp_replace(rphone, '[\\r\\n]', '', 'g'), '') AS rphone,
       coalesce(try_cast(talklen AS BIGINT), 0) AS talklen, substr(imei, 1, 14) AS imei14,
       nullif(CASE WHEN length(cgi) > 4 THEN substr(cgi, 5) ELSE cgi END, '') AS cell,
       nullif(vcity, '') AS vcity
FROM call_records
"""

RESHAPE_NESTED_SQL = """
WITH r AS (SELECT * FROM call_records WHERE phone IS NOT NULL),
i AS (SELECT phone, imei, count(*) AS n FROM r GROUP BY phone, imei),
im AS (SELECT phone,
              coalesce(map_from_entries(list(struct_pack(k := imei, v := n)) FILTER (WHERE imei IS NOT NULL)),
                       MAP {}::MAP(VARCHAR, BIGINT)) AS imeis,
              first(imei ORDER BY n DESC, imei) FILTER (WHERE imei IS NOT NULL) AS imei_top
       FROM i GROUP BY phone),
d AS (SELECT phone, day, count(*) AS n FROM r GROUP BY phone, day),
dm AS (SELECT phone, coalesce(list(struct_pack(day := day, n := n) ORDER BY day) FILTER (WHERE day IS NOT NULL), []) AS days
       FROM d GROUP BY phone)
SELECT im.phone, im.imeis, dm.days, im.imei_top FROM im JOIN dm ON im.phone = dm.phone
"""
