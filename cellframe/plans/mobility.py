"""Rail-trip jobs over position samples, the station distance matrix and the timetable.

Each intermediate step is also a job of its own, so a step can be inspected on the full tables. ``*_SQL``
constants state the fixed steps in plain SQL for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellframe.operators import mobility as mob
from cellframe.session import checkpoint_root
from cellframe.sources import files
from cellframe.sources.tables import read_table


def _samples(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "position_samples")


def _km(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "station_km")


def _stage(df: DataFrame) -> DataFrame:
    """Materialise a step that later steps read several times, cutting its lineage.

    The step is written to the session's checkpoint folder (a shared folder on a cluster), so later joins read it
    back instead of recomputing every upstream step, and a lost executor does not force a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def complete_samples(spark: SparkSession, base: str) -> DataFrame:
    return mob.complete_samples(_samples(spark, base))


def distinct_samples(spark: SparkSession, base: str) -> DataFrame:
    return mob.distinct_samples(complete_samples(spark, base))


def attach_distance(spark: SparkSession, base: str) -> DataFrame:
    return mob.attach_distance(distinct_samples(spark, base), _km(spark, base))


def hop_speeds(spark: SparkSession, base: str) -> DataFrame:
    return mob.hop_speeds(attach_distance(spark, base))


def fast_movers(spark: SparkSession, base: str, min_kmh: float = mob.FAST_KMH) -> DataFrame:
    return mob.fast_movers(hop_speeds(spark, base), min_kmh)


def _cohort(spark: SparkSession, base: str) -> DataFrame:
    samples = _stage(distinct_samples(spark, base))
    movers = mob.fast_movers(mob.hop_speeds(mob.attach_distance(samples, _km(spark, base))))
    return mob.cohort_samples(samples, movers)


def cohort_samples(spark: SparkSession, base: str) -> DataFrame:
    return _cohort(spark, base)


def _visits(spark: SparkSession, base: str) -> DataFrame:
    return _stage(mob.station_visits(_stage(_cohort(spark, base))))


def station_visits(spark: SparkSession, base: str) -> DataFrame:
    return _visits(spark, base)


def _classified(spark: SparkSession, base: str) -> DataFrame:
    return _stage(mob.classify_visits(_visits(spark, base)))


def classify_visits(spark: SparkSession, base: str) -> DataFrame:
    return _classified(spark, base)


def rail_line_load(spark: SparkSession, base: str) -> DataFrame:
    """How many riders travelled over each section of the line, per day and direction."""
    return mob.line_load(_classified(spark, base), _km(spark, base))


def travel_companions(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of riders who were at the same stations at the same time, to find people who travel together."""
    return mob.travel_companions(_visits(spark, base))


def split_turnarounds(spark: SparkSession, base: str) -> DataFrame:
    return mob.split_turnarounds(_classified(spark, base))


def match_timetable(spark: SparkSession, base: str) -> DataFrame:
    """Votes: one row per probe interval and train arriving or leaving within it."""
    probes = mob.visit_probes(_classified(spark, base))
    return mob.match_timetable(probes, read_table(spark, base, "rail_timetable"))


def rail_trips(spark: SparkSession, base: str) -> DataFrame:
    classified = _classified(spark, base)
    votes = mob.match_timetable(mob.visit_probes(classified), read_table(spark, base, "rail_timetable"))
    return mob.rail_trips(classified, votes)


def rail_trip_inference(spark: SparkSession, base: str, output: str | None = None, files_out: int = 10) -> DataFrame:
    """The daily trip job: all steps from raw samples to trips, optionally exported as tab-separated text."""
    trips = rail_trips(spark, base)
    if output is not None:
        files.export_delimited(trips, output, sep="\t", files=files_out)
    return trips


# ---------------------------------------------------------------------------------------------------------------
# The results stated in SQL
# ---------------------------------------------------------------------------------------------------------------

_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND {c} <> ''" for c in mob.SAMPLE_COLUMNS)
COMPLETE_SAMPLES_SQL = f"SELECT * FROM position_samples WHERE {_COMPLETE}"
DISTINCT_SAMPLES_SQL = f"""
SELECT msisdn, starttime, endtime, lon, lat, min(datasrc) AS datasrc, stationname, stationnum
FROM ({COMPLETE_SAMPLES_SQL}) GROUP BY msisdn, starttime, endtime, lon, lat, stationname, stationnum
"""
_TS = ("CASE WHEN regexp_full_match(substr(starttime, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
       "THEN try_strptime(substr(starttime, 1, 19), '%Y-%m-%d %H:%M:%S') END")
SIGHTINGS_SQL = f"""
SELECT msisdn, ts, min(stationname) AS station FROM (SELECT *, {_TS} AS ts FROM ({DISTINCT_SAMPLES_SQL}))
WHERE ts IS NOT NULL GROUP BY msisdn, ts
"""
_ORDER = "ts, endtime, stationnum, stationname, lon, lat"

ATTACH_DISTANCE_SQL = f"""
WITH t AS (SELECT *, {_TS} AS ts FROM ({DISTINCT_SAMPLES_SQL})),
p AS (SELECT msisdn, lag(ts) OVER w AS prev_ts, ts, try_cast(lag(stationnum) OVER w AS INTEGER) AS from_num,
             try_cast(stationnum AS INTEGER) AS to_num, row_number() OVER w AS rn
      FROM t WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY msisdn ORDER BY {_ORDER}))
SELECT p.msisdn, p.prev_ts, p.ts, p.from_num, p.to_num, CAST(epoch(p.ts) - epoch(p.prev_ts) AS BIGINT) AS gap_s,
       CASE WHEN p.from_num >= 1 THEN k.km[p.from_num] END AS km
FROM p LEFT JOIN station_km k ON k.stationnum = p.to_num
WHERE p.rn > 1
"""

HOP_SPEEDS_SQL = f"""
WITH a AS ({ATTACH_DISTANCE_SQL}),
s AS (SELECT *, CASE WHEN gap_s BETWEEN 300 AND 3600 AND km IS NOT NULL THEN km / gap_s * 3600 END AS raw FROM a)
SELECT msisdn, prev_ts, ts, from_num, to_num, gap_s, km,
       CASE WHEN raw IS NULL OR raw > 380 THEN 0.0 ELSE raw END AS kmh
FROM s
"""

FAST_MOVERS_SQL = f"""
SELECT msisdn, max(kmh) AS max_kmh FROM ({HOP_SPEEDS_SQL}) GROUP BY msisdn HAVING max(kmh) >= 250
"""

COHORT_SAMPLES_SQL = f"""
SELECT * FROM ({DISTINCT_SAMPLES_SQL}) d WHERE d.msisdn IN (SELECT msisdn FROM ({FAST_MOVERS_SQL}))
"""

STATION_VISITS_SQL = f"""
WITH t AS (SELECT *, {_TS} AS ts FROM ({COHORT_SAMPLES_SQL})),
v AS (SELECT *, CAST(ts AS DATE) AS day, substr(stationname, 1, 4) AS pre FROM t WHERE ts IS NOT NULL),
c AS (SELECT *, CASE WHEN lag(pre) OVER w IS NULL OR lag(pre) OVER w = pre THEN 0 ELSE 1 END AS chg
      FROM v WINDOW w AS (PARTITION BY msisdn, day ORDER BY {_ORDER})),
r AS (SELECT *, 1 + sum(chg) OVER (PARTITION BY msisdn, day ORDER BY {_ORDER}
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no FROM c),
g AS (SELECT msisdn, day, CAST(visit_no AS INTEGER) AS visit_no, min(pre) AS station,
             first(stationnum ORDER BY {_ORDER}) AS stationnum, min(ts) AS ps, max(ts) AS pe,
             min(ts) FILTER (WHERE length(stationname) = 4) AS ss, max(ts) FILTER (WHERE length(stationname) = 4) AS se,
             count(*) AS n_samples
      FROM r GROUP BY msisdn, day, visit_no)
SELECT msisdn, day, visit_no, station, stationnum, ps, pe,
       CASE WHEN epoch(pe) - epoch(ps) > 300 THEN ss END AS ss,
       CASE WHEN epoch(pe) - epoch(ps) > 300 THEN se END AS se, n_samples
FROM g
"""

CLASSIFY_VISITS_SQL = f"""
WITH v AS (SELECT *, try_cast(stationnum AS INTEGER) AS num,
                  lag(try_cast(stationnum AS INTEGER)) OVER w AS prev_num,
                  lead(try_cast(stationnum AS INTEGER)) OVER w AS next_num,
                  row_number() OVER w AS rn, count(*) OVER (PARTITION BY msisdn, day) AS cnt
           FROM ({STATION_VISITS_SQL}) WINDOW w AS (PARTITION BY msisdn, day ORDER BY visit_no))
SELECT msisdn, day, visit_no, station, stationnum, ps, pe, ss, se,
       CASE WHEN rn = 1 THEN 'start' WHEN rn = cnt THEN 'end'
            WHEN epoch(pe) - epoch(ps) >= 3600 THEN 'transfer' ELSE 'middle' END AS kind,
       CASE WHEN rn = 1 THEN NULL WHEN num > prev_num THEN 'P' ELSE 'N' END AS dir_in,
       CASE WHEN rn = cnt THEN NULL WHEN next_num > num THEN 'P' ELSE 'N' END AS dir_out
FROM v WHERE cnt > 1
"""

TRAVEL_COMPANIONS_SQL = f"""
WITH v AS ({STATION_VISITS_SQL}),
m AS (SELECT a.day, a.msisdn AS rider_a, b.msisdn AS rider_b, a.station, greatest(a.ps, b.ps) AS met
      FROM v a JOIN v b ON a.day = b.day AND a.station = b.station AND a.msisdn < b.msisdn AND a.ps <= b.pe AND b.ps <= a.pe)
SELECT day, rider_a, rider_b, count(DISTINCT station) AS stations, min(met) AS first_met, max(met) AS last_met
FROM m GROUP BY day, rider_a, rider_b HAVING count(DISTINCT station) > 1
"""

SPLIT_TURNAROUNDS_SQL = f"""
WITH c AS ({CLASSIFY_VISITS_SQL})
SELECT msisdn, day, visit_no, kind, dir_in AS direction FROM c WHERE dir_in IS NOT NULL
UNION
SELECT msisdn, day, visit_no, kind, dir_out AS direction FROM c WHERE dir_out IS NOT NULL
"""

RAIL_LINE_LOAD_SQL = f"""
WITH v AS (SELECT msisdn, day, visit_no, try_cast(stationnum AS INT) AS num FROM ({CLASSIFY_VISITS_SQL})),
m AS (SELECT a.msisdn, a.day, a.num AS f, b.num AS t
      FROM v a JOIN v b ON a.msisdn = b.msisdn AND a.day = b.day AND b.visit_no = a.visit_no + 1),
k AS (SELECT DISTINCT try_cast(stationnum AS INT) AS num FROM station_km),
o AS (SELECT * FROM m WHERE f IN (SELECT num FROM k WHERE num IS NOT NULL) AND t IN (SELECT num FROM k WHERE num IS NOT NULL)),
c AS (SELECT msisdn, day, 'P' AS direction, unnest(range(f, t)) AS n, 1 AS s FROM o WHERE t > f
      UNION ALL SELECT msisdn, day, 'N', unnest(range(f, t, -1)), -1 FROM o WHERE t < f)
SELECT day, direction, n::INT AS from_num, (n + s)::INT AS to_num, count(DISTINCT msisdn) AS riders, count(*) AS rides
FROM c GROUP BY day, direction, n, s
"""
