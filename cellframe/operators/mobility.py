"""High-speed rail trips inferred from phone position samples, station distances and the timetable.

Pipeline (one function per step, each a DataFrame -> DataFrame):

``complete_samples`` -> ``distinct_samples`` -> ``attach_distance`` -> ``hop_speeds`` -> ``fast_movers`` ->
``cohort_samples`` -> ``station_visits`` -> ``classify_visits`` -> ``split_turnarounds`` / ``visit_probes`` ->
``match_timetable`` -> ``rail_trips``.

Scale notes
-----------
* Consecutive-sample steps use :mod:`cellframe.operators.sequence`, which windows per (rider, hour) rather than
  per rider, so one rider with a huge share of the samples does not land in a single task.
* Visits carry a dense ``visit_no``; the previous and next visit are found by equi-joins on ``visit_no +- 1``
  instead of windows.
* The distance matrix and the timetable describe one rail line (stations x stations, trains x stations). They
  are joined as long tables; the planner broadcasts them while they are small.
* The timetable match is a hash join on (station, direction) with the time interval as a residual filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellframe.functions.times import parse_leading_time
from cellframe.operators.sequence import with_neighbor, with_value_runs

SAMPLE_COLUMNS = ["msisdn", "starttime", "endtime", "lon", "lat", "datasrc", "stationname", "stationnum"]
SAMPLE_KEY = ["msisdn", "starttime", "endtime", "lon", "lat", "stationname", "stationnum"]
SAMPLE_ORDER = ["ts", "endtime", "stationnum", "stationname", "lon", "lat"]

# Speed model: pairs 300-3600 s apart give km / gap * 3600; faster than 380 km/h is noise.
MIN_GAP_S = 300
MAX_GAP_S = 3600
MAX_KMH = 380.0
FAST_KMH = 250.0
# Visit thresholds.
IN_STATION_MIN_S = 5 * 60
TRANSFER_MIN_S = 60 * 60
PROBE_MAX_S = 20 * 60
# A visit name is the first four characters of the sample's station name; inside a station it ends in this mark.
STATION_MARK = "站"
NAME_CHARS = 4
TIMETABLE_NAME_CHARS = 3


def complete_samples(samples: DataFrame) -> DataFrame:
    """Samples whose eight fields are all present and non-empty (whitespace counts as a value)."""
    cond = None
    for c in SAMPLE_COLUMNS:
        ok = F.col(c).isNotNull() & (F.col(c) != "")
        cond = ok if cond is None else cond & ok
    return samples.where(cond)


def distinct_samples(complete: DataFrame) -> DataFrame:
    """One sample per (msisdn, start, end, lon, lat, station name, station number); the lowest data source wins."""
    return complete.groupBy(*SAMPLE_KEY).agg(F.min("datasrc").alias("datasrc")).select(*SAMPLE_COLUMNS)


def timed_samples(samples: DataFrame) -> DataFrame:
    """Samples with their start time ``ts``; those without a valid one are left out."""
    return samples.withColumn("ts", parse_leading_time("starttime")).where(F.col("ts").isNotNull())


def distance_table(station_km: DataFrame) -> DataFrame:
    """The dense matrix as a long table (to_num, from_num, km); element j (1-based) of row i is the km from j to i."""
    return station_km.select(
        F.col("stationnum").cast("int").alias("to_num"), F.posexplode("km").alias("pos", "km")
    ).select("to_num", (F.col("pos") + 1).cast("int").alias("from_num"), "km")


def attach_distance(samples: DataFrame, station_km: DataFrame) -> DataFrame:
    """Each pair of consecutive samples of a rider with the rail distance between their stations."""
    timed = timed_samples(samples)
    pairs = with_neighbor(
        timed, ["msisdn"], SAMPLE_ORDER, ["ts", "stationnum"], bucket=F.date_trunc("hour", "ts")
    ).where(F.col("prev_ts").isNotNull())
    pairs = pairs.select(
        "msisdn",
        "prev_ts",
        "ts",
        F.col("prev_stationnum").try_cast("int").alias("from_num"),
        F.col("stationnum").try_cast("int").alias("to_num"),
        (F.unix_seconds("ts") - F.unix_seconds("prev_ts")).alias("gap_s"),
    )
    dist = distance_table(station_km)
    return pairs.join(dist, ["to_num", "from_num"], "left").select(
        "msisdn", "prev_ts", "ts", "from_num", "to_num", "gap_s", "km"
    )


def hop_speeds(pairs: DataFrame) -> DataFrame:
    """Adds ``kmh``: km / gap * 3600 for gaps of 300-3600 s, 0 for other gaps, missing distances or > 380 km/h."""
    gap = F.col("gap_s")
    raw = F.when(gap.between(MIN_GAP_S, MAX_GAP_S) & F.col("km").isNotNull(), F.col("km") / gap * 3600)
    kmh = F.when(raw.isNull() | (raw > MAX_KMH), F.lit(0.0)).otherwise(raw)
    return pairs.withColumn("kmh", kmh)


def fast_movers(speeds: DataFrame, min_kmh: float = FAST_KMH) -> DataFrame:
    """Riders whose peak speed between samples reaches ``min_kmh``."""
    return speeds.groupBy("msisdn").agg(F.max("kmh").alias("max_kmh")).where(F.col("max_kmh") >= min_kmh)


def cohort_samples(samples: DataFrame, cohort: DataFrame) -> DataFrame:
    """Samples of riders listed in ``cohort`` (a left semi join, so a repeated listing adds nothing)."""
    return samples.join(cohort.select("msisdn"), "msisdn", "left_semi")


def station_visits(samples: DataFrame) -> DataFrame:
    """Runs of consecutive samples (per rider and day) at one station name, with outer and in-station periods."""
    timed = timed_samples(samples).withColumn("day", F.to_date("ts")).withColumn(
        "prefix", F.substring("stationname", 1, NAME_CHARS)
    )
    keys = ["msisdn", "day"]
    runs = with_value_runs(timed, keys, SAMPLE_ORDER, "prefix", bucket=F.hour("ts"), name="visit_no")
    inside = F.char_length("stationname") == NAME_CHARS
    order_key = F.struct(*[F.col(c) for c in SAMPLE_ORDER])
    v = runs.groupBy(*keys, "visit_no").agg(
        F.min("prefix").alias("station"),
        F.min_by("stationnum", order_key).alias("stationnum"),
        F.min("ts").alias("ps"),
        F.max("ts").alias("pe"),
        F.min(F.when(inside, F.col("ts"))).alias("ss"),
        F.max(F.when(inside, F.col("ts"))).alias("se"),
        F.count(F.lit(1)).alias("n_samples"),
    )
    long_enough = (F.unix_seconds("pe") - F.unix_seconds("ps")) > IN_STATION_MIN_S
    return v.select(
        "msisdn", "day", "visit_no", "station", "stationnum", "ps", "pe",
        F.when(long_enough, F.col("ss")).alias("ss"),
        F.when(long_enough, F.col("se")).alias("se"),
        "n_samples",
    )


def travel_companions(visits: DataFrame, min_stations: int = 2, unit_s: int = 600) -> DataFrame:
    """Pairs of riders whose visits overlapped at ``min_stations`` or more different stations of one day.

    A shared stay begins when the later of the two riders arrives. So each arrival meets the visits that cover its
    ``unit_s`` seconds at its station, and each shared stay is found once; a busy station is spread over its day.
    """
    unit = lambda time: F.floor(F.unix_seconds(time) / unit_s)
    arrivals = visits.select("day", "station", F.col("msisdn").alias("later"), F.col("ps").alias("met"), unit("ps").alias("unit"))
    present = visits.select("day", "station", F.col("msisdn").alias("earlier"), "ps", "pe",
                            F.explode(F.sequence(unit("ps"), unit("pe"))).alias("unit"))
    first = (F.col("ps") < F.col("met")) | ((F.col("ps") == F.col("met")) & (F.col("earlier") < F.col("later")))
    together = arrivals.join(present, ["day", "station", "unit"]).where(
        first & (F.col("met") <= F.col("pe")) & (F.col("earlier") != F.col("later")))
    return (
        together.groupBy("day", F.least("earlier", "later").alias("rider_a"), F.greatest("earlier", "later").alias("rider_b"))
        .agg(F.size(F.collect_set("station")).cast("bigint").alias("stations"),  # at most the stations of the line
             F.min("met").alias("first_met"), F.max("met").alias("last_met"))
        .where(F.col("stations") >= min_stations)
    )


def classify_visits(visits: DataFrame) -> DataFrame:
    """Kind (start, middle, transfer, end) and travel direction into and out of each visit; lone visits dropped."""
    keys = ["msisdn", "day"]
    num = F.col("stationnum").try_cast("int")
    prev = visits.select(*keys, (F.col("visit_no") + 1).alias("visit_no"), num.alias("prev_num"),
                         F.lit(True).alias("has_prev"))
    nxt = visits.select(*keys, (F.col("visit_no") - 1).alias("visit_no"), num.alias("next_num"),
                        F.lit(True).alias("has_next"))
    last = visits.groupBy(*keys).agg(F.max("visit_no").alias("last_no")).where(F.col("last_no") > 1)
    v = (
        visits.join(last, keys)
        .join(prev, [*keys, "visit_no"], "left")
        .join(nxt, [*keys, "visit_no"], "left")
        .withColumn("num", num)
    )
    duration = F.unix_seconds("pe") - F.unix_seconds("ps")
    kind = (
        F.when(F.col("visit_no") == 1, "start")
        .when(F.col("visit_no") == F.col("last_no"), "end")
        .when(duration >= TRANSFER_MIN_S, "transfer")
        .otherwise("middle")
    )
    dir_in = F.when(F.col("has_prev"), F.when(F.col("num") > F.col("prev_num"), "P").otherwise("N"))
    dir_out = F.when(F.col("has_next"), F.when(F.col("next_num") > F.col("num"), "P").otherwise("N"))
    return v.select(
        "msisdn", "day", "visit_no", "station", "stationnum", "ps", "pe", "ss", "se",
        kind.alias("kind"), dir_in.alias("dir_in"), dir_out.alias("dir_out"),
    )


def line_load(classified: DataFrame, station_km: DataFrame) -> DataFrame:
    """Rides and distinct riders per day and direction over each section between neighbouring stations.

    A ride is a rider's way from one visit to the next; it covers every section between the two station numbers.
    Ways from or to a number that is not on the line are left out. Rides are counted per rider first, so a busy
    section is spread over its riders.
    """
    keys = ["msisdn", "day"]
    visits = classified.select(*keys, "visit_no", F.col("stationnum").try_cast("int").alias("num"))
    stations = station_km.select(F.col("stationnum").try_cast("int").alias("num")).distinct()
    on_line = visits.join(stations, "num", "left_semi")
    later = on_line.select(*keys, (F.col("visit_no") - 1).alias("visit_no"), F.col("num").alias("next_num"))
    moves = on_line.join(later, [*keys, "visit_no"]).where("num <> next_num")
    step = F.when(F.col("next_num") > F.col("num"), 1).otherwise(-1)
    covered = moves.select(*keys, step.alias("step"), F.explode(F.sequence("num", F.col("next_num") - step)).alias("from_num"))
    per_rider = covered.groupBy("day", "step", "from_num", "msisdn").agg(F.count(F.lit(1)).alias("rides"))
    load = per_rider.groupBy("day", "step", "from_num").agg(F.count(F.lit(1)).alias("riders"), F.sum("rides").alias("rides"))
    direction = F.when(F.col("step") == 1, "P").otherwise("N")
    return load.select("day", direction.alias("direction"), "from_num", (F.col("from_num") + F.col("step")).alias("to_num"), "riders", "rides")


def split_turnarounds(classified: DataFrame) -> DataFrame:
    """One row per visit and direction: a reversal visit serves both directions' trips."""
    dirs = F.array_distinct(F.array_compact(F.array("dir_in", "dir_out")))
    return classified.select("msisdn", "day", "visit_no", "kind", F.explode(dirs).alias("direction"))


# ---------------------------------------------------------------------------------------------------------------
# Timetable matching
# ---------------------------------------------------------------------------------------------------------------


def _probe(kind_cond: Column, event: str, start: Column, end: Column, direction: Column) -> Column:
    return F.when(kind_cond, F.struct(F.lit(event).alias("event"), start.alias("p_start"), end.alias("p_end"),
                                      direction.alias("direction")))


def visit_probes(classified: DataFrame) -> DataFrame:
    """Probe intervals in which a train should arrive at or leave the visited station.

    Only in-station visits (with an in-station period, at a name ending in the station mark) probe. Arrivals use
    the inbound direction and departures the outbound one. Cases by whether the outer period starts (ps = ss) or
    ends (pe = se) inside the station:

    * start: leave [ps, pe] if only the start is inside; leave [ss, pe] if neither;
    * middle: leave [ps, pe] / arrive [ps, pe] if only the start / only the end is inside; arrive [ps, se] and
      leave [ss, pe] if neither;
    * transfer: arrive [ps, ss] and leave [se, pe] if neither, each only when under 20 minutes;
    * end: arrive [ps, pe] if only the end is inside; arrive [ps, se] if neither.
    """
    ps, pe, ss, se = F.col("ps"), F.col("pe"), F.col("ss"), F.col("se")
    start_in, end_in = ps == ss, pe == se
    only_start = start_in & ~end_in
    only_end = ~start_in & end_in
    neither = ~start_in & ~end_in
    kind = F.col("kind")
    d_in, d_out = F.col("dir_in"), F.col("dir_out")

    def short(a: Column, b: Column) -> Column:
        return (F.unix_seconds(b) - F.unix_seconds(a)) < PROBE_MAX_S

    probes = F.array(
        _probe((kind == "start") & only_start, "leave", ps, pe, d_out),
        _probe((kind == "start") & neither, "leave", ss, pe, d_out),
        _probe((kind == "middle") & only_start, "leave", ps, pe, d_out),
        _probe((kind == "middle") & only_end, "arrive", ps, pe, d_in),
        _probe((kind == "middle") & neither, "arrive", ps, se, d_in),
        _probe((kind == "middle") & neither, "leave", ss, pe, d_out),
        _probe((kind == "transfer") & neither & short(ps, ss), "arrive", ps, ss, d_in),
        _probe((kind == "transfer") & neither & short(se, pe), "leave", se, pe, d_out),
        _probe((kind == "end") & only_end, "arrive", ps, pe, d_in),
        _probe((kind == "end") & neither, "arrive", ps, se, d_in),
    )
    eligible = F.col("ss").isNotNull() & (F.substring("station", NAME_CHARS, 1) == STATION_MARK)
    return (
        classified.where(eligible)
        .select("msisdn", "day", "visit_no", "station", F.explode(F.array_compact(probes)).alias("p"))
        .select("msisdn", "day", "visit_no", F.substring("station", 1, TIMETABLE_NAME_CHARS).alias("station3"),
                "p.event", "p.p_start", "p.p_end", "p.direction")
        .where(F.col("direction").isNotNull())
    )


def _minute_of_day(c: Column) -> Column:
    return F.hour(c) * 60 + F.minute(c)


def _clock_minutes(text: Column) -> Column:
    """'HH:mm' to minutes after midnight; null for anything else."""
    ok = text.rlike(r"^[0-9]{2}:[0-9]{2}\z")
    h, m = F.substring(text, 1, 2).cast("int"), F.substring(text, 4, 2).cast("int")
    return F.when(ok & (h < 24) & (m < 60), h * 60 + m)


def timetable_events(timetable: DataFrame) -> DataFrame:
    """(station3, direction, event, minute, train): one row per distinct arrival or departure."""
    tt = timetable.select("direction", "traincodes", "stationname", "arrive_time", "leave_time").distinct()
    events = tt.select(
        F.col("stationname").alias("station3"),
        F.col("direction").alias("t_direction"),
        F.col("traincodes").alias("train"),
        F.explode(
            F.array(
                F.struct(F.lit("arrive").alias("t_event"), _clock_minutes(F.col("arrive_time")).alias("minute")),
                F.struct(F.lit("leave").alias("t_event"), _clock_minutes(F.col("leave_time")).alias("minute")),
            )
        ).alias("e"),
    ).select("station3", "t_direction", "train", "e.t_event", "e.minute")
    return events.where(F.col("minute").isNotNull() & F.col("train").isNotNull()).distinct()


def match_timetable(probes: DataFrame, timetable: DataFrame) -> DataFrame:
    """Interval join: one vote per (probe, train) whose arrival or departure minute lies in the probe interval.

    Intervals that cross midnight wrap around. The join keys are (station, direction, event); the time test is a
    residual filter on the matched rows.
    """
    events = timetable_events(timetable)
    a, b = _minute_of_day(F.col("p_start")), _minute_of_day(F.col("p_end"))
    m = F.col("minute")
    wraps = (F.to_date("p_start") != F.to_date("p_end")) | (a > b)
    inside = F.when(wraps, (m >= a) | (m <= b)).otherwise(m.between(a, b))
    cond = (
        (probes["station3"] == events["station3"])
        & (probes["direction"] == events["t_direction"])
        & (probes["event"] == events["t_event"])
    )
    return (
        probes.join(events, cond)
        .where(inside)
        .select("msisdn", "day", "visit_no", "direction", "event", "p_start", "p_end", "train")
    )


def rail_trips(classified: DataFrame, votes: DataFrame) -> DataFrame:
    """One trip per rider, day and direction with at least two visits: ends, times, voted train and its share.

    The start time is the first visit's ``pe`` (when the rider left the origin) and the end time the last visit's
    ``ps``. Ties between trains go to the lowest code; a trip without votes has no train.
    """
    legs = split_turnarounds(classified).join(
        classified.select("msisdn", "day", "visit_no", "station", "stationnum", "ps", "pe"),
        ["msisdn", "day", "visit_no"],
    )
    keys = ["msisdn", "day", "direction"]
    by_ps = F.struct("ps", "visit_no")
    trips = legs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.min_by("station", by_ps).alias("start_station"),
        F.max_by("station", by_ps).alias("end_station"),
        F.min_by("pe", by_ps).alias("start_time"),
        F.max_by("ps", by_ps).alias("end_time"),
    ).where(F.col("n_visits") >= 2)
    per_train = votes.groupBy(*keys, "train").agg(F.count(F.lit(1)).alias("votes"))
    top = per_train.groupBy(*keys).agg(
        F.min_by("train", F.struct((-F.col("votes")).alias("v"), F.col("train").alias("t"))).alias("train"),
        F.max("votes").alias("top_votes"),
        F.sum("votes").alias("all_votes"),
    )
    return trips.join(top, keys, "left").select(
        *keys, "start_station", "end_station", "start_time", "end_time", "train",
        (F.col("top_votes") / F.col("all_votes")).alias("possibility"),
        F.coalesce(F.col("all_votes"), F.lit(0)).alias("votes"),
        "n_visits",
    )
