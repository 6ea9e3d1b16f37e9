"""Per-subscriber call features from signalling and roaming records.

Both feeds are first mapped to one canonical call schema (``phone, peer, direction, day, start_ts, ...``);
every feature block below is then written once and used for either feed.

Scale notes
-----------
* Every block is an aggregate keyed on ``phone`` (or ``(phone, direction)``), so blocks join on co-partitioned
  inputs without further exchanges.
* Distinct counts (peers, places) are two-level aggregates: first by ``(phone, value)`` with map-side partial
  aggregation, then by ``phone``. A hot number's rows are spread by value in the first stage.
* Modes are ``min_by(value, struct(-count, value))`` over the ``(phone, value)`` counts: highest count, ties to the
  lowest value, with no per-group collection.
* Idle days enter deviations through closed forms over the ``D`` days, so no calendar is joined in.
* The redial gap uses :mod:`cellframe.operators.sequence`, which windows per (phone, hour) rather than per phone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellframe.functions.numbers import is_mobile, number_class
from cellframe.functions.text import MISSING_TOKENS, drop_prefix, whole_number
from cellframe.functions.times import day_keys, parse_call_time, parse_day
from cellframe.operators.sequence import trailing_windows, with_last_known, with_neighbor

OUTGOING = "65536"
INCOMING = "65538"
# Service numbers whose incoming legs are not subscriber traffic.
SERVICE_PREFIX = "10010"
HOME_PROVINCE = "130"
# Size of the sketches of numbers called, as a power of two.
PEER_SKETCH_BITS = 13

RAW_CALL_COLUMNS = [
    "phone", "rphone", "subevttype", "starttime", "endtime", "talklen", "result", "reldirection", "roamtype",
    "imei", "lai", "cgi", "msc", "mscip", "vcity", "vcountry", "hprovince", "day", "minute",
]


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _pop_std(n: Column, s1: Column, s2: Column) -> Column:
    """Population deviation of n values from their sum s1 and sum of squares s2 (exact zero for equal values)."""
    n, s1, s2 = n.cast("double"), s1.cast("double"), s2.cast("double")
    return F.sqrt(F.greatest(n * s2 - s1 * s1, F.lit(0.0))) / n


# ---------------------------------------------------------------------------------------------------------------
# Scans and canonical rows
# ---------------------------------------------------------------------------------------------------------------


def scan_trailing_days(raw: DataFrame, as_of: str, days: int, day_col: str = "day") -> DataFrame:
    """Rows whose 'yyyyMMdd' day lies in (as_of - days, as_of].

    Written as an ``IN`` list of partition values so that it prunes partitions on a partitioned table and
    row groups on a flat one; it is equivalent to parsing the day and comparing dates.
    """
    return raw.where(F.col(day_col).isin(day_keys(as_of, days)))


def scan_tiered(archive: DataFrame, live: DataFrame, cutover: str, as_of: str, days: int) -> DataFrame:
    """The trailing window (as_of - days, as_of] read across an archive table and a live table.

    Days before ``cutover`` come from the archive (which has no ``minute``; its rows get minute '-1'), the rest from
    the live table. The window never extends past ``as_of``. Both sides are pruned to their own day lists.
    """
    cut = cutover.replace("-", "")
    keys = day_keys(as_of, days)
    old = archive.where(F.col("day").isin([k for k in keys if k < cut])).withColumn("minute", F.lit("-1"))
    new = live.where(F.col("day").isin([k for k in keys if k >= cut]))
    return new.unionByName(old, allowMissingColumns=True).select(*live.columns)


def canonical_calls(raw: DataFrame) -> DataFrame:
    """Signalling records to typed call rows seen from ``phone``.

    Outgoing (65536) and incoming (65538) legs are kept; missing phones and incoming legs of service numbers are
    dropped; blank or non-numeric talk length is 0 ms.
    """
    sub = F.col("subevttype")
    direction = F.when(sub == OUTGOING, "out").when(sub == INCOMING, "in")
    phone = F.col("phone")
    keep = (
        direction.isNotNull()
        & phone.isNotNull()
        & ~phone.isin(*MISSING_TOKENS)
        & ~((sub == INCOMING) & phone.startswith(SERVICE_PREFIX))
    )
    return raw.where(keep).select(
        phone.alias("phone"),
        F.col("rphone").alias("peer"),
        direction.alias("direction"),
        parse_call_time("starttime").alias("start_ts"),
        parse_call_time("endtime").alias("end_ts"),
        whole_number("talklen", 0).alias("duration_ms"),
        "result", "reldirection", "roamtype", "imei", "lai", "cgi", "msc", "mscip", "vcity", "vcountry", "hprovince",
        parse_day("day").alias("day"),
        "minute",
    )


def home_subscribers(raw: DataFrame, province: str = HOME_PROVINCE) -> DataFrame:
    """Records between two known numbers whose subscriber is in ``province`` or has no province."""
    hp = F.col("hprovince")
    return raw.where(F.col("phone").isNotNull() & F.col("rphone").isNotNull() & (hp.isNull() | (hp == province)))


def subscriber_case(raw: DataFrame, number: str, as_of: str, days: int, province: str = HOME_PROVINCE) -> DataFrame:
    """All home-network records of ``number`` on either end over the trailing window."""
    rows = home_subscribers(scan_trailing_days(raw, as_of, days), province)
    return rows.where((F.col("phone") == number) | (F.col("rphone") == number))


def active_subscribers(calls: DataFrame, as_of: str) -> DataFrame:
    """Distinct mobile subscribers with a canonical row on ``as_of`` (either direction)."""
    return (
        calls.where((F.col("day") == F.lit(as_of).cast("date")) & is_mobile("phone"))
        .select("phone")
        .distinct()
    )


def classify_numbers(raw: DataFrame, col: str = "rphone") -> DataFrame:
    """One row per distinct value of ``col`` (null included) with its class and a letter flag."""
    from cellframe.functions.numbers import has_letter

    return (
        raw.select(F.col(col).alias("number"))
        .distinct()
        .select("number", number_class("number").alias("class"), has_letter("number").alias("has_letter"))
    )


# ---------------------------------------------------------------------------------------------------------------
# Outgoing volume and outcomes
# ---------------------------------------------------------------------------------------------------------------


def short_call_buckets(duration: Column, short_max: int, mid_max: int, zero_is_short: bool) -> dict[str, Column]:
    short = (duration <= short_max) if zero_is_short else ((duration > 0) & (duration <= short_max))
    return {"dura_2s": short, "dura_3to10s": (duration > short_max) & (duration <= mid_max)}


def _volume_columns(n: Column, total: Column, short: Column, mid: Column) -> list[Column]:
    return [
        n.alias("call_sum"),
        total.alias("dura_sum"),
        _ratio(total, n).alias("dura_avg"),
        short.alias("dura_2s"),
        mid.alias("dura_3to10s"),
        _ratio(short, n).alias("dura_2s_rate"),
        _ratio(mid, n).alias("dura_3to10s_rate"),
    ]


def call_volume(
    out_calls: DataFrame,
    duration: str = "duration_ms",
    short_max: int = 2000,
    mid_max: int = 10000,
    zero_is_short: bool = False,
) -> DataFrame:
    """Outgoing count, total and mean duration and short-call buckets per phone.

    Signalling durations are ms with buckets (0, 2000] and (2000, 10000]; roaming durations are seconds with
    buckets [0, 2] (zero included) and (2, 10].
    """
    b = short_call_buckets(F.col(duration), short_max, mid_max, zero_is_short)
    g = out_calls.groupBy("phone").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(duration).alias("total"),
        F.count_if(b["dura_2s"]).alias("short"),
        F.count_if(b["dura_3to10s"]).alias("mid"),
    )
    return g.select("phone", *_volume_columns(F.col("n"), F.col("total"), F.col("short"), F.col("mid")))


def call_outcomes(out_calls: DataFrame) -> DataFrame:
    """Roaming type, connection, failure cause and hang-up side counts and rates per phone."""
    mobile_peer = is_mobile("peer")
    rel = F.col("reldirection")
    g = out_calls.groupBy("phone").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("roamtype") == "1").alias("roamtype1"),
        F.count_if(F.col("roamtype") == "2").alias("roamtype2"),
        F.count_if(F.col("duration_ms") != 0).alias("call_con_sum"),
        F.count_if(F.col("result") == "1").alias("call_uncon_user_sum"),
        F.count_if(F.col("result") == "2").alias("call_uncon_net_sum"),
        F.count_if(rel == "1").alias("rel_b_sum"),
        F.count_if(rel == "2").alias("rel_r_sum"),
        F.count_if((rel == "1") & mobile_peer).alias("rel_b_m_sum"),
        F.count_if((rel == "2") & mobile_peer).alias("rel_r_m_sum"),
        F.count_if(mobile_peer).alias("m_rows"),
    )
    return g.select("phone", *_outcome_columns())


def _outcome_columns() -> list[Column]:
    n = F.col("n")
    uncon = n - F.col("call_con_sum")
    return [
        "roamtype1",
        "roamtype2",
        "call_con_sum",
        _ratio(F.col("call_con_sum"), n).alias("call_con_rate"),
        uncon.alias("call_uncon_sum"),
        "call_uncon_user_sum",
        "call_uncon_net_sum",
        _ratio(F.col("call_uncon_user_sum"), uncon).alias("call_uncon_user_rate"),
        _ratio(F.col("call_uncon_net_sum"), uncon).alias("call_uncon_net_rate"),
        (uncon - F.col("call_uncon_user_sum") - F.col("call_uncon_net_sum")).alias("call_uncon_other_sum"),
        "rel_b_sum",
        "rel_r_sum",
        "rel_b_m_sum",
        "rel_r_m_sum",
        _ratio(F.col("rel_b_sum"), n).alias("rel_b_rate"),
        _ratio(F.col("rel_b_m_sum"), F.col("m_rows")).alias("rel_b_m_rate"),
    ]


# ---------------------------------------------------------------------------------------------------------------
# Peer class mix and diversity: one two-level aggregate for both
# ---------------------------------------------------------------------------------------------------------------

CLASSES = ("m", "f", "o")


def peer_profile(
    calls: DataFrame, duration: str = "duration_ms", counters: dict[str, Column] | None = None
) -> DataFrame:
    """Per (phone, direction): counts, durations and distinct peers by peer class, and the spread of calls per peer.

    Stage 1 aggregates by (phone, direction, peer), which also spreads a hot phone over its peers; stage 2 rolls up
    to (phone, direction). A null peer is one distinct peer of class 'o'. ``counters`` are extra row-level
    conditions counted in both stages (they are additive, so they pass through the peer level unchanged).
    """
    counters = counters or {}
    per_peer = (
        calls.groupBy("phone", "direction", "peer")
        .agg(
            F.count(F.lit(1)).alias("c"),
            F.sum(duration).alias("d"),
            *[F.count_if(cond).alias(name) for name, cond in counters.items()],
        )
        .withColumn("cls", number_class("peer"))
    )
    aggs = [
        F.sum("c").alias("n"),
        F.sum("d").alias("dura"),
        F.count(F.lit(1)).alias("peers"),
        F.sum(F.col("c") * F.col("c")).alias("c2"),
        *[F.sum(name).alias(name) for name in counters],
    ]
    for k in CLASSES:
        is_k = F.col("cls") == k
        aggs += [
            F.sum(F.when(is_k, F.col("c")).otherwise(0)).alias(f"{k}_sum"),
            F.sum(F.when(is_k, F.col("d")).otherwise(0)).alias(f"dura_{k}_sum"),
            F.count_if(is_k).alias(f"opp_{k}_phone_sum"),
        ]
    g = per_peer.groupBy("phone", "direction").agg(*aggs)
    n, peers = F.col("n"), F.col("peers")
    cols: list[Column] = [F.col("phone"), F.col("direction"), n, F.col("dura")]
    cols += [F.col(f"{k}_sum") for k in CLASSES]
    cols += [F.col(f"dura_{k}_sum") for k in CLASSES]
    cols += [_ratio(F.col(f"dura_{k}_sum"), F.col(f"{k}_sum")).alias(f"dura_{k}_avg") for k in CLASSES]
    cols += [_ratio(F.col("m_sum"), n).alias("m_rate"), _ratio(F.col("f_sum"), n).alias("f_rate")]
    cols += [
        peers.alias("opp_phone_sum"),
        _ratio(n, peers).alias("call_per_phone"),
        _pop_std(peers, n, F.col("c2")).alias("opp_phone_std"),
    ]
    cols += [F.col(f"opp_{k}_phone_sum") for k in CLASSES]
    cols += [_ratio(F.col(f"{k}_sum"), F.col(f"opp_{k}_phone_sum")).alias(f"call_per_{k}_phone") for k in CLASSES]
    cols += [_ratio(F.col(f"opp_{k}_phone_sum"), peers).alias(f"opp_{k}_phone_rate") for k in CLASSES]
    cols += [F.col(name) for name in counters]
    return g.select(*cols)


PEER_CLASS_MIX_COLUMNS = [
    "phone", "direction", "n", "m_sum", "f_sum", "o_sum", "dura_m_sum", "dura_f_sum", "dura_o_sum",
    "dura_m_avg", "dura_f_avg", "dura_o_avg", "m_rate", "f_rate",
]
PEER_DIVERSITY_COLUMNS = [
    "phone", "direction", "opp_phone_sum", "call_per_phone", "opp_phone_std",
    "opp_m_phone_sum", "opp_f_phone_sum", "opp_o_phone_sum",
    "call_per_m_phone", "call_per_f_phone", "call_per_o_phone",
    "opp_m_phone_rate", "opp_f_phone_rate", "opp_o_phone_rate",
]


def peer_class_mix(calls: DataFrame, duration: str = "duration_ms") -> DataFrame:
    """Per (phone, direction): call count, duration and share by peer class."""
    per = calls.withColumn("cls", number_class("peer"))
    aggs = [F.count(F.lit(1)).alias("n")]
    for k in CLASSES:
        is_k = F.col("cls") == k
        aggs += [F.count_if(is_k).alias(f"{k}_sum"), F.sum(F.when(is_k, F.col(duration)).otherwise(0)).alias(f"dura_{k}_sum")]
    g = per.groupBy("phone", "direction").agg(*aggs)
    n = F.col("n")
    return g.select(
        "phone", "direction", "n",
        *[F.col(f"{k}_sum") for k in CLASSES],
        *[F.col(f"dura_{k}_sum") for k in CLASSES],
        *[_ratio(F.col(f"dura_{k}_sum"), F.col(f"{k}_sum")).alias(f"dura_{k}_avg") for k in CLASSES],
        _ratio(F.col("m_sum"), n).alias("m_rate"),
        _ratio(F.col("f_sum"), n).alias("f_rate"),
    )


def peer_diversity(calls: DataFrame) -> DataFrame:
    """Per (phone, direction): distinct peers overall and per class, and the spread of calls per peer."""
    return peer_profile(calls).select(*PEER_DIVERSITY_COLUMNS)


# ---------------------------------------------------------------------------------------------------------------
# Places: distinct counts and modes from one (phone, dimension, value) aggregate
# ---------------------------------------------------------------------------------------------------------------


def _mode(value: Column, count: Column) -> Column:
    """Most frequent non-null value, ties to the lowest; null when there is none."""
    rank = F.when(value.isNotNull(), F.struct((-count).alias("neg"), value.alias("v")))
    return F.min_by(value, rank)


def place_profile(
    calls: DataFrame,
    dims: dict[str, Column],
    mode_dims: dict[str, Column] | None = None,
) -> DataFrame:
    """Long table (phone, dim, nd_null, nd, nd_out_null, n_out, mode) from named value expressions.

    ``nd_null`` counts distinct values with null as one value, ``nd`` distinct non-null values, ``nd_out_null``
    the same as ``nd_null`` over outgoing rows, and ``n_out`` outgoing rows. ``mode_dims`` are modes over
    non-null values (callers map values to null to exclude them).
    """
    mode_dims = mode_dims or {}
    items = [F.struct(F.lit(k).alias("dim"), v.cast("string").alias("value"), F.lit(False).alias("is_mode"))
             for k, v in dims.items()]
    items += [F.struct(F.lit(k).alias("dim"), v.cast("string").alias("value"), F.lit(True).alias("is_mode"))
              for k, v in mode_dims.items()]
    long = calls.select("phone", (F.col("direction") == "out").alias("is_out"), F.inline(F.array(*items)))
    per_value = long.groupBy("phone", "dim", "is_mode", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_out").alias("n_out")
    )
    return per_value.groupBy("phone", "dim").agg(
        F.count(F.lit(1)).alias("nd_null"),
        F.count("value").alias("nd"),
        F.count_if(F.col("n_out") > 0).alias("nd_out_null"),
        F.sum("n_out").alias("n_out"),
        _mode(F.col("value"), F.col("n")).alias("mode"),
    )


def _pivot(long: DataFrame, fields: dict[str, tuple[str, str]]) -> DataFrame:
    """phone-level columns: name -> (dim, field of the long table)."""
    return long.groupBy("phone").agg(
        *[F.max(F.when(F.col("dim") == d, F.col(f))).alias(name) for name, (d, f) in fields.items()]
    )


CALL_PLACES = ("imei", "lai", "cgi", "msc", "mscip", "vcity", "vcountry")
NULL_COUNTED = ("imei", "vcity", "vcountry")
PLACE_RATE = {"vlai": "lai", "vcgi": "cgi", "vmsc": "msc", "vmscip": "mscip", "vcity": "vcity", "vcountry": "vcountry"}


def _call_mode_dims() -> dict[str, Column]:
    def non_empty(c: Column) -> Column:
        return F.when(c != "", c)

    return {
        "com_imei": F.col("imei"),
        "com_vcity": non_empty(F.col("vcity")),
        "com_vcountry": non_empty(F.col("vcountry")),
        "com_vcgi": non_empty(drop_prefix(F.col("cgi"), 4)),
    }


def footprint_and_usual(calls: DataFrame) -> DataFrame:
    """location_footprint and usual_values columns in one pass over the calls."""
    long = place_profile(calls, {c: F.col(c) for c in CALL_PLACES}, _call_mode_dims())
    fields: dict[str, tuple[str, str]] = {}
    for c in CALL_PLACES:
        fields[f"__{c}_null"] = (c, "nd_null")
        fields[f"__{c}_nn"] = (c, "nd")
        fields[f"__{c}_out"] = (c, "nd_out_null")
    fields["__n_out"] = ("imei", "n_out")
    for m in ("com_imei", "com_vcity", "com_vcountry", "com_vcgi"):
        fields[m] = (m, "mode")
    p = _pivot(long, fields)
    n_out = F.col("__n_out")
    has_out = n_out > 0

    def per_place(c: str) -> Column:
        return F.when(has_out, _ratio(n_out, F.col(f"__{c}_out")))

    return p.select(
        "phone",
        *[F.col(f"__{c}_null").alias(f"{c}_sum") for c in NULL_COUNTED],
        *[F.col(f"__{c}_nn").alias(f"v{c}_sum") for c in ("lai", "cgi", "msc", "mscip")],
        *[per_place(src).alias(f"call_per_{name}") for name, src in PLACE_RATE.items()],
        F.substring(F.col("com_imei"), 1, 14).alias("com_imei"),
        "com_vcity",
        "com_vcountry",
        "com_vcgi",
    )


LOCATION_FOOTPRINT_COLUMNS = [
    "phone", "imei_sum", "vcity_sum", "vcountry_sum", "vlai_sum", "vcgi_sum", "vmsc_sum", "vmscip_sum",
    "call_per_vlai", "call_per_vcgi", "call_per_vmsc", "call_per_vmscip", "call_per_vcity", "call_per_vcountry",
]
USUAL_VALUES_COLUMNS = ["phone", "com_imei", "com_vcity", "com_vcountry", "com_vcgi"]


def location_footprint(calls: DataFrame) -> DataFrame:
    """Distinct devices and places per phone, and outgoing calls per distinct place."""
    long = place_profile(calls, {c: F.col(c) for c in CALL_PLACES})
    fields: dict[str, tuple[str, str]] = {}
    for c in CALL_PLACES:
        fields[f"__{c}_null"] = (c, "nd_null")
        fields[f"__{c}_nn"] = (c, "nd")
        fields[f"__{c}_out"] = (c, "nd_out_null")
    fields["__n_out"] = ("imei", "n_out")
    p = _pivot(long, fields)
    n_out = F.col("__n_out")
    return p.select(
        "phone",
        *[F.col(f"__{c}_null").alias(f"{c}_sum") for c in NULL_COUNTED],
        *[F.col(f"__{c}_nn").alias(f"v{c}_sum") for c in ("lai", "cgi", "msc", "mscip")],
        *[F.when(n_out > 0, _ratio(n_out, F.col(f"__{src}_out"))).alias(f"call_per_{name}")
          for name, src in PLACE_RATE.items()],
    )


def usual_values(calls: DataFrame) -> DataFrame:
    """Most frequent device (cut to 14 characters), visited city, county and cell per phone."""
    long = place_profile(calls, {}, _call_mode_dims())
    # Every row yields each mode dimension (null values included), so every phone gets a row.
    p = _pivot(long, {m: (m, "mode") for m in ("com_imei", "com_vcity", "com_vcountry", "com_vcgi")})
    return p.select(
        "phone", F.substring("com_imei", 1, 14).alias("com_imei"), "com_vcity", "com_vcountry", "com_vcgi"
    )


# ---------------------------------------------------------------------------------------------------------------
# Daily rhythm and redials
# ---------------------------------------------------------------------------------------------------------------


def daily_activity(out_calls: DataFrame, days: int, day_col: str = "day", ts_col: str = "start_ts") -> DataFrame:
    """Active days and the spread of daily calls and daily working span over ``days`` days, idle days as zero.

    A day's span is its last start minus its first start in hours. Deviations need no calendar
    join: calls use ``sqrt(D * sum(x^2) - sum(x)^2) / D``, exact for counts; spans add the idle days' share to the
    variance of the active ones, so equal spans on all days give 0.
    """
    ts = F.col(ts_col)
    per_day = out_calls.groupBy("phone", day_col).agg(
        F.count(F.lit(1)).alias("c"),
        ((F.unix_micros(F.max(ts)) - F.unix_micros(F.min(ts))) / F.lit(3.6e9)).alias("span"),
    ).withColumn("span", F.coalesce(F.col("span"), F.lit(0.0)))
    g = per_day.groupBy("phone").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("c").alias("total"),
        F.sum(F.col("c") * F.col("c")).alias("c2"),
        F.max("c").alias("cmax"),
        F.min("c").alias("cmin"),
        F.sum("span").alias("wsum"),
        F.var_pop("span").alias("wvar"),
        F.max("span").alias("wmax"),
        F.min("span").alias("wmin"),
    )
    d = F.lit(days)
    m = F.col("active_days")
    idle = m < d
    return g.select(
        "phone",
        "active_days",
        (F.col("active_days") / d).alias("active_rate"),
        F.col("cmax").alias("call_max"),
        F.when(idle, F.lit(0).cast("bigint")).otherwise(F.col("cmin")).alias("call_min"),
        _pop_std(d, F.col("total"), F.col("c2")).alias("call_std"),
        F.col("wsum").alias("worktime_sum"),
        F.col("wmax").alias("worktime_max"),
        F.when(idle, F.lit(0.0)).otherwise(F.col("wmin")).alias("worktime_min"),
        F.sqrt(m * (F.col("wvar") + F.pow(F.col("wsum") / m, 2) * (d - m) / d) / d).alias("worktime_std"),
        F.when(F.col("wsum") == 0, F.lit(0.0)).otherwise(F.col("total") / F.col("wsum")).alias("call_per_workhour"),
    )


def rapid_redials(out_calls: DataFrame, seconds: int = 120, bucket: str = "hour") -> DataFrame:
    """Outgoing calls starting less than ``seconds`` after the previous call (by start, then end) ended.

    Rows without both times are left out of the pairs but still give their phone a row. Pairs are found per
    (phone, ``bucket`` of the start time); a finer bucket (``minute``) bounds the work of one task further for very
    busy numbers at the cost of a larger bucket-edge table.
    """
    timed = F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    valid = out_calls.where(timed).select("phone", "start_ts", "end_ts")
    pairs = with_neighbor(
        valid, ["phone"], ["start_ts", "end_ts"], ["end_ts"], bucket=F.date_trunc(bucket, "start_ts")
    )
    gap = F.unix_seconds("start_ts") - F.unix_seconds("prev_end_ts")
    flagged = pairs.select("phone", (gap < seconds).alias("hit"))
    untimed = out_calls.where(~timed).select("phone", F.lit(None).cast("boolean").alias("hit"))
    return flagged.unionByName(untimed).groupBy("phone").agg(F.count_if("hit").alias("call_gap_less2m"))


# ---------------------------------------------------------------------------------------------------------------
# The wide daily feature table
# ---------------------------------------------------------------------------------------------------------------


def _outcome_counters() -> dict[str, Column]:
    mobile_peer = is_mobile("peer")
    rel = F.col("reldirection")
    d = F.col("duration_ms")
    buckets = short_call_buckets(d, 2000, 10000, zero_is_short=False)
    return {
        "roamtype1": F.col("roamtype") == "1",
        "roamtype2": F.col("roamtype") == "2",
        "call_con_sum": d != 0,
        "call_uncon_user_sum": F.col("result") == "1",
        "call_uncon_net_sum": F.col("result") == "2",
        "rel_b_sum": rel == "1",
        "rel_r_sum": rel == "2",
        "rel_b_m_sum": (rel == "1") & mobile_peer,
        "rel_r_m_sum": (rel == "2") & mobile_peer,
        "m_rows": mobile_peer,
        "short": buckets["dura_2s"],
        "mid": buckets["dura_3to10s"],
    }


# Columns of the export, in the order that its consumers read them.
OUTGOING_FEATURES = [
    "call_sum", "dura_sum", "dura_avg", "roamtype1", "roamtype2", "call_con_sum", "call_con_rate",
    "call_uncon_sum", "call_uncon_user_sum", "call_uncon_user_rate", "call_uncon_net_sum",
    "call_uncon_net_rate", "call_uncon_other_sum", "call_m_sum", "dura_m_sum", "dura_m_avg", "call_m_rate",
    "call_f_sum", "dura_f_sum", "dura_f_avg", "call_f_rate", "call_o_sum", "dura_o_sum", "dura_o_avg",
    "opp_phone_sum", "opp_phone_std", "call_per_phone", "opp_m_phone_sum", "call_per_m_phone",
    "opp_m_phone_rate", "opp_f_phone_sum", "call_per_f_phone", "opp_f_phone_rate", "opp_o_phone_sum",
    "call_per_o_phone", "opp_o_phone_rate", "rel_b_sum", "rel_b_rate", "rel_b_m_sum", "rel_b_m_rate",
    "rel_r_sum", "rel_r_m_sum", "dura_2s", "dura_2s_rate", "dura_3to10s", "dura_3to10s_rate", "call_gap_less2m",
    "call_per_vlai", "call_per_vcgi", "call_per_vmsc", "call_per_vmscip", "call_per_vcity", "call_per_vcountry",
    "active_days", "active_rate", "call_max", "call_min", "call_std", "worktime_sum", "worktime_max",
    "worktime_min", "worktime_std", "call_per_workhour",
]
INCOMING_FEATURES = [
    "called_sum", "talklens", "called_dura_per_call", "called_opp_phone_sum", "called_opp_phone_std",
    "called_m_sum", "called_m_rate", "called_dura_m_sum", "called_f_sum", "called_f_rate", "called_dura_f_sum",
    "called_o_sum",
]
FOOTPRINT_FEATURES = [
    "imei_sum", "com_imei", "vlai_sum", "vcgi_sum", "vmsc_sum", "vmscip_sum", "vcity_sum", "vcountry_sum",
    "com_vcity", "com_vcountry", "com_vcgi",
]


def call_features(calls: DataFrame, as_of: str, days: int, active: DataFrame | None = None) -> DataFrame:
    """One wide feature row per active mobile subscriber: 63 outgoing, 12 incoming and 11 footprint columns.

    ``calls`` are canonical rows already restricted to the window. A subscriber appears when the number is mobile,
    was active on ``as_of`` and made at least one outgoing call in the window. ``active`` may be given (for example
    from a scan pruned to the as-of day); by default it is derived from ``calls``. Every block is an aggregate
    keyed on phone, so the joins below run on co-partitioned inputs.
    """
    out_calls = calls.where(F.col("direction") == "out")
    prof = peer_profile(calls, counters=_outcome_counters())
    n = F.col("n")
    out = prof.where(F.col("direction") == "out").select(
        "phone",
        *_volume_columns(n, F.col("dura"), F.col("short"), F.col("mid")),
        *_outcome_columns(),
        *[F.col(f"{k}_sum").alias(f"call_{k}_sum") for k in CLASSES],
        *[F.col(f"dura_{k}_sum") for k in CLASSES],
        *[F.col(f"dura_{k}_avg") for k in CLASSES],
        F.col("m_rate").alias("call_m_rate"),
        F.col("f_rate").alias("call_f_rate"),
        *PEER_DIVERSITY_COLUMNS[2:],
    )
    inc = prof.where(F.col("direction") == "in").select(
        "phone",
        n.alias("called_sum"),
        F.col("dura").alias("talklens"),
        _ratio(F.col("dura"), n).alias("called_dura_per_call"),
        F.col("opp_phone_sum").alias("called_opp_phone_sum"),
        F.col("opp_phone_std").alias("called_opp_phone_std"),
        *[F.col(f"{k}_sum").alias(f"called_{k}_sum") for k in CLASSES],
        F.col("m_rate").alias("called_m_rate"),
        F.col("f_rate").alias("called_f_rate"),
        F.col("dura_m_sum").alias("called_dura_m_sum"),
        F.col("dura_f_sum").alias("called_dura_f_sum"),
    )
    active = active if active is not None else active_subscribers(calls, as_of)
    joined = (
        active.join(out, "phone")
        .join(rapid_redials(out_calls), "phone", "left")
        .join(daily_activity(out_calls, days), "phone", "left")
        .join(footprint_and_usual(calls), "phone", "left")
        .join(inc, "phone", "left")
    )
    return joined.select(
        "phone",
        *OUTGOING_FEATURES,
        *INCOMING_FEATURES,
        *FOOTPRINT_FEATURES,
        _ratio(F.col("called_sum"), F.col("call_sum")).alias("called_per_call"),
    )


def peer_summaries(calls: DataFrame) -> DataFrame:
    """Per subscriber and day, outgoing calls to known numbers and a mergeable sketch of the numbers called."""
    called = calls.where((F.col("direction") == "out") & F.col("peer").isNotNull())
    return called.groupBy("day", "phone").agg(F.count("*").alias("calls"), F.hll_sketch_agg("peer", PEER_SKETCH_BITS).alias("reached"))


def peer_reach(summaries: DataFrame, days: int = 15) -> DataFrame:
    """Per subscriber and day with calls in the trailing ``days``: their number and about how many different numbers they reached.

    The standard error of ``peers`` is 1.2 %; small numbers are exact.
    """
    numbered = summaries.select("phone", F.unix_date("day").alias("step"), "calls", "reached")
    merged = {"calls": F.sum("calls"), "reached": F.hll_union_agg("reached")}
    found = trailing_windows(numbered, ["phone"], "step", days, merged)
    return found.select("phone", F.date_from_unix_date("step").alias("as_of"), "calls", F.hll_sketch_estimate("reached").alias("peers"))


def last_station(calls: DataFrame, sightings: DataFrame) -> DataFrame:
    """Each call with the rail station where its phone was last seen at or before the start of the call.

    ``sightings`` has msisdn, ts and stationname; of several stations at one time, the lowest name counts.
    """
    seen = sightings.groupBy(F.col("msisdn").alias("phone"), F.col("ts").alias("start_ts")).agg(F.min("stationname").alias("station"))
    found = with_last_known(calls.select("phone", "peer", "direction", "start_ts"), seen, "phone", "start_ts", ["station"])
    return found.select("phone", "peer", "direction", "start_ts", "last.station", F.col("last.start_ts").alias("seen_at"))
