"""Roaming billing records as canonical calls, and the roaming-specific feature blocks.

Roaming durations are charged seconds, the day is the record's own ``call_date`` (not the arrival partition)
and the time of day is ``HHmmss`` text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.functions.text import whole_number
from cellframe.functions.times import day_keys, parse_day
from cellframe.operators.calls import (
    CLASSES,
    PEER_DIVERSITY_COLUMNS,
    _pivot,
    _ratio,
    _volume_columns,
    active_subscribers,
    daily_activity,
    peer_profile,
    place_profile,
    short_call_buckets,
)

OUTGOING = "20"
INCOMING = "30"
# Own-side provinces counted as high-risk by default.
HIGH_RISK_PROVINCES = ("广西", "广东", "云南", "贵州", "福建")


def roaming_window(raw: DataFrame, as_of: str, days: int) -> DataFrame:
    """Raw rows whose ``call_date`` lies in (as_of - days, as_of] (pushed to the scan as an IN filter)."""
    return raw.where(F.col("call_date").isin(day_keys(as_of, days)))


def canonical_roaming(raw: DataFrame) -> DataFrame:
    """Roaming records keyed on the subscriber: the caller of outgoing (20) and the callee of incoming (30) rows."""
    rt = F.col("record_type")
    is_out = rt == OUTGOING
    direction = F.when(is_out, "out").when(rt == INCOMING, "in")
    phone = F.when(is_out, F.col("caller_isdn")).otherwise(F.col("called_isdn"))
    peer = F.when(is_out, F.col("called_isdn")).otherwise(F.col("caller_isdn"))
    province = F.when(is_out, F.col("caller_province")).otherwise(F.col("called_province"))
    day = parse_day("call_date")
    clock = F.col("call_starttime")
    start_ts = F.when(
        day.isNotNull() & clock.rlike(r"^[0-9]{6}\z"),
        F.try_to_timestamp(F.concat(F.col("call_date"), clock), F.lit("yyyyMMddHHmmss")),
    )
    keyed = raw.where(direction.isNotNull()).select(
        phone.alias("phone"),
        peer.alias("peer"),
        direction.alias("direction"),
        day.alias("day"),
        start_ts.alias("start_ts"),
        whole_number("chargeunit", 0).alias("duration_s"),
        "imei", "cell", "cellularflag", "lac", "msc", "roaming_cityid", "roaming_city", "called_cityid",
        "called_city",
        province.alias("province"),
    )
    return keyed.where(F.col("phone").isNotNull() & (F.col("phone") != ""))


def roaming_call_volume(out_calls: DataFrame) -> DataFrame:
    """Outgoing count, charged seconds and short-call buckets ([0, 2] s with zero included, and (2, 10] s)."""
    from cellframe.operators.calls import call_volume

    return call_volume(out_calls, duration="duration_s", short_max=2, mid_max=10, zero_is_short=True)


def destination_cities(out_calls: DataFrame) -> DataFrame:
    """Distinct called cities (null counted) and the most-called city and city code per phone."""
    long = place_profile(
        out_calls,
        {"called_city": F.col("called_city")},
        {"com_called_hcity": F.col("called_city"), "com_called_hcity_id": F.col("called_cityid")},
    )
    return _pivot(
        long,
        {
            "called_hcity_sum": ("called_city", "nd_null"),
            "com_called_hcity": ("com_called_hcity", "mode"),
            "com_called_hcity_id": ("com_called_hcity_id", "mode"),
        },
    )


def watchlist_hits(calls: DataFrame, provinces: tuple[str, ...] = HIGH_RISK_PROVINCES) -> DataFrame:
    """Rows per phone whose own-side province is on the watchlist (exact text)."""
    return calls.groupBy("phone").agg(F.count_if(F.col("province").isin(*provinces)).alias("high_risk_prov_sum"))


ROAMING_PLACES = {"vcell": "cell", "vcellular": "cellularflag", "vlac": "lac", "vmsc": "msc", "vcity": "roaming_cityid"}


# Columns of the export, in the order that its consumers read them.
OUTGOING_FEATURES = [
    "call_sum", "call_per_vcell", "call_per_vcellular", "call_per_vlac", "call_per_vmsc", "call_per_vcity",
    "dura_sum", "dura_avg", "call_m_sum", "dura_m_sum", "dura_m_avg", "dura_2s", "dura_2s_rate", "dura_3to10s",
    "dura_3to10s_rate", "call_m_rate", "call_f_sum", "dura_f_sum", "dura_f_avg", "call_f_rate", "call_o_sum",
    "dura_o_sum", "dura_o_avg", "opp_phone_sum", "call_per_phone", "opp_m_phone_sum", "call_per_m_phone",
    "opp_m_phone_rate", "opp_f_phone_sum", "call_per_f_phone", "opp_f_phone_rate", "opp_o_phone_sum",
    "call_per_o_phone", "opp_o_phone_rate", "active_days", "active_rate", "call_max", "call_min", "call_std",
    "called_hcity_sum", "com_called_hcity", "com_called_hcity_id", "worktime_sum", "worktime_max",
    "worktime_min", "worktime_std", "call_per_workhour",
]
INCOMING_FEATURES = [
    "called_sum", "called_dura_sum", "called_dura_per_call", "called_m_sum", "called_m_rate", "called_f_sum",
    "called_f_rate", "called_o_sum",
]
FOOTPRINT_FEATURES = [
    "imei_sum", "com_imei", "vcell_sum", "vcellular_sum", "vlac_sum", "vmsc_sum", "vcity_sum", "com_vcity",
    "high_risk_prov_sum",
]


def roaming_features(calls: DataFrame, as_of: str, days: int,
                     provinces: tuple[str, ...] = HIGH_RISK_PROVINCES, active: DataFrame | None = None) -> DataFrame:
    """One wide feature row per active subscriber from canonical roaming rows of the window.

    Blocks: outgoing volume, peer class mix and diversity, calls per place, destination cities, daily rhythm;
    incoming volume and class mix; footprint (distinct places with null counted, usual device and city) and
    watchlist hits; then called_per_call. Undefined ratios are NULL. ``active`` (the subscribers seen on ``as_of``)
    may come from a scan pruned to that day; by default it is derived from ``calls``.
    """
    out_calls = calls.where(F.col("direction") == "out")
    b = short_call_buckets(F.col("duration_s"), 2, 10, zero_is_short=True)
    prof = peer_profile(calls, duration="duration_s", counters={"short": b["dura_2s"], "mid": b["dura_3to10s"]})
    n = F.col("n")
    out = prof.where(F.col("direction") == "out").select(
        "phone",
        *_volume_columns(n, F.col("dura"), F.col("short"), F.col("mid")),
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
        F.col("dura").alias("called_dura_sum"),
        _ratio(F.col("dura"), n).alias("called_dura_per_call"),
        *[F.col(f"{k}_sum").alias(f"called_{k}_sum") for k in CLASSES],
        F.col("m_rate").alias("called_m_rate"),
        F.col("f_rate").alias("called_f_rate"),
    )
    dims = {name: F.col(src) for name, src in ROAMING_PLACES.items()}
    dims["imei"] = F.col("imei")
    long = place_profile(calls, dims, {"com_imei": F.col("imei"), "com_vcity": F.col("roaming_city")})
    fields: dict[str, tuple[str, str]] = {f"{k}_sum": (k, "nd_null") for k in dims}
    fields.update({f"__{k}_out": (k, "nd_out_null") for k in ROAMING_PLACES})
    fields["__n_out"] = ("imei", "n_out")
    fields["com_imei"] = ("com_imei", "mode")
    fields["com_vcity"] = ("com_vcity", "mode")
    places = _pivot(long, fields)
    n_out = F.col("__n_out")
    places = places.select(
        "phone",
        *[F.col(f"{k}_sum") for k in dims],
        *[F.when(n_out > 0, _ratio(n_out, F.col(f"__{k}_out"))).alias(f"call_per_{k}") for k in ROAMING_PLACES],
        "com_imei",
        "com_vcity",
    )
    active = active if active is not None else active_subscribers(calls, as_of)
    joined = (
        active.join(out, "phone")
        .join(destination_cities(out_calls), "phone", "left")
        .join(daily_activity(out_calls, days), "phone", "left")
        .join(places, "phone", "left")
        .join(watchlist_hits(calls, provinces), "phone", "left")
        .join(inc, "phone", "left")
    )
    return joined.select(
        "phone",
        *OUTGOING_FEATURES,
        *INCOMING_FEATURES,
        *FOOTPRINT_FEATURES,
        _ratio(F.col("called_sum"), F.col("call_sum")).alias("called_per_call"),
    )

