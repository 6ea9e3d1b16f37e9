"""Network-security analytics: advisory matching, traffic anomalies and flow-log lookups.

Advisory matching
-----------------
A record's *fingerprint* is some of its text fields concatenated without a separator. An advisory's *tokens* are
its product strings split on spaces (and U+0001), empty tokens skipped, repeats kept. The score of an advisory for a
fingerprint is the number of its tokens (with repeats) that occur in the fingerprint as case-sensitive substrings.

Substring tests cannot be an equi-join on tokens, and a nested-loop join of fingerprints x tokens does not scale.
Instead each distinct fingerprint is cut into its distinct substrings of length 1 to ``K`` (``K`` = 3) and joined on
equality:

* a token of length <= K matches exactly when it equals one of those substrings;
* a longer token is a candidate when its first K characters equal one of them, and is confirmed with ``contains``.

A fingerprint's score depends only on the set of tokens it contains, and an advisory's only on its token list. So
each distinct token set is scored once, against each distinct token list once, and the best advisory is joined back
to the fingerprints on the set and to the records on the fingerprint. No table of fingerprints x advisories is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellframe.functions.text import whole_number
from cellframe.functions.times import day_keys, parse_plain_time

PRODUCT_SEPARATOR = "\u0001"
GRAM = 3

ADVISORY_COLUMNS = [
    "number", "title", "severity", "products", "isevent", "submittime", "opentime", "discoverername", "formalway",
    "description", "patchname", "patchdescription",
]

FLOW_FINGERPRINT = ("devname", "softname", "softver", "vendor", "os")
SCAN_FINGERPRINT = ("osver", "softver", "httpwarever")


def fingerprint(cols: tuple[str, ...]) -> Column:
    """Fields concatenated without a separator, null as ''."""
    return F.concat(*[F.coalesce(F.col(c), F.lit("")) for c in cols])


def advisory_catalogue(advisories: DataFrame) -> DataFrame:
    """Distinct advisory rows with the product list flattened (``products``) and ``serverity`` as ``severity``."""
    return advisories.distinct().select(
        "number",
        "title",
        F.col("serverity").alias("severity"),
        F.array_join("product", PRODUCT_SEPARATOR).alias("products"),
        "product",
        "isevent", "submittime", "opentime", "discoverername", "formalway", "description", "patchname",
        "patchdescription",
    )


def advisory_tokens(catalogue: DataFrame) -> DataFrame:
    """(number, token, weight): each distinct token of an advisory with its number of occurrences."""
    tokens = catalogue.select(
        "number", F.explode(F.split(F.array_join("product", " "), f"[ {PRODUCT_SEPARATOR}]", -1)).alias("token")
    ).where(F.col("token") != "")
    return tokens.groupBy("number", "token").agg(F.count(F.lit(1)).alias("weight"))


def advisory_profiles(tokens: DataFrame) -> DataFrame:
    """(number, n, token, weight): the tokens of each distinct token list, with its lowest advisory number and the
    number of advisories that share it."""
    entry = F.struct("token", "weight")
    lists = tokens.groupBy("number").agg(F.sort_array(F.collect_list(entry)).alias("profile"))
    shared = lists.groupBy("profile").agg(F.min("number").alias("number"), F.count(F.lit(1)).alias("n"))
    return shared.select("number", "n", F.inline("profile"))


def matched_tokens(fps: DataFrame, tokens: DataFrame, k: int = GRAM) -> DataFrame:
    """(fp, tokens): the sorted distinct tokens that occur in each fingerprint; those without any are left out.

    Each token has one join key: itself when it has at most ``k`` characters, otherwise its first ``k``. As the
    substrings of a fingerprint are distinct, each (fingerprint, token) pair appears once.
    """
    tok = tokens.select("token").distinct().withColumn("key", F.substring("token", 1, k))
    starts = F.sequence(F.lit(1), F.char_length("fp"))
    grams = F.flatten(F.transform(starts, lambda at: F.array(*[F.substring(F.col("fp"), at, F.lit(n)) for n in range(1, k + 1)])))
    cut = fps.where(F.col("fp") != "").select("fp", F.explode(F.array_distinct(grams)).alias("key"))
    found = cut.join(tok, "key").where(F.col("fp").contains(F.col("token")))
    return found.groupBy("fp").agg(F.sort_array(F.collect_list("token")).alias("tokens"))


def best_advisory(fps: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per fingerprint: the top advisory (highest score, ties to the lowest number), its score and the total score."""
    matched = matched_tokens(fps, tokens)
    sets = matched.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    scores = sets.join(advisory_profiles(tokens), "token").groupBy("tokens", "number", "n").agg(F.sum("weight").alias("score"))
    best = scores.groupBy("tokens").agg(
        F.min_by("number", F.struct((-F.col("score")).alias("s"), F.col("number").alias("n"))).alias("number"),
        F.max("score").alias("score"),
        F.sum(F.col("score") * F.col("n")).alias("total"),
    )
    return matched.join(best, "tokens").select("fp", "number", "score", "total")


def best_advisory_per_fingerprint(flows: DataFrame, advisories: DataFrame) -> DataFrame:
    """One row per distinct non-empty flow fingerprint: top advisory, its score, the total of all scores, share."""
    fps = flows.select(fingerprint(FLOW_FINGERPRINT).alias("fp")).where(F.col("fp") != "").distinct()
    best = best_advisory(fps, advisory_tokens(advisory_catalogue(advisories)))
    out = fps.join(best, "fp", "left")
    score = F.coalesce(F.col("score"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    return out.select(
        F.col("fp").alias("fingerprint"),
        F.when(score > 0, F.col("number")).alias("number"),
        score.alias("score"),
        total.alias("total"),
        F.when(total > 0, score / total).alias("share"),
    )


def attach_best_advisory(records: DataFrame, fp_cols: tuple[str, ...], advisories: DataFrame,
                         min_score: int = 1) -> DataFrame:
    """Records with ``__fp`` and the 12 advisory columns of their best advisory (null below ``min_score``)."""
    catalogue = advisory_catalogue(advisories)
    keyed = records.withColumn("__fp", fingerprint(fp_cols))
    fps = keyed.select(F.col("__fp").alias("fp")).where(F.col("fp") != "").distinct()
    best = best_advisory(fps, advisory_tokens(catalogue)).where(F.col("score") >= min_score)
    info = best.join(catalogue.drop("product"), "number").select(
        F.col("fp").alias("__fp"), *[F.col(c).alias(f"__adv_{c}") for c in ADVISORY_COLUMNS]
    )
    return keyed.join(info, "__fp", "left")


FLOW_OUTPUT_HEAD = [
    "taskid", "srciptype", "dstiptype", "trproto", "protocol", "srcport", "dstport", "starttime", "endtime",
    "utraffic", "dtraffic", "upackets", "dpackets", "srcip", "dstip", "devname", "softname", "softver", "vendor",
    "os", "osver",
]
SCAN_OUTPUT_HEAD = [
    "taskid", "ip", "iptype", "iphplace", "mac", "assettype", "osver", "port", "opstype", "softver", "httpwarever",
    "sfinfo", "time",
]


def enrich_flows(flows: DataFrame, advisories: DataFrame) -> DataFrame:
    """Every DPI flow with its best-matching advisory (one output row per input row)."""
    rows = attach_best_advisory(flows.withColumnRenamed("upacktes", "upackets"), FLOW_FINGERPRINT, advisories)
    return rows.select(
        *FLOW_OUTPUT_HEAD, *[F.col(f"__adv_{c}").alias(c) for c in ADVISORY_COLUMNS], "day", "minute"
    )


def enrich_scans(scans: DataFrame, advisories: DataFrame) -> DataFrame:
    """Every asset scan result with its best-matching advisory; the scan's ``type`` becomes ``assettype``."""
    rows = attach_best_advisory(scans.withColumnRenamed("type", "assettype"), SCAN_FINGERPRINT, advisories)
    return rows.select(
        *SCAN_OUTPUT_HEAD, *[F.col(f"__adv_{c}").alias(c) for c in ADVISORY_COLUMNS], "day", "minute"
    )


def advisories_by_product(advisories: DataFrame) -> DataFrame:
    """Distinct advisory numbers per product list (joined by U+0001); null or empty lists are left out."""
    cat = advisory_catalogue(advisories).where(F.size("product") > 0)
    return cat.groupBy("products").agg(F.array_sort(F.collect_set("number")).alias("numbers")).select(
        "products", "numbers", F.size("numbers").cast("bigint").alias("n")
    )


def vulnerable_flow_summary(enriched: DataFrame) -> DataFrame:
    """Per (day, advisory): matched flows, distinct source addresses and bytes."""
    u, d = whole_number("utraffic"), whole_number("dtraffic")
    both = F.when(u.isNotNull() & d.isNotNull(), u + d)
    return (
        enriched.where(F.col("number").isNotNull())
        .groupBy("day", "number")
        .agg(
            F.count(F.lit(1)).alias("flows"),
            F.count_distinct("srcip").alias("sources"),
            F.coalesce(F.sum(both), F.lit(0)).cast("bigint").alias("bytes"),
        )
    )


FLOW_FINDING_COLUMNS = [
    "taskid", "starttime", "endtime", "srcip", "dstip", "srcport", "dstport", "devname", "softname", "softver",
    "vendor", "os", "number", "title", "severity", "day", "minute",
]


def flows_of_task(flows: DataFrame, taskid: str, start: str, end: str, match: str = "exact") -> DataFrame:
    """Flows of one task: start and end equal (``exact``) or the flow inside [start, end] (``range``)."""
    by_task = flows.where(F.col("taskid") == taskid)
    if match == "exact":
        return by_task.where((F.col("starttime") == start) & (F.col("endtime") == end))
    if match == "range":
        s, e = parse_plain_time("starttime"), parse_plain_time("endtime")
        return by_task.where((s >= F.lit(start).cast("timestamp")) & (e <= F.lit(end).cast("timestamp")))
    raise ValueError("match must be 'exact' or 'range'")


# ---------------------------------------------------------------------------------------------------------------
# Traffic anomalies
# ---------------------------------------------------------------------------------------------------------------


def _traffic_rows(flows: DataFrame) -> DataFrame:
    u, d = whole_number("utraffic"), whole_number("dtraffic")
    ts = parse_plain_time("starttime")
    return flows.select(
        "day", "starttime", F.when(u.isNotNull() & d.isNotNull(), u + d).alias("total"), F.hour(ts).alias("hour")
    ).where(F.col("total").isNotNull())


def traffic_baseline(flows: DataFrame, as_of: str, days: int = 7, band: str = "two_sigma") -> DataFrame:
    """Per hour of day over the trailing days (current day included): n, mean, population deviation, upper limit.

    ``band='two_sigma'`` gives the band [0, 2 sigma]; ``band='mean_sigma'`` gives [mean - sigma, mean + sigma].
    """
    hist = _traffic_rows(flows.where(F.col("day").isin(day_keys(as_of, days)))).where(F.col("hour").isNotNull())
    g = hist.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n"), F.avg("total").alias("mean"), F.stddev_pop("total").alias("sigma")
    )
    if band == "two_sigma":
        lower, upper = F.lit(0.0), 2 * F.col("sigma")
    elif band == "mean_sigma":
        lower, upper = F.col("mean") - F.col("sigma"), F.col("mean") + F.col("sigma")
    else:
        raise ValueError("band must be 'two_sigma' or 'mean_sigma'")
    return g.select(F.col("hour").cast("int").alias("hour"), "n", "mean", "sigma", upper.alias("upper"),
                    lower.alias("lower"))


def traffic_anomalies(flows: DataFrame, as_of: str, days: int = 7, band: str = "two_sigma") -> DataFrame:
    """Excess of each current flow over its hour's band, summed per start time (zero rows kept).

    The baseline has at most 24 rows and the fallback one row, so both are broadcast; the current slice is never
    shuffled except by the final per-start-time sum (with map-side partial aggregation).
    """
    day_key = as_of.replace("-", "")
    current = _traffic_rows(flows.where(F.col("day") == day_key))
    stats = traffic_baseline(flows, as_of, days, band)
    # One row (the slice's mean total), keyed by the slice's day so it joins as a broadcast hash join.
    fallback = current.groupBy("day").agg(F.avg("total").alias("fallback_upper"))
    joined = (
        current.join(F.broadcast(stats.select("hour", "upper", "lower")), "hour", "left")
        .join(F.broadcast(fallback), "day")
    )
    upper = F.coalesce(F.col("upper"), F.col("fallback_upper"))
    lower = F.coalesce(F.col("lower"), F.lit(0.0))
    t = F.col("total").cast("double")
    excess = F.when(t > upper, t - upper).when(t < lower, lower - t).otherwise(F.lit(0.0))
    scored = joined.where(F.col("hour").isNotNull()).select("starttime", excess.alias("excess"))
    return scored.groupBy("starttime").agg(F.sum("excess").alias("abnormal_traffic"))


# ---------------------------------------------------------------------------------------------------------------
# Flow-log preview
# ---------------------------------------------------------------------------------------------------------------

FLOW_COLUMNS = [
    "taskid", "srciptype", "dstiptype", "trproto", "assettype", "protocol", "srcport", "dstport", "starttime",
    "endtime", "utraffic", "dtraffic", "upacktes", "dpackets", "srcip", "dstip", "devtype", "devname", "softname",
    "softver", "vendor", "os", "osver", "nettype",
]


def log_slice_preview(flows: DataFrame, n: int = 5) -> DataFrame:
    """Per (day, minute) slice: its row count and its first ``n`` rows in column order.

    ``row_number() <= n`` lets Spark insert a per-task group limit before the shuffle, so a hot slice sends at
    most ``n`` rows per map task; the counts are a separate partial aggregate.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("day", "minute").orderBy(*[F.col(c).asc_nulls_first() for c in FLOW_COLUMNS])
    top = flows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    counts = flows.groupBy("day", "minute").agg(F.count(F.lit(1)).alias("n"))
    return top.join(counts, ["day", "minute"]).select("day", "minute", "rank", "n", *FLOW_COLUMNS)
