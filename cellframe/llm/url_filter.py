"""Filters web addresses by rules, and by the words that their hosts and paths are made of.

Host names are cut into words by the likeliest split under word frequencies of the pages themselves (unigram Viterbi).
All words of all pages count: each run of letters is joined with the words that occur in it, so no task needs the whole
vocabulary. A multinomial naive Bayes model then scores the words of host and path. It learns from all hosts: those with
an unwanted word are examples to block, so words that keep their company count against a host as well.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.session import run_folder
from cellframe.sources.tables import read_table

#: Words of host names that mark a site as unwanted.
UNWANTED = (
    "ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "malware", "payday", "phishing", "pills",
    "poker", "porn", "slots", "spam", "torrent", "viagra", "warez", "xxx",
)
#: Site rules: verdict, then host with path.
RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
)
#: Words' weight of the common shares that the shares among hosts to block, and among others, are drawn towards.
SMOOTHING = 10
#: Letters from which an unwanted word is looked for within longer runs even if the pages never use it; shorter ones stand
#: in too many innocent words (`alphabet`, `leads`).
TELLING_LENGTH = 5
#: Letters of the longest word that a run is split into.
MOST_LETTERS = 12
_LETTERS = re.compile(r"[a-z]+")
_MARKUP = re.compile(r"(?s)<script.*?</script>|<style.*?</style>|<[^>]*>")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)\A.*?://", ""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"(?s)\A([^/?#]*)", 1), upper, upper.lower())
    return host, F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule whose host is the address's or a parent domain of it, and whose path starts the address's."""
    out = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda x: len(x[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        out = F.when(fits, rule).otherwise(out)
    return out


def word_counts(pages: DataFrame, html_col: str) -> DataFrame:
    """How often the pages use each word (word, n) of two to twelve letters a-z; those that occur less than 3 times don't count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for html in batch.column(0).to_pylist():
                found.update(_MARKUP.sub(" ", html).lower().split())
            kept = [(w, n) for w, n in found.items() if 1 < len(w) <= MOST_LETTERS and _LETTERS.fullmatch(w)]
            yield pa.record_batch([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    text = pages.select(F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    return text.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where("n > 2")


def segment(run: str, costs: dict[str, float], unknown: float, unwanted: Sequence[str] = ()) -> list[str]:
    """Split a run of letters into words of least total cost; unknown pieces cost more the longer they are.

    An unknown piece that happens to spell an unwanted word is no word of its own: it stays with the piece before or after.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(run) + 1):
        best.append(min((best[start][0] + costs.get(run[start:end], unknown * (1 + 0.7 * (end - start))), start) for start in range(max(0, end - 16), end)))
    pieces, end = [], len(run)
    while end:
        pieces.append(run[best[end][1] : end])
        end = best[end][1]
    words: list[str] = []
    join = False
    for piece in reversed(pieces):
        chance = piece in unwanted and piece not in costs and len(pieces) > 1
        if words and (chance or join):
            words[-1] += piece
            join = False
        else:
            words.append(piece)
            join = chance
    return words


def split_runs(runs: DataFrame, counts: DataFrame, unwanted: Sequence[str]) -> DataFrame:
    """The words of each distinct run of letters: (run, words)."""
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("all"), F.count("*").alias("words")).first()
    total, usual = sums.all + 1, max(1, sums.all // max(1, sums.words))
    starts = runs.select("run", F.explode(F.sequence(F.lit(1), F.length("run"))).alias("start"))
    pieces = starts.select("run", F.explode(F.sequence(F.lit(2), F.lit(MOST_LETTERS))).alias("size"), "start").where("start + size <= length(run) + 1")
    pieces = pieces.select("run", F.substring("run", F.col("start"), F.col("size")).alias("word")).distinct()
    known = pieces.join(counts, "word").groupBy("run").agg(F.collect_list("word").alias("known"), F.collect_list("n").alias("counts"))
    floor = {w: usual for w in unwanted if len(w) >= TELLING_LENGTH}

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = []
            for run, own, counted in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                found = dict(zip(own or (), counted or (), strict=True))
                found |= {w: max(n, found.get(w, 0)) for w, n in floor.items()}
                words.append(segment(run, {w: -math.log(n / (total + n)) for w, n in found.items()}, math.log(total) + 2, unwanted))
            yield pa.record_batch([batch.column(0), pa.array(words, pa.list_(pa.string()))], ["run", "words"])

    return runs.join(known, "run", "left").select("run", "known", "counts").mapInArrow(split, "run string, words array<string>")


def filter_urls(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    rules: Sequence[tuple[str, str]] = RULES, unwanted: Sequence[str] = UNWANTED,
) -> DataFrame:
    """Per page: its id, host, path, rule (null if none fits), verdict (allow or block) and block_score (log odds).

    A rule's verdict stands; other addresses are blocked if their words speak for it. Null addresses and those without
    ``://`` have an empty host and path, fit no rule and are allowed. Repeated rows are judged alike; other columns are
    ignored.
    """
    spark = pages.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        folder = run_folder(spark, name)
        table.write.parquet(folder)
        return spark.read.parquet(folder)  # its size decides how it is joined

    host, path = host_and_path(F.col(url_col).cast("string"))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("path_words", F.lower(F.regexp_replace("path", "[^A-Za-z]+", " ")))
    names = urls.select(F.col("host").alias("name"), F.lit(True).alias("is_host")).unionByName(urls.select(F.col("path_words").alias("name"), F.lit(False).alias("is_host")))
    names = names.groupBy("name").agg(F.max("is_host").alias("is_host"))
    names = stored(names.select("name", "is_host", F.explode(F.regexp_extract_all("name", F.lit("([a-z]+)"))).alias("run")), "address-runs")
    runs = split_runs(names.select("run").distinct(), stored(word_counts(pages, html_col), "page-words"), unwanted)
    tokens = stored(names.join(runs, "run").select("name", "is_host", F.explode("words").alias("word")), "address-words")

    hosts = tokens.where("is_host")
    labels = hosts.groupBy("name").agg(F.max(F.col("word").isin(*unwanted)).alias("bad"))
    seen = stored(hosts.join(labels, "name").groupBy("word").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")), "evidence")
    total = seen.agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")).first()
    share = labels.agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).first()
    listed = spark.createDataFrame([(w, 1, 0) for w in sorted(set(unwanted))], "word string, bad bigint, good bigint")  # for those only paths have
    seen = seen.unionByName(listed).groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    common = SMOOTHING * (F.col("bad") + F.col("good")) / (total.bad + total.good + 1)
    odds = F.log((F.col("bad") + common) / (total.bad + SMOOTHING)) - F.log((F.col("good") + common) / (total.good + SMOOTHING))
    scored = tokens.join(seen.select("word", odds.alias("odds")), "word", "left")  # words of paths alone tell nothing
    scores = stored(scored.groupBy("name").agg(F.sum(F.coalesce("odds", F.lit(0.0))).alias("score")), "address-scores")

    judged = urls.join(scores.toDF("host", "host_score"), "host", "left").join(scores.toDF("path_words", "path_score"), "path_words", "left")
    score = F.lit(math.log((share.bad + 1) / (share.good + 1))) + F.coalesce("host_score", F.lit(0.0)) + F.coalesce("path_score", F.lit(0.0))
    judged = judged.withColumn("block_score", F.round(score, 9)).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for verdict, rule in rules for x in (rule, verdict)]) if rules else F.create_map().cast("map<string,string>")
    own = F.when((F.col("block_score") > 0) & (F.col("host") != ""), "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce(verdicts[F.col("rule")], own).alias("verdict"), "block_score")


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page by its address."""
    return filter_urls(read_table(spark, base, "pages"))
