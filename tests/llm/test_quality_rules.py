"""Quality counts against plain Python, and verdicts that don't depend on how the input is split. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from cellframe.llm.quality_rules import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_counts_and_verdicts(spark):
    chance = random.Random(5)
    parts = ["foo", "bar", "é日", " ", " ", "\n", "\n", "\n\n", "\r\n", "\t", "#x", "a b c", "<|>"]
    texts = [None, "", "\n", "\n\n\n", "\nfoo bar\nfoo bar", "foo\nfoo\n", "foo\n", "\n foo", " \nfoo\n\n \nfoo"]
    texts += ["".join(chance.choices(parts, k=chance.randrange(60))) for _ in range(300)]
    words = ["".join(chance.choices("abcdefg", k=4)) for _ in range(300)]
    texts += [" ".join(chance.choices(words, weights=range(300), k=100)) for _ in range(200)]
    table = spark.createDataFrame([(i, t, "xy"[i % 2]) for i, t in enumerate(texts)], "doc_id int, text string, lang string").repartition(3).cache()
    found = judge_quality(table).collect()
    assert {x.doc_id: tuple(x)[1:7] for x in found} == {i: _counts(t) for i, t in enumerate(texts)}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert sorted(judge_quality(table).collect()) == sorted(found)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
