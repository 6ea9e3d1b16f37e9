"""The training-data operators against brute force, hand-made cases and held-out labels. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellframe.llm import repeats
from cellframe.llm.byte_string_dedup import remove_repeated_strings, repeated_starts
from cellframe.llm import decontamination
from cellframe.llm.decontamination import find_leaks
from cellframe.llm.language import identify_languages
from cellframe.llm.mixing import mix_sources
from cellframe.llm.ordinal import grade_documents
from cellframe.llm.quality_rules import judge_quality
from cellframe.llm.suffix_array import permuted_common_prefixes, suffix_array
from cellframe.llm.url_filter import filter_urls, segment, word_counts
from cellframe.llm.word_window_dedup import remove_repeated_windows
from cellframe.llm.wrappers import extract_main_text
from cellframe.operators.components import components
from corpus_pipeline import one_of_each_group, without_benchmarks, without_repeated_strings

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, digest int"


def _texts() -> list[str | None]:
    chance = random.Random(3)
    fresh = lambda n: " ".join("".join(chance.choices("abcdefghié", k=5)) for _ in range(n))
    shared, base = fresh(60), fresh(150)
    near = base.split()
    near[70] = "changed"
    return [None, "", " \n\t ", "two words", "two words", base, base, " ".join(near), fresh(80) + " " + shared, shared + "\n" + fresh(90),
            "na " * 300, "x" * 700, fresh(3000), shared + " " + shared, "Two WORDS"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "ab"[i % 2] if i % 5 else None, 0, "clash", 1) for i, t in enumerate(_texts())]
    rows += [(None, "null id " * 30, None, None, None, None, None), rows[5]]  # a null id and a repeated row
    return spark.createDataFrame(rows, SCHEMA)


def _uncovered(sequences: dict, width: int) -> dict:
    seen = Counter(tuple(s[i : i + width]) for s in sequences.values() for i in range(len(s) - width + 1))
    out = {}
    for k, s in sequences.items():
        gone = [False] * len(s)
        for i in range(len(s) - width + 1):
            if seen[tuple(s[i : i + width])] > 1:
                gone[i : i + width] = [True] * width
        out[k] = [x for x, g in zip(s, gone, strict=True) if not g]
    return out


@pytest.mark.parametrize("crowd", [2000, 1])
def test_repeated_strings_and_windows_match_brute_force(docs, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rows = [(i, r.doc_id, (r.text or "").encode()) for i, r in enumerate(docs.collect())]
    expected = _uncovered({i: t for i, _, t in rows}, 200)
    found = sorted((r.doc_id or -1, r.n_bytes, r.kept_sha256) for r in remove_repeated_strings(docs).collect())
    assert found == sorted((d or -1, len(t), hashlib.sha256(bytes(expected[i])).hexdigest()) for i, d, t in rows)
    expected = _uncovered({i: t.split() for i, _, t in rows}, 35)
    found = sorted((r.doc_id or -1, r.n_removed, r.kept_sha256) for r in remove_repeated_windows(docs).collect())
    assert found == sorted((d or -1, len(t.split()) - len(expected[i]), hashlib.sha256(b" ".join(expected[i])).hexdigest()) for i, d, t in rows)


def test_suffix_arrays_match_sorting():
    chance = random.Random(1)
    for size in range(0, 60, 3):
        text = [chance.randint(1, 3) for _ in range(size)] + [0]
        order = suffix_array(np.array(text, np.uint16), 4, 1000)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        before, common = permuted_common_prefixes(np.array(text, np.uint16), order, 5)
        for a, b in zip(order, order[1:], strict=False):
            n = next(k for k in range(len(text)) if b + k >= len(text) or a + k >= len(text) or text[a + k] != text[b + k])
            assert before[b] == a and common[b] == (min(n, 5) if n >= 2 else 0)


def test_long_repeats_that_part_late():
    for seed in range(40):
        chance = random.Random(seed)
        words = ["".join(chance.choices("abcdefgh", k=chance.randint(1, 8))) for _ in range(30)]
        fresh = lambda n: " ".join(chance.choices(words, k=n)).encode()
        base, strings = fresh(400), []
        for _ in range(4):
            at = chance.randrange(len(base) - 300)
            strings.append(fresh(chance.randint(0, 60)) + base[at : at + chance.randint(190, 900)] + fresh(chance.randint(0, 60)))
        seen = Counter(s[i : i + 200] for s in strings for i in range(len(s) - 199))
        want = [[i for i in range(len(s) - 199) if seen[s[i : i + 200]] > 1] for s in strings]
        assert [x.tolist() for x in repeated_starts(strings, 200)] == want


def test_components_of_a_path(spark):
    edges = spark.range(1, 40).selectExpr("id a", "id - 1 b").unionByName(spark.createDataFrame([(90, 91), (7, 7)], "a bigint, b bigint"))
    assert Counter(r.component for r in components(edges).collect()) == {0: 40, 90: 2}


def test_quality_counts(spark, docs):
    text = "a b c a b c\n\n#x |\na b c a b c\n" + "word " * 10
    row = judge_quality(spark.createDataFrame([(1, text, "en")], "doc_id bigint, text string, lang string")).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed, row.kept) == (24, 55, 2, 1, 22, True, False)
    assert judge_quality(docs).count() == docs.count()


def test_grades_of_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.1"
    documents, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    grades = labels.selectExpr("doc_id", "CASE WHEN toxic = 1 THEN 0 WHEN quality = 0 THEN 1 ELSE 2 END grade")
    held = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    judged = grade_documents(documents, grades.where(~held), 3).join(grades.where(held), "doc_id")
    kept = {r.grade: r.share for r in judged.groupBy("grade").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[2] > 0.93 and kept[0] < 0.25 and kept[1] < 0.25  # of some 2,900 documents to learn from


def test_mix_reaches_its_targets(docs):
    rows = mix_sources(docs).toPandas()
    assert len(rows) == docs.count() and (rows.taken <= 3 * rows["size"]).all()
    for _, own in rows.groupby("source", dropna=False):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= 1 and own["size"].sum() == own.source_size.iloc[0]
    assert mix_sources(docs).exceptAll(mix_sources(docs)).isEmpty()


def test_leaks_verbatim_and_reworded(spark):
    chance = random.Random(9)
    words = ["".join(chance.choices("abcdefghij", k=6)) for _ in range(2000)]
    items = [chance.sample(words, 30) for _ in range(5)]
    reworded = items[1].copy()
    reworded[3:3], reworded[20] = ["added"], "swapped"
    rows = [(0, " ".join(chance.sample(words, 50) + items[0] + chance.sample(words, 50))), (1, " ".join(reworded).upper() + "!"), (2, None), (3, "")]
    rows += [(i, " ".join(chance.choices(words, k=200))) for i in range(4, 60)]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(9, None)], "item_id bigint, text string")
    found = find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark)
    assert {r.doc_id: r.item_ids for r in found.where("leaked").collect()} == {0: [0], 1: [1]}


def test_leaks_in_most_documents(spark):
    chance = random.Random(4)
    words = ["".join(chance.choices("abcdefghij", k=6)) for _ in range(2000)]
    items = [chance.sample(words, 30) for _ in range(3)]
    copied = " ".join(chance.sample(words, 40) + items[0] + chance.sample(words, 40))
    spread = lambda: " ".join(chance.sample(words, 40) + items[1] + chance.sample(words, 40))
    rows = [(i, [copied, spread(), " ".join(chance.sample(words, 100))][i % 3]) for i in range(150)]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id bigint, text string")
    found = find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark).collect()
    assert {r.doc_id: r.item_ids for r in found} == {i: [[0], [1], []][i % 3] for i in range(150)}


def test_latent_space_is_fitted_on_every_passage(spark, monkeypatch):
    chance, topics = random.Random(3), [[f"{t}{i}" for i in range(8)] for t in "abcde"]
    texts = [" ".join(chance.choices(topics[min(i % 15, 4)], k=decontamination.PASSAGE * 9 + 5)) for i in range(600)]
    items = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(topics)], "item_id bigint, text string")
    known = decontamination.read_benchmark(items, "item_id", "text", None)
    weights = np.linspace(1, 2, len(known.terms))

    def common(words):
        counts = np.array([np.bincount(x, minlength=len(weights)) for x in words])
        unit = counts / np.linalg.norm(counts, axis=1, keepdims=True)
        return unit.T @ unit

    terms = {word: number for own, numbers in zip(topics, known.words, strict=True) for word, number in zip(own, numbers, strict=True)}
    numbers = [[terms[word] for word in text.split()] for text in texts]
    passages = [x[at : at + decontamination.PASSAGE] for x in numbers for at in range(0, len(x), decontamination.PASSAGE)]
    assert len(passages) == 6000
    want = common(passages) + common(known.words) * 0.2 * len(passages) / len(topics)
    monkeypatch.setattr(decontamination, "RANK", 5)
    docs = spark.createDataFrame([(x.encode(),) for x in texts], "text binary").repartition(5)
    found = decontamination.latent_space(known, decontamination.corpus_statistics(docs, known)[2], weights) / weights[:, None]
    leading = np.linalg.svd(want * weights[:, None])[0][:, :5]
    assert np.allclose(found @ found.T, leading @ leading.T, atol=1e-4)


def test_items_without_words_are_never_found(spark):
    documents = spark.createDataFrame([(1, "some words !!!")], "doc_id bigint, text string")
    assert find_leaks(documents, spark.createDataFrame([(1, "!!!")], "item_id bigint, text string")).where("leaked").isEmpty()


def test_stages_tell_documents_of_one_id_apart(spark, tmp_path):
    chance = random.Random(6)
    fresh = lambda n: " ".join("".join(chance.choices("abcdefghij", k=6)) for _ in range(n))
    item, shared = fresh(30), fresh(60)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = lambda rows: sorted(r.text for r in rows.collect())
    for own in (None, 7):
        table = lambda *found, own=own: spark.createDataFrame([(own, x, len(x)) for x in found], "doc_id bigint, text string, n_chars bigint")
        clean, leaked = fresh(80), fresh(40) + " " + item
        assert texts(without_benchmarks(spark, table(clean, leaked), str(tmp_path))) == [clean]
        heads = [fresh(20) for _ in range(3)]
        cut = texts(without_repeated_strings(spark, table(clean, *(f"{x} {shared}" for x in heads)), ""))
        assert [x.strip() for x in cut] == sorted([clean, *heads])
        assert texts(one_of_each_group(spark, table(clean, clean, shared, shared + " more"), "")) in (sorted([clean, shared]), sorted([clean, shared + " more"]))


def _pages(spark):
    body = "<header>Site</header><nav>menu</nav><article><h1>T &amp; U</h1><p>One <b>bo</b>ld\n text<p>two {}</article><div class=comments>nice</div><footer>f"
    rows = [(i, f"http://News.example.org/en/{i}", f"<html lang=en>{body.format(i)}") for i in range(4)]
    rows += [(4, None, None), (5, "no address", ""), (6, "https://cheap-casino.example.org?x", "<p>plain"), (7, "http://a.b.net/fr/x#y", "<script>x")]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def test_page_texts(spark):
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(_pages(spark)).collect()}
    assert found[2] == ("T & U One bold text two 2", 25) and found[6] == ("plain", 5) and found[4] == found[5] == found[7] == ("", 0)


def test_text_of_deep_pages(spark):
    deep = "<div>" * 80 + "deep<nav>menu</nav><div class=share>share</div>" + "</div>" * 80
    page = f"<div><article><p>first</p>{deep}<p>last</p></article></div><footer>f</footer>"
    found = extract_main_text(spark.createDataFrame([(1, "http://a.org/", page)], "page_id bigint, url string, html string"))
    assert found.first().text == "first deep last"


def _texts_of(spark, *pages: str) -> list[str]:
    rows = [(i, f"http://site.org/{i}", x) for i, x in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_text_shared_by_a_host_is_left_out(spark):
    # made-up pages with their menu and copyright line in plain elements; the number of paragraphs differs
    page = "<body><div>Home News</div><div><h2>Title {0}</h2>{1}</div><div>All rights reserved</div></body>"
    pages = [page.format(i, "".join(f"<p>part {i} {n}</p>" for n in range(i))) for i in range(6)]
    assert _texts_of(spark, *pages) == [" ".join([f"Title {i}", *(f"part {i} {n}" for n in range(i))]) for i in range(6)]
    assert _texts_of(spark, pages[2]) == ["Home News Title 2 part 2 0 part 2 1 All rights reserved"]  # nothing to compare with
    assert set(_texts_of(spark, pages[2], pages[2])) == {"Home News Title 2 part 2 0 part 2 1 All rights reserved"}


def test_marked_articles_stay_whole(spark):
    # made-up pages: two copies of an article, and comments marked as articles
    page = "<article><h1>One</h1><p>shared</p></article><article class='comment'>nice {0}</article><div>Ad {0}</div>"
    assert _texts_of(spark, page.format(1), page.format(2)) == ["One shared"] * 2
    assert _texts_of(spark, "<nav>menu</nav><div class='search results'>found it</div>") == ["found it"]


def test_repeated_pages_and_clashing_columns(spark):
    rows = [(1, "http://a.org/", "<p>one", "x", 1), (1, "http://a.org/", "<p>one", "y", 2), (2, None, "<p>" + "long " * 50_000, None, None)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string, host int"))
    assert sorted((r.page_id, r.n_chars) for r in found.collect()) == [(1, 3), (1, 3), (2, 249_999)]


def test_url_words_count_over_all_batches(spark):
    # made-up pages; each word stands twice on a page, and each page is a batch of its own
    rows = [(i, "http://better-homes.org/" if i else "http://betterhomes.org/", "better homes better homes") for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(8, "page_id")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        assert {r.word: r.n for r in word_counts(pages, "html").collect()} == {"better": 16, "homes": 16}
        assert {r.verdict for r in filter_urls(pages).collect()} == {"allow"}
        long = spark.createDataFrame([(9, f"http://{'better' * 40}casino.org/", "")], pages.schema)
        assert {r.page_id: r.verdict for r in filter_urls(pages.unionByName(long)).collect()}[9] == "block"
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_url_verdicts(spark):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(_pages(spark)).collect()}
    assert found[0] == ("news.example.org", "/en/0", None, "allow") and found[7] == ("a.b.net", "/fr/x", "net/fr/", "block")
    assert found[6] == ("cheap-casino.example.org", "", None, "block") and found[4] == found[5] == ("", "", None, "allow")
    assert segment("newsofday", {"news": 1.4, "of": 0.8, "day": 1.7, "new": 1.9}, 4) == ["news", "of", "day"]


def test_innocent_names_that_hold_unwanted_words(spark):
    # made-up addresses; the pages use only some of the words
    names = ["alphabet", "diabetes", "leads", "free-bets", "mycasinohome", "bets", "best-home"]
    rows = [(i, f"http://{x}.org/", "alpha home my best le dia " * 3) for i, x in enumerate(names)]
    rows += [(9, None, None)]
    found = filter_urls(spark.createDataFrame(rows, "page_id bigint, url string, html string")).where("verdict = 'block'").collect()
    assert sorted(r.page_id for r in found) == [3, 4, 5]


def test_page_languages(spark, sf):
    pages, documents = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("pages", "documents"))
    found = identify_languages(pages, documents)
    assert found.count() == pages.count() and found.where("lang = declared").count() > 0.95 * pages.count()
