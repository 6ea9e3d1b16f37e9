"""Encoding in pieces against the tokenizers library on whole texts. All texts are made up."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from cellframe.llm.bpe import ByteBpe, decode_ids, encode_texts

ODD = ["", " ", "\n\n\n", "a", "don't'll  we  \n\n go", "x" * 900, "ab" * 700, " " * 500 + "z", "\t\n" * 300 + "end", "日本語" * 200, "é́🙂" * 90,
       "http://a.b/c?d=" + "e1F" * 300, "Text <|endoftext|>" + "<|endoftext|>q" * 40, "='s" * 200, "word " * 400, "  " * 100 + "n", "1234567890" * 80]


@pytest.fixture(scope="module")
def path() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def bpe(path) -> ByteBpe:
    return ByteBpe(Path(path).read_text())


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


def _mixed(n: int) -> list[str]:
    chance = random.Random(n)
    parts = ["the", " ", "  ", "\n", "'", "s", "re", "a", "é", "日", "🙂", "9", "--", "<|endoftext|>", "aaaa", "\t", " ", "ing", "\x1c", "\x85", "."]
    return ["".join(chance.choices(parts, k=chance.randrange(1, 80))) for _ in range(n)]


def test_joined_halves_equal_the_whole(bpe):
    chance = random.Random(4)
    for alphabet in ("a", "ab", "theing", "=-", "aé日"):
        for _ in range(150):
            text = "".join(chance.choices(alphabet, k=chance.randrange(2, 120))).encode()
            cuts = sorted(chance.sample(range(1, len(text)), min(3, len(text) - 1)))
            parts = [bpe.merge(text[a:b]) for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]
            assert bpe.join_all(parts).tolist() == bpe.merge(text).tolist()


def test_pieces_cover_the_text(bpe):
    for text in ODD + _mixed(300):
        assert "".join(x for _, x in bpe.pieces(text, 7)) == text


def test_whole_texts_equal_the_library(spark, path, library):
    texts = [None, *ODD, *ODD[5:9], *_mixed(400)]
    table = spark.createDataFrame([(i if i else None, t, 0, "clash") for i, t in enumerate(texts)], "doc_id int, text string, ids int, kind string")
    want = {i if i else None: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    for long in (1 << 16, 9):
        encoded = encode_texts(table, path, long=long, piece=7)
        rows = decode_ids(encoded, path).collect()
        assert {x.doc_id: x.ids for x in rows} == want and len(rows) == len(texts)
        assert all(x.decoded == (texts[x.doc_id or 0] or "") for x in rows)
    assert encode_texts(table.limit(0), path).count() == 0


def test_decoding_equals_the_library(bpe, library):
    chance = random.Random(6)
    for _ in range(300):  # most of these are no valid text
        ids = [chance.randrange(50257) for _ in range(20)]
        assert bpe.decode(ids) == library.decode(ids, skip_special_tokens=False)
