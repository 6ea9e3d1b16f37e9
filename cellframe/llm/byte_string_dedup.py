"""Removes the long byte strings that occur more than once in a corpus, found with suffix arrays.

The candidate strings are dealt to shards by content, so that equal ones meet. Each shard sorts its suffixes by
induction (``suffix_array``); a string of the given length repeats where neighbours in that order have at least so
much in common.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cellframe.llm import repeats
from cellframe.llm.hashing import BYTE_VALUES, Texts
from cellframe.llm.suffix_array import permuted_common_prefixes, suffix_array
from cellframe.sources.tables import read_table


def _elements(texts: Texts) -> repeats.Elements:
    return repeats.Elements(BYTE_VALUES[texts.data], texts.offsets)


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, where substrings of ``length`` bytes start that also start elsewhere in any of them."""
    if not strings:
        return []
    sizes = np.array([len(x) for x in strings], np.int64)
    # one symbol ends each string and another ends the text, below all bytes
    text = np.frombuffer(b"\0".join(strings) + b"\0\0", np.uint8).astype(np.uint16) + 2
    ends = np.cumsum(sizes + 1) - 1
    text[ends] = 1
    text[-1] = 0
    # ordered by all their symbols: what is known of one suffix is carried to the next only if both orders agree
    before, common = permuted_common_prefixes(text, suffix_array(text, 258, len(text)), length)
    inside = np.zeros(len(text), bool)
    starts = ends - sizes
    for a, b in zip(starts.tolist(), (ends - length + 1).tolist(), strict=True):
        inside[a : max(a, b)] = True
    found = np.flatnonzero(inside & (common >= length))
    repeated = np.zeros(len(text), bool)
    repeated[found] = True
    repeated[before[found]] = True
    found = np.flatnonzero(repeated)
    return [x - a for x, a in zip(np.split(found, np.searchsorted(found, starts[1:])), starts, strict=True)]


def remove_repeated_strings(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, gram: int = 32
) -> DataFrame:
    """Per document: its id, n_bytes, n_removed, n_spans, kept_sha256 and the kept text.

    Texts are UTF-8 bytes. A byte goes if any string of ``length`` bytes that covers it also starts elsewhere, in the
    same document or another; strings are judged on the input, so all copies go. ``n_spans`` counts the removed runs.
    ``kept`` joins what remains as text; a character cut in two by a removal is dropped from it, not from the digest.
    Null and empty texts, and those shorter than ``length``, keep all they have; repeated rows count as copies of each
    other; other columns are ignored.
    """

    def content(texts: Texts, elements: repeats.Elements, first: np.ndarray, count: np.ndarray) -> list[bytes]:
        ends = first + count + length - 1
        return [texts.data[a:b].tobytes() for a, b in zip(first.tolist(), ends.tolist(), strict=True)]

    def hashes(payload: bytes) -> np.ndarray:
        return repeats.window_hashes(BYTE_VALUES[np.frombuffer(payload, np.uint8)], length)

    def compare(payloads: list[bytes], copies: np.ndarray) -> list[np.ndarray]:
        return repeated_starts(payloads, length)

    method = repeats.Method(length, gram, 1, _elements, content)
    docs = repeats.identified(documents, id_col, text_col)
    stretches = repeats.candidate_stretches(docs, method)
    covers = repeats.repeated_covers(stretches, length, hashes, compare)

    def summary(text: bytes, spans: np.ndarray) -> tuple[int, int, int, str, str]:
        parts, at = [], 0
        for start, end in spans.tolist():
            parts.append(text[at:start])
            at = end
        kept = b"".join([*parts, text[at:]])
        return len(text), len(text) - len(kept), len(spans), repeats.digest_hex(kept), kept.decode("utf-8", "ignore")

    schema = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept string"
    return repeats.remove_covered(docs, stretches, covers, schema, summary).withColumnRenamed("id", id_col)


def repeated_byte_strings(spark: SparkSession, base: str) -> DataFrame:
    """Remove every string of 200 bytes or more that repeats anywhere in the documents."""
    return remove_repeated_strings(read_table(spark, base, "documents")).drop("kept")
