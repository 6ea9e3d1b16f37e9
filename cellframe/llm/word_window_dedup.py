"""Removes the word windows that occur more than once in a corpus, found with a count-min prefilter.

A first pass counts the anchors of all windows in a merged sketch, which can only overestimate; a second pass groups
exactly the windows that the sketch leaves. Windows are judged on the input: all copies go, the first included.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cellframe.llm import repeats
from cellframe.llm.hashing import SpanHash, Texts, words_of
from cellframe.sources.tables import read_table


def _elements(texts: Texts) -> repeats.Elements:
    words = words_of(texts)
    return repeats.Elements(words.hashes, words.bounds)


def _window_hashes(payload: bytes) -> np.ndarray:
    return np.frombuffer(payload, np.uint64)


def _repeated_windows(payloads: list[bytes], copies: np.ndarray) -> list[np.ndarray]:
    """Group the windows of some stretches exactly; equal windows are always in the same call."""
    sizes = np.array([len(x) // 8 for x in payloads], np.int64)
    windows = np.frombuffer(b"".join(payloads), np.uint64)
    _, group = np.unique(windows, return_inverse=True)
    repeated = np.bincount(group, np.repeat(copies, sizes))[group] > 1 if len(windows) else np.zeros(0, bool)
    return [np.flatnonzero(x) for x in np.split(repeated, np.cumsum(sizes)[:-1])] if payloads else []


def remove_repeated_windows(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35, gram: int = 8
) -> DataFrame:
    """Per document: its id, n_words, n_removed and kept_sha256, the digest of the kept words joined by one space.

    Words are runs of anything but ASCII white space, compared as they are. A word goes if any window of ``window``
    words that covers it also starts elsewhere, in the same document or another. Null and empty texts, and texts
    shorter than a window, keep all they have; repeated rows count as copies of each other; other columns are ignored.
    """

    def content(texts: Texts, elements: repeats.Elements, first: np.ndarray, count: np.ndarray) -> list[bytes]:
        spans = SpanHash(elements.values)
        every = spans.every(window)
        return [every[a : a + n].tobytes() for a, n in zip(first.tolist(), count.tolist(), strict=True)]

    method = repeats.Method(window, gram, 6, _elements, content)
    docs = repeats.identified(documents, id_col, text_col)
    stretches = repeats.candidate_stretches(docs, method)
    covers = repeats.repeated_covers(stretches, window, _window_hashes, _repeated_windows)

    def summary(text: bytes, spans: np.ndarray) -> tuple[int, int, str]:
        words, kept, at = text.split(), [], 0
        for start, end in spans.tolist():
            kept += words[at:start]
            at = end
        kept += words[at:]
        return len(words), len(words) - len(kept), repeats.digest_hex(b" ".join(kept))

    schema = "n_words bigint, n_removed bigint, kept_sha256 string"
    return repeats.remove_covered(docs, stretches, covers, schema, summary).withColumnRenamed("id", id_col)


def repeated_word_windows(spark: SparkSession, base: str) -> DataFrame:
    """Remove passages of 35 words or more that repeat anywhere in the documents."""
    return remove_repeated_windows(read_table(spark, base, "documents"))
