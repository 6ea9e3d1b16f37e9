"""Suffix arrays by induced sorting and their permuted common prefixes, as whole-bucket array operations.

The suffixes that start at a leftmost-smaller place are sorted first; all others follow from them in two linear scans.
A scan handles one bucket (one first symbol) at a time: what a bucket's suffixes induce goes to later buckets in scan
order, or back to the same one when a symbol repeats.
"""

from __future__ import annotations

import numpy as np

from cellframe.llm.hashing import SpanHash, mix


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last one is."""
    n = len(text)
    differs = np.flatnonzero(text[:-1] != text[1:])
    following = differs[np.minimum(np.searchsorted(differs, np.arange(n)), len(differs) - 1)]
    out = text[following] < text[np.minimum(following + 1, n - 1)]
    out[-1] = True
    return out


def _dealt(found: np.ndarray, text: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append suffixes to the buckets of their first symbols, in order."""
    symbols = text[found]
    order = np.argsort(symbols, kind="stable")
    found, symbols = found[order], symbols[order]
    begin = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
    for a, b in zip(begin, np.append(begin[1:], len(found)), strict=True):
        buckets[symbols[a]].append(found[a:b])


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: list[np.ndarray]) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones of each bucket in order."""
    none = np.zeros(0, np.int64)
    size = len(seeds)
    larger_part, smaller_part = ([[] for _ in range(size)] for _ in range(2))
    smaller_part[0] = [np.array([len(text) - 1])]
    for parts, want, symbols in ((larger_part, False, range(size)), (smaller_part, True, range(size - 1, -1, -1))):
        for c in symbols:
            done, waiting, parts[c] = [], parts[c], []
            while waiting:  # once more for each repetition of the symbol
                wave = np.concatenate(waiting)
                done.append(wave)
                before = wave[wave > 0] - 1
                before = before[smaller[before] == want]
                same = text[before] == c
                waiting = [before[same]] if same.any() else []
                if not same.all():
                    _dealt(before[~same], text, parts)
            # the other part of the bucket comes later in this scan
            rest = (seeds[c] if not want else larger_part[c][::-1])
            before = rest[rest > 0] - 1
            before = before[smaller[before] == want]
            if len(before):
                _dealt(before, text, parts)
            parts[c] = np.concatenate(done) if done else none
    ends = [np.concatenate([a, b[::-1]]) for a, b in zip(larger_part, smaller_part, strict=True)]
    return np.concatenate(ends)


def _rank_order(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a string of many different names by at least their first ``depth`` names."""
    n, have, rank = len(names), 1, names.astype(np.int64) + 1
    while True:
        if int(rank.max()) == n or have >= depth:
            return np.argsort(rank, kind="stable")
        later = np.zeros(n, np.int64)
        later[: n - have] = rank[have:]
        key = rank * (n + 1) + later
        order = np.argsort(key)
        key = key[order]
        rank[order] = np.cumsum(np.append(True, key[1:] != key[:-1]))
        have *= 2


def suffix_array(text: np.ndarray, symbols: int, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by at least their first ``depth`` symbols.

    ``text`` holds integers from 0 to ``symbols`` - 1 and ends with the only 0.
    """
    if len(text) == 1:
        return np.zeros(1, np.int64)
    smaller = _smaller_than_next(text)
    seeds = np.flatnonzero(smaller & ~np.append(True, smaller[:-1]))
    if len(seeds) < 2:
        return _induce(text, smaller, _in_buckets(seeds, text, symbols))
    # sort the strings between leftmost-smaller places by one induction, and name them in order
    order = _induce(text, smaller, _in_buckets(seeds, text, symbols))
    number = np.full(len(text), -1, np.int64)
    number[seeds] = np.arange(len(seeds))
    order = number[order]
    order = order[order >= 0]
    ends = np.append(seeds[1:] + 1, len(text))
    content = SpanHash(mix(np.arange(symbols, dtype=np.uint64))[text]).of(seeds, ends)[order]
    names = np.empty(len(seeds), np.int64)
    names[order] = np.cumsum(np.append(False, content[1:] != content[:-1]))
    # two leftmost-smaller places are at least two symbols apart
    seeds = seeds[_rank_order(names, depth // 2 + 1)]
    return _induce(text, smaller, _in_buckets(seeds, text, symbols))


def _in_buckets(suffixes: np.ndarray, text: np.ndarray, symbols: int) -> list[np.ndarray]:
    order = np.argsort(text[suffixes], kind="stable")
    suffixes = suffixes[order]
    return np.split(suffixes, np.searchsorted(text[suffixes], np.arange(1, symbols)))


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, enough: int) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, in text order: the one before it in the suffix array, and how much the two have in common.

    ``order`` must be complete: suffixes that agree in any number of symbols must still be sorted by the rest.
    Common prefixes are exact up to ``enough`` symbols; longer ones count as that, those below half of it as 0. From
    one place to the next the common prefix shrinks by one unless the symbols before differ, so only such places, and
    each ``enough``-th one, are measured, by bisection on hashes.
    """
    n, half = len(text), max(enough // 2, 1)
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = n - 1
    fresh = np.arange(n) % enough == 0
    fresh[1:] |= (before[1:] == 0) | (text[:-1] != text[before[1:] - 1])
    at = np.flatnonzero(fresh)
    common = np.zeros(len(at), np.int64)
    spans = SpanHash(mix(np.arange(int(text.max()) + 1, dtype=np.uint64))[text])
    if n >= half:
        start = spans.every(half)
        both = np.flatnonzero(np.maximum(at, before[at]) <= n - half)
        common[both[start[at[both]] == start[before[at[both]]]]] = half
    long = np.flatnonzero(common)
    step = 1 << (2 * enough).bit_length()
    while step and len(long):
        a, b = at[long] + common[long], before[at[long]] + common[long]
        fits = np.flatnonzero(np.maximum(a, b) + step <= n)
        a, b = a[fits], b[fits]
        common[long[fits[spans.of(a, a + step) == spans.of(b, b + step)]]] += step
        step >>= 1
    since = np.cumsum(fresh) - 1
    common = common[since] - (np.arange(n) - at[since])
    return before, np.where(common < half, 0, np.minimum(common, enough))
