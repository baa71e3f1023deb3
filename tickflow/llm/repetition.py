"""Quality rules on repeated passages inside a text, found with suffix arrays.

Each text's words are sorted by their suffixes.  Neighbours in that order share a
longest common prefix, and an interval of neighbours that share at least n words is
a repeated substring of n words that no longer one contains at all its places.  A
word is repeated if such a substring, first occurrence included, covers it.

The texts of a slice are sorted together, with the text as the first sorting key.
A null or empty text has no words, no repeats and no lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.texts import SPACED, flat_bytes, segment_sums, split_words, unused_name, with_text_result

MEASURES = T.StructType([T.StructField(name, T.LongType()) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat")])

#: Bytes of text sorted together; the suffixes and their ranks take some fifty times as much.
SORTED_BYTES = 2 << 20

_SYMBOL, _BLANK, _INNER = 1, 2, 4
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b"#*$%&|<>")] = _SYMBOL
_KINDS[[0x20, *range(0x09, 0x0E)]] = _BLANK
_KINDS[0x80:0xC0] = _INNER  # later bytes of a character


def repeat_lengths(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word, the longest passage that starts there and occurs elsewhere in its text, in words.

    The suffixes are sorted by their first 1, 2, 4, ... words.  Only those that
    still share a place are sorted again.  The ranks of every step are kept; from
    them the common prefix of two neighbours is read off in binary.
    """
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    text_end = np.repeat(bounds[1:], np.diff(bounds))
    key = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * (int(codes.max()) + 1) + codes
    order = np.argsort(key, kind="stable")
    rank = np.empty(n, np.int32)
    tied, heads = _rank(key[order], order, np.arange(n), rank)
    ranks, step = [rank.copy()], 1
    while len(tied):
        follow = tied + step
        after = np.where(follow < text_end[tied], rank[np.minimum(follow, n - 1)].astype(np.int64) + 1, 0)
        key = heads.astype(np.int64) * (n + 1) + after
        turn = np.argsort(key, kind="stable")
        slots = np.flatnonzero(np.r_[True, heads[1:] != heads[:-1]])
        places = heads + np.arange(len(heads)) - np.repeat(slots, np.diff(np.r_[slots, len(heads)]))
        order[places] = tied[turn]
        tied, heads = _rank(key[turn], tied[turn], places, rank)
        step *= 2
        if len(tied):
            ranks.append(rank.copy())
    above, below = order[:-1], order[1:]
    pairs = np.flatnonzero(ranks[0][above] == ranks[0][below])
    above, below = above[pairs], below[pairs]
    common = np.zeros(len(pairs), np.int64)
    for k in reversed(range(len(ranks))):
        a, b = above + common, below + common
        inside = (a < text_end[above]) & (b < text_end[below])
        same = inside & (ranks[k][np.minimum(a, n - 1)] == ranks[k][np.minimum(b, n - 1)])
        common += same.astype(np.int64) << k
    longest = np.zeros(n, np.int64)
    longest[above] = common
    longest[below] = np.maximum(longest[below], common)
    return longest


def _rank(keys: np.ndarray, suffixes: np.ndarray, places: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank sorted ``suffixes`` by the first place of their key; return those whose key isn't unique, with ranks."""
    new = np.r_[True, keys[1:] != keys[:-1]]
    heads = places[np.flatnonzero(new)[np.cumsum(new) - 1]]
    rank[suffixes] = heads
    tied = ~(new & np.r_[new[1:], True])
    return suffixes[tied], heads[tied]


def covered(longest: np.ndarray, bounds: np.ndarray, least: int) -> np.ndarray:
    """Words of each text that lie in repeated passages of at least ``least`` words."""
    starts = np.flatnonzero(longest >= least)
    edges = np.bincount(starts, minlength=len(longest) + 1) - np.bincount(
        starts + longest[starts], minlength=len(longest) + 1)
    return segment_sums(np.cumsum(edges)[:-1] > 0, bounds)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each text that have a word and equal an earlier line."""
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)):
        if text and text.count(b"\n"):
            lines = [line for line in text.split(b"\n") if line.strip()]
            counts[i] = len(lines) - len(set(lines))
    return counts


def measure_texts(texts: pa.Array, least: int) -> list[np.ndarray]:
    """The columns of ``MEASURES``; covered words count from repeats of ``least`` words."""
    words = split_words(texts, SPACED)
    whole, ends = flat_bytes(texts)
    kinds = _KINDS[np.frombuffer(whole, np.uint8)]
    longest = repeat_lengths(words.codes, words.bounds)
    filled = np.diff(words.bounds) > 0
    most = np.zeros(len(texts), np.int64)
    if filled.any():
        most[filled] = np.maximum.reduceat(longest, words.bounds[:-1][filled])
    return [np.diff(words.bounds), segment_sums(kinds < _BLANK, ends), segment_sums(kinds == _SYMBOL, ends),
            repeated_lines(texts), covered(longest, words.bounds, 3), covered(longest, words.bounds, least), most]


def with_repetition(docs: DataFrame, least: int = 10, into: str = "repetition", text: str = "text") -> DataFrame:
    """Append a struct of each text's ``MEASURES``; passages count as covering from ``least`` words."""
    return with_text_result(docs, lambda texts: measure_texts(texts, least), MEASURES, into, text, SORTED_BYTES)


def base_failed(measures: Column, least_words: int = 50, repeat_percent: int = 50) -> Column:
    """True for texts that are too short, or whose repeated three-word windows cover too much of them."""
    n = measures["n_words"]
    return (n < least_words) | (100 * measures["n_repeat_words"] > repeat_percent * n)


def acceptable(measures: Column, covered_percent: int = 30, longest: int = 50) -> Column:
    """True where repeated passages cover no more than a share of the text and none is too long."""
    return ((100 * measures["n_covered_words"] <= covered_percent * measures["n_words"])
            & (measures["longest_repeat"] <= longest))


def drop_repetitive(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass both the base rules and the rules on repeated passages."""
    into = unused_name(docs, "repetition")
    measured = with_repetition(docs, into=into, text=text)
    return measured.where(~base_failed(F.col(into)) & acceptable(F.col(into))).select(*docs.columns)
