"""Benchmark passages in documents, found by Wu-Manber multi-pattern search.

The patterns are runs of consecutive words ("windows") of the benchmark's items.
The search looks at the pair of words where a window could end.  A table tells for
each pair how far the next possible end is away, so most positions are never looked
at.  Where a window may end, the pair picks the bucket of windows ending in it, and
these are compared with the text word by word.  Many places are searched side by
side, which turns the search into array operations.

Words are runs of ASCII letters and digits and of all characters outside ASCII, with
A-Z lowered.  Null and empty texts have no words; items without words are ignored;
items with the same id count as one, and a null id is written as an empty string.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.texts import ALNUM_LOWER, split_words, unused_name, with_text_result

HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("places", T.ArrayType(T.LongType())),
    T.StructField("items", T.ArrayType(T.StringType()))])

PAIR_BITS = 20
#: Words that one search position covers before the next one's part begins.
LANE = 192


class Windows(NamedTuple):
    """Distinct windows of one length, sorted by the pair they end in, with tables to search for them."""

    words: np.ndarray     # one row for each window, of vocabulary numbers from 1
    items: list           # for each window the ids of its items
    pair: np.ndarray      # hash of each window's last two words
    shift: np.ndarray     # for each hash of a pair, the words to go on; 0 where a window may end


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring words."""
    mixed = (first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def build_windows(items: list[tuple[str, np.ndarray]], size: int) -> list[Windows]:
    """Search tables for every run of ``size`` words of the items; shorter items are one window each."""
    found: dict[int, dict[bytes, set]] = {}
    for item, words in items:
        n = min(size, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            found.setdefault(n, {}).setdefault(words[i:i + n].astype(np.int32).tobytes(), set()).add(item)
    tables = []
    for n, windows in found.items():
        words = np.frombuffer(b"".join(windows), np.int32).reshape(-1, n)
        padded = np.hstack([np.zeros((len(words), 1), np.int32), words]) if n == 1 else words
        pair = pair_hash(padded[:, -2] * (n > 1), padded[:, -1])
        order = np.argsort(pair, kind="stable")
        shift = np.full(1 << PAIR_BITS, max(n - 1, 1), np.uint8 if n < 256 else np.int64)
        for i in range(1, n):
            np.minimum.at(shift, pair_hash(words[:, i - 1], words[:, i]), n - 1 - i)
        shift[pair] = 0
        ids = list(windows.values())
        tables.append(Windows(words[order], [ids[i] for i in order], pair[order], shift))
    return tables


def find_windows(words: np.ndarray, windows: Windows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``words`` where windows end, with the windows' numbers.

    ``words`` are vocabulary numbers; 0 stands for any other word and between texts.
    """
    n = windows.words.shape[1]
    at = np.arange(n - 1, len(words), LANE)
    stop, maybe = np.minimum(at + LANE, len(words)), []
    while len(at):
        before = words[at - 1] if n > 1 else np.zeros(len(at), words.dtype)
        pair = pair_hash(before, words[at])
        step = windows.shift[pair].astype(np.int64)
        maybe.append(np.stack([at, pair])[:, step == 0])
        at = at + np.maximum(step, 1)
        at, stop = at[at < stop], stop[at < stop]
    if not maybe:
        return
    at, pair = np.concatenate(maybe, axis=1)
    first = np.searchsorted(windows.pair, pair)
    many = np.searchsorted(windows.pair, pair, "right") - first
    ends = np.cumsum(many)
    start = 0
    while start < len(at):  # compare about a million windows at a time
        stop_at = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + (1 << 20), "right")))
        m = many[start:stop_at]
        place = np.repeat(at[start:stop_at], m)
        window = np.repeat(first[start:stop_at], m) + np.arange(m.sum()) - np.repeat(np.cumsum(m) - m, m)
        for i in range(n):  # direct comparison, backwards from the end
            same = words[place - i] == windows.words[window, n - 1 - i]
            place, window = place[same], window[same]
        yield place, window
        start = stop_at


def search_texts(texts: pa.Array, vocabulary: pa.Array, tables: list[Windows]) -> list:
    """The columns of ``HITS``: number of words, numbers of the words hit, and items found."""
    words = split_words(texts, ALNUM_LOWER)
    known = pc.index_in(words.vocabulary, value_set=vocabulary).fill_null(-1).to_numpy() + 1
    gaps = words.bounds[:-1] + np.arange(len(texts))  # a 0 before each text keeps texts apart
    line = np.insert(known[words.codes], words.bounds[:-1], 0)
    edges, items = np.zeros(len(line) + 1, np.int64), {}
    for table in tables:
        for place, window in find_windows(line, table):
            np.add.at(edges, place - table.words.shape[1] + 1, 1)
            np.add.at(edges, place + 1, -1)
            row = np.searchsorted(gaps, place, "right") - 1
            for r, w in np.unique(np.stack([row, window]), axis=1).T.tolist():
                items.setdefault(r, set()).update(table.items[w])
    places = np.flatnonzero(np.cumsum(edges) > 0)
    row = np.searchsorted(gaps, places, "right") - 1
    return [np.diff(words.bounds),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()),
                                     pa.array(places - gaps[row] - 1)),
            pa.array([sorted(items.get(i, ())) for i in range(len(texts))], pa.list_(pa.string()))]


def item_blocks(benchmark: DataFrame, block_bytes: int, item_id: str, text: str) -> Iterator[DataFrame]:
    """Cut the benchmark into blocks of at most ``block_bytes`` of text (or one item)."""
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    dealt = items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    for i in range(blocks):
        yield dealt.where(F.col("block") == i)


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = 13, block_bytes: int = 32 << 20,
                        into: str = "hits", text: str = "text",
                        item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Append a struct of the benchmark windows' hits in each text: see ``HITS``.

    Each task holds the windows of one block of the benchmark.  A benchmark beyond
    ``block_bytes`` is searched for block by block in the same pass over the documents.
    """
    first = None
    for block in item_blocks(benchmark, block_bytes, item_id, item_text):
        got = block.select("item", "text").toArrow().combine_chunks()
        words = split_words(pa.chunked_array(got["text"]).combine_chunks(), ALNUM_LOWER)
        parts = [words.codes[a:b] + 1 for a, b in zip(words.bounds, words.bounds[1:])]
        tables = build_windows(list(zip(got["item"].to_pylist(), parts)), size)
        shared = docs.sparkSession.sparkContext.broadcast((words.vocabulary, tables))
        name = into if first is None else unused_name(docs, "more")
        docs = with_text_result(docs, lambda texts, b=shared: search_texts(texts, *b.value), HITS, name, text)
        if first is not None:
            a, b = F.col(first), F.col(name)
            docs = docs.withColumn(first, F.struct(
                a["n_words"].alias("n_words"), F.array_sort(F.array_union(a["places"], b["places"])).alias("places"),
                F.array_sort(F.array_union(a["items"], b["items"])).alias("items"))).drop(name)
        first = into
    return docs


def contaminated(hits: Column, percent: int = 5) -> Column:
    """True where benchmark windows cover at least ``percent`` of the words, and at least one."""
    n_hit = F.size(hits["places"])
    return (n_hit > 0) & (100 * n_hit >= percent * hits["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that benchmark passages do not cover to a notable share."""
    into = unused_name(docs, "hits")
    return (with_benchmark_hits(docs, benchmark, into=into, text=text)
            .where(~contaminated(F.col(into))).select(*docs.columns))
