"""Exact Jaccard join of documents on word shingles, with adaptive multi-match prefixes.

Shingles are ordered from rare to common.  If two documents are similar enough, the
first few shingles of each share one, and each prefix that is longer by k - 1 shares k.
A document whose prefix has common shingles, and so would meet many candidates, gets a
longer prefix and has to match in as many more shingles before it is compared.

1. Documents with the same set of shingles are joined by a hash of the set; one stands
   for all of them from then on.
2. Prefixes are exchanged by shingle.  For shingles of few documents, pairs are counted
   and need as many matches as their prefixes promise.  The documents of more common
   shingles are matched inside a task, which returns a tree of links instead of pairs.
   Those of a shingle beyond even that form one candidate group by linear links.
3. Candidate groups are compared with the same multi-match test and an exact check of the
   whole sets: see :mod:`tickflow.llm.confirm`.

Every link between different sets is kept as a path, so the components are exact.
A document with fewer words than a shingle has one shingle of all its words; a null or
empty text has none and is linked with nothing.  Rows with a null id are left out of the
join and are their own component; rows with the same id count as one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.components import connected_components
from tickflow.llm.confirm import (Rule, confirmed_links, first_of_equals, linked_ids, lists_of, named_components,
                                  prefix_length, set_marks)
from tickflow.llm.texts import SPACED_LOWER, split_words, text_slices, unused_name
from tickflow.session import new_work_dir, ship_package

#: Hash buckets in which shingles are counted to order them; the order changes the cost only.
BUCKET_BITS = 21
#: Shingles of at most FEW documents are counted by pairs, those of at most MANY inside a task.
FEW, MANY = 16, 4000
#: Matches that a prefix may ask for, and the cost of a comparison in postings.
MOST_MATCHES, COMPARISON = 4, 20.0
#: Other documents that even a rare shingle is expected to meet.
LEAST_MET = 0.15


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = split_words(texts, SPACED_LOWER)
    names = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names))[words.codes]
    factor, turn = np.uint64(0x9E3779B97F4A7C15), np.uint64(31)

    def chain(parts: list[np.ndarray]) -> np.ndarray:
        mark = np.full(len(parts[0]), len(parts), np.uint64)
        for part in parts:
            mark = (mark ^ part) * factor
            mark ^= mark >> turn
        return mark

    n = len(hashes)
    whole = chain([hashes[i:n - size + 1 + i] for i in range(size)]) if n >= size else hashes[:0]
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= size:
            yield np.unique(whole[a:b - size + 1])
        else:
            yield chain(list(hashes[a:b, None])) if b > a else hashes[:0]


def order_keys(sets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Shingle hashes as sorted integers that start with the shingle's frequency class."""
    kind = classes[sets >> np.uint64(64 - BUCKET_BITS)].astype(np.uint64)
    return np.sort((kind << np.uint64(56) | sets & np.uint64((1 << 56) - 1)).view(np.int64))


def choose_matches(keys: np.ndarray, percent: int, expected: np.ndarray) -> int:
    """The number of matches to ask for that makes the estimated cost of a document least.

    ``expected`` holds, for each frequency class, the other documents a shingle meets.
    """
    n = len(keys)
    lengths = [prefix_length(n, percent, m) for m in range(1, MOST_MATCHES + 1)]
    lengths = [x for x in lengths if x <= n]
    met = np.cumsum(expected[keys[:lengths[-1]] >> 56])
    return int(np.argmin([x + met[x - 1] * (1 + COMPARISON / (m + 1)) for m, x in enumerate(lengths)])) + 1


def _shingle_classes(summary: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Frequency class of each hash bucket, and the documents that a shingle of each class meets.

    The tasks' counts are added up in two steps, each holding one table at a time.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for counts in batch.column(0):
                total += np.frombuffer(counts.as_py(), np.uint32 if len(counts.as_py()) == 4 << BUCKET_BITS else np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in add(batches):  # one byte for each bucket is all that the driver needs
            total = np.frombuffer(batch.column(0)[0].as_py(), np.int64)
            classes = np.minimum(3 * np.log2(total + 1), 127).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"classes": [classes.tobytes()], "mean": [float(total.mean())]})

    counts = summary.where("counts is not null").select("counts")
    tasks = max(1, math.isqrt(counts.count()))
    classes, mean = (counts.repartition(tasks).mapInArrow(add, "counts binary")
                     .repartition(1).mapInArrow(classify, "classes binary, mean double").first())
    classes, usual = np.frombuffer(classes, np.uint8), mean + 3 * math.sqrt(mean) + 1
    return classes, np.maximum(2 ** (np.arange(128) / 3) - usual, LEAST_MET)


def near_duplicates(docs: DataFrame, rule: Rule = Rule(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row of ``docs``: doc_id, n_shingles, and component_id, the smallest id it is linked to by a path."""
    spark = docs.sparkSession
    ship_package(spark)
    root = new_work_dir(spark, "near-duplicates")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "set_a", "set_b", "counts"]
        total = np.zeros(1 << BUCKET_BITS, np.uint32)
        for batch in batches:
            for rows in text_slices(batch, "text"):
                sets = list(shingle_sets(rows.column("text"), rule.words))
                buckets, counts = np.unique(np.concatenate(sets) >> np.uint64(64 - BUCKET_BITS), return_counts=True)
                total[buckets] += counts.astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *set_marks(sets), pa.nulls(len(sets), pa.binary())], names)
        if total.any():
            yield pa.RecordBatch.from_arrays(
                [*(pa.nulls(1, pa.int64()) for _ in range(4)), pa.array([total.tobytes()], pa.binary())], names)

    schema = "doc_id long, n_shingles long, set_a long, set_b long, counts binary"
    docs.mapInArrow(summarize, schema).write.parquet(f"{root}/summary")
    summary = spark.read.schema(schema).parquet(f"{root}/summary")
    classes, expected = _shingle_classes(summary)
    shared = spark.sparkContext.broadcast((classes, expected))
    rows = summary.where("counts is null").drop("counts")
    same = first_of_equals(rows)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, expected = shared.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, matches, heads = [], [], []
                for i, hashes in zip(part.column("doc_id").to_pylist(), shingle_sets(part.column("text"), rule.words)):
                    if len(hashes) and i is not None:
                        keys = order_keys(hashes, classes)
                        ids.append(i)
                        matches.append(choose_matches(keys, rule.percent, expected))
                        heads.append(keys[:prefix_length(len(keys), rule.percent, matches[-1])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(matches, pa.int32()), lists_of(heads)], ["doc", "matches", "keys"])

    # postings of the documents that stand for their set, where a shingle has others
    docs.mapInArrow(prefixes, "doc long, matches int, keys array<long>").write.parquet(f"{root}/prefixes")
    heads = spark.read.schema("doc long, matches int, keys array<long>").parquet(f"{root}/prefixes")
    postings = (heads.join(same.select(F.col("first").alias("doc")), "doc", "left_semi")
                .select("doc", "matches", F.explode("keys").alias("key")))
    often = postings.groupBy("key").agg(F.count("*").alias("n"), F.min("doc").alias("least")).where("n > 1")
    postings.join(often, "key").write.parquet(f"{root}/postings")
    postings = spark.read.schema("key long, doc long, matches int, n long, least long").parquet(f"{root}/postings")
    few = (postings.where(F.col("n") <= FEW).groupBy("key")
           .agg(F.array_sort(F.collect_set(F.struct("doc", "matches"))).alias("docs")))
    pairs = (few.select(F.posexplode("docs").alias("i", "a"), "docs")
             .select("a", F.explode(F.slice("docs", F.col("i") + 2, FEW)).alias("b"))
             .groupBy("a.doc", F.col("b.doc").alias("other")).agg(
                 F.count("*").alias("n"), F.min(F.least("a.matches", "b.matches")).alias("matches"))
             .where("n >= matches").select("doc", "other"))
    many = (postings.where(f"n > {FEW} AND n <= {MANY}").select("key", "doc").join(heads, "doc")
            .withColumnRenamed("doc", "doc_id").groupBy("key").applyInArrow(_matched, "a long, b long").distinct())
    groups = connected_components(
        pairs.union(many).union(postings.where(F.col("n") > MANY).select("doc", "least").distinct()))

    members = (groups.withColumnRenamed("node", "doc_id")
               .join(rows.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")), "doc_id")
               .join(heads.groupBy(F.col("doc").alias("doc_id")).agg(F.min("matches").alias("matches")), "doc_id"))
    return named_components(rows, confirmed_links(
        docs, members, rule, lambda texts: [order_keys(s, shared.value[0]) for s in shingle_sets(texts, rule.words)]))


def _matched(table: pa.Table) -> pa.Table:
    """Links between the documents of one shingle whose prefixes match often enough."""
    return linked_ids(table, np.zeros(len(table), int), None)


def drop_near_duplicates(docs: DataFrame, rule: Rule = Rule(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each component: that with the smallest id.

    Rows without an id go by a hash of their text instead.  Of rows that share the
    smallest id, one with the smallest hash of all its columns stays.
    """
    name, turn = unused_name(docs, "known_as"), unused_name(docs, "turn")
    kept = docs.columns
    mark = F.shiftrightunsigned(F.xxhash64(f"`{text}`"), 2).bitwiseOR(F.lit(1 << 62))  # above all ids in use
    known = F.coalesce(F.col(f"`{doc_id}`").cast("long"), mark)
    named = docs.withColumn(name, known)
    found = near_duplicates(named, rule, name, text)
    gone = found.where("doc_id != component_id").select(F.col("doc_id").alias(name)).distinct()
    repeated = found.where("doc_id = component_id").groupBy(F.col("doc_id").alias(name)).count().where("count > 1").drop("count")
    named = named.join(gone, name, "left_anti")
    if repeated.isEmpty():
        return named.select(*(f"`{c}`" for c in kept))
    first = Window.partitionBy(name).orderBy(F.xxhash64(*(f"`{c}`" for c in kept)))
    one = named.join(repeated, name, "left_semi").withColumn(turn, F.row_number().over(first)).where(F.col(turn) == 1)
    return named.join(repeated, name, "left_anti").union(one.drop(turn)).select(*(f"`{c}`" for c in kept))
