"""Near duplicates by an inverted join on the coordinates of MinHash signatures.

A signature has one coordinate for each of ``COORDINATES`` hash functions: the least
hash of the document's shingles.  Two documents agree in a coordinate with a chance
equal to the similarity of their sets, so similar ones agree in at least ``MATCHES``
(at a similarity of 0.8 one pair in 800,000 does not).

1. Documents with the same set are joined by a hash of it; one stands for them all.
2. Every document is posted under its coordinate values that others share.  One with
   fewer than ``MATCHES`` of these is skipped.  Of the rest, only a prefix is posted:
   the rarest, up to where two documents with enough agreements must have met.
3. The lists are merged in key order.  Inside a list, agreements are counted over the
   whole signatures, and documents that are connected already are not compared again,
   so a list of n documents gives a tree of at most n - 1 links, never all pairs.
   Lists of over ``MANY`` documents become one candidate group without a count.
4. Links are confirmed on the full sets: see :mod:`tickflow.llm.confirm`.

A document with fewer words than a shingle has one shingle of all its words; a null or
empty text has none and is linked with nothing.  Rows with a null id are their own
component; rows with the same id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.components import connected_components
from tickflow.llm.confirm import Rule, confirmed_links, first_of_equals, named_components, set_marks
from tickflow.llm.near_duplicates import shingle_sets
from tickflow.llm.texts import text_slices
from tickflow.session import new_work_dir, ship_package

COORDINATES, MATCHES = 32, 14
#: Documents of one coordinate value that are merged in a task.
MANY = 20_000
#: Lists of up to so many documents are compared side by side.
SHORT = 6

_draw = np.random.default_rng(20)
_TURNS = _draw.integers(0, 1 << 63, COORDINATES, np.uint64)
_FACTORS = _draw.integers(0, 1 << 63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 32-bit coordinates for each set of shingle hashes; zeros for an empty set."""
    out, sizes = np.zeros((len(sets), COORDINATES), np.int32), np.array([len(s) for s in sets])
    filled = sizes > 0
    if filled.any():
        hashes, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[filled]
        for k, (turn, factor) in enumerate(zip(_TURNS, _FACTORS)):
            least = np.minimum.reduceat((hashes ^ turn) * factor, starts)
            out[filled, k] = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return out


def merge_list(marks: np.ndarray) -> list[tuple[int, int]]:
    """A forest of links that connects the signatures of a list as all pairs with enough agreements would."""
    links, found, left = [], [], np.arange(len(marks))
    while len(left):
        if not found:
            found, left = [int(left[0])], left[1:]
        one = found.pop()
        close = (marks[left] == marks[one]).sum(1) >= MATCHES
        links += [(one, other) for other in left[close].tolist()]
        found += left[close].tolist()
        left = left[~close]
    return links


def merge_lists(keys: np.ndarray, ids: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Linked ids (a, b) within the lists of equal, neighbouring ``keys``."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    short, links = np.repeat(sizes <= SHORT, sizes), []
    for step in range(1, SHORT):
        first = np.flatnonzero(short[:-step] & (keys[:-step] == keys[step:]))
        first = first[(marks[first] == marks[first + step]).sum(1) >= MATCHES]
        links.append(np.stack([ids[first], ids[first + step]], 1))
    for start, size in zip(starts[sizes > SHORT].tolist(), sizes[sizes > SHORT].tolist()):
        found = merge_list(marks[start:start + size])
        links.append(ids[start + np.array(found, np.int64).reshape(-1, 2)])
    return np.unique(np.sort(np.concatenate(links), 1), axis=0)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted postings of (key, doc_id, marks); a list may go on in the next batch."""
    held = None

    def links(part: list[np.ndarray]) -> pa.RecordBatch:
        found = merge_lists(*part)
        return pa.RecordBatch.from_pydict({"a": found[:, 0].copy(), "b": found[:, 1].copy()})

    for batch in batches:
        if len(batch):
            part = [batch.column(0).to_numpy(), batch.column(1).to_numpy(),
                    batch.column(2).flatten().to_numpy().reshape(-1, COORDINATES)]
            held = part if held is None else [np.concatenate(pair) for pair in zip(held, part)]
            last = int(np.searchsorted(held[0], held[0][-1]))
            if last:
                yield links([column[:last] for column in held])
                held = [column[last:] for column in held]
    if held is not None:
        yield links(held)


def signature_candidates(rows: DataFrame) -> DataFrame:
    """Links (a, b) that connect all documents of ``rows`` (doc_id, marks) with enough agreements."""
    posted = rows.select("doc_id", F.posexplode("marks").alias("k", "value")).select(
        "doc_id", (F.shiftleft(F.col("k").cast("long"), 32) + F.col("value")).alias("key"))
    often = posted.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("least")).where("n > 1")
    heads = (posted.join(often, "key").groupBy("doc_id")
             .agg(F.array_sort(F.collect_list(F.struct("n", "key", "least"))).alias("lists"))
             .where(F.size("lists") >= MATCHES)
             .select("doc_id", F.explode(F.slice("lists", F.lit(1), F.size("lists") - MATCHES + 1)).alias("list"))
             .select("doc_id", "list.*"))
    path = new_work_dir(rows.sparkSession, "postings")
    heads.write.parquet(path)
    heads = rows.sparkSession.read.schema(heads.schema).parquet(path)
    merged = (heads.where(F.col("n") <= MANY).select("key", "doc_id").join(rows, "doc_id")
              .select("key", "doc_id", "marks").repartition("key").sortWithinPartitions("key").mapInArrow(_merge, "a long, b long"))
    return merged.union(heads.where(F.col("n") > MANY).select("doc_id", "least"))


def signature_duplicates(docs: DataFrame, rule: Rule = Rule(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row of ``docs``: doc_id, n_shingles, and component_id, the smallest id it is linked to by a path."""
    spark, root = docs.sparkSession, new_work_dir(docs.sparkSession, "signatures")
    ship_package(spark)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    names = ["doc_id", "n_shingles", "set_a", "set_b", "marks"]

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = list(shingle_sets(part.column("text"), rule.words))
                marks = pa.FixedSizeListArray.from_arrays(pa.array(signatures(sets).ravel()), COORDINATES)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *set_marks(sets), marks.cast(pa.list_(pa.int32()))], names)

    schema = "doc_id long, n_shingles long, set_a long, set_b long, marks array<int>"
    docs.mapInArrow(summarize, schema).write.parquet(f"{root}/documents")
    rows = spark.read.schema(schema).parquet(f"{root}/documents")
    one = rows.join(first_of_equals(rows).withColumnRenamed("first", "doc_id"), ["doc_id", "set_a", "set_b"], "left_semi")
    sizes = rows.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    groups = connected_components(signature_candidates(one.select("doc_id", "marks"))).join(sizes, F.col("node") == F.col("doc_id"))
    # a prefix can't ask for more matches than similar sets share
    least = F.least(F.lit(4), F.ceil(F.col("n_shingles") * rule.percent / 100))
    links = confirmed_links(docs, groups.select("doc_id", "component", "n_shingles", least.alias("matches")), rule,
                            lambda texts: [s.view(np.int64) for s in shingle_sets(texts, rule.words)])
    return named_components(rows.drop("marks"), links)
