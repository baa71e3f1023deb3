"""Hard negatives for contrastive training, by a secondary-sort shuffle.

An anchor's positives are its best-scoring rows of the same label.  A hard negative
scores nearly as high with the anchor but has another label: its score lies in the
window from a share of the positive's score up to that score.

1. Vectors become integers and are packed into blocks, which meet every block of
   anchors; scores are matrix products inside tasks.  Each task sends on only what can
   matter: its best rows of the anchor's label, and in a second pass, once the positives
   are known, its best others below each of them.
2. What is left is dealt by anchor and sorted within partitions by (anchor, descending
   score, id).  A task reads this order as a stream: a positive opens a window, and the
   rows of other labels after it fill the open windows.  No anchor's rows are ever held.

Rows with a null id, label or vector take no part, nor do those with a component that is
null, not finite, or so large that scores could not be exact (``REACH``).  A shorter
vector counts as ending in zeros.  Ties go by the smaller id, so rows with the anchor's
own id are never its positives or negatives.  Of several anchors with one id the smallest
by label and vector is used; other repeated rows are ranked as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.session import new_work_dir, ship_package

#: Integer components have to stay below this; 2,048 products of such numbers fit in 64 bits.
REACH = 1 << 26
#: Vectors in a block, and scores that are computed at a time.
BLOCK_ROWS, SCORES = 8192, 1 << 21
#: Vectors that are dealt to one task, which gets all anchors.
TASK_ROWS = 250_000

BLOCK = "ids binary, labels binary, bars binary, vectors binary"
PAIR = "anchor_id long, score long, id long"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_NONE = np.iinfo(np.int64).min


class Mining(NamedTuple):
    """How many positives an anchor has, how many negatives each gets, and the window in percent of its score."""

    positives: int = 5
    negatives: int = 5
    percent: int = 80
    scale: int = 256


def integer_vectors(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Each vector as floor(scale * component), and whether it is usable."""
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.floor(vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False) * scale)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int32)
    good = np.abs(flat) < REACH  # false for NaN, too
    out[row[good], (np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes))[good]] = flat[good]
    usable = vectors.is_valid().to_numpy(zero_copy_only=False).copy()
    usable[row[~good]] = False
    return out, usable


def _pack(rows: DataFrame, scale: int) -> DataFrame:
    """Blocks of the usable rows of (id, label, vector, bars)."""
    def block(parts: list) -> pa.RecordBatch:
        width = max(p[3].shape[1] for p in parts)
        vectors = np.concatenate([np.pad(p[3], ((0, 0), (0, width - p[3].shape[1]))) for p in parts])
        columns = [np.concatenate([p[i] for p in parts]) for i in range(3)]
        return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in (*columns, vectors)],
                                          ["ids", "labels", "bars", "vectors"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                vectors, usable = integer_vectors(part.column("vector"), scale)
                bars = part.column("bars").flatten().to_numpy().reshape(len(part), -1)
                parts.append([part.column("id").to_numpy()[usable], part.column("label").to_numpy()[usable],
                              bars[usable], vectors[usable]])
                size += int(usable.sum())
                if size >= BLOCK_ROWS:
                    yield block(parts)
                    parts, size = [], 0
        if size:
            yield block(parts)

    return rows.select("id", "label", "vector", "bars").mapInArrow(pack, BLOCK)


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the first ``count`` scores of each row, by descending score and id; ``_NONE`` never counts."""
    least = np.full(len(scores), _NONE + 1)
    if scores.shape[1] > count:
        least = np.maximum(least, np.partition(scores, -count, axis=1)[:, -count])
    row, column = np.nonzero(scores >= least[:, None])
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[first], column[first]


def _scored(blocks: DataFrame, anchors: DataFrame, groups: int, mining: Mining, negatives: bool) -> DataFrame:
    """Score every block against every block of anchors; returns the pairs that can matter (``PAIR``)."""
    def unpack(row: dict, side: str) -> tuple[np.ndarray, ...]:
        ids, labels = (np.frombuffer(row[side + c], np.int64) for c in ("ids", "labels"))
        bars = np.frombuffer(row[side + "bars"], np.int64).reshape(len(ids), -1)
        return ids, labels, bars, np.frombuffer(row[side + "vectors"], np.int32).reshape(len(ids), -1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                ids, labels, _, vectors = unpack(row, "")
                all_anchors = unpack(row, "a_")
                step = max(1, SCORES // max(1, len(ids)))
                for start in range(0, len(all_anchors[0]), step):
                    a_ids, a_labels, bars, a_vectors = (c[start:start + step] for c in all_anchors)
                    width = min(vectors.shape[1], a_vectors.shape[1])
                    a, b = a_vectors[:, :width], vectors[:, :width]
                    exact = np.abs(a).max(initial=0).item() * np.abs(b).max(initial=0).item() * width < 1 << 53
                    kind = np.float64 if exact else np.int64
                    scores = (a.astype(kind) @ b.T.astype(kind)).astype(np.int64)
                    same, another = a_labels[:, None] == labels, a_ids[:, None] != ids
                    if negatives:
                        found = [best(np.where(~same & another & (scores <= bar) & (100 * scores >= mining.percent * bar), scores, _NONE),
                                      ids, mining.negatives) for bar in bars.T[:, :, None]]
                    else:
                        found = [best(np.where(same & another, scores, _NONE), ids, mining.positives)]
                    pairs = np.unique(np.concatenate([np.stack(f) for f in found], 1), axis=1)
                    yield pa.RecordBatch.from_arrays([pa.array(a_ids[pairs[0]]), pa.array(scores[pairs[0], pairs[1]]),
                                                      pa.array(ids[pairs[1]])], ["anchor_id", "score", "id"])

    dealt = blocks.withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)))
    sent = anchors.select(*(F.col(c).alias(f"a_{c}") for c in anchors.columns),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"))
    return (dealt.repartition(groups, "group").join(sent.repartition(groups, "group"), "group")
            .drop("group").mapInArrow(score, PAIR))


def fill_windows(mining: Mining):
    """A task that reads sorted (anchor_id, score, other, id) and gives each positive its negatives."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            found = []
            for this, score, other, row in zip(*(c.to_pylist() for c in batch.columns)):
                if this != anchor:
                    anchor, windows = this, []
                if not other:
                    windows.append([row, score, 0])
                    continue
                windows = [w for w in windows if w[2] < mining.negatives and 100 * score >= mining.percent * w[1]]
                for window in windows:
                    window[2] += 1
                    found.append((this, window[0], window[2], row, window[1], score))
            columns = zip(*found) if found else [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])
    return fill


def hard_negatives(rows: DataFrame, is_anchor: Column, mining: Mining = Mining(), row_id: str = "vec_id",
                   label: str = "label", vector: str = "embedding") -> DataFrame:
    """The first negatives in the window of each positive of each anchor: see ``FOUND``.

    ``is_anchor`` tells which of ``rows`` are anchors.  An empty table gives no rows.
    """
    spark, root = rows.sparkSession, new_work_dir(rows.sparkSession, "negatives")
    ship_package(spark)
    usable = F.col(f"`{row_id}`").isNotNull() & F.col(f"`{label}`").isNotNull() & F.col(f"`{vector}`").isNotNull()
    named = [F.col(f"`{row_id}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"),
             F.col(f"`{vector}`").alias("vector")]
    bar = F.array(F.lit(0).cast("long"))
    (rows.where(usable & is_anchor).select(*named).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
     .select("id", "row.*").write.parquet(f"{root}/anchors"))
    anchors = spark.read.parquet(f"{root}/anchors")
    turns = max(1, -(-anchors.count() // BLOCK_ROWS))
    rows = rows.where(usable).select(*named)
    groups = max(spark.sparkContext.defaultParallelism, rows.count() // TASK_ROWS)
    blocks = _pack(rows.withColumn("bars", bar), mining.scale)

    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    (_scored(blocks, _pack(anchors.withColumn("bars", bar).repartition(turns), mining.scale), groups, mining, False)
     .withColumn("n", F.row_number().over(first)).where(F.col("n") <= mining.positives).drop("n")
     .write.parquet(f"{root}/positives"))
    positives = spark.read.schema(PAIR).parquet(f"{root}/positives")
    bars = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("bars"))
    # every anchor has as many bars; repeated ones find nothing new
    bars = bars.withColumn("bars", F.transform(F.sequence(F.lit(0), F.lit(mining.positives - 1)),
                                               lambda i: F.get("bars", F.least(i, F.size("bars") - 1))))
    others = _scored(blocks, _pack(anchors.join(bars, "id").repartition(turns), mining.scale), groups, mining, True)
    return (positives.withColumn("other", F.lit(False)).unionByName(others.withColumn("other", F.lit(True)))
            .select("anchor_id", "score", "other", "id")
            .repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "other", "id")
            .mapInArrow(fill_windows(mining), FOUND))
