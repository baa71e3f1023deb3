"""Packing of tokenized documents into training sequences by minimum bin slack.

Only the number of pieces of each length matters for a packing, and lengths are
at most the capacity, so the plan is made from a table of that many counts,
whatever the size of the corpus.  Each step takes the longest piece left, finds
by subset sums held in the bits of an integer which of the remaining lengths fill
its sequence best, and repeats that combination until one of its lengths runs out.
The pieces are then numbered within their length on the cluster and take their
places from the plan, without their ids, which follow once the places are known.

A null text counts as empty: it holds the end id alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.numbering import number_within
from tickflow.llm.texts import text_slices, unused_name
from tickflow.llm.tokens import encode_texts
from tickflow.session import new_work_dir, ship_package

PIECES = "part int, row long, doc_id long, piece int, start long, length long, ids binary"
PACKED = "doc_id long, piece int, start long, length long, ids array<int>, sequence_id long, offset long"

class Plan(NamedTuple):
    """Places of pieces, sorted by (length, first number among the pieces of that length).

    A row serves ``each`` pieces in every one of a run of sequences that starts
    with ``sequence``; they lie side by side from ``offset``.
    """

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths, with how often each is used, that together fill ``room`` as far as possible.

    Bit s of ``sums`` says that a total of s can be made.  Longer lengths are
    tried first and the search ends once the room is filled, which keeps the
    short ones for later sequences.
    """
    sums, steps, mask = 1, [], (2 << room) - 1
    for length in sorted(counts, reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not sums >> room & 1:
            times = min(times, left)
            steps.append((sums, length, times))
            sums |= sums << length * times & mask
            left, times = left - times, 2 * times
    total, used = sums.bit_length() - 1, {}
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + times
            total -= length * times
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Pack ``counts[length]`` pieces of each length into sequences of ``capacity`` tokens."""
    left, taken, rows, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        others = {n: c - (n == longest) for n, c in left.items() if n <= capacity - longest}
        used = fullest({n: c for n, c in others.items() if c}, capacity - longest)
        used[longest] = used.get(longest, 0) + 1
        repeats, offset = min(left[n] // times for n, times in used.items()), 0
        for n, times in used.items():
            rows.append((n, taken[n], times, sequence, offset))
            taken[n] += repeats * times
            left[n] -= repeats * times
            offset += n * times
            if not left[n]:
                del left[n]
        sequence += repeats
    return Plan(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def place(plan: Plan, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with these numbers among those of their length."""
    span = int(max(plan.first.max(initial=0), number.max(initial=0))) + 1
    row = np.searchsorted(plan.length * span + plan.first, length * span + number, "right") - 1
    turn, slot = np.divmod(number - plan.first[row], plan.each[row])
    return plan.sequence[row] + turn, plan.offset[row] + slot * length


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and an ``offset`` in it.

    ``pieces`` should be a stored table, as it is read twice and rows must not
    change in between.  Lengths have to lie between 1 and ``capacity``.
    """
    ship_package(pieces.sparkSession)
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    if any(n is None or not 0 < n <= capacity for n in counts):
        raise ValueError(f"lengths have to lie between 1 and {capacity}")
    plan = plan_sequences(counts, capacity)
    number = unused_name(pieces, "number")
    numbered = number_within(pieces, length, number)
    kept = [c for c in numbered.columns if c != number and c not in ("sequence_id", "offset")]

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = place(plan, batch.column(length).to_numpy(), batch.column(number).to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence), pa.array(offset)],
                [*kept, "sequence_id", "offset"])

    places = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return numbered.mapInArrow(put, T.StructType([*numbered.select(*kept).schema.fields, *places]))


def squeeze(ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Each run ``ids[starts[i]:starts[i + 1]]`` compressed, its bytes of equal rank side by side."""
    codec, data, ends = pa.Codec("zstd", 1), ids.view(np.uint8).reshape(-1, 4), starts.tolist()
    return pa.array([codec.compress(data[a:b].T.tobytes(), asbytes=True) for a, b in zip(ends, ends[1:])], pa.binary())


def restore(squeezed: pa.Array, lengths: np.ndarray) -> pa.Array:
    """The lists of ids that :func:`squeeze` was given; ``lengths`` counts the ids of each."""
    codec, bounds = pa.Codec("zstd"), np.concatenate([[0], np.cumsum(lengths)])
    data = np.empty((bounds[-1], 4), np.uint8)
    for one, a, b in zip(squeezed, bounds.tolist(), bounds[1:].tolist()):
        data[a:b] = np.frombuffer(codec.decompress(one.as_buffer(), 4 * (b - a)), np.uint8).reshape(4, -1).T
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(data.reshape(-1).view(np.int32)))


def cut_documents(docs: DataFrame, path: str, end_id: int, capacity: int,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity`` into pieces: see ``PIECES``.

    ``part`` and ``row`` number the tasks and the pieces of each; together they name a piece.
    The ids are compressed by :func:`squeeze`, as they are moved twice.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch, "text"):
                ids, bounds = encode_texts(rows.column("text"), path, end_id)
                n = -(-np.diff(bounds) // capacity)
                row = np.repeat(np.arange(len(rows)), n)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                starts = np.append(bounds[row] + piece * capacity, bounds[-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(row), part, np.int32)), pa.array(before + np.arange(len(row))),
                     rows.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()),
                     pa.array(piece * capacity), pa.array(np.diff(starts)),
                     squeeze(ids, starts)],
                    ["part", "row", "doc_id", "piece", "start", "length", "ids"])
                before += len(row)

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(cut, PIECES))


def pack_documents(docs: DataFrame, path: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Tokenize ``docs``, cut and pack them; returns the pieces with their token ids and places.

    The pieces of a sequence lie side by side in the order of their offsets, so their ids
    read one after the other are the sequence.

    The pieces are written once to the cluster's shared folder, so documents are
    tokenized once and lost executors cost no more than their own tasks.
    """
    root = new_work_dir(docs.sparkSession, "pieces")
    cut_documents(docs, path, end_id, capacity).write.parquet(root)
    pieces = docs.sparkSession.read.schema(PIECES).parquet(root)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                rows = batch.slice(first, 1000)
                ids = restore(rows.column("ids"), rows.column("length").to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [ids if c == "ids" else rows.column(c) for c in rows.schema.names], rows.schema.names)

    return (pack(pieces.drop("ids"), capacity).join(pieces.select("part", "row", "ids"), ["part", "row"])
            .select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")
            .repartition("sequence_id").sortWithinPartitions("sequence_id", "offset").mapInArrow(unpack, PACKED))
