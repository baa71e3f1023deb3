"""Arrow-batch helpers shared by the text operators.

Operators that read whole texts run as ``mapInArrow`` tasks: Spark deals out
and streams the rows, and each task works on one slice of a few megabytes of
text at a time with array operations, so a task's memory does not depend on the
size of its partition.  Only a single longer text makes a larger slice.  Spark keeps
its Python workers for later tasks, and with them what their largest slice took.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickflow.session import ship_package

SLICE_BYTES = 4 << 20

# byte tables: white space between words becomes a space; A-Z are lowered on request
_SPACES = bytes(range(0x09, 0x0E)) + b" "
_UPPER, _LOWER = bytes(range(0x41, 0x5B)), bytes(range(0x61, 0x7B))
SPACED = bytes.maketrans(_SPACES, b" " * len(_SPACES))
SPACED_LOWER = bytes.maketrans(_SPACES + _UPPER, b" " * len(_SPACES) + _LOWER)
_MARKS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
ALNUM_LOWER = bytes.maketrans(_MARKS + _UPPER, b" " * len(_MARKS) + _LOWER)


class Words(NamedTuple):
    """The words of a slice: codes into ``vocabulary``, text i's in ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def flat_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts as one byte string (null as empty) and the bounds of each in it."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = data.slice(bounds[0], bounds[-1] - bounds[0]).to_pybytes() if data else b""
    return whole, bounds - bounds[0]


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Split texts into words after mapping their UTF-8 bytes through ``table``."""
    whole, bounds = flat_bytes(texts)
    mapped = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(bounds), pa.py_buffer(whole.translate(table)))
    lists = pc.ascii_split_whitespace(mapped)
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(filled)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    coded = words.filter(pa.array(filled)).dictionary_encode()
    return Words(coded.indices.to_numpy(), ends, coded.dictionary)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i; empty segments give 0."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def text_slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text, or one row."""
    sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def with_text_result(docs: DataFrame, compute: Callable[[pa.Array], list], result: T.StructType,
                     into: str, text: str = "text", limit: int = SLICE_BYTES) -> DataFrame:
    """Append a struct column holding what ``compute`` gives for each row's text.

    ``compute`` takes the texts of a slice and returns one Arrow or NumPy array
    for each field of ``result``.  All other columns pass through unchanged; a
    column already called ``into`` is replaced.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() != into.lower()]
    if text.lower() == into.lower():
        raise ValueError("the result can't replace the text it is computed from")
    docs = docs.select(*(f"`{c.replace('`', '``')}`" for c in kept))
    place = [c.lower() for c in kept].index(text.lower())
    names = [f.name for f in result]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.rename_columns([str(i) for i in range(batch.num_columns)])
            for part in text_slices(batch, str(place), limit):
                fields = [f if isinstance(f, pa.Array) else pa.array(f) for f in compute(part.column(place))]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.StructArray.from_arrays(fields, names)], [*kept, into])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, result)]))
