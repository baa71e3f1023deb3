"""Avro change envelopes of a whole Arrow batch, decoded and encoded field by field.

All messages of a schema are read side by side: each field is one step of array
operations over the positions that the messages have reached.  Nothing is done once per
message, and only the envelope fields that are asked for are turned into text.  The
results, and which messages are rejected, equal those of :class:`tickflow.functions.avro.Codec`.
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickflow.functions.avro import ENVELOPE_RECORDS, AvroDecodeError, Codec, frame, to_text

TEXT_MAP = pa.map_(pa.string(), pa.string())


class _Cursor:
    """Positions in the bodies of a batch; ``bad`` marks those that do not decode."""

    def __init__(self, bodies: pa.Array):
        bodies = bodies.cast(pa.large_binary())
        _, offsets, data = bodies.buffers()
        bounds = np.frombuffer(offsets, np.int64)[bodies.offset:bodies.offset + len(bodies) + 1]
        self.buffer = data or pa.py_buffer(b"")
        # one more byte, so that a position behind the last body can be looked at
        self.data = np.append(np.frombuffer(self.buffer, np.uint8)[:bounds[-1]], np.uint8(0))
        self.at, self.ends = bounds[:-1].copy(), bounds[1:]
        self.bad = np.zeros(len(bodies), bool)

    def fail(self, rows: np.ndarray) -> None:
        self.bad |= rows

    def longs(self, rows: np.ndarray, bits: int = 63) -> np.ndarray:
        """Read a zig-zag number for ``rows``; the others and bad ones get 0."""
        total, going = np.zeros(len(self.at), np.uint64), rows & ~self.bad
        for step in range(10):
            self.fail(going & (self.at >= self.ends))
            going = going & ~self.bad
            if not going.any():
                break
            byte = np.where(going, self.data[self.at], 0).astype(np.uint64)
            if step == 9:
                self.fail(byte > 1)  # over 64 bits
                byte = np.where(self.bad, 0, byte).astype(np.uint64)
            total |= (byte & np.uint64(0x7F)) << np.uint64(7 * step)
            self.at += going
            going = going & (byte >= 0x80)
        value = (total >> np.uint64(1)).astype(np.int64) ^ -(total & np.uint64(1)).astype(np.int64)
        if bits < 63:
            self.fail(rows & ((value >= 1 << bits) | (value < -(1 << bits))))
        return np.where(rows & ~self.bad, value, 0)

    def pieces(self, rows: np.ndarray, sizes: np.ndarray | int) -> pa.Array:
        """Take ``sizes`` bytes for each of ``rows``; the others get none."""
        sizes = np.where(rows, sizes, 0)
        self.fail(rows & ((sizes < 0) | (sizes > self.ends - self.at)))
        sizes = np.where(self.bad, 0, sizes)
        start = self.at
        self.at = start + sizes
        if not len(start):
            return pa.array([], pa.large_binary())
        # values and what lies between them are neighbouring stretches of the same bytes
        bounds = np.stack([start, self.at], 1).ravel()
        stretches = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), self.buffer])
        return stretches.take(pa.array(np.arange(0, len(bounds), 2)))


def _strings(cursor: _Cursor, rows: np.ndarray) -> pa.Array:
    raw = cursor.pieces(rows, cursor.longs(rows))
    try:
        return raw.cast(pa.large_string())
    except pa.ArrowInvalid:
        texts = []
        for i, value in enumerate(raw.to_pylist()):
            try:
                texts.append(value.decode())
            except UnicodeDecodeError:
                cursor.bad[i] = True
                texts.append("")
        return pa.array(texts, pa.large_string())


def _values(cursor: _Cursor, node, rows: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Read a field that is no record; returns its values and which ``rows`` have one."""
    if node.kind == "union":
        branch = cursor.longs(rows)
        cursor.fail(rows & ((branch < 0) | (branch > 1)))
        return _values(cursor, node.nullable_of, rows & (branch != node.null_index) & ~cursor.bad)
    if node.kind == "null":
        return pa.nulls(len(rows), pa.large_string()), np.zeros(len(rows), bool)
    if node.kind in ("int", "long"):
        return pa.array(cursor.longs(rows, 31 if node.kind == "int" else 63)), rows
    if node.kind == "string":
        return _strings(cursor, rows), rows
    if node.kind == "enum":
        index = cursor.longs(rows)
        cursor.fail(rows & ((index < 0) | (index >= len(node.symbols))))
        return pa.array(node.symbols, pa.large_string()).take(pa.array(np.where(cursor.bad, 0, index))), rows
    if node.kind == "bytes":
        return cursor.pieces(rows, cursor.longs(rows)), rows
    if node.kind == "fixed":
        return cursor.pieces(rows, node.size), rows
    size = {"boolean": 1, "float": 4, "double": 8}[node.kind]
    raw = cursor.pieces(rows, size)
    filled = rows & ~cursor.bad
    dense = np.frombuffer(b"".join(raw.filter(pa.array(filled)).to_pylist()), {1: np.uint8, 4: "<f4", 8: "<f8"}[size])
    values = np.zeros(len(rows), dense.dtype)
    values[filled] = dense
    if node.kind == "boolean":
        cursor.fail(values > 1)
        return pa.array(values == 1), rows
    return pa.array(values.astype(np.float64)), rows


def _as_text(values: pa.Array, present: np.ndarray) -> pa.Array:
    """Values in the form of :func:`tickflow.functions.avro.to_text`; null where not ``present``."""
    if pa.types.is_floating(values.type) or pa.types.is_large_binary(values.type):
        values = pa.array([to_text(v) for v in values.to_pylist()], pa.large_string())
    return pc.if_else(pa.array(present), values.cast(pa.large_string()), pa.scalar(None, pa.large_string()))


def _text_maps(names: list[str], columns: list[pa.Array], present: np.ndarray) -> pa.Array:
    """One map of field names to texts for each row, null where not ``present``."""
    n, rows = len(present), np.flatnonzero(present)
    places = (np.arange(len(names)) * n + rows[:, None]).ravel()
    items = pa.concat_arrays(columns).take(pa.array(places)).cast(pa.string()) if names else pa.array([], pa.string())
    keys = pa.array(names, pa.string()).take(pa.array(np.tile(np.arange(len(names)), len(rows))))
    ends = np.concatenate([[0], np.cumsum(present)]) * len(names)
    offsets = pa.array(ends.astype(np.int32), mask=np.append(~present, False))
    return pa.MapArray.from_arrays(offsets, keys, items)


def _record_maps(cursor: _Cursor, node, rows: np.ndarray, wanted: bool) -> pa.Array | None:
    if node.kind == "union":
        branch = cursor.longs(rows)
        cursor.fail(rows & ((branch < 0) | (branch > 1)))
        rows, node = rows & (branch != node.null_index) & ~cursor.bad, node.nullable_of
    columns = []
    for _, field in node.fields:
        values, present = _values(cursor, field, rows)
        if wanted:
            columns.append(_as_text(values, present))
    return _text_maps([name for name, _ in node.fields], columns, rows & ~cursor.bad) if wanted else None


def decode_envelopes(codec: Codec, bodies: pa.Array, wanted: Collection[str]) -> tuple[dict[str, pa.Array], np.ndarray]:
    """The envelope fields ``wanted`` of each body, and which bodies decode completely.

    Records come as text maps.  Bodies that do not decode have nulls only.
    """
    cursor, out = _Cursor(bodies), {}
    everything = np.ones(len(bodies), bool)
    for name, node in codec.root.fields:
        if name in ENVELOPE_RECORDS:
            out[name] = _record_maps(cursor, node, everything & ~cursor.bad, name in wanted)
        else:
            values, present = _values(cursor, node, everything & ~cursor.bad)
            out[name] = pc.if_else(pa.array(present), values, pa.scalar(None, values.type))
    good = ~cursor.bad & (cursor.at == cursor.ends)
    keep = pa.array(np.arange(len(good)), mask=~good)  # a null place gives a null
    return {name: column.take(keep) for name, column in out.items() if name in wanted}, good


def _varints(values: np.ndarray, rows: np.ndarray) -> pa.Array:
    """Zig-zag bytes of each number; none where not in ``rows``."""
    left = (values.astype(np.int64) << 1 ^ values.astype(np.int64) >> 63).view(np.uint64)
    digits, used = np.zeros((len(values), 10), np.uint8), np.zeros((len(values), 10), bool)
    going = rows.copy()
    for step in range(10):
        digits[:, step], used[:, step] = left & np.uint64(0x7F), going
        left = left >> np.uint64(7)
        going = going & (left > 0)
        digits[going, step] |= 0x80
        if not going.any():
            break
    bounds = np.concatenate([[0], np.cumsum(used.sum(1))])
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(values), [None, pa.py_buffer(bounds), pa.py_buffer(digits[used].tobytes())])


def _write(node, values: pa.Array, rows: np.ndarray, name: str) -> list[pa.Array]:
    """The bytes of a field as columns of pieces that follow one another; none where not in ``rows``."""
    filled = rows & values.is_valid().to_numpy(zero_copy_only=False)
    if node.kind == "union":
        branch = np.where(filled, 1 - node.null_index, node.null_index)
        return [_varints(branch, rows), *_write(node.nullable_of, values, filled, name)]
    if node.kind != "null" and (rows & ~filled).any():
        raise AvroDecodeError(f"required field {name!r} is null")
    if node.kind == "record":
        pieces = []
        for field, inner in node.fields:
            pieces += _write(inner, pc.map_lookup(values, pa.scalar(field, pa.string()), "first"), filled, field)
        return pieces
    if node.kind in ("int", "long"):
        return [_varints(pc.if_else(pa.array(filled), values, None).cast(pa.int64()).fill_null(0).to_numpy(), filled)]
    if node.kind == "string":
        text = pc.if_else(pa.array(filled), values.cast(pa.large_string()), "").cast(pa.large_binary())
        return [_varints(pc.binary_length(text).to_numpy(zero_copy_only=False), filled), text]
    pieces = []
    for value, there in zip(values.to_pylist(), filled.tolist()):
        out = bytearray()
        if there or node.kind == "null" and value is not None:
            node.write(value, out)
        pieces.append(bytes(out))
    return [pa.array(pieces, pa.large_binary())]


def encode_envelopes(codec: Codec, schema_id: int, envelopes: dict[str, pa.Array]) -> pa.Array:
    """Framed messages of envelopes given as columns, with records as text maps; the reverse of decoding."""
    n = len(next(iter(envelopes.values())))
    pieces = [pa.array([frame(schema_id, b"")] * n, pa.large_binary())]
    for name, node in codec.root.fields:
        pieces += _write(node, envelopes[name], np.ones(n, bool), name)
    return pc.binary_join_element_wise(*pieces, pa.scalar(b"", pa.large_binary())).cast(pa.binary())
