"""Change-data streams: envelopes, framing, schema lookup, decoding and encoding.

A change message's ``value`` is a frame: a zero byte, the writer schema's id
as a big-endian 32-bit integer, then the Avro binary body of a change envelope
``{before, after, source, op, ts_ms, transaction}``.  Frames are split with
Spark SQL expressions; bodies are decoded and encoded column by column in
``mapInArrow`` tasks (:mod:`tickflow.functions.avro_columns`), so the
work stays spread over the executors.  Each message is decoded with the schema
of its *own* id (history written before a schema change stays readable).

Decoded envelopes expose the row images and the source block as text maps,
``{field: text}``, which serve every table without a schema per table.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions import is_valid_symbol
from tickflow.functions.avro import ENVELOPE_FIELDS, AvroSchemaError, Codec, check_envelope
from tickflow.functions.avro_columns import decode_envelopes
from tickflow.functions.avro_columns import encode_envelopes as encode_columns
from tickflow.operators.latest import latest_by_key
from tickflow.session import ship_package

TEXT_MAP = pa.map_(pa.string(), pa.string())

DECODED_DDL = (
    "topic string, partition int, offset bigint, schema_id int, own_schema_id int, reason string, op string, "
    "ts_ms bigint, before map<string,string>, after map<string,string>, "
    "source map<string,string>, transaction map<string,string>"
)
_DECODED_ARROW = pa.schema([
    ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
    ("schema_id", pa.int32()), ("own_schema_id", pa.int32()), ("reason", pa.string()), ("op", pa.string()),
    ("ts_ms", pa.int64()), ("before", TEXT_MAP), ("after", TEXT_MAP),
    ("source", TEXT_MAP), ("transaction", TEXT_MAP),
])

ENCODED_DDL = "topic string, partition int, offset bigint, seq bigint, op string, value binary"
_ENCODED_ARROW = pa.schema([
    ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
    ("seq", pa.int64()), ("op", pa.string()), ("value", pa.binary()),
])


# ---------------------------------------------------------------- registry

def load_registry(schemas: DataFrame) -> dict[int, str]:
    """Schema id to schema text.

    The registry is metadata (one row per schema version) that does not grow
    with the messages, so it is brought to the driver once and shipped to the
    tasks with the decoder.  Schemas that are not change envelopes, such as
    those of message keys, stay known; messages written with one of them
    cannot be decoded.
    """
    return {int(r["schema_id"]): r["schema"] for r in schemas.select("schema_id", "schema").collect()}


def latest_ids(schemas: DataFrame) -> dict[str, int]:
    """Subject to the schema id of its highest version."""
    rows = schemas.groupBy("subject").agg(F.max_by("schema_id", "version").alias("schema_id")).collect()
    return {r["subject"]: int(r["schema_id"]) for r in rows}


def subject_of(topic: Column | str) -> Column:
    """Registry subject of a topic's message values: ``<topic>-value``."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.concat(t, F.lit("-value"))


# ---------------------------------------------------------------- framing

def frame_unwrap(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split each non-null value into ``valid``, ``schema_id`` and ``payload``.

    A frame is valid when it has at least five bytes and starts with byte 0;
    ``schema_id`` is bytes 2-5 as a big-endian signed integer and ``payload``
    the bytes from the sixth on.  Invalid frames keep null id and payload so
    they can be inspected.  Tombstones (null values) give no row.  ``keep`` names
    further columns to pass on.
    """
    value = F.col("value")
    valid = (F.length(value) >= 5) & (F.substring(value, 1, 1) == F.lit(bytearray(b"\x00")))
    unsigned = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    signed = F.when(unsigned >= 2**31, unsigned - 2**32).otherwise(unsigned).cast("int")
    return messages.filter(value.isNotNull()).select(
        "topic", "partition", "offset",
        valid.alias("valid"),
        F.when(valid, signed).alias("schema_id"),
        F.when(valid, F.expr("substring(value, 6, length(value) - 5)")).alias("payload"),
        *keep,
    )


# ---------------------------------------------------------------- decoding

def _envelope_codec(text: str) -> Codec | None:
    """The codec of a change envelope's schema; None for any other schema."""
    try:
        codec = Codec(text)
        check_envelope(codec)
        return codec
    except (AvroSchemaError, ValueError):
        return None


def _by_schema(batch: pa.RecordBatch) -> Iterator[tuple[int | None, pa.Array]]:
    """The schema ids of a batch, each with the places of its rows."""
    for sid in batch.column("schema_id").unique():
        same = pc.equal(batch.column("schema_id"), sid) if sid.is_valid else batch.column("schema_id").is_null()
        yield sid.as_py(), pc.indices_nonzero(same)


def _decoder(registry: dict[int, str], columns: Collection[str], keep: Sequence[str]):
    def run(batches):
        codecs: dict[int, Codec | None] = {}
        for batch in batches:
            for sid, places in _by_schema(batch):
                part = batch.take(places)
                out = {name: part.column(name) for name in ("topic", "partition", "offset", "schema_id", "own_schema_id")}
                if sid in registry and sid not in codecs:
                    codecs[sid] = _envelope_codec(registry[sid])
                codec, reason = codecs.get(sid), "undecodable" if sid in registry else "unknown_schema"
                good = np.zeros(len(part), bool)
                if codec is not None:
                    found, good = decode_envelopes(codec, part.column("payload"), columns)
                    out |= found
                out["reason"] = pc.if_else(pa.array(good), pa.scalar(None, pa.string()), reason)
                decoded = [out[f.name].cast(f.type) if f.name in out else pa.nulls(len(part), f.type) for f in _DECODED_ARROW]
                yield pa.RecordBatch.from_arrays([*decoded, *(part.column(c) for c in keep)],
                                                 schema=pa.schema([*_DECODED_ARROW, *(part.schema.field(c) for c in keep)]))
    return run


def decode_frames(messages: DataFrame, schemas: DataFrame | dict[int, str],
                  id_override: Column | None = None, columns: Collection[str] = ENVELOPE_FIELDS,
                  keep: Sequence[str] = (), malformed: bool = False) -> DataFrame:
    """Decode every valid frame; ``reason`` is null on success.

    ``reason`` is ``unknown_schema`` when the id is not in the registry and
    ``undecodable`` when the body does not decode completely.  With
    ``id_override`` the body is decoded with that id instead of its own;
    ``own_schema_id`` always keeps the frame's own id.  ``schemas`` is the
    registry table or an already loaded registry.  Envelope fields that are not
    among ``columns`` stay null, which saves making their text.  ``keep`` names
    further columns of ``messages`` to pass on.  ``malformed`` passes invalid frames on
    too, as ones of an unknown schema without an id.
    """
    registry = schemas if isinstance(schemas, dict) else load_registry(schemas)
    ship_package(messages.sparkSession)
    frames = frame_unwrap(messages, keep)
    frames = frames if malformed else frames.filter("valid")
    sid = id_override if id_override is not None else F.col("schema_id")
    return frames.select(
        "topic", "partition", "offset", sid.cast("int").alias("schema_id"),
        F.col("schema_id").alias("own_schema_id"), "payload", *keep,
    ).mapInArrow(_decoder(registry, columns, keep),
                 T.StructType([*T.StructType.fromDDL(DECODED_DDL).fields, *(messages.schema[c] for c in keep)]))


def cdc_decode(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Decoded envelopes of every decodable message, each with its own schema."""
    return envelope_columns(decode_frames(messages, schemas).filter(F.col("reason").isNull()))


def envelope_columns(decoded: DataFrame) -> DataFrame:
    """Flat envelope columns: op, times, log position, table and row images."""
    return decoded.select(
        "topic", "partition", "offset", "schema_id", "op", "ts_ms",
        F.col("source").getItem("ts_ms").cast("bigint").alias("source_ts_ms"),
        F.col("source").getItem("lsn").cast("bigint").alias("lsn"),
        F.col("source").getItem("table").alias("source_table"),
        "before", "after",
    )


def framing_rejects(messages: DataFrame, others: bool = False) -> DataFrame:
    """Non-null messages too short to be a frame or without the zero magic byte.

    With ``others`` the well-formed messages are there too, their ``reason`` being null,
    and all keep their ``value``.
    """
    value = F.col("value")
    marked = messages.filter(value.isNotNull()).select(
        "topic", "partition", "offset",
        F.when(F.length(value) < 5, F.lit("short"))
        .when(F.substring(value, 1, 1) != F.lit(bytearray(b"\x00")), F.lit("magic")).alias("reason"),
        *(["value"] if others else []),
    )
    return marked if others else marked.filter(F.col("reason").isNotNull())


def frame_quarantine(messages: DataFrame, schemas: DataFrame | dict[int, str]) -> DataFrame:
    """Messages that cannot be decoded, with the first reason that applies:
    ``short``, ``magic``, ``unknown_schema`` or ``undecodable``.

    One pass over the messages finds them all.
    """
    marked = framing_rejects(messages, others=True).withColumnRenamed("reason", "framing")
    decoded = decode_frames(marked, schemas, columns=(), keep=["framing"], malformed=True)
    return decoded.select("topic", "partition", "offset", F.coalesce("framing", "reason").alias("reason")).filter(
        F.col("reason").isNotNull())


def decode_latest_schema(messages: DataFrame, schemas: DataFrame, topic: str) -> DataFrame:
    """Decode every message of ``topic`` with its subject's latest schema.

    This ignores each message's own id, as a consumer pinned to the latest
    schema does; rows written with an older schema then fail or decode
    wrongly, which ``own_schema_id`` and ``reason`` make visible.
    """
    latest = latest_ids(schemas).get(f"{topic}-value")
    decoded = decode_frames(messages.filter(F.col("topic") == topic), schemas, id_override=F.lit(latest))
    return decoded.select(
        "topic", "partition", "offset", "own_schema_id", "schema_id", "reason", "op",
        F.col("source").getItem("lsn").cast("bigint").alias("lsn"), "after",
    )


# ---------------------------------------------------------------- lookups

def schema_resolve(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Registry subject and version of each valid frame's id, and the latest id
    of the subject its topic writes to."""
    versions = schemas.select("schema_id", "subject", "version").dropDuplicates(["schema_id"])
    latest = schemas.groupBy("subject").agg(
        F.max_by("schema_id", "version").alias("latest_schema_id")
    ).withColumnRenamed("subject", "_latest_subject")
    frames = frame_unwrap(messages).filter("valid").select("topic", "partition", "offset", "schema_id")
    joined = frames.join(versions, "schema_id", "left").join(
        latest, subject_of("topic") == F.col("_latest_subject"), "left"
    )
    return joined.select("topic", "partition", "offset", "schema_id", "subject", "version", "latest_schema_id")


def cdc_route(messages: DataFrame, schemas: DataFrame, prefix: str = "mktfeed",
              tables: Sequence[str] = ("public.tickers",)) -> DataFrame:
    """Keep envelopes of allow-listed ``schema.table`` names and name their topic."""
    decoded = decode_frames(messages, schemas, columns=("source",)).filter(F.col("reason").isNull())
    qualified = F.concat_ws(".", F.col("source").getItem("schema"), F.col("source").getItem("table"))
    return decoded.filter(qualified.isin(*tables)).select(
        "topic", "partition", "offset", F.concat_ws(".", F.lit(prefix), qualified).alias("routed_topic")
    )


# ---------------------------------------------------------------- row images

def after_image(decoded: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """New row images as columns ``fields``, with ``seq`` (the log position) and ``op``.

    Messages without an after image (deletes) give no row.  ``keep`` names further
    columns of ``decoded`` to pass on.
    """
    after = F.col("after")
    return decoded.filter(after.isNotNull()).select(
        *[after.getItem(f).alias(f) for f in fields],
        F.col("source").getItem("lsn").cast("bigint").alias("seq"),
        "op", *keep,
    )


def latest_changes(decoded: DataFrame, fields: Sequence[str], key: str = "symbol",
                   deletes: str = "ignore") -> DataFrame:
    """Current state per ``key`` from decoded changes, highest log position first.

    ``deletes="ignore"`` lets only after images change state (deletes have
    none).  ``deletes="apply"`` also takes deletes, keyed by their before
    image, and drops keys whose newest change is a delete.  Keys must be valid
    symbols to be served.  Upserts and deletes come from one pass over the
    decoded changes, so each message is decoded once.
    """
    if deletes not in ("ignore", "apply"):
        raise ValueError("deletes must be 'ignore' or 'apply'")
    op, after, before = F.col("op"), F.col("after"), F.col("before")
    if deletes == "apply":
        is_upsert = after.isNotNull() & op.isin("r", "c", "u")
        is_delete = op == "d"
    else:
        is_upsert = after.isNotNull()
        is_delete = F.lit(False)
    values = []
    for f in fields:
        if f == key:
            values.append(F.when(is_upsert, after.getItem(f)).otherwise(before.getItem(f)).alias(f))
        else:
            values.append(F.when(is_upsert, after.getItem(f)).alias(f))
    changes = decoded.filter(is_upsert | is_delete).select(
        *values,
        F.col("source").getItem("lsn").cast("bigint").alias("seq"),
        (~is_upsert).alias("_deleted"),
    )
    current = latest_by_key(changes, [key], "seq")
    return current.filter(~F.col("_deleted") & is_valid_symbol(key)).drop("_deleted")


# ---------------------------------------------------------------- encoding

def snapshot_envelopes(rows: DataFrame, table: str, fields: Sequence[str], schema: str = "public",
                       prefix: str = "mktfeed", db: str = "marketdb") -> DataFrame:
    """Change envelopes (``op='r'``) for the rows of a raw table, as an initial snapshot."""
    return change_envelopes(rows, table, fields, "r", schema, prefix, db)


def source_map(table: str, snapshot: Column, seq: Column, schema: str = "public", prefix: str = "mktfeed",
               db: str = "marketdb") -> Column:
    """Where a change comes from: the table, and the row's position in its log."""
    return F.create_map(
        F.lit("version"), F.lit("tickflow"), F.lit("connector"), F.lit("postgresql"),
        F.lit("name"), F.lit(prefix), F.lit("ts_ms"), F.lit("0"),
        F.lit("snapshot"), snapshot.cast("string"),
        F.lit("db"), F.lit(db), F.lit("schema"), F.lit(schema), F.lit("table"), F.lit(table),
        F.lit("lsn"), seq.cast("string"),
    )


def change_envelopes(rows: DataFrame, table: str, fields: Sequence[str], op: str, schema: str = "public",
                     prefix: str = "mktfeed", db: str = "marketdb") -> DataFrame:
    """Change envelopes with operation ``op`` for rows of a raw table (batch or stream).

    ``after`` holds ``fields`` as text, ``before`` is null, ``source`` names the
    database, schema and table and carries the row's ``seq`` as log position.
    Rows read from files carry no commit time, so the source time is 0.
    """
    text_map = F.map_from_arrays(
        F.array(*[F.lit(f) for f in fields]),
        F.array(*[F.col(f).cast("string") for f in fields]),
    )
    source = source_map(table, F.lit(op == "r"), F.col("seq"), schema, prefix, db)
    return rows.select(
        F.lit(None).cast("map<string,string>").alias("before"),
        text_map.alias("after"),
        source.alias("source"),
        F.lit(op).alias("op"),
        F.lit(None).cast("bigint").alias("ts_ms"),
        F.lit(None).cast("map<string,string>").alias("transaction"),
        F.col("seq"),
    )


def _encoder(registry: dict[int, str]):
    def run(batches):
        codecs: dict[int, Codec] = {}
        for batch in batches:
            for sid, places in _by_schema(batch):
                part = batch.take(places)
                if sid not in codecs:
                    codecs[sid] = Codec(registry[sid])
                value = encode_columns(codecs[sid], sid, {name: part.column(name) for name in ENVELOPE_FIELDS})
                kept = [part.column(f.name).cast(f.type) for f in _ENCODED_ARROW if f.name != "value"]
                yield pa.RecordBatch.from_arrays([*kept, value], schema=_ENCODED_ARROW)
    return run


def encode_envelopes(envelopes: DataFrame, schemas: DataFrame | dict[int, str]) -> DataFrame:
    """Framed Avro messages for envelopes that name their ``schema_id``.

    Input columns: ``topic, partition, offset, seq, schema_id`` and the
    envelope columns ``before, after, source, op, ts_ms, transaction`` (row
    images and source as text maps); those that are missing are null.  Output:
    ``topic, partition, offset, seq, op, value``.
    """
    registry = schemas if isinstance(schemas, dict) else load_registry(schemas)
    ship_package(envelopes.sparkSession)
    cols = ["topic", "partition", "offset", "seq", "schema_id",
            "before", "after", "source", "op", "ts_ms", "transaction"]
    present = set(envelopes.columns)
    kinds = dict.fromkeys(("before", "after", "source", "transaction"), "map<string,string>") | {"partition": "int"}
    shaped = envelopes.select(*[
        F.col(c) if c in present else F.lit(None).cast(kinds.get(c, "bigint")).alias(c) for c in cols
    ])
    return shaped.mapInArrow(_encoder(registry), ENCODED_DDL)


def cdc_encode(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Decode each decodable message and encode it again with the same id, in one task.

    The re-encoded frame equals the original value byte for byte.
    """
    registry = load_registry(schemas)
    ship_package(messages.sparkSession)

    def recode(batches):
        codecs: dict[int, Codec | None] = {}
        for batch in batches:
            for sid, places in _by_schema(batch):
                part = batch.take(places)
                if sid not in codecs:
                    codecs[sid] = _envelope_codec(registry[sid]) if sid in registry else None
                if codecs[sid] is not None:
                    found, good = decode_envelopes(codecs[sid], part.column("payload"), ENVELOPE_FIELDS)
                    good = pa.array(good)
                    value = encode_columns(codecs[sid], sid, {name: column.filter(good) for name, column in found.items()})
                    kept = [part.column(c).filter(good) for c in ("topic", "partition", "offset")]
                    yield pa.RecordBatch.from_arrays([*kept, value], ["topic", "partition", "offset", "value_out"])

    frames = frame_unwrap(messages).filter("valid").select("topic", "partition", "offset", "schema_id", "payload")
    return frames.mapInArrow(recode, "topic string, partition int, offset bigint, value_out binary")
