"""Change feeds for subscribers: listings as changes, old messages, each change once, and late joiners."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions import is_valid_symbol
from tickflow.functions.avro import AvroDecodeError, AvroSchemaError, Codec, envelope_to_text, row_fields
from tickflow.functions.resolution import ResolutionError, Resolver
from tickflow.operators import cdc
from tickflow.operators.fields import payload_fields as fields_of
from tickflow.operators.latest import latest_by_key
from tickflow.operators.ordering import ordered_rank
from tickflow.plans.changes import BOOK_TOPIC, CANDLE_TOPIC, PAIR_TOPIC
from tickflow.plans.streams import market_replay, start_quarantine
from tickflow.schemas import SEQ_RUN_FACTOR
from tickflow.session import new_work_dir, ship_package
from tickflow.sinks.fs import path_exists
from tickflow.sinks.keyed import KeyedTable
from tickflow.sources import read_table
from tickflow.streaming.runner import await_all, drain
from tickflow.streaming.sinks import DRAIN_TRIGGER, start_append


def payload_fields(spark: SparkSession, base: str) -> DataFrame:
    """List every field of the archived responses with its types and runs."""
    return fields_of(read_table(spark, base, "api_payloads"))


# ------------------------------------------------------------ listings as changes

def listing_changes(pairs: DataFrame, fields: list[str]) -> DataFrame:
    """Differences between each run's pair listing and that of the run before it.

    Columns: run_id, symbol, op, before, after and seq (the new row's, or the start of the
    run that a symbol is missing from).  The first run gives a snapshot.  All changes of a
    symbol follow from its neighbouring rows, so every image moves once.
    """
    runs = ordered_rank(pairs.select("run_id").distinct(), "run_id", name="run")
    following = runs.select((F.col("run") - 1).alias("run"), F.col("run_id").alias("next_run"))
    image = F.map_from_arrays(F.array(*map(F.lit, fields)), F.array(*(F.col(f).cast("string") for f in fields)))
    newest = latest_by_key(pairs.filter(is_valid_symbol("symbol")), ["run_id", "symbol"], "seq")
    rows = newest.select("run_id", "symbol", "seq", image.alias("image")).join(runs, "run_id").join(following, "run", "left")
    order = Window.partitionBy("symbol").orderBy("run")
    near = rows.withColumns({"old": F.lag("image").over(order), "old_run": F.lag("run").over(order), "new_run": F.lead("run").over(order)})
    known = F.coalesce(F.col("old_run") == F.col("run") - 1, F.lit(False))
    none = F.lit(None).cast("map<string,string>")
    text = lambda c: F.transform(F.array(*map(F.lit, fields)), lambda f: F.element_at(c, f))
    differs = ~text(F.col("image")).eqNullSafe(text(F.col("old")))
    change = lambda run, op, before, after, seq: F.struct(
        run.alias("run_id"), op.alias("op"), before.alias("before"), after.alias("after"), seq.alias("seq"))
    present = F.when(~known, change(F.col("run_id"), F.when(F.col("run") == 0, "r").otherwise("c"), none, F.col("image"), F.col("seq"))
                     ).when(differs, change(F.col("run_id"), F.lit("u"), F.col("old"), F.col("image"), F.col("seq")))
    gone = F.when(F.col("next_run").isNotNull() & ~F.coalesce(F.col("new_run") == F.col("run") + 1, F.lit(False)),
                  change(F.col("next_run"), F.lit("d"), F.col("image"), none, F.col("next_run") * SEQ_RUN_FACTOR))
    return near.select("symbol", F.explode(F.array_compact(F.array(present, gone))).alias("c")).select(
        "c.run_id", "symbol", "c.op", "c.before", "c.after", "c.seq")


def with_tombstones(messages: DataFrame) -> DataFrame:
    """Follow each delete among ``messages`` (topic, seq, op, value) with a message without a value."""
    tombstone = F.array(F.struct("value", F.lit(False).alias("tombstone")),
                        F.struct(F.lit(None).cast("binary").alias("value"), F.lit(True).alias("tombstone")))
    return messages.withColumn("sent", F.slice(tombstone, F.lit(1), F.when(F.col("op") == "d", 2).otherwise(1))).select(
        "topic", "seq", "op", F.inline("sent"))


def pair_change_capture(spark: SparkSession, base: str) -> DataFrame:
    """Turn successive pair listings into changes; their framed messages are written beside the result."""
    work, schemas = new_work_dir(spark, "pair-changes"), read_table(spark, base, "schema_versions")
    registry, latest = cdc.load_registry(schemas), cdc.latest_ids(schemas)[f"{PAIR_TOPIC}-value"]
    fields = row_fields(Codec(registry[latest]))
    listing_changes(read_table(spark, base, "pair_rows"), fields).write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")
    source = cdc.source_map("trading_pairs", F.col("op") == "r", F.col("seq"))
    envelopes = changes.select("before", "after", source.alias("source"), "op", "seq",
                               F.lit(PAIR_TOPIC).alias("topic"), F.lit(latest).alias("schema_id"))
    with_tombstones(cdc.encode_envelopes(envelopes, registry)).write.parquet(f"{work}/messages")
    return changes.drop("seq")


# ------------------------------------------------------------ old messages in the newest schema

_RESOLVED = ("topic string, partition int, offset bigint, schema_id int, reader_schema_id int, compatible boolean, "
             "op string, before map<string,string>, after map<string,string>")


def decode_resolved(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Decode each message with its own schema and read it with the newest one of its topic's subject.

    Messages that do not decode are left out.  ``compatible`` is false where the topic has
    no schema or the message can't be read with it.
    """
    registry, latest = cdc.load_registry(schemas), cdc.latest_ids(schemas)
    text = pa.map_(pa.string(), pa.string())
    kinds = [pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.string(), text, text]
    names = [f.split()[0] for f in _RESOLVED.replace("string,string", "").split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codecs, resolvers = {}, {}
        for batch in batches:
            rows = []
            for topic, partition, offset, own, payload in zip(*(c.to_pylist() for c in batch.columns)):
                try:
                    if own not in codecs:
                        codecs[own] = Codec(registry[own])
                    value = codecs[own].decode(payload)
                except (KeyError, AvroSchemaError, AvroDecodeError):
                    continue
                newest, read = latest.get(f"{topic}-value"), None
                if newest is not None:
                    if (own, newest) not in resolvers:
                        resolvers[own, newest] = Resolver(codecs[own].schema, json.loads(registry[newest]))
                    try:
                        read = envelope_to_text(resolvers[own, newest].read(value))
                    except ResolutionError:
                        pass
                rows.append((topic, partition, offset, own, newest, read is not None, *((read or {}).get(c) for c in ("op", "before", "after"))))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * len(kinds), kinds)], names)

    ship_package(messages.sparkSession)
    frames = cdc.frame_unwrap(messages).filter("valid").select("topic", "partition", "offset", "schema_id", "payload")
    return frames.mapInArrow(run, _RESOLVED)


def decode_resolved_schema(spark: SparkSession, base: str) -> DataFrame:
    """Ticker and pair messages of all schema versions as rows of the newest."""
    return decode_resolved(read_table(spark, base, "change_messages"), read_table(spark, base, "schema_versions"))


# ------------------------------------------------------------ each change once

CHANGES_ONCE = "lsn bigint, op string, symbol string, open_time bigint, open string, high string, low string, close string, volume string"


def candle_changes(decoded: DataFrame) -> DataFrame:
    """Columns of ``CHANGES_ONCE`` for each decoded candle change; deletes show the row they removed."""
    image = F.coalesce("after", "before")
    fields = [f.split() for f in CHANGES_ONCE.split(", ")[2:]]
    return decoded.filter("reason IS NULL").select(
        F.col("source")["lsn"].cast("bigint").alias("lsn"), "op", *(image[n].cast(kind).alias(n) for n, kind in fields))


def start_changes_once(messages: DataFrame, registry: dict[int, str], out: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append each candle change to ``out`` once, however often and however late it is delivered again.

    The positions seen are kept as the stream's state, eight bytes for each change.
    """
    changes = candle_changes(cdc.decode_frames(messages, registry)).dropDuplicates(["lsn"])
    return start_append(changes, out, checkpoint, trigger, "candle_changes_once")


def candle_changes_once(spark: SparkSession, base: str) -> DataFrame:
    """Stream the candle changes of the log, each once.

    Messages that cannot be decoded are set aside, and repeated deliveries are counted
    per micro-batch, both next to the result.
    """
    work = new_work_dir(spark, "changes-once")
    registry = cdc.load_registry(read_table(spark, base, "schema_versions"))
    messages = market_replay(spark, base, work, CANDLE_TOPIC)
    aside = start_quarantine(messages, registry, f"{work}/quarantine", f"{work}/checkpoints/quarantine", DRAIN_TRIGGER)
    drain(spark, lambda: start_changes_once(messages, registry, f"{work}/out", f"{work}/checkpoints/changes", DRAIN_TRIGGER),
          repeated="numDroppedDuplicateRows").write.parquet(f"{work}/progress")
    await_all([aside])
    return spark.read.schema(CHANGES_ONCE).parquet(f"{work}/out")


# ------------------------------------------------------------ a snapshot while changes arrive

BOOK_STATE = "symbol string, lastupdateid bigint, bids string, asks string, seq bigint"


def book_change_rows(decoded: DataFrame) -> DataFrame:
    """Order-book changes as keyed rows, deletes flagged, with the log ``offset`` they arrived at."""
    image = F.coalesce("after", "before")
    return decoded.filter("reason IS NULL").select(
        image["symbol"].alias("symbol"), image["lastUpdateId"].cast("bigint").alias("lastupdateid"), F.col("after")["bids"].alias("bids"),
        F.col("after")["asks"].alias("asks"), F.col("source")["lsn"].cast("bigint").alias("seq"),
        F.col("after").isNull().alias("_deleted"), F.lit(1).cast("bigint").alias("changed"), "offset")


def snapshot_chunks(table: DataFrame, changes: DataFrame, target: KeyedTable, finished: str, chunks: int,
                    at_most: int | None = None) -> None:
    """Copy ``table`` into ``target`` in ``chunks``, each with the changes that arrived while it was read.

    A chunk is a range of positions of the table.  The log's marks before and after it
    frame its changes, which replace the chunk's rows of the same keys.  ``finished`` lists
    the chunks that are complete; a snapshot that was broken off, or that ends after
    ``at_most`` chunks, goes on behind them.
    """
    spark = table.sparkSession
    shares = [i / chunks for i in range(1, chunks)]
    bounds = lambda rows, c: rows.agg(F.percentile_approx(c, shares)).first()[0] or [0] * (chunks - 1) if shares else []
    marks, cuts = bounds(changes, "offset"), bounds(table, "seq")
    done = {r[0] for r in spark.read.parquet(finished).collect()} if path_exists(spark, finished) else set()
    usable = is_valid_symbol("symbol") & F.col("lastupdateid").isNotNull()

    def between(rows: DataFrame, column: str, ends: list, i: int) -> DataFrame:
        low = F.col(column) > ends[i - 1] if i else F.lit(True)
        return rows.filter(low & (F.col(column) <= ends[i] if i < len(ends) else F.lit(True)))

    for i in [i for i in range(chunks) if i not in done][:at_most]:
        rows = between(table, "seq", cuts, i).withColumns({"_deleted": F.lit(False), "changed": F.lit(0).cast("bigint")})
        both = rows.unionByName(between(changes, "offset", marks, i).drop("offset")).filter(usable)
        target.upsert(both, i)
        spark.range(i, i + 1).coalesce(1).write.mode("append").parquet(finished)


def incremental_snapshot(spark: SparkSession, base: str, root: str | None = None, chunks: int = 4,
                         at_most: int | None = None) -> DataFrame:
    """The order-book table as a new subscriber gets it, although the log has lost its older part.

    Call it again with the same ``root`` to go on after the last finished chunk.
    """
    root = root or new_work_dir(spark, "snapshot")
    registry = cdc.load_registry(read_table(spark, base, "schema_versions"))
    messages = read_table(spark, base, "market_messages").filter(F.col("topic") == BOOK_TOPIC)
    if not path_exists(spark, f"{root}/changes/_SUCCESS"):
        cdc.frame_quarantine(messages, registry).write.mode("overwrite").parquet(f"{root}/quarantine")
        book_change_rows(cdc.decode_frames(messages, registry)).write.mode("overwrite").parquet(f"{root}/changes")
    table = read_table(spark, base, "book_rows").select("symbol", F.col("lastUpdateId").alias("lastupdateid"), "bids", "asks", "seq")
    target = KeyedTable(spark, f"{root}/table", T.StructType.fromDDL(BOOK_STATE), ["symbol", "lastupdateid"], ["seq", "changed"])
    snapshot_chunks(table, spark.read.parquet(f"{root}/changes"), target, f"{root}/finished", chunks, at_most)
    return target.read()
