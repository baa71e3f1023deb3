"""Batch jobs over the change log (``change_messages``) and the schema registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.avro import Codec, row_fields
from tickflow.operators import cdc as ops
from tickflow.schemas import SEQ_RUN_FACTOR
from tickflow.session import new_work_dir
from tickflow.sources import read_table

PREFIX = "mktfeed"
TICKER_TOPIC = f"{PREFIX}.public.tickers"
PAIR_TOPIC = f"{PREFIX}.public.trading_pairs"
CANDLE_TOPIC = f"{PREFIX}.public.candlestick_data"
BOOK_TOPIC = f"{PREFIX}.public.order_books"
TICKER_FIELDS = ["symbol", "price", "volume"]
PAIR_FIELDS = ["symbol", "baseAsset", "quoteAsset", "status"]


def _messages(spark: SparkSession, base: str, topic: str | None = None) -> DataFrame:
    df = read_table(spark, base, "change_messages")
    return df.filter(F.col("topic") == topic) if topic else df


def _schemas(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "schema_versions")


def frame_unwrap(spark: SparkSession, base: str) -> DataFrame:
    """Schema id and Avro body of every change message, malformed frames marked."""
    return ops.frame_unwrap(_messages(spark, base))


def schema_resolve(spark: SparkSession, base: str) -> DataFrame:
    """Registry subject, version and latest id for every valid frame."""
    return ops.schema_resolve(_messages(spark, base), _schemas(spark, base))


def cdc_decode(spark: SparkSession, base: str) -> DataFrame:
    """Every decodable change message as an envelope."""
    return ops.cdc_decode(_messages(spark, base), _schemas(spark, base))


def cdc_encode(spark: SparkSession, base: str) -> DataFrame:
    """Every decodable message re-encoded with its own schema id."""
    return ops.cdc_encode(_messages(spark, base), _schemas(spark, base))


def cdc_route(spark: SparkSession, base: str) -> DataFrame:
    """Ticker-table envelopes with the topic their table routes to."""
    return ops.cdc_route(_messages(spark, base), _schemas(spark, base), PREFIX, ["public.tickers"])


def frame_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Change messages that cannot be decoded, with the reason."""
    return ops.frame_quarantine(_messages(spark, base), _schemas(spark, base))


def cdc_after_image(spark: SparkSession, base: str) -> DataFrame:
    """New ticker row images with their log position as ``seq``."""
    decoded = ops.decode_frames(_messages(spark, base, TICKER_TOPIC), _schemas(spark, base))
    return ops.after_image(decoded.filter(F.col("reason").isNull()), TICKER_FIELDS)


def latest_state(spark: SparkSession, base: str, topic: str, fields: list[str], deletes: str) -> DataFrame:
    """Newest decoded row image per symbol on ``topic`` (see ``cdc.latest_changes``)."""
    decoded = ops.decode_frames(_messages(spark, base, topic), _schemas(spark, base))
    return ops.latest_changes(decoded.filter(F.col("reason").isNull()), fields, "symbol", deletes)


def ticker_latest_apply_deletes(spark: SparkSession, base: str) -> DataFrame:
    """Latest ticker per symbol from the change log, deleted symbols removed."""
    latest = latest_state(spark, base, TICKER_TOPIC, ["symbol", "price"], "apply")
    return latest.select(
        "symbol",
        F.lit(None).cast("string").alias("price_change"),
        F.lit(None).cast("string").alias("price_change_percent"),
        F.col("price").alias("last_price"),
        F.lit(None).cast("string").alias("volume"),
    )


def pair_latest_apply_deletes(spark: SparkSession, base: str) -> DataFrame:
    """Latest trading-pair state per symbol from the change log, deleted symbols removed."""
    latest = latest_state(spark, base, PAIR_TOPIC, PAIR_FIELDS, "apply")
    return latest.select(
        "symbol", F.col("baseAsset").alias("base_asset"), F.col("quoteAsset").alias("quote_asset"), "status"
    )


def decode_latest_schema(spark: SparkSession, base: str) -> DataFrame:
    """Ticker messages decoded with the latest ticker schema, whatever their own id."""
    return ops.decode_latest_schema(_messages(spark, base), _schemas(spark, base), TICKER_TOPIC)


def cdc_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot envelopes (``op='r'``) for every raw ticker row, flattened."""
    env = ops.snapshot_envelopes(read_table(spark, base, "ticker_rows"), "tickers", ["symbol", "price"],
                                 prefix=PREFIX)
    return env.select(
        "op",
        F.col("before").isNull().alias("before_is_null"),
        F.col("after").getItem("symbol").alias("after_symbol"),
        F.col("after").getItem("price").alias("after_price"),
        F.col("source").getItem("schema").alias("source_schema"),
        F.col("source").getItem("table").alias("source_table"),
        F.col("source").getItem("lsn").cast("bigint").alias("lsn"),
    )


def framed_changes(tables: dict[str, DataFrame], schemas: DataFrame, op: str = "r",
                   prefix: str = PREFIX) -> DataFrame:
    """Framed change messages for raw-table rows, each on topic ``<prefix>.public.<table>``.

    Each table is encoded with the latest schema of its topic's subject; the
    row fields that schema names form the after image.  Works on batch and
    streaming frames alike.
    """
    registry = ops.load_registry(schemas)
    latest = ops.latest_ids(schemas)
    parts = []
    for table, rows in tables.items():
        topic = f"{prefix}.public.{table}"
        sid = latest[f"{topic}-value"]
        fields = [f for f in row_fields(Codec(registry[sid])) if f in rows.columns]
        env = ops.change_envelopes(rows, table, fields, op, prefix=prefix)
        parts.append(env.withColumn("topic", F.lit(topic)).withColumn("schema_id", F.lit(sid)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return ops.encode_envelopes(out, registry).select("topic", "seq", "op", "value")


def export_snapshot(spark: SparkSession, tables: dict[str, DataFrame], schemas: DataFrame,
                    prefix: str = PREFIX) -> DataFrame:
    """Framed snapshot messages (``op='r'``) for the current rows of raw tables."""
    return framed_changes(tables, schemas, "r", prefix)


def change_capture_export(spark: SparkSession, base: str) -> DataFrame:
    """Publish raw ticker and pair rows as framed snapshot messages, written one
    folder per topic, and return the written messages."""
    tables = {
        "tickers": read_table(spark, base, "ticker_rows"),
        "trading_pairs": read_table(spark, base, "pair_rows"),
    }
    messages = export_snapshot(spark, tables, _schemas(spark, base))
    path = new_work_dir(spark, "change-export")
    messages.write.partitionBy("topic").parquet(path)
    return spark.read.schema("seq bigint, op string, value binary, topic string").parquet(path).select(
        "topic", "seq", "op", "value")


def _digest(fields: list[str]) -> Column:
    """SHA-256 of the texts of ``fields``; each has its length in front, and nulls differ from all texts."""
    text = lambda c: F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*(text(F.col(c).cast("string")) for c in fields)), 256))


def oldest_run(decoded: DataFrame) -> int | None:
    """The first load run that a change log has a row image of, on any topic."""
    return ops.after_image(decoded, []).agg(F.expr(f"min(seq) div {SEQ_RUN_FACTOR}")).first()[0]


def audit_rows(decoded: DataFrame, raw: DataFrame, topic: str, oldest: int | None = None) -> DataFrame:
    """Compare raw rows with a change log's row images, from the oldest run in any of its topics on.

    Earlier runs are older than the log.  Later ones count even if none of their messages
    is left on ``topic``.  A log without a readable row image has no start to compare from.
    ``oldest`` is the log's :func:`oldest_run`, if it has been looked up before.

    One row per ``run_id`` and ``seq`` that either side has: whether the raw table holds
    it, how many messages carry it, and whether any of them differs from the raw row.
    Rows are compared by digest, so their texts need not be moved.
    """
    fields = [c for c in raw.columns if c not in ("run_id", "seq")]
    sent = (ops.after_image(decoded.filter(F.col("topic") == topic), fields)
            .select("seq", _digest(fields).alias("image")))
    oldest = oldest_run(decoded) if oldest is None else oldest
    kept = raw.filter(F.col("run_id") >= F.lit(oldest)).select(
        F.col("seq").alias("raw_seq"), _digest(fields).alias("row")).distinct()
    both = sent.join(kept, F.col("seq") == F.col("raw_seq"), "full")
    seq = F.coalesce("seq", "raw_seq")
    return both.groupBy(seq.alias("seq")).agg(
        F.count("raw_seq").alias("stored"), F.count("seq").alias("messages"),
        F.bool_or(F.col("seq").isNotNull() & F.col("raw_seq").isNotNull() & ~F.col("image").eqNullSafe(F.col("row")))
        .alias("differs")).select(F.expr(f"seq div {SEQ_RUN_FACTOR}").alias("run_id"), "seq",
                                  (F.col("stored") > 0).alias("stored"), "messages", "differs")


def audit_report(rows: DataFrame) -> DataFrame:
    """Counts per run of the result of :func:`audit_rows`, for runs with a message on the topic."""
    return rows.groupBy("run_id").agg(
        F.count_if("stored").alias("raw_rows"), F.count_if(F.expr("stored AND messages = 0")).alias("missing"),
        F.count_if("differs").alias("differing"), F.count_if(F.expr("stored AND messages > 1")).alias("repeated"),
        F.count_if(~F.col("stored")).alias("extra"), F.sum("messages").alias("_messages"),
    ).filter("_messages > 0").drop("_messages")


def missing_rows(raw: DataFrame, rows: DataFrame, path: str) -> DataFrame:
    """The raw rows without a message, by the result of :func:`audit_rows`; they are listed at ``path``.

    Spark knows the size of a stored list, and shuffles the raw rows only if it is long.
    Runs outside the list need not be read.
    """
    rows.filter("stored AND messages = 0").select("run_id", "seq").write.parquet(path)
    lost = raw.sparkSession.read.schema("run_id bigint, seq bigint").parquet(path)
    first, last = lost.agg(F.min("run_id"), F.max("run_id")).first()
    return raw.filter(F.col("run_id").between(F.lit(first), F.lit(last))).join(lost, ["run_id", "seq"], "left_semi").distinct()


def capture_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per load run, the raw candle and book rows that the change log lacks or holds differently.

    The missing rows are written as tables of their own, ready to be published again.  These
    tables also hold the runs of which the log has no message at all; the report doesn't list them.
    """
    work = new_work_dir(spark, "capture-audit")
    decoded = ops.decode_frames(read_table(spark, base, "market_messages"), _schemas(spark, base))
    decoded.filter("reason IS NULL").select("topic", "after", "source", "op").write.parquet(f"{work}/decoded")
    decoded = spark.read.parquet(f"{work}/decoded")
    out, oldest = None, oldest_run(decoded)
    for table, source, topic in (("candlestick_data", "candle_rows", CANDLE_TOPIC), ("order_books", "book_rows", BOOK_TOPIC)):
        raw = read_table(spark, base, source)
        audit_rows(decoded, raw, topic, oldest).write.parquet(f"{work}/{table}")
        rows = spark.read.parquet(f"{work}/{table}")
        missing_rows(raw, rows, f"{work}/lost/{table}").write.parquet(f"{work}/missing/{table}")
        report = audit_report(rows).select(F.lit(table).alias("table_name"), "*")
        out = report if out is None else out.unionByName(report)
    return out


FRAME_UNWRAP_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", value,
         octet_length(value) >= 5 AND hex(value[1:1]) = '00' AS valid,
         CASE WHEN octet_length(value) >= 5 THEN CAST(('0x' || hex(value[2:5])) AS BIGINT) END AS raw_id
  FROM change_messages WHERE value IS NOT NULL
)
SELECT topic, "partition", "offset", valid,
       CASE WHEN valid THEN CAST(raw_id - CASE WHEN raw_id >= 2147483648 THEN 4294967296 ELSE 0 END
            AS INTEGER) END AS schema_id,
       CASE WHEN valid THEN value[6:] END AS payload
FROM m
"""

SCHEMA_RESOLVE_SQL = f"""
WITH f AS (SELECT * FROM ({FRAME_UNWRAP_SQL}) AS u WHERE valid),
v AS (SELECT DISTINCT ON (schema_id) schema_id, subject, version FROM schema_versions),
l AS (SELECT subject, arg_max(schema_id, version) AS latest_schema_id FROM schema_versions GROUP BY subject)
SELECT f.topic, f."partition", f."offset", f.schema_id, v.subject, v.version, l.latest_schema_id
FROM f LEFT JOIN v ON v.schema_id = f.schema_id LEFT JOIN l ON l.subject = f.topic || '-value'
"""
