"""Whole-market jobs: archived polls carried to the serving tables, and the raw tables side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions import duration_ms, is_valid_symbol, window_start_ms
from tickflow.operators import cdc, market
from tickflow.operators.candles import PARTS_DDL, finish_stats, merge_parts, stats_aggregates, stats_sql, with_measures
from tickflow.operators.latest import latest_by_key
from tickflow.plans.loads import LOAD_TABLES, load_runs
from tickflow.plans.streams import (CANDLE_WINDOW, changed_rows, start_book_serving, start_capture, start_pair_serving,
                                    start_ticker_serving)
from tickflow.plans.books import book_serving_table
from tickflow.plans.candles import candle_serving_table
from tickflow.plans.tickers import pair_serving_table, ticker_serving_table
from tickflow.schemas import BOOK_ROWS, CANDLE_ROWS, CANDLE_SERVING, CANDLE_SERVING_KEYS
from tickflow.session import new_work_dir
from tickflow.sinks.fs import path_exists
from tickflow.sinks.keyed import VERSION, KeyedTable
from tickflow.sources import read_table
from tickflow.streaming.runner import await_all
from tickflow.streaming.sinks import DRAIN_TRIGGER, start_foreach_batch

# Most files that one micro-batch takes from the raw tables or the change log.
BATCH_FILES = 1000


class RunningWindows:
    """Served candle windows that any later candle may still change.

    Every micro-batch leaves the sums of its own candles for each window.  The windows it
    touches are served again from the sums of all batches, so no window waits for a
    watermark and no candle is read twice.  A repeated batch replaces what it left before.
    """

    def __init__(self, spark: SparkSession, root: str):
        keys = [f for f in CANDLE_SERVING.fields if f.name in CANDLE_SERVING_KEYS]
        parts = T.StructType([*keys, *T.StructType.fromDDL(PARTS_DDL).fields])
        self.parts = KeyedTable(spark, f"{root}/candle-parts", parts, CANDLE_SERVING_KEYS)
        self.served = candle_serving_table(spark, f"{root}/candlestick")

    def add(self, candles: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of raw candles and serve the windows it touches."""
        start = F.timestamp_millis(window_start_ms("open_time", duration_ms(CANDLE_WINDOW))).alias("window_start")
        usable = candles.filter(is_valid_symbol("symbol") & F.col("open_time").isNotNull())
        self.parts.upsert(with_measures(usable).groupBy("symbol", start).agg(*stats_aggregates()), batch_id, reduce=False)
        so_far = self.parts.history().filter(F.col(VERSION) <= batch_id)
        touched = so_far.filter(F.col(VERSION) == batch_id).select(*CANDLE_SERVING_KEYS)
        whole = so_far.join(touched, CANDLE_SERVING_KEYS, "left_semi").groupBy(*CANDLE_SERVING_KEYS).agg(*merge_parts())
        self.served.upsert(whole.select(*CANDLE_SERVING_KEYS, *finish_stats()), batch_id, reduce=False)


def publish_loaded(spark: SparkSession, schemas: DataFrame, root: str) -> None:
    """Publish the rows of finished loads that are new in the raw tables, one topic per table.

    Checkpoints remember which files were published, so each row is published once.  Rows of a
    load that broke off are passed over.
    """
    loads = spark.read.schema("run_id bigint, load bigint").parquet(f"{root}/raw/loads")
    captures = []
    for name, schema in LOAD_TABLES.items():
        stored = T.StructType([*schema.fields, T.StructField("load", T.LongType())])
        rows = spark.readStream.schema(stored).option("maxFilesPerTrigger", BATCH_FILES).parquet(f"{root}/raw/{name}")
        finished = rows.join(loads, ["run_id", "load"], "left_semi").select(*schema.names)
        captures.append(start_capture(finished, name, schemas, f"{root}/log/{name}", f"{root}/checkpoints/capture-{name}",
                                      DRAIN_TRIGGER))
    await_all(captures)


def _published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The messages of one topic as a stream; a row's place in its table is its offset."""
    log = (spark.readStream.schema("seq bigint, op string, value binary, topic string")
           .option("maxFilesPerTrigger", BATCH_FILES).parquet(f"{root}/log/{name}"))
    return log.select("topic", F.lit(0).alias("partition"), F.col("seq").alias("offset"), "value")


def serve_published(spark: SparkSession, schemas: DataFrame, root: str) -> dict[str, KeyedTable]:
    """Decode the new messages of all four topics as streams and upsert them into the serving tables."""
    registry = cdc.load_registry(schemas)
    windows = RunningWindows(spark, f"{root}/serving")
    tables = {
        "tickers": ticker_serving_table(spark, f"{root}/serving/tickers"),
        "trading_pairs": pair_serving_table(spark, f"{root}/serving/trading_pairs"),
        "order_books": book_serving_table(spark, f"{root}/serving/order_books"),
        "candlestick_data": windows.served,
    }
    start = {
        "tickers": lambda log, at: start_ticker_serving(
            log, registry, tables["tickers"], f"{root}/quarantine/tickers", at, DRAIN_TRIGGER),
        "trading_pairs": lambda log, at: start_pair_serving(
            log, registry, tables["trading_pairs"], f"{root}/quarantine/trading_pairs", at, DRAIN_TRIGGER),
        "order_books": lambda log, at: start_book_serving(
            changed_rows(log, registry, BOOK_ROWS), tables["order_books"], at, DRAIN_TRIGGER),
        "candlestick_data": lambda log, at: start_foreach_batch(
            changed_rows(log, registry, CANDLE_ROWS), windows.add, at, DRAIN_TRIGGER, "running_windows"),
    }
    # a topic without any message yet has no folder
    await_all([run(_published(spark, root, name), f"{root}/checkpoints/serve-{name}")
               for name, run in start.items() if path_exists(spark, f"{root}/log/{name}")])
    return tables


def current_state(tables: dict[str, KeyedTable]) -> DataFrame:
    """One row per symbol in any serving table: its ticker, pair, newest order book and newest candle window."""
    books = latest_by_key(tables["order_books"].history(), ["symbol"], ["seq", VERSION])
    windows = latest_by_key(tables["candlestick_data"].read(), ["symbol"], "window_start")
    return (tables["tickers"].read().select("symbol", "last_price")
            .join(tables["trading_pairs"].read(), "symbol", "full")
            .join(books.select("symbol", "lastupdateid", "bid_price", "ask_price"), "symbol", "full")
            .join(windows.select("symbol", "window_start", "avg_minute_price", "total_volume_min"), "symbol", "full")
            .select("symbol", "last_price", "base_asset", "quote_asset", "status", "lastupdateid", "bid_price", "ask_price",
                    "window_start", "avg_minute_price", "total_volume_min"))


def carry_polls(spark: SparkSession, payloads: DataFrame, schemas: DataFrame, root: str) -> DataFrame:
    """Load complete polls, publish their rows as changes, serve the changes, and show each symbol's state.

    Everything is kept under ``root``.  Called again with the same ``root``, the job takes only
    polls it has not loaded yet, and each step goes on from where it stopped.
    """
    if path_exists(spark, f"{root}/raw/loads"):
        known = spark.read.schema("run_id bigint, load bigint").parquet(f"{root}/raw/loads")
        payloads = payloads.join(known, "run_id", "left_anti")
    load_runs(spark, payloads, f"{root}/raw")
    publish_loaded(spark, schemas, root)
    return current_state(serve_published(spark, schemas, root))


def archive_to_serving(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Carry every complete archived poll to the serving tables and show each symbol's current state."""
    return carry_polls(spark, read_table(spark, base, "api_payloads"), read_table(spark, base, "schema_versions"),
                       root or new_work_dir(spark, "archive-to-serving"))


def market_view(spark: SparkSession, base: str) -> DataFrame:
    """Each poll's ticker, pair, order book and newest candle in one row per symbol."""
    return market.market_view(*(read_table(spark, base, name) for name in ("ticker_rows", "pair_rows", "book_rows", "candle_rows")))


_NEWEST = "QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY run_id DESC, fetched_at DESC, n DESC) = 1"

ARCHIVE_TO_SERVING_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM api_payloads),
ok AS (SELECT * FROM d WHERE run_id IN (
  SELECT run_id FROM d GROUP BY run_id HAVING bool_and(http_status BETWEEN 200 AND 299))),
lists AS (
  SELECT run_id, endpoint, symbol, fetched_at,
         json_extract(CASE WHEN endpoint = 'trading_pairs' THEN json_extract(body, '$.symbols') ELSE body END, '$[*]') AS l
  FROM ok WHERE endpoint <> 'order_book'),
entries AS (SELECT run_id, endpoint, symbol AS asked, fetched_at, unnest(l) AS e, generate_subscripts(l, 1) AS n FROM lists),
t AS (SELECT e->>'$.symbol' AS symbol, e->>'$.price' AS last_price
      FROM entries WHERE endpoint = 'ticker' {_NEWEST}),
p AS (SELECT e->>'$.symbol' AS symbol, e->>'$.baseAsset' AS base_asset, e->>'$.quoteAsset' AS quote_asset, e->>'$.status' AS status
      FROM entries WHERE endpoint = 'trading_pairs' {_NEWEST}),
b AS (SELECT symbol, CAST(body->>'$.lastUpdateId' AS BIGINT) AS lastupdateid,
             body->>'$.bids[0][0]' AS bid_price, body->>'$.asks[0][0]' AS ask_price, 0 AS n
      FROM ok WHERE endpoint = 'order_book' AND body->>'$.lastUpdateId' IS NOT NULL {_NEWEST}),
candles AS (SELECT asked AS symbol, CAST(e->>'$[0]' AS BIGINT) AS open_time, e->>'$[2]' AS high, e->>'$[3]' AS low,
                   e->>'$[4]' AS close, e->>'$[5]' AS volume
            FROM entries WHERE endpoint = 'candlestick'),
c AS (SELECT * FROM ({stats_sql("candles", 60_000)}) AS s
      QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) = 1)
SELECT symbol, last_price, base_asset, quote_asset, status, lastupdateid, bid_price, ask_price,
       window_start, avg_minute_price, total_volume_min
FROM t FULL JOIN p USING (symbol) FULL JOIN b USING (symbol) FULL JOIN c USING (symbol)
WHERE trim(symbol) <> ''
"""
