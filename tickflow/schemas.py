"""Schemas of the raw tables, the change log and the serving tables.

Raw prices and quantities are decimal text exactly as the exchange sent them;
times are epoch milliseconds (UTC).  Every raw row carries ``run_id`` (the poll
run that fetched it) and ``seq`` (``run_id * 10**7`` plus the row's position in
its run), which orders changes per key.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Names of the twelve positional values of one candle entry, in payload order.
CANDLE_FIELDS = [
    "open_time", "open", "high", "low", "close", "volume",
    "close_time", "quote_asset_volume", "number_of_trades",
    "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume", "ignore",
]
# Candle values that are integers in the raw table; the rest stay text.
CANDLE_INT_FIELDS = {"open_time", "close_time", "number_of_trades"}

# The five list- or object-valued trading-pair fields stored as JSON text.
PAIR_NESTED_FIELDS = [
    "filters", "permissions", "permissionSets",
    "allowedSelfTradePreventionModes", "orderTypes",
]

# Multiplier that turns a run id into the base of its rows' seq values.
SEQ_RUN_FACTOR = 10_000_000

CANDLE_ROWS = T.StructType(
    [T.StructField(name, T.LongType() if name in CANDLE_INT_FIELDS else T.StringType())
     for name in CANDLE_FIELDS]
    + [T.StructField("symbol", T.StringType()),
       T.StructField("run_id", T.LongType()),
       T.StructField("seq", T.LongType())]
)

BOOK_ROWS = T.StructType([
    T.StructField("lastUpdateId", T.LongType()),
    T.StructField("bids", T.StringType()),
    T.StructField("asks", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("seq", T.LongType()),
])

TICKER_ROWS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("seq", T.LongType()),
])

PAIR_ROWS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("baseAsset", T.StringType()),
    T.StructField("baseAssetPrecision", T.LongType()),
    T.StructField("quoteAsset", T.StringType()),
    T.StructField("quotePrecision", T.LongType()),
    T.StructField("orderTypes", T.StringType()),
    T.StructField("icebergAllowed", T.BooleanType()),
    T.StructField("isSpotTradingAllowed", T.BooleanType()),
    T.StructField("isMarginTradingAllowed", T.BooleanType()),
    T.StructField("filters", T.StringType()),
    T.StructField("permissions", T.StringType()),
    T.StructField("permissionSets", T.StringType()),
    T.StructField("allowedSelfTradePreventionModes", T.StringType()),
    T.StructField("defaultSelfTradePreventionMode", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("seq", T.LongType()),
])

API_PAYLOADS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

CHANGE_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

SCHEMA_VERSIONS = T.StructType([
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("schema_id", T.IntegerType()),
    T.StructField("schema", T.StringType()),
])

RAW_TABLES = {
    "candle_rows": CANDLE_ROWS,
    "book_rows": BOOK_ROWS,
    "ticker_rows": TICKER_ROWS,
    "pair_rows": PAIR_ROWS,
    "api_payloads": API_PAYLOADS,
    "change_messages": CHANGE_MESSAGES,
    "schema_versions": SCHEMA_VERSIONS,
}

# Serving tables and their keys.
CANDLE_SERVING = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("avg_minute_price", T.DoubleType()),
    T.StructField("total_volume_min", T.DoubleType()),
    T.StructField("price_stddev", T.DoubleType()),
    T.StructField("max_spread", T.DoubleType()),
])
CANDLE_SERVING_KEYS = ["symbol", "window_start"]

BOOK_SERVING = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("lastupdateid", T.LongType()),
    T.StructField("bid_price", T.StringType()),
    T.StructField("bid_qty", T.StringType()),
    T.StructField("ask_price", T.StringType()),
    T.StructField("ask_qty", T.StringType()),
])
BOOK_SERVING_KEYS = ["symbol", "lastupdateid"]

TICKER_SERVING = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price_change", T.StringType()),
    T.StructField("price_change_percent", T.StringType()),
    T.StructField("last_price", T.StringType()),
    T.StructField("volume", T.StringType()),
])
TICKER_SERVING_KEYS = ["symbol"]

PAIR_SERVING = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("base_asset", T.StringType()),
    T.StructField("quote_asset", T.StringType()),
    T.StructField("status", T.StringType()),
])
PAIR_SERVING_KEYS = ["symbol"]
