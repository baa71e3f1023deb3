"""Ticker and trading-pair rows: symbol filtering and serving-table projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import is_valid_symbol
from tickflow.operators.latest import latest_by_key


def valid_symbol(df: DataFrame) -> DataFrame:
    """Rows whose symbol is not null and not blank; symbols are never rewritten."""
    return df.filter(is_valid_symbol("symbol"))


def tickers_clean(tickers: DataFrame) -> DataFrame:
    """Valid ticker rows as ``(symbol, last_price, seq)``; the price text is kept as is."""
    return valid_symbol(tickers).select("symbol", F.col("price").alias("last_price"), "seq")


def pairs_clean(pairs: DataFrame) -> DataFrame:
    """Valid pair rows as snake-case ``(symbol, base_asset, quote_asset, status, seq)``."""
    return valid_symbol(pairs).select(
        "symbol",
        F.col("baseAsset").alias("base_asset"),
        F.col("quoteAsset").alias("quote_asset"),
        "status",
        "seq",
    )


def ticker_serving_rows(cleaned: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Shape cleaned tickers as serving rows; the three unfilled columns stay null.

    ``extra`` columns are carried through after ``seq``.
    """
    return cleaned.select(
        "symbol",
        F.lit(None).cast("string").alias("price_change"),
        F.lit(None).cast("string").alias("price_change_percent"),
        "last_price",
        F.lit(None).cast("string").alias("volume"),
        "seq",
        *extra,
    )


VALID_SYMBOL_SQL = "SELECT * FROM ticker_rows WHERE symbol IS NOT NULL AND trim(symbol) <> ''"
TICKERS_CLEAN_SQL = (
    "SELECT symbol, price AS last_price, seq FROM ticker_rows "
    "WHERE symbol IS NOT NULL AND trim(symbol) <> ''"
)
PAIRS_CLEAN_SQL = (
    "SELECT symbol, baseAsset AS base_asset, quoteAsset AS quote_asset, status, seq "
    "FROM pair_rows WHERE symbol IS NOT NULL AND trim(symbol) <> ''"
)
TICKER_LATEST_SQL = """
SELECT symbol, CAST(NULL AS VARCHAR) AS price_change, CAST(NULL AS VARCHAR) AS price_change_percent,
       price AS last_price, CAST(NULL AS VARCHAR) AS volume
FROM ticker_rows WHERE symbol IS NOT NULL AND trim(symbol) <> ''
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) = 1
"""


def pair_history(pairs: DataFrame) -> DataFrame:
    """Versions of every trading pair: runs in a row that list it with the same assets and status."""
    state = F.struct("baseAsset", "quoteAsset", "status")
    listed = latest_by_key(pairs.filter(is_valid_symbol("symbol")), ["symbol", "run_id"], "seq").select(
        "symbol", "run_id", "baseAsset", "quoteAsset", "status", state.alias("state"))
    runs = Window.partitionBy("symbol").orderBy("run_id")
    changed = ~F.lag("state").over(runs).eqNullSafe(F.col("state"))
    versions = listed.withColumn("changed", changed.cast("bigint")).withColumn("version", F.sum("changed").over(runs))
    rows = versions.groupBy("symbol", "version").agg(
        F.first("baseAsset").alias("base_asset"), F.first("quoteAsset").alias("quote_asset"), F.first("status").alias("status"),
        F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"), F.count("*").alias("runs"))
    last = F.max("version").over(Window.partitionBy("symbol"))
    return rows.withColumn("is_current", F.col("version") == last)
