"""One row per poll and symbol from the four raw tables side by side.

The four tables are brought to one narrow shape and grouped once, so their rows meet in a
single shuffle, and each map task sends at most one row per table, poll and symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions import event_time, is_valid_symbol, level_value, parse_decimal, parse_levels
from tickflow.operators.books import TOP_OF_BOOK_SQL
from tickflow.operators.candles import CANDLE_MEASURES_SQL


def market_view(tickers: DataFrame, pairs: DataFrame, books: DataFrame, candles: DataFrame) -> DataFrame:
    """Ticker, trading pair, top of book and newest candle of every symbol in every poll.

    What a table lacks is null, and so is a price that is not a number.  Of several rows of a
    symbol in one poll the last one counts; of candles, the one that opened last.
    """
    price = lambda side: parse_decimal(level_value(parse_levels(side), 0, 0))
    parts = {
        "ticker": (tickers, F.struct("seq", parse_decimal("price").alias("last_price"))),
        "pair": (pairs, F.struct("seq", F.col("baseAsset").alias("base_asset"), F.col("quoteAsset").alias("quote_asset"), "status")),
        "book": (books, F.struct("seq", price("bids").alias("bid_price"), price("asks").alias("ask_price"))),
        "candle": (candles, F.struct("open_time", "seq", parse_decimal("close").alias("candle_close"))),
    }
    rows = None
    for name, (table, values) in parts.items():
        part = table.filter(is_valid_symbol("symbol")).select("run_id", "symbol", values.alias(name))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    # structs compare by their first fields, which name the newest row; nulls do not take part
    newest = rows.groupBy("run_id", "symbol").agg(*(F.max(name).alias(name) for name in parts))
    return newest.select(
        "run_id", "symbol", "pair.base_asset", "pair.quote_asset", "pair.status", "ticker.last_price", "book.bid_price",
        "book.ask_price", event_time("candle.open_time").alias("candle_time"), "candle.candle_close")


def _last(order: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY run_id, symbol ORDER BY {order}) = 1"


def _number(text: str) -> str:
    number = "' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'"
    return f"CASE WHEN regexp_full_match({text}, {number}) THEN TRY_CAST(trim({text}) AS DECIMAL(28,8)) END"


MARKET_VIEW_SQL = f"""
WITH t AS (SELECT run_id, symbol, {_number("price")} AS last_price FROM ticker_rows {_last("seq DESC")}),
p AS (SELECT run_id, symbol, baseAsset AS base_asset, quoteAsset AS quote_asset, status FROM pair_rows {_last("seq DESC")}),
b AS (SELECT run_id, symbol, {_number("bid_price")} AS bid_price, {_number("ask_price")} AS ask_price
      FROM ({TOP_OF_BOOK_SQL}) AS top JOIN (SELECT DISTINCT run_id, seq FROM book_rows) AS r USING (seq) {_last("seq DESC")}),
c AS (SELECT run_id, symbol, epoch_ms(open_time) AS candle_time, price AS candle_close
      FROM ({CANDLE_MEASURES_SQL}) AS m JOIN (SELECT DISTINCT run_id, seq, open_time FROM candle_rows) AS r USING (run_id, seq)
      {_last("open_time DESC, seq DESC")})
SELECT run_id, symbol, base_asset, quote_asset, status, last_price, bid_price, ask_price, candle_time, candle_close
FROM t FULL JOIN p USING (run_id, symbol) FULL JOIN b USING (run_id, symbol) FULL JOIN c USING (run_id, symbol)
WHERE trim(symbol) <> ''
"""
