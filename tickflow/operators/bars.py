"""Candle history beyond the minute: larger bars, gaps and daily changes.

A minute that several polls returned counts once, with the values of its newest copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import event_time, is_valid_symbol, parse_decimal, window_start_ms
from tickflow.functions.times import duration_ms
from tickflow.operators.latest import latest_by_key

BAR_SIZES = {"5m": "5 minutes", "1h": "1 hour", "1d": "1 day"}
MINUTE_MS = 60_000
DAY_MS = 86_400_000


def _newest(candles: DataFrame) -> DataFrame:
    """The newest copy of every candle with a valid symbol."""
    return latest_by_key(candles.filter(is_valid_symbol("symbol")), ["symbol", "open_time"], "seq")


def _at(value: str, time: str, pick) -> Column:
    """``value`` at the first or last ``time`` where it is a number."""
    return pick(value, F.when(F.col(value).isNotNull(), F.col(time)))


def candle_bars(candles: DataFrame, sizes: dict[str, str] | None = None) -> DataFrame:
    """Open, high, low and close of every bar of the given ``sizes``, named as in the result.

    Each size is built from the next smaller one, which has to divide it, so a year of minutes is shuffled once and
    the larger sizes only see bars.
    """
    bars = _newest(candles.select("symbol", "open_time", "open", "high", "low", "close", "volume",
                                  "number_of_trades", "seq")).select(
        "symbol", F.col("open_time").alias("start"), F.col("open_time").alias("open_at"), F.col("open_time").alias("close_at"),
        *(parse_decimal(c).alias(c) for c in ("open", "high", "low", "close")),
        parse_decimal("volume").cast("decimal(38,8)").alias("volume"),
        F.col("number_of_trades").alias("trades"), F.lit(1).cast("bigint").alias("candles"))
    out = None
    for name, size in sorted((sizes or BAR_SIZES).items(), key=lambda s: duration_ms(s[1])):
        bars = bars.groupBy("symbol", window_start_ms("start", duration_ms(size)).alias("start")).agg(
            _at("open", "open_at", F.min_by).alias("open"),
            F.min(F.when(F.col("open").isNotNull(), F.col("open_at"))).alias("open_at"),
            F.max("high").alias("high"), F.min("low").alias("low"),
            _at("close", "close_at", F.max_by).alias("close"),
            F.max(F.when(F.col("close").isNotNull(), F.col("close_at"))).alias("close_at"),
            F.sum("volume").cast("decimal(38,8)").alias("volume"),
            F.sum("trades").alias("trades"), F.sum("candles").alias("candles"))
        sized = bars.select("symbol", F.lit(name).alias("bar_size"), F.timestamp_millis("start").alias("bar_start"),
                            "open", "high", "low", "close", "volume", "trades", "candles")
        out = sized if out is None else out.unionByName(sized)
    return out


def candle_gaps(candles: DataFrame) -> DataFrame:
    """Stretches of minutes without a candle between two minutes of the same symbol that have one.

    The days of a symbol are searched side by side; only the first and last minute of
    each day meet in one place to find the gaps between days.
    """
    minutes = candles.filter(is_valid_symbol("symbol") & F.col("open_time").isNotNull()).select(
        "symbol", F.floor(F.col("open_time") / MINUTE_MS).alias("minute")).distinct()
    day = F.floor(F.col("minute") / (DAY_MS // MINUTE_MS))
    within = minutes.withColumn("before", F.lag("minute").over(Window.partitionBy("symbol", day).orderBy("minute")))
    ends = minutes.groupBy("symbol", day.alias("day")).agg(F.min("minute").alias("minute"), F.max("minute").alias("last"))
    between = ends.withColumn("before", F.lag("last").over(Window.partitionBy("symbol").orderBy("day")))
    found = within.unionByName(between.select("symbol", "minute", "before")).filter(F.col("minute") > F.col("before") + 1)
    return found.select(
        "symbol", F.timestamp_millis((F.col("before") + 1) * MINUTE_MS).alias("gap_start"),
        F.timestamp_millis(F.col("minute") * MINUTE_MS).alias("gap_end"),
        (F.col("minute") - F.col("before") - 1).alias("missing_minutes"))


def day_change(candles: DataFrame) -> DataFrame:
    """Each symbol's price change and volume over the 24 hours up to its latest candle."""
    kept = _newest(candles.select("symbol", "open_time", "open", "close", "volume", "seq")).select(
        "symbol", "open_time", parse_decimal("open").alias("open"), parse_decimal("close").alias("close"),
        parse_decimal("volume").cast("decimal(38,8)").alias("volume")).filter("open IS NOT NULL AND close IS NOT NULL")
    latest = kept.groupBy("symbol").agg(F.max("open_time").alias("last_time"), F.max_by("close", "open_time").alias("last_price"))
    day = kept.join(latest, "symbol").filter(F.col("open_time") > F.col("last_time") - DAY_MS)
    change = (F.col("last_price") - F.col("first_open")).cast("decimal(28,8)")
    return day.groupBy("symbol", "last_time", "last_price").agg(
        F.min_by("open", "open_time").alias("first_open"), F.sum("volume").cast("decimal(38,8)").alias("volume")
    ).select(
        "symbol", event_time("last_time").alias("as_of"), "last_price", change.alias("price_change"),
        F.try_divide(100 * change.cast("double"), F.col("first_open").cast("double")).alias("price_change_percent"), "volume")


CANDLE_BARS_SQL = r"""
WITH n AS (
  SELECT DISTINCT ON (symbol, open_time) * FROM candle_rows
  WHERE symbol IS NOT NULL AND trim(symbol) <> '' ORDER BY symbol, open_time, seq DESC),
v AS (
  SELECT symbol, open_time, number_of_trades, {values} FROM n),
b AS (SELECT v.*, s.bar_size, open_time - (open_time % s.ms + s.ms) % s.ms AS start
      FROM v, (VALUES ('5m', 300000), ('1h', 3600000), ('1d', 86400000)) AS s(bar_size, ms))
SELECT symbol, bar_size, make_timestamp(start * 1000) AS bar_start,
       arg_min(open, open_time) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, open_time) FILTER (WHERE close IS NOT NULL) AS close,
       CAST(sum(volume) AS DECIMAL(38,8)) AS volume, CAST(sum(number_of_trades) AS BIGINT) AS trades, count(*) AS candles
FROM b GROUP BY symbol, bar_size, start
""".replace("{values}", ", ".join(
    rf"CASE WHEN regexp_full_match({c}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') "
    rf"THEN TRY_CAST(trim({c}) AS DECIMAL(28,8)) END AS {c}" for c in ("open", "high", "low", "close", "volume")))

CANDLE_GAPS_SQL = """
WITH m AS (SELECT DISTINCT symbol, open_time // 60000 AS minute FROM candle_rows
           WHERE symbol IS NOT NULL AND trim(symbol) <> ''),
g AS (SELECT symbol, minute, lag(minute) OVER (PARTITION BY symbol ORDER BY minute) AS before FROM m)
SELECT symbol, make_timestamp((before + 1) * 60000000) AS gap_start, make_timestamp(minute * 60000000) AS gap_end,
       minute - before - 1 AS missing_minutes
FROM g WHERE minute > before + 1
"""
