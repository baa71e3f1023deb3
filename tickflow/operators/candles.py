"""Candle measures and per-symbol, per-window statistics.

The price of a candle is its ``close``; event time is its ``open_time``.  Only
rows with a valid symbol take part, and every kept row counts - repeated polls
included - unless the caller first keeps the newest copy of each candle with
:func:`candle_stats_dedup`.

Measures are parsed as exact ``decimal(28,8)`` values and the statistics are
returned as doubles.  ``dtype="float"`` reproduces the historical behaviour of
converting to 32-bit floats first (``67123.45678901`` becomes ``67123.453125``).

All aggregates run in one ``groupBy().agg()``: Spark computes partial
aggregates before the single shuffle on ``(symbol, window)``, so even a symbol
holding a large share of all rows is spread over its many windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions import (
    duration_ms,
    is_number_text,
    is_valid_symbol,
    parse_decimal,
    parse_float,
    window_start_ms,
)
from tickflow.operators.latest import latest_by_key

# Raw text column feeding each measure.
MEASURE_SOURCES = {"price": "close", "price_high": "high", "price_low": "low", "trade_volume": "volume"}

STATS_COLUMNS = ["avg_minute_price", "total_volume_min", "price_stddev", "max_spread"]


def with_measures(candles: DataFrame, dtype: str = "decimal") -> DataFrame:
    """Add ``price``, ``price_high``, ``price_low`` and ``trade_volume``.

    ``dtype`` is ``"decimal"`` (exact ``decimal(28,8)``) or ``"float"``.
    Text that is not a decimal number becomes null.
    """
    parse = {"decimal": parse_decimal, "float": parse_float}[dtype]
    return candles.withColumns({name: parse(src) for name, src in MEASURE_SOURCES.items()})


def candle_measures(candles: DataFrame) -> DataFrame:
    """One row per raw candle: ids, symbol as stored and the four exact measures."""
    return with_measures(candles).select("run_id", "seq", "symbol", *MEASURE_SOURCES)


# Prices have 8 decimal places; times this factor they are exact integers.
PRICE_UNITS = 100_000_000


def _price_units() -> Column:
    return (F.col("price") * F.lit(PRICE_UNITS)).cast("decimal(38,0)")


def stats_aggregates(dtype: str = "decimal") -> list[Column]:
    """Aggregate expressions over measure columns; finished by :func:`finish_stats`.

    For exact measures the deviation is built from exact integer sums of the
    prices in units of 1e-8 and of their squares, so it does not depend on
    the order in which partial aggregates are merged.  A double-precision
    running deviation serves only prices so large that the sum of their squares
    has over 38 digits.
    """
    if dtype == "decimal":
        units = _price_units()
        squares = F.try_multiply(units, units)
        return [
            F.sum("price").alias("_sum_price"),
            F.count("price").alias("_n_price"),
            F.try_sum(units).alias("_sum_units"),
            F.try_sum(squares).alias("_sum_squares"),
            F.count(squares).alias("_n_squares"),
            F.sum("trade_volume").alias("_sum_volume"),
            F.stddev_samp(F.col("price").cast("double")).alias("_stddev"),
            F.max("price_high").alias("_max_high"),
            F.min("price_low").alias("_min_low"),
        ]
    if dtype == "float":
        return [
            F.avg("price").alias("_avg_price"),
            F.sum("trade_volume").alias("_sum_volume"),
            F.stddev_samp("price").alias("_stddev"),
            F.max("price_high").alias("_max_high"),
            F.min("price_low").alias("_min_low"),
        ]
    raise ValueError(f"unknown dtype {dtype!r}")


# What the aggregates of exact measures return.
PARTS_DDL = ("_sum_price decimal(38,8), _n_price long, _sum_units decimal(38,0), _sum_squares decimal(38,0), "
             "_n_squares long, _sum_volume decimal(38,8), _stddev double, _max_high decimal(28,8), _min_low decimal(28,8)")


def merge_parts() -> list[Column]:
    """Combine rows of :func:`stats_aggregates` over separate rows of one window into one such row."""
    n, mean = F.col("_n_price"), F.try_divide(F.col("_sum_price").cast("double"), F.col("_n_price"))
    apart = F.sum(F.coalesce(F.col("_stddev") ** 2, F.lit(0.0)) * (n - 1) + n * mean ** 2)
    total = F.sum("_n_price")
    whole = F.try_divide(F.sum("_sum_price").cast("double"), total)
    # a part with prices but no sum had too many digits, and so has the whole
    exact = lambda name: F.when(F.count_if((n > 0) & F.col(name).isNull()) == 0, F.try_sum(name)).alias(name)
    return [
        F.sum("_sum_price").alias("_sum_price"), total.alias("_n_price"), exact("_sum_units"), exact("_sum_squares"),
        F.sum("_n_squares").alias("_n_squares"), F.sum("_sum_volume").alias("_sum_volume"),
        F.when(total > 1, F.sqrt(F.greatest(apart - total * whole ** 2, F.lit(0.0)) / (total - 1))).alias("_stddev"),
        F.max("_max_high").alias("_max_high"), F.min("_min_low").alias("_min_low"),
    ]


def finish_stats(dtype: str = "decimal") -> list[Column]:
    """Final measure columns from the columns of :func:`stats_aggregates`.

    The mean sums exact decimals and divides once, so it does not depend on the
    order rows arrive in.  The sample deviation is 0.0 under two values.
    """
    if dtype == "decimal":
        avg = F.try_divide(F.col("_sum_price").cast("double"), F.col("_n_price").cast("double"))
        spread = (F.col("_max_high") - F.col("_min_low")).cast("double")
        volume = F.col("_sum_volume").cast("double")
        n = F.col("_n_price")
        # with s = sum(u) = q n + r: (n - 1) var(u) = sum(u^2) - q (s + r) - r^2 / n, all but the
        # last term in exact integers that stay as small as the sum of squares
        s, whole = F.col("_sum_units"), n.cast("decimal(20,0)")
        r = s % whole
        q = F.try_divide(F.try_subtract(s, r), whole).try_cast("decimal(38,0)")
        exact_part = F.try_subtract(F.col("_sum_squares"), F.try_multiply(q, F.try_add(s, r))).cast("double")
        rest = r.cast("double") * r.cast("double") / n
        exact = F.when(
            (n >= 2) & (F.col("_n_squares") == n),
            F.sqrt(F.greatest(exact_part - rest, F.lit(0.0)) / (n - 1)) / F.lit(float(PRICE_UNITS)),
        )
        stddev = F.coalesce(exact, F.col("_stddev"), F.lit(0.0))
    else:
        avg = F.col("_avg_price")
        spread = (F.col("_max_high") - F.col("_min_low")).cast("float")
        volume = F.col("_sum_volume").cast("double")
        stddev = F.coalesce(F.col("_stddev"), F.lit(0.0))
    return [
        avg.alias("avg_minute_price"),
        volume.alias("total_volume_min"),
        stddev.alias("price_stddev"),
        spread.alias("max_spread"),
    ]


def candle_stats(candles: DataFrame, window: str = "1 minute", dtype: str = "decimal") -> DataFrame:
    """Per symbol and tumbling window: mean close, total volume, stddev and range.

    Windows are epoch-aligned and half-open on ``open_time`` (UTC);
    ``max_spread`` is the highest high minus the lowest low of the window.
    """
    size = duration_ms(window)
    measured = with_measures(candles.filter(is_valid_symbol("symbol")), dtype)
    grouped = measured.groupBy(
        "symbol", window_start_ms("open_time", size).alias("_window_ms")
    ).agg(*stats_aggregates(dtype))
    return grouped.select(
        "symbol", F.timestamp_millis("_window_ms").alias("window_start"), *finish_stats(dtype)
    )


def candle_stats_dedup(candles: DataFrame, window: str = "1 minute") -> DataFrame:
    """:func:`candle_stats` over the newest copy of each ``(symbol, open_time)``.

    Overlapping polls return the same candle again; keeping the highest ``seq``
    per candle counts each one once (and takes the final values of a candle
    that was still open when first polled).
    """
    return candle_stats(latest_by_key(candles, ["symbol", "open_time"], "seq"), window)


def candle_quarantine(candles: DataFrame) -> DataFrame:
    """Measure values that are present but not numbers, one row per bad value.

    Rows with an invalid symbol are skipped (they never reach the statistics).
    ``column_name`` names the raw column and ``bad_value`` keeps its text.
    """
    kept = candles.filter(is_valid_symbol("symbol"))
    cols = list(MEASURE_SOURCES.values())
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_value")) for c in cols
    ])
    exploded = kept.select("run_id", "seq", "symbol", F.inline(pairs))
    return exploded.filter(
        F.col("bad_value").isNotNull() & ~F.coalesce(is_number_text("bad_value"), F.lit(False))
    )


# DuckDB reference SQL over the raw tables, used by the tests.
_NUM = "' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'"


def _dec(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_NUM}) THEN TRY_CAST(trim({c}) AS DECIMAL(28,8)) END"


def _flt(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_NUM}) THEN TRY_CAST(trim({c}) AS FLOAT) END"


def stats_sql(source: str, size_ms: int) -> str:
    """DuckDB SQL of the decimal statistics over ``source`` with windows of ``size_ms``."""
    return f"""
WITH kept AS (
  SELECT symbol, open_time - (((open_time % {size_ms}) + {size_ms}) % {size_ms}) AS w,
         {_dec('close')} AS price, {_dec('high')} AS price_high,
         {_dec('low')} AS price_low, {_dec('volume')} AS trade_volume
  FROM {source}
  WHERE symbol IS NOT NULL AND trim(symbol) <> ''
)
SELECT symbol, epoch_ms(w) AS window_start,
       CAST(sum(price) AS DOUBLE) / NULLIF(count(price), 0) AS avg_minute_price,
       CAST(sum(trade_volume) AS DOUBLE) AS total_volume_min,
       CASE WHEN count(price) >= 2 THEN
         sqrt(CAST(count(price) * sum(u * u) - sum(u) * sum(u) AS DOUBLE)
              / CAST(count(price) * (count(price) - 1) AS DOUBLE)) / 100000000.0
       ELSE 0.0 END AS price_stddev,
       CAST(max(price_high) - min(price_low) AS DOUBLE) AS max_spread
FROM (SELECT *, CAST(price * 100000000 AS HUGEINT) AS u FROM kept) AS k GROUP BY symbol, w
"""


CANDLE_STATS_SQL = stats_sql("candle_rows", 60_000)
CANDLE_STATS_HOURLY_SQL = stats_sql("candle_rows", 3_600_000)
CANDLE_STATS_DEDUP_SQL = stats_sql(
    "(SELECT * FROM candle_rows QUALIFY row_number() OVER "
    "(PARTITION BY symbol, open_time ORDER BY seq DESC) = 1)",
    60_000,
)

CANDLE_STATS_FLOAT_SQL = f"""
WITH kept AS (
  SELECT symbol, open_time - (((open_time % 60000) + 60000) % 60000) AS w,
         {_flt('close')} AS price, {_flt('high')} AS price_high,
         {_flt('low')} AS price_low, {_flt('volume')} AS trade_volume
  FROM candle_rows
  WHERE symbol IS NOT NULL AND trim(symbol) <> ''
)
SELECT symbol, epoch_ms(w) AS window_start,
       avg(CAST(price AS DOUBLE)) AS avg_minute_price,
       sum(CAST(trade_volume AS DOUBLE)) AS total_volume_min,
       coalesce(stddev_samp(CAST(price AS DOUBLE)), 0.0) AS price_stddev,
       CAST(max(price_high) - min(price_low) AS FLOAT) AS max_spread
FROM kept GROUP BY symbol, w
"""

CANDLE_MEASURES_SQL = f"""
SELECT run_id, seq, symbol, {_dec('close')} AS price, {_dec('high')} AS price_high,
       {_dec('low')} AS price_low, {_dec('volume')} AS trade_volume
FROM candle_rows
"""

CANDLE_QUARANTINE_SQL = f"""
SELECT run_id, seq, symbol, column_name, bad_value FROM (
  SELECT run_id, seq, symbol, 'close' AS column_name, close AS bad_value FROM candle_rows
  UNION ALL SELECT run_id, seq, symbol, 'high', high FROM candle_rows
  UNION ALL SELECT run_id, seq, symbol, 'low', low FROM candle_rows
  UNION ALL SELECT run_id, seq, symbol, 'volume', volume FROM candle_rows
) AS t
WHERE symbol IS NOT NULL AND trim(symbol) <> '' AND bad_value IS NOT NULL
  AND NOT regexp_full_match(bad_value, {_NUM})
"""

EVENT_TIME_SQL = "SELECT run_id, seq, open_time, epoch_ms(open_time) AS event_time FROM candle_rows"

LATEST_CANDLE_SQL = """
SELECT * FROM candle_rows
QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY seq DESC) = 1
"""
