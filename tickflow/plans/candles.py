"""Batch jobs over the raw candle table.

Each job takes a session and the folder holding the raw tables and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import event_time as to_event_time
from tickflow.operators import bars
from tickflow.operators import candles as ops
from tickflow.operators.latest import latest_by_key as newest
from tickflow.schemas import CANDLE_ROWS, CANDLE_SERVING, CANDLE_SERVING_KEYS
from tickflow.session import new_work_dir
from tickflow.sinks.keyed import KeyedTable
from tickflow.sinks.raw import raw_append as write_runs
from tickflow.sinks.raw import read_raw
from tickflow.sources import read_table


def _candles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "candle_rows")


def candle_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute statistics over every raw candle row with a valid symbol."""
    return ops.candle_stats(_candles(spark, base))


def candle_stats_hourly(spark: SparkSession, base: str) -> DataFrame:
    """The candle statistics over one-hour windows."""
    return ops.candle_stats(_candles(spark, base), window="1 hour")


def candle_stats_float(spark: SparkSession, base: str) -> DataFrame:
    """The per-minute statistics over 32-bit float measures."""
    return ops.candle_stats(_candles(spark, base), dtype="float")


def candle_stats_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute statistics counting each polled candle once (newest copy)."""
    return ops.candle_stats_dedup(_candles(spark, base))


def candle_measures(spark: SparkSession, base: str) -> DataFrame:
    """Exact decimal measures of every raw candle row."""
    return ops.candle_measures(_candles(spark, base))


def candle_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Candle measure text that is present but not a number."""
    return ops.candle_quarantine(_candles(spark, base))


def event_time(spark: SparkSession, base: str) -> DataFrame:
    """Open times of every raw candle as UTC instants."""
    return _candles(spark, base).select(
        "run_id", "seq", "open_time", to_event_time("open_time").alias("event_time")
    )


def latest_by_key(spark: SparkSession, base: str) -> DataFrame:
    """The newest raw row of each candle ``(symbol, open_time)``."""
    return newest(_candles(spark, base), ["symbol", "open_time"], "seq")


def raw_append(spark: SparkSession, base: str) -> DataFrame:
    """Load every run's distinct candle rows into a run-partitioned raw table,
    load them all again as a retried load would, and read the table back."""
    path = new_work_dir(spark, "raw-candles")
    distinct_rows = _candles(spark, base).dropDuplicates(["run_id", "seq"])
    write_runs(distinct_rows, path)
    write_runs(distinct_rows, path)
    return read_raw(spark, path, CANDLE_ROWS)


# Version of backfill writes: below every micro-batch id, so a stream writing
# the same table never overwrites a backfill, and its windows win over it.
BACKFILL_VERSION = -1


def backfill_candles(spark: SparkSession, candles: DataFrame, table: KeyedTable,
                     version: int = BACKFILL_VERSION) -> None:
    """Upsert the batch statistics of ``candles`` into the candle serving table.

    Running it again replaces the same version.  Pass a version above the
    stream's batch ids to make a later backfill win over streamed windows.
    """
    # the statistics already hold one row per (symbol, window_start)
    table.upsert(ops.candle_stats(candles), version, reduce=False)


def candle_serving_table(spark: SparkSession, path: str) -> KeyedTable:
    """The candle serving table at ``path``, keyed by symbol and window start."""
    return KeyedTable(spark, path, CANDLE_SERVING, CANDLE_SERVING_KEYS)


def candle_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Backfill the candle serving table over the whole raw history (twice, to
    show that a re-run changes nothing) and return the served rows."""
    table = candle_serving_table(spark, new_work_dir(spark, "candle-serving"))
    candles = _candles(spark, base)
    backfill_candles(spark, candles, table)
    backfill_candles(spark, candles, table)
    return table.read()


RAW_TABLE_NAMES = ("candle_rows", "book_rows", "ticker_rows", "pair_rows")


def run_load_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows each loaded run left per raw table; ``copies`` shows repeated loads."""
    parts = []
    for name in RAW_TABLE_NAMES:
        counted = read_table(spark, base, name).groupBy("run_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("seq").alias("distinct_rows")
        )
        parts.append(counted.select(
            F.lit(name).alias("table_name"), "run_id", "rows", "distinct_rows",
            F.floor(F.col("rows") / F.col("distinct_rows")).cast("long").alias("copies"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RUN_LOAD_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, run_id, count(*) AS rows, count(DISTINCT seq) AS distinct_rows, "
    f"CAST(floor(count(*) / count(DISTINCT seq)) AS BIGINT) AS copies FROM {t} GROUP BY run_id"
    for t in RAW_TABLE_NAMES
)
RAW_APPEND_SQL = "SELECT DISTINCT * FROM candle_rows"


def candle_bars(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute, hourly and daily bars of the raw candles."""
    return bars.candle_bars(read_table(spark, base, "candle_rows"))


def candle_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Missing stretches of each symbol's stored candle history, to be fetched again."""
    return bars.candle_gaps(read_table(spark, base, "candle_rows"))


def ticker_day_change(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's price change and volume over its latest 24 hours."""
    return bars.day_change(read_table(spark, base, "candle_rows"))
