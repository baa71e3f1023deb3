"""Complete candle windows from streams: late rows repaired, or a clock for each symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions import duration_ms, window_start_ms
from tickflow.operators.candles import PARTS_DDL, finish_stats, merge_parts, stats_aggregates, stats_sql, with_measures
from tickflow.operators.latest import latest_by_key
from tickflow.plans.candles import candle_serving_table
from tickflow.plans.streams import (CANDLE_WINDOW, FLAGGED_CANDLES, STREAMED_CANDLES, WATERMARK_DELAY, candle_replay,
                                    kept_marks, late_candles, run_with_restarts, stage_candles)
from tickflow.schemas import CANDLE_ROWS, CANDLE_SERVING, CANDLE_SERVING_KEYS
from tickflow.session import new_work_dir
from tickflow.sinks.keyed import VERSION, KeyedTable
from tickflow.sources.replay import replay_stream
from tickflow.streaming.candles import candle_window_parts
from tickflow.streaming.runner import await_all
from tickflow.streaming.sinks import DRAIN_TRIGGER, start_foreach_batch, write_batch_partition
from tickflow.streaming.symbol_clock import symbol_clock_windows

# Version of the repaired windows: newer than any micro-batch, and replaced by the next repair.
REPAIRED = 1 << 62


class RepairableWindows:
    """Served candle windows whose sums are kept, so that late rows can be added to them.

    Both are in one stored table: ``windows`` sees all of it, ``served`` only the statistics.
    """

    def __init__(self, spark: SparkSession, root: str):
        served = T.StructType([*CANDLE_SERVING.fields, T.StructField("late_rows", T.LongType())])
        windows = T.StructType([*served.fields, *T.StructType.fromDDL(PARTS_DDL).fields])
        self.served = KeyedTable(spark, f"{root}/served", served, CANDLE_SERVING_KEYS)
        self.windows = KeyedTable(spark, self.served.path, windows, CANDLE_SERVING_KEYS)

    def serve(self, closed: DataFrame, batch_id: int) -> None:
        """Take over the windows that a micro-batch of the stream has closed."""
        self.windows.upsert(closed.select("*", *finish_stats(), F.lit(0).alias("late_rows")), batch_id, reduce=False)

    def repair(self, late: DataFrame, window: str = CANDLE_WINDOW) -> None:
        """Add all candle rows dropped as late so far to their windows; other windows are not touched.

        The kept sums are merged with those of the late rows, so no window is counted again.
        Repairing twice with the same rows changes nothing.
        """
        start = F.timestamp_millis(window_start_ms("open_time", duration_ms(window))).alias("window_start")
        added = with_measures(late).groupBy("symbol", start).agg(*stats_aggregates(), F.count("*").alias("late_rows"))
        # earlier repairs have no sums and are not read
        streamed = latest_by_key(self.windows.history().filter(F.col(VERSION) < REPAIRED), CANDLE_SERVING_KEYS, VERSION)
        known = streamed.select(*added.columns).join(added.select(*CANDLE_SERVING_KEYS), CANDLE_SERVING_KEYS, "left_semi")
        whole = known.unionByName(added).groupBy(*CANDLE_SERVING_KEYS).agg(
            *merge_parts(), F.sum("late_rows").alias("late_rows"))
        self.served.upsert(whole.select(*CANDLE_SERVING_KEYS, *finish_stats(), "late_rows"), REPAIRED, reduce=False)


def candle_late_repair(spark: SparkSession, base: str) -> DataFrame:
    """Stream raw candles into served windows, then correct those that rows came too late for."""
    work = new_work_dir(spark, "late-repair")
    windows = RepairableWindows(spark, work)
    closed = candle_window_parts(candle_replay(spark, base, work, CANDLE_ROWS), CANDLE_WINDOW, WATERMARK_DELAY)
    stream = start_foreach_batch(closed, windows.serve, f"{work}/checkpoint", DRAIN_TRIGGER, "repairable_windows")
    # which rows are late follows from the log alone, so they are kept while the stream runs
    log, marks = spark.read.parquet(f"{work}/candle-log"), kept_marks(spark, f"{work}/candle-marks")
    late_candles(log, marks=marks).write.parquet(f"{work}/late")
    await_all([stream])
    windows.repair(spark.read.parquet(f"{work}/late"))
    return windows.served.read()


def start_symbol_clocks(candles: DataFrame, table: KeyedTable, late: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Upsert windows that their symbol's clock closes; count its late rows under ``late``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            closed = batch.filter("window_ms IS NOT NULL").select(
                "symbol", F.timestamp_millis("window_ms").alias("window_start"), *finish_stats())
            table.upsert(closed, batch_id, reduce=False)
            write_batch_partition(batch.filter("window_ms IS NULL").select("symbol", "late_rows"), late, batch_id)
        finally:
            batch.unpersist()
    return start_foreach_batch(symbol_clock_windows(candles), handle, checkpoint, trigger, "symbol_clocks")


def candle_symbol_clock_stream(spark: SparkSession, base: str, stop_after: tuple[int, ...] = ()) -> DataFrame:
    """Serve candle windows closed by each symbol's own clock.

    ``stop_after`` names micro-batches after which the stream is stopped and started again.
    """
    work = new_work_dir(spark, "symbol-clocks")
    table = candle_serving_table(spark, f"{work}/serving")
    batches = stage_candles(spark, base, work)
    candles = replay_stream(spark, f"{work}/candle-log", STREAMED_CANDLES)
    run_with_restarts(lambda trigger: start_symbol_clocks(candles, table, f"{work}/late", f"{work}/checkpoint", trigger),
                      list(stop_after), batches)
    return table.read()


CANDLE_LATE_REPAIR_SQL = f"""
WITH {FLAGGED_CANDLES},
n AS (SELECT symbol, open_time - (((open_time % 60000) + 60000) % 60000) AS w, count(*) FILTER (late) AS late_rows
      FROM flagged GROUP BY ALL)
SELECT s.*, n.late_rows FROM ({stats_sql("candle_rows", 60_000)}) AS s
JOIN n ON n.symbol = s.symbol AND epoch_ms(n.w) = s.window_start
WHERE epoch_ms(s.window_start) + 60000 <= (SELECT max(open_time) FROM flagged) - 120000
"""

_KEPT_BY_CLOCK = """
c AS (SELECT *, max(open_time) OVER (PARTITION BY symbol ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
      FROM candle_rows WHERE symbol IS NOT NULL AND trim(symbol) <> ''),
k AS (SELECT * FROM c
      WHERE clock IS NULL OR open_time - (((open_time % 60000) + 60000) % 60000) + 60000 > clock - 120000)
"""

CANDLE_SYMBOL_CLOCK_SQL = f"""
WITH {_KEPT_BY_CLOCK}
SELECT s.* FROM ({stats_sql("k", 60_000)}) AS s
JOIN (SELECT symbol, max(open_time) AS last FROM c GROUP BY symbol) AS t ON t.symbol = s.symbol
WHERE epoch_ms(s.window_start) + 60000 <= t.last - 120000
"""
