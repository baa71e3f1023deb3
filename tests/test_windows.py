"""Complete candle windows from streams: repairs of late rows and clocks for each symbol."""

from __future__ import annotations

from helpers import assert_same
from pyspark.sql import functions as F

from tickflow.operators.candles import candle_stats, finish_stats, merge_parts, stats_aggregates, with_measures
from tickflow.plans import windows
from tickflow.session import new_work_dir


def candles(spark, rows):
    """Raw candles (symbol, open_time, close, seq) whose other measures equal the close."""
    made = spark.createDataFrame(rows, "symbol string, open_time bigint, close string, seq bigint")
    return made.selectExpr("*", "close AS high", "close AS low", "close AS volume")


def test_merged_parts_equal_a_whole_count(spark):
    rows = [("A", 0, c, i) for i, c in enumerate(["1.5", "2.25", None, "NaN", "7", "123456.00000001", "1E-8"])]
    rows += [("B", 0, "n/a", 9), ("C", 0, "99999999999999999999", 10), ("C", 0, "99999999999999999998", 11), ("C", 0, "1", 12)]
    measured = with_measures(candles(spark, rows)).withColumn("window_start", F.timestamp_millis("open_time"))
    keys = ["symbol", "window_start"]
    parts = measured.groupBy(*keys, F.col("seq") % 3).agg(*stats_aggregates())
    merged = parts.groupBy(*keys).agg(*merge_parts()).select(*keys, *finish_stats())
    want = {r["symbol"]: r for r in candle_stats(candles(spark, rows)).collect()}
    for r in merged.collect():
        assert r[:4] == want[r["symbol"]][:4] and r["max_spread"] == want[r["symbol"]]["max_spread"]
        assert abs(r["price_stddev"] - want[r["symbol"]]["price_stddev"]) <= 1e-9 * want[r["symbol"]]["price_stddev"]


def test_repairs_reach_only_late_windows_and_can_be_repeated(spark):
    table = windows.RepairableWindows(spark, new_work_dir(spark, "repair-test"))
    on_time = candles(spark, [("A", 0, "1", 0), ("A", 30_000, "3", 1), ("A", 60_000, "5", 2)])
    late = candles(spark, [("A", 10_000, "8", 3), ("B", 0, "2", 4)])  # B has no other row
    start = F.timestamp_millis(F.expr("open_time - open_time % 60000")).alias("window_start")
    table.serve(with_measures(on_time).groupBy("symbol", start).agg(*stats_aggregates()), 0)
    for _ in range(2):
        table.repair(late)
        got = {(r["symbol"], r["window_start"].minute): (r["avg_minute_price"], r["max_spread"], r["late_rows"])
               for r in table.served.read().collect()}
        assert got == {("A", 0): (4.0, 7.0, 1), ("A", 1): (5.0, 0.0, 0), ("B", 0): (2.0, 0.0, 1)}
    assert table.served.history().filter("_version = 0").count() == 2  # what was served before is still there


def test_repaired_windows_match_sql(spark, small):
    assert_same(windows.candle_late_repair(spark, small), small, windows.CANDLE_LATE_REPAIR_SQL)


def test_windows_without_a_symbol_and_windows_served_again_are_repaired_as_before(spark):
    table = windows.RepairableWindows(spark, new_work_dir(spark, "repair-test"))
    start = F.timestamp_millis("open_time").alias("window_start")
    for batch, price in enumerate(("1", "3")):  # the newer batch counts
        rows = candles(spark, [(None, 0, price, 0), ("A", 0, price, 1), ("A", 0, price, 1)])
        table.serve(with_measures(rows).groupBy("symbol", start).agg(*stats_aggregates()), batch)
    served = lambda: {r["symbol"]: (r["avg_minute_price"], r["late_rows"]) for r in table.served.read().collect()}
    assert served() == {None: (3.0, 0), "A": (3.0, 0)}
    table.repair(candles(spark, [(None, 0, "8", 2), ("A", 0, "9", 3)]))
    assert served() == {None: (8.0, 1), "A": (5.0, 1)}


def test_late_rows_are_kept_while_the_stream_runs(spark, small, tmp_path, monkeypatch):
    kept, wait = [], windows.await_all

    def await_all(queries):
        kept.append((tmp_path / "late" / "_SUCCESS").exists())
        wait(queries)
    monkeypatch.setattr(windows, "new_work_dir", lambda *_: str(tmp_path))
    monkeypatch.setattr(windows, "await_all", await_all)
    windows.candle_late_repair(spark, small)
    assert kept == [True]


def test_symbol_clocks_match_sql_after_restarts(spark, small):
    assert_same(windows.candle_symbol_clock_stream(spark, small, stop_after=(0, 1)), small, windows.CANDLE_SYMBOL_CLOCK_SQL)
