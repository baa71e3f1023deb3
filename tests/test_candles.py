"""Candle measures and windowed statistics."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import assert_same, rows_of
from tickflow.operators import candles as ops
from tickflow.plans import candles as jobs
from tickflow.schemas import CANDLE_ROWS

T0 = 1704067200000  # 2024-01-01 00:00 UTC


def candle(symbol, offset, high, low, close, volume, seq=1):
    """A raw candle row made up for the test."""
    row = {f.name: None for f in CANDLE_ROWS.fields}
    row.update(symbol=symbol, open_time=T0 + offset, close_time=T0 + offset + 59999,
               high=high, low=low, close=close, volume=volume, run_id=1, seq=seq)
    return tuple(row[f.name] for f in CANDLE_ROWS.fields)


def test_hand_case(spark):
    rows = [
        candle("AAA", 0, "11", "8", "10", "1"),
        candle("AAA", 30000, "13", "11", "12", "2"),
        candle("AAA", 59999, "15", "13", "14", "3.5"),
        candle("AAA", 60000, "21", "19", "20", "4"),
        candle("BBB", 0, "bad", "1", "bad", None),
        candle(None, 0, "1", "1", "1", "1"),
        candle("  ", 0, "1", "1", "1", "1"),
    ]
    df = ops.candle_stats(spark.createDataFrame(rows, CANDLE_ROWS))
    got = {(r["symbol"], r["window_start"]): tuple(r)[2:] for r in df.collect()}
    start = dt.datetime(2024, 1, 1)
    assert got == {
        ("AAA", start): (12.0, 6.5, 2.0, 7.0),
        ("AAA", start + dt.timedelta(minutes=1)): (20.0, 4.0, 0.0, 2.0),
        ("BBB", start): (None, None, 0.0, None),
    }


def test_single_exchange_and_pruned_scan(spark, small):
    plan = jobs.candle_stats(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<open_time:bigint,high:string,low:string,close:string,volume:string,symbol:string>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name,sql", [
    ("candle_stats", ops.CANDLE_STATS_SQL),
    ("candle_stats_hourly", ops.CANDLE_STATS_HOURLY_SQL),
    ("candle_stats_float", ops.CANDLE_STATS_FLOAT_SQL),
    ("candle_stats_dedup", ops.CANDLE_STATS_DEDUP_SQL),
    ("candle_measures", ops.CANDLE_MEASURES_SQL),
    ("candle_quarantine", ops.CANDLE_QUARANTINE_SQL),
    ("event_time", ops.EVENT_TIME_SQL),
    ("latest_by_key", ops.LATEST_CANDLE_SQL),
    ("run_load_report", jobs.RUN_LOAD_REPORT_SQL),
])
def test_against_reference_sql(spark, odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd), odd, sql)


def test_latest_by_key_ignores_order_and_repeats(spark, odd):
    candles = spark.read.parquet(f"{odd}/candle_rows.parquet")
    once = jobs.newest(candles, ["symbol", "open_time"], "seq")
    shuffled = jobs.newest(candles.union(candles).repartition(7), ["symbol", "open_time"], "seq")
    assert rows_of(once) == rows_of(shuffled)


def test_backfill_twice_equals_stats(spark, small):
    assert_same(jobs.candle_backfill(spark, small), small, ops.CANDLE_STATS_SQL)


def test_raw_append_replaces_runs(spark, small, tmp_path):
    from tickflow.sinks.raw import raw_append, read_raw

    candles = spark.read.parquet(f"{small}/candle_rows.parquet").dropDuplicates(["run_id", "seq"])
    runs = [r["run_id"] for r in candles.select("run_id").distinct().orderBy("run_id").limit(2).collect()]
    path = str(tmp_path / "raw")
    first = candles.filter(candles.run_id == runs[0])
    second = candles.filter(candles.run_id == runs[1])
    raw_append(first, path)
    raw_append(second, path)
    raw_append(first, path)
    back = read_raw(spark, path, CANDLE_ROWS)
    assert back.count() == first.count() + second.count()
    assert rows_of(back) == rows_of(first.union(second))


def test_stddev_is_exact_and_order_free(spark):
    import decimal
    import random

    rnd = random.Random(11)
    # tiny prices with a large mean relative to their spread, where running
    # double-precision moments lose digits
    prices = [f"0.{rnd.randint(544000, 545000):08d}" for _ in range(400)] + ["63973.12345678", "63973.12345679"]
    rows = [candle("AAA" if i < 400 else "BBB", 1000 * (i % 50), "1", "1", p, "1", seq=i)
            for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, CANDLE_ROWS)
    got = {r["symbol"]: r["price_stddev"] for r in ops.candle_stats(df, window="1 hour").collect()}
    again = {r["symbol"]: r["price_stddev"]
             for r in ops.candle_stats(df.repartition(9).union(df.limit(0)), window="1 hour").collect()}
    assert got == again
    ctx = decimal.Context(prec=60)
    for symbol, values in (("AAA", prices[:400]), ("BBB", prices[400:])):
        xs = [decimal.Decimal(v) for v in values]
        mean = ctx.divide(sum(xs), len(xs))
        var = ctx.divide(sum(ctx.multiply(x - mean, x - mean) for x in xs), len(xs) - 1)
        want = float(var.sqrt(ctx))
        assert abs(got[symbol] - want) <= 4e-16 * want


def test_latest_by_key_limits_before_the_shuffle(spark, small):
    plan = jobs.latest_by_key(spark, small)._jdf.queryExecution().executedPlan().toString()
    lines = [ln for ln in plan.splitlines() if "WindowGroupLimit" in ln or "Exchange" in ln]
    kinds = ["Partial" if "Partial" in ln else "Final" if "Final" in ln else "Exchange" for ln in lines]
    assert kinds == ["Final", "Exchange", "Partial"]


def test_float_measures_follow_32_bit_rounding(spark):
    rows = [candle("AAA", 0, "67123.45678901", "67123.0", "67123.45678901", "1"),
            candle("AAA", 1000, "67124", "67122.5", "67123.45678901", "2")]
    row = ops.candle_stats(spark.createDataFrame(rows, CANDLE_ROWS), dtype="float").first()
    assert row["avg_minute_price"] == 67123.453125
    assert row["price_stddev"] == 0.0
    assert row["max_spread"] == 1.5 and row["total_volume_min"] == 3.0


def test_backfill_and_stream_versions_do_not_collide(spark, small, tmp_path):
    from tickflow.sinks.keyed import KeyedTable
    from tickflow.schemas import CANDLE_SERVING, CANDLE_SERVING_KEYS

    table = KeyedTable(spark, str(tmp_path / "t"), CANDLE_SERVING, CANDLE_SERVING_KEYS)
    candles = spark.read.parquet(f"{small}/candle_rows.parquet")
    jobs.backfill_candles(spark, candles, table)
    stats = ops.candle_stats(candles)
    table.upsert(stats.limit(0), 0)  # a stream's first, empty batch
    assert table.read().count() == stats.count()
