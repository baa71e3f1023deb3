"""The daily batch load: all-or-nothing runs, seq numbering and idempotent reloads."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from helpers import assert_same
from pyspark.sql import functions as F

from tickflow.plans import loads
from tickflow.schemas import API_PAYLOADS, SEQ_RUN_FACTOR


def test_report_against_reference_sql(spark, odd):
    assert_same(loads.daily_batch_load(spark, odd), odd, loads.DAILY_BATCH_LOAD_SQL)


def _run(run_id, status_book=200, candle_values=12):
    """One poll run's responses, made up for the test (optionally failing or malformed)."""
    t = dt.datetime(2026, 1, 1)
    candle = [1704067200000 + i for i in range(candle_values)]
    candle = [candle[0]] + [str(v) for v in candle[1:]]
    return [
        (run_id, "ticker", None, 200, json.dumps([{"symbol": "AAA", "price": "1.0"},
                                                  {"symbol": "BBB", "price": "2.0"}]), None, t),
        (run_id, "trading_pairs", None, 200, json.dumps({"symbols": [{"symbol": "AAA", "baseAssetPrecision": 8,
                                                                      "permissions": []}]}), None, t),
        (run_id, "order_book", "AAA", status_book, json.dumps({"lastUpdateId": 5, "bids": [["1", "2"]], "asks": []}),
         None, t + dt.timedelta(seconds=1)),
        (run_id, "candlestick", "AAA", 200, json.dumps([candle, candle]), None, t + dt.timedelta(seconds=2)),
        (run_id, "order_book", "BBB", 200, json.dumps({"lastUpdateId": 6, "bids": [], "asks": []}), None,
         t + dt.timedelta(seconds=3)),
        (run_id, "candlestick", "BBB", 200, json.dumps([candle]), None, t + dt.timedelta(seconds=4)),
    ]


def test_runs_load_whole_or_not_at_all(spark, tmp_path):
    rows = _run(1) + _run(2, status_book=500) + _run(3, candle_values=11)
    rows += _run(1)[:1]  # a response archived twice counts once
    payloads = spark.createDataFrame(rows, API_PAYLOADS)
    target = str(tmp_path / "raw")
    report = {(r["run_id"], r["table_name"]): r["rows"] for r in loads.load_runs(spark, payloads, target).collect()}
    assert report == {(1, "tickers"): 2, (1, "trading_pairs"): 1, (1, "order_books"): 2,
                      (1, "candlestick_data"): 3}
    candles = loads.read_loaded(spark, target, "candlestick_data").orderBy("seq").collect()
    assert [r["seq"] - SEQ_RUN_FACTOR for r in candles] == [0, 1, 2]
    assert [r["symbol"] for r in candles] == ["AAA", "AAA", "BBB"]
    books = loads.read_loaded(spark, target, "order_books").orderBy("seq").collect()
    assert [(r["symbol"], r["bids"], r["asks"], r["seq"] - SEQ_RUN_FACTOR) for r in books] == [
        ("AAA", "{{1,2}}", "{}", 0), ("BBB", "{}", "{}", 1)]
    pairs = loads.read_loaded(spark, target, "trading_pairs").first()
    assert pairs["baseAssetPrecision"] == 8 and pairs["permissions"] == "[]"
    # loading again replaces the run
    loads.load_runs(spark, payloads, target)
    assert loads.read_loaded(spark, target, "candlestick_data").count() == 3


def test_a_reload_leaves_no_stale_rows_and_any_success_status_counts(spark, tmp_path):
    target = str(tmp_path / "raw")
    loads.load_runs(spark, spark.createDataFrame(_run(1) + _run(2), API_PAYLOADS), target)
    # made up for the test: the run again, created instead of ok, and now without candles and pairs
    empty = {"candlestick": "[]", "trading_pairs": "{}"}
    again = [(r[0], r[1], r[2], 201, empty.get(r[1], r[4]), *r[5:]) for r in _run(1)]
    report = {r["table_name"]: r["rows"] for r in
              loads.load_runs(spark, spark.createDataFrame(again, API_PAYLOADS), target).collect()}
    assert report == {"tickers": 2, "trading_pairs": 0, "order_books": 2, "candlestick_data": 0}
    assert {r[0] for r in loads.read_loaded(spark, target, "candlestick_data").select("run_id").collect()} == {2}


def test_a_load_that_breaks_off_shows_nothing(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "raw")
    loads.load_runs(spark, spark.createDataFrame(_run(1), API_PAYLOADS), target)
    tables = loads.normalized_tables

    def broken(responses):
        out = tables(responses)
        out["candlestick_data"] = out["candlestick_data"].withColumn("symbol", F.raise_error(F.lit("lost")))
        return out

    monkeypatch.setattr(loads, "normalized_tables", broken)
    with pytest.raises(Exception, match="lost"):
        loads.load_runs(spark, spark.createDataFrame(_run(2), API_PAYLOADS), target)
    for name in loads.LOAD_TABLES:
        assert {r[0] for r in loads.read_loaded(spark, target, name).select("run_id").collect()} == {1}


def test_load_publish_decode_serve_agree(spark, odd, tmp_path):
    from tickflow.operators import cdc
    from tickflow.operators.latest import latest_by_key
    from tickflow.plans.changes import framed_changes

    target = str(tmp_path / "raw")
    loads.load_runs(spark, spark.read.parquet(f"{odd}/api_payloads.parquet"), target)
    tickers = loads.read_loaded(spark, target, "tickers")
    schemas = spark.read.parquet(f"{odd}/schema_versions.parquet")
    messages = framed_changes({"tickers": tickers}, schemas, op="c").select(
        F.lit(None).cast("binary").alias("key"), "value", "topic",
        F.lit(0).alias("partition"), F.col("seq").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    decoded = cdc.decode_frames(messages, schemas)
    assert decoded.filter("reason IS NOT NULL").count() == 0
    served = {r["symbol"]: r["price"] for r in
              cdc.latest_changes(decoded, ["symbol", "price"]).collect()}
    direct = latest_by_key(tickers.filter("symbol IS NOT NULL AND trim(symbol) <> ''"), ["symbol"], "seq")
    assert served == {r["symbol"]: r["price"] for r in direct.collect()}
    assert len(served) > 0
