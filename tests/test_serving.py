"""Archived polls carried to the serving tables, and the raw tables side by side."""

from __future__ import annotations

import datetime as dt
import json

from helpers import assert_same
from pyspark.sql import functions as F

from tickflow.operators import market
from tickflow.plans import loads, serving
from tickflow.schemas import API_PAYLOADS
from tickflow.session import new_work_dir
from tickflow.sources import read_table


def poll(run_id, price, close, symbols=("AAA",), book_status=200):
    """The responses of one poll, made up for the test; every candle is of the same minute."""
    at = dt.datetime(2026, 1, 1) + dt.timedelta(hours=run_id)
    rows = [("ticker", None, 200, [{"symbol": s, "price": price} for s in symbols]),
            ("trading_pairs", None, 200, {"symbols": [{"symbol": s, "status": "TRADING"} for s in symbols]})]
    for s in symbols:
        rows += [("order_book", s, book_status, {"lastUpdateId": run_id, "bids": [[price, "1"]], "asks": []}),
                 ("candlestick", s, 200, [[1767225600000, close, close, close, close, "2", 1767225659999, "0", 1, "0", "0", "0"]])]
    return [(run_id, e, s, status, json.dumps(body), None, at + dt.timedelta(seconds=i)) for i, (e, s, status, body) in enumerate(rows)]


def test_all_archived_polls_match_sql(spark, odd):
    assert_same(serving.archive_to_serving(spark, odd), odd, serving.ARCHIVE_TO_SERVING_SQL)


def test_later_polls_add_to_served_state_and_nothing_counts_twice(spark, small, monkeypatch):
    schemas, root = read_table(spark, small, "schema_versions"), new_work_dir(spark, "carry-test")

    def carry(*polls):
        state = serving.carry_polls(spark, spark.createDataFrame([r for p in polls for r in p], API_PAYLOADS), schemas, root)
        return {r["symbol"]: (r["last_price"], r["lastupdateid"], r["bid_price"], r["ask_price"], r["avg_minute_price"], r["total_volume_min"])
                for r in state.collect()}

    first, failed, second = poll(1, "1.0", "10"), poll(2, "7", "70", book_status=500), poll(3, "1.50", "20", ("AAA", " ", "BBB"))
    assert carry(first, failed) == {"AAA": ("1.0", 1, "1.0", None, 10.0, 2.0)}

    tables = loads.normalized_tables

    def broken(responses):
        out = tables(responses)
        out["candlestick_data"] = out["candlestick_data"].withColumn("symbol", F.raise_error(F.lit("lost")))
        return out

    with monkeypatch.context() as m:  # this load writes some raw tables and then fails
        m.setattr(loads, "normalized_tables", broken)
        try:
            carry(first, second)
            raise AssertionError("the load should have failed")
        except Exception as e:
            assert "lost" in str(e)
    want = {"AAA": ("1.50", 3, "1.50", None, 15.0, 4.0), "BBB": ("1.50", 3, "1.50", None, 20.0, 2.0)}
    assert carry(first, failed, second) == want
    assert carry(first, failed, second) == want
    published = spark.read.parquet(f"{root}/log/tickers")
    assert published.count() == published.select("seq").distinct().count() == 4


def test_no_polls_give_an_empty_state(spark, small):
    state = serving.carry_polls(spark, spark.createDataFrame([], API_PAYLOADS), read_table(spark, small, "schema_versions"),
                                new_work_dir(spark, "carry-none"))
    assert state.count() == 0


def test_market_view_matches_sql(spark, small, odd):
    for base in (small, odd):
        assert_same(serving.market_view(spark, base), base, market.MARKET_VIEW_SQL)


def test_market_view_shuffles_once(spark, small):
    plan = serving.market_view(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
