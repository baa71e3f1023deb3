"""Normalisation of archived API responses."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from helpers import assert_same
from tickflow.operators import payloads as ops
from tickflow.plans import payloads as jobs
from tickflow.schemas import API_PAYLOADS

T = dt.datetime(2026, 1, 1)


def payloads(spark, rows):
    """API responses made up for the test, as archive rows."""
    full = [(r[0], r[1], r[2], r[3], r[4], None, T + dt.timedelta(seconds=i)) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, API_PAYLOADS)


@pytest.mark.parametrize("name", [
    "snapshot_scan", "payload_route", "symbol_universe", "tickers_normalize", "request_fanout",
    "payload_bundle", "payload_failures", "books_normalize", "candles_normalize", "union_batches",
])
def test_against_reference_sql(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, getattr(jobs, name.upper() + "_SQL"))


def test_edge_cases(spark):
    rows = [
        (1, "trading_pairs", None, 200, json.dumps({"timezone": "UTC"})),
        (1, "order_book", "AAA", 200, "{}"),
        (1, "order_book", "BBB", 200, json.dumps({"lastUpdateId": 7, "bids": [], "asks": []})),
        (1, "order_book", "CCC", 200, json.dumps({"lastUpdateId": 8, "bids": [["0.00000100", "3.0"]]})),
        (1, "candlestick", "AAA", 200, "[]"),
        (1, "ticker", None, 200, json.dumps({"symbol": "AAA"})),
    ]
    df = payloads(spark, rows)
    assert ops.pairs_normalize(df).count() == 0
    books = {r["symbol"]: (r["lastUpdateId"], r["bids"], r["asks"]) for r in ops.books_normalize(df).collect()}
    assert books == {"BBB": (7, "{}", "{}"), "CCC": (8, "{{0.00000100,3.0}}", None)}
    candles = ops.candles_normalize(df)
    assert candles.count() == 0 and "open_time" in candles.columns
    assert ops.tickers_normalize(df).count() == 0


def test_candle_entry_without_twelve_values_fails(spark):
    body = json.dumps([[1704067200000, "1", "2", "0.5", "1.5", "10", 1704067259999, "15", 3, "5", "7"]])
    df = payloads(spark, [(1, "candlestick", "AAA", 200, body)])
    with pytest.raises(Exception, match="12 values"):
        ops.candles_normalize(df).collect()


def test_pair_fields_keep_every_value(spark):
    entry = {"symbol": "AAA", "status": "TRADING", "baseAsset": "A", "quoteAsset": "Q",
             "orderTypes": ["LIMIT"], "filters": [{"minPrice": "0.01", "n": 5}], "permissions": [],
             "extra": None, "flag": True}
    df = payloads(spark, [(1, "trading_pairs", None, 200, json.dumps({"symbols": [entry], "serverTime": 1}))])
    row = ops.pairs_normalize(df).first()
    assert json.loads(row["filters"]) == entry["filters"]
    assert json.loads(row["orderTypes"]) == ["LIMIT"] and row["permissionSets"] is None
    fields = ops.pairs_normalize_all_fields(df).first()["fields"]
    assert fields["symbol"] == "AAA" and fields["extra"] is None and json.loads(fields["flag"]) is True
    assert json.loads(fields["filters"]) == entry["filters"]


def test_nested_to_json_serialises_lists_and_objects_only(spark):
    df = spark.sql(
        "SELECT parse_json('[1, \"a\"]') AS filters, CAST('plain text' AS VARIANT) AS permissions,"
        " array('A', 'B') AS orderTypes, 'x' AS other"
    )
    row = ops.nested_to_json(df).first()
    assert json.loads(row["filters"]) == [1, "a"]
    assert row["permissions"] == "plain text"
    assert json.loads(row["orderTypes"]) == ["A", "B"] and row["other"] == "x"


def test_route_skips_empty_bodies_with_spaces(spark):
    rows = [(1, "order_book", "AAA", 200, "{ }"), (1, "candlestick", "AAA", 200, " [ ] "),
            (1, "order_book", "BBB", 200, '{"lastUpdateId": 1}'), (1, "candlestick", "BBB", 500, "[[1]]"),
            (1, "candlestick", "CCC", 200, None)]
    got = [(r["symbol"], r["endpoint"]) for r in ops.payload_route(payloads(spark, rows)).collect()]
    assert got == [("BBB", "order_book")]


def test_json_archive_round_trip_and_pruning(spark, odd, tmp_path):
    from helpers import rows_of
    from tickflow.sources.archive import read_archive, write_archive

    table = spark.read.parquet(f"{odd}/api_payloads.parquet")
    path = str(tmp_path / "archive")
    write_archive(table, path)
    back = read_archive(spark, path)
    assert rows_of(back) == rows_of(table)
    plan = back.filter("endpoint = 'ticker'").select("run_id", "body")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters" in plan and "endpoint" in plan
    assert rows_of(jobs.ops.snapshot_scan(back)) == rows_of(jobs.ops.snapshot_scan(table))


def test_pairs_match_python_json(spark, odd):
    import duckdb

    bodies = duckdb.connect().execute(
        f"SELECT DISTINCT run_id, body FROM '{odd}/api_payloads.parquet' "
        "WHERE endpoint = 'trading_pairs' AND http_status = 200").fetchall()
    want, want_all = {}, {}
    for run_id, body in bodies:
        for pos, e in enumerate(json.loads(body).get("symbols", []) if body else []):
            want[(run_id, pos)] = (e.get("symbol"), e.get("status"), e.get("baseAsset"), e.get("quoteAsset"),
                                   *[e.get(k) for k in ops.PAIR_ROW_NESTED_ORDER])
            want_all[(run_id, pos)] = e
    got = {}
    for r in jobs.pairs_normalize(spark, odd).collect():
        nested = [None if r[k] is None else json.loads(r[k]) for k in ops.PAIR_ROW_NESTED_ORDER]
        got[(r["run_id"], r["position"])] = (r["symbol"], r["status"], r["baseAsset"], r["quoteAsset"], *nested)
    assert got == want and got
    for r in jobs.pairs_normalize_all_fields(spark, odd).collect():
        e = want_all[(r["run_id"], r["position"])]
        assert set(r["fields"]) == set(e)
        for k, v in e.items():
            text = r["fields"][k]
            assert (text is None) if v is None else (text == v if isinstance(v, str) else json.loads(text) == v)
