"""Bars, gaps, daily changes, listings, depth and the change-log audit."""

from __future__ import annotations

import pytest
from helpers import assert_same

from tickflow.operators import bars, cdc, payloads, tickers
from tickflow.plans import candles, changes, loads
from tickflow.schemas import BOOK_ROWS, CANDLE_ROWS, PAIR_ROWS
from tickflow.session import new_work_dir
from tickflow.sinks.raw import store_append, store_read


def _rows(spark, schema, rows):
    """Rows made up for the test; fields left out are null."""
    return spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)


@pytest.mark.parametrize("job,sql", [(candles.candle_bars, bars.CANDLE_BARS_SQL), (candles.candle_gaps, bars.CANDLE_GAPS_SQL)])
def test_against_reference_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_day_change_takes_the_newest_copies_of_one_day(spark):
    hour = 3_600_000
    rows = [dict(symbol="A", open_time=0, open="1", close="1", volume="5", seq=1),
            dict(symbol="A", open_time=hour, open="2", close="9", volume="1", seq=2),
            dict(symbol="A", open_time=hour, open="4", close="9", volume="1", seq=3),
            dict(symbol="A", open_time=24 * hour, open="5", close="6", volume="n/a", seq=4),
            dict(symbol="A", open_time=25 * hour, open="5", close="NaN", volume="7", seq=5)]
    got = bars.day_change(_rows(spark, CANDLE_ROWS, rows)).first()
    assert (float(got["last_price"]), float(got["price_change"]), got["price_change_percent"], float(got["volume"])) == (6, 2, 50, 1)


def test_pair_history(spark):
    states = [("TRADING", 1), ("TRADING", 2), ("HALT", 4), ("TRADING", 5), (None, 6), (None, 7)]
    rows = [dict(symbol="A", status=s, run_id=r, seq=r) for s, r in states] * 2
    got = tickers.pair_history(_rows(spark, PAIR_ROWS, rows)).orderBy("version").collect()
    assert [(r["status"], r["first_run"], r["last_run"], r["runs"], r["is_current"]) for r in got] == [
        ("TRADING", 1, 2, 2, False), ("HALT", 4, 4, 1, False), ("TRADING", 5, 5, 1, False), (None, 6, 7, 2, True)]


def test_capture_audit_finds_a_lost_and_a_changed_row(spark, small):
    schemas = spark.read.parquet(f"{small}/schema_versions.parquet")
    seq = 7 * changes.SEQ_RUN_FACTOR
    rows = [dict(symbol="A", lastUpdateId=i, bids="{}", asks="{}", run_id=7, seq=seq + i) for i in range(4)]
    raw = _rows(spark, BOOK_ROWS, rows)
    sent = _rows(spark, BOOK_ROWS, [rows[0], rows[1] | {"bids": None}, rows[2], rows[2], rows[0] | {"seq": seq + 9}])
    messages = changes.framed_changes({"order_books": sent}, schemas, op="c").selectExpr(
        "topic", "0 AS partition", "seq AS offset", "value")
    got = changes.audit_rows(cdc.decode_frames(messages, schemas), raw, changes.BOOK_TOPIC).orderBy("seq").collect()
    assert [(r["seq"] - seq, r["stored"], r["messages"], r["differs"]) for r in got] == [
        (0, True, 1, False), (1, True, 1, True), (2, True, 2, False), (3, True, 0, False), (9, False, 1, False)]


def test_audit_moves_digests_that_tell_nulls_and_field_borders_apart(spark, small):
    from pyspark.sql import functions as F

    rows = [("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("", "1:c"), (None, None)]
    digests = spark.createDataFrame(rows, "x string, y string").select(changes._digest(["x", "y"]).alias("d"))
    assert digests.distinct().count() == len(rows) and digests.filter(F.length("d") != 32).isEmpty()
    messages, schemas = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("market_messages", "schema_versions"))
    audited = changes.audit_rows(cdc.decode_frames(messages, schemas), spark.read.parquet(f"{small}/book_rows.parquet"), changes.BOOK_TOPIC)
    assert "sha2(" in audited._jdf.queryExecution().executedPlan().toString()


def test_capture_audit_finds_but_does_not_report_runs_without_any_message(spark, small):
    schemas = spark.read.parquet(f"{small}/schema_versions.parquet")
    rows = [dict(symbol="A", lastUpdateId=i, bids="{}", asks="{}", run_id=i, seq=i * changes.SEQ_RUN_FACTOR) for i in range(6, 10)]
    candle = dict(symbol="A", open_time=0, run_id=7, seq=7 * changes.SEQ_RUN_FACTOR)
    sent = {"order_books": _rows(spark, BOOK_ROWS, rows[2:3]), "candlestick_data": _rows(spark, CANDLE_ROWS, [candle])}
    messages = changes.framed_changes(sent, schemas, op="c").selectExpr("topic", "0 AS partition", "seq AS offset", "value")
    got = changes.audit_rows(cdc.decode_frames(messages, schemas), _rows(spark, BOOK_ROWS, rows), changes.BOOK_TOPIC)
    # run 6 is older than the log, which starts with a candle of run 7
    assert sorted((r["run_id"], r["stored"], r["messages"]) for r in got.collect()) == [(7, True, 0), (8, True, 1), (9, True, 0)]
    assert [tuple(r) for r in changes.audit_report(got).collect()] == [(8, 1, 0, 0, 0, 0)]


def test_missing_rows_are_found_without_shuffling_the_raw_rows(spark, tmp_path):
    rows = [dict(symbol=s, run_id=r, seq=r * changes.SEQ_RUN_FACTOR) for r in range(6) for s in ("A", None)[r % 2:]]
    _rows(spark, BOOK_ROWS, rows * 2).write.parquet(f"{tmp_path}/raw")
    raw = spark.read.parquet(f"{tmp_path}/raw")
    audited = raw.selectExpr("run_id", "seq", "true AS stored", "if(run_id IN (2, 3), 0, 1) AS messages")
    missing = changes.missing_rows(raw, audited, f"{tmp_path}/lost")
    assert sorted((r["run_id"], r["symbol"] or "") for r in missing.collect()) == [(2, ""), (2, "A"), (3, "")]
    plan = missing._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "GreaterThanOrEqual(run_id,2)" in plan
    none = changes.missing_rows(raw, audited.filter("messages > 0"), f"{tmp_path}/none")
    assert set(none.columns) == set(raw.columns) and none.isEmpty()


def test_capture_audit_looks_up_the_start_of_the_log_once(spark, small, monkeypatch):
    found, oldest_run = [], changes.oldest_run
    monkeypatch.setattr(changes, "oldest_run", lambda decoded: found.append(oldest_run(decoded)) or found[-1])
    assert changes.capture_audit(spark, small).count() > 0 and len(found) == 1


@pytest.mark.parametrize("format", ["csv", "json", "orc"])
def test_stores_keep_text_exactly(spark, odd, format):
    texts = [" lead", "trail ", "", None, "tab\t", 'say "hi"', "back\\slash", "two\nlines", "comma, and 'quote'", "0.10000000"]
    schema = "symbol string, price string, run_id bigint, seq bigint"
    rows = spark.createDataFrame([(t, t, 1, i) for i, t in enumerate(texts)], schema)
    options = {"path": new_work_dir(spark, "store")}
    for _ in range(2):
        store_append(rows, "tickers", format, options)
    got = [tuple(r) for r in store_read(spark, "tickers", rows.schema, format, options).collect()]
    assert sorted(got, key=repr) == sorted([tuple(r) for r in rows.collect()] * 2, key=repr)
    whole = {f: loads.raw_store_append(spark, odd, f) for f in ("parquet", format)}
    assert whole["parquet"].exceptAll(whole[format]).count() == whole[format].exceptAll(whole["parquet"]).count() == 0


def test_a_foreign_schema_in_the_registry_stops_nothing(spark, small):
    schemas = spark.read.parquet(f"{small}/schema_versions.parquet")
    messages = spark.read.parquet(f"{small}/change_messages.parquet")
    foreign = schemas.limit(1).selectExpr("'keys' AS subject", "1 AS version", "999 AS schema_id", "'\"string\"' AS schema")
    before = cdc.cdc_decode(messages, schemas).count()
    assert before > 0 and cdc.cdc_decode(messages, schemas.unionByName(foreign)).count() == before


def test_deviation_of_a_million_prices_is_exact(spark):
    rows = spark.range(1_200_000).selectExpr("'A' AS symbol", "0L AS open_time", "cast(100000 + id % 2 AS string) AS close")
    full = rows.selectExpr(*(n if n in rows.columns else f"cast(null AS string) AS `{n}`" for n in CANDLE_ROWS.names))
    from tickflow.operators.candles import candle_stats

    n = 1_200_000
    assert candle_stats(full).first()["price_stddev"] == pytest.approx((0.25 * n / (n - 1)) ** 0.5, rel=1e-14)
