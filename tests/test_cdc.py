"""Change-log framing, the Avro envelope codec and change-data jobs."""

from __future__ import annotations

import json
import struct

import pytest

from helpers import assert_same
from tickflow.operators import cdc
from tickflow.plans import changes as jobs
from tickflow.schemas import CHANGE_MESSAGES

RECORD = json.dumps({"type": "record", "name": "R", "fields": [
    {"name": "symbol", "type": ["null", "string"]}, {"name": "n", "type": ["null", "long"]}]})


def test_frame_unwrap_hand_cases(spark):
    # frames made up for the test, including truncated and wrong-magic ones
    rows = [(None, bytes.fromhex("00000001 0702".replace(" ", "")), "t", 0, 0, None, 0),
            (None, bytes.fromhex("0000"), "t", 0, 1, None, 0),
            (None, bytes.fromhex("0100000001"), "t", 0, 2, None, 0),
            (None, bytes.fromhex("00ffffffff"), "t", 0, 3, None, 0),
            (None, None, "t", 0, 4, None, 0)]
    df = spark.createDataFrame(rows, CHANGE_MESSAGES)
    got = {r["offset"]: (r["valid"], r["schema_id"], r["payload"]) for r in cdc.frame_unwrap(df).collect()}
    assert got == {0: (True, 263, bytearray(b"\x02")), 1: (False, None, None),
                   2: (False, None, None), 3: (True, -1, bytearray())}


@pytest.mark.parametrize("name", ["frame_unwrap", "schema_resolve"])
def test_against_reference_sql(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, getattr(jobs, name.upper() + "_SQL"))


def test_quarantine_reads_the_messages_once(spark, small, tmp_path):
    # frames made up for the test: short, without the zero byte, of no known schema, cut off, and a tombstone
    schemas = spark.read.parquet(f"{small}/schema_versions.parquet")
    known = min(cdc.load_registry(schemas)).to_bytes(4, "big")
    values = [b"", b"\x00\x00", b"\x01" + known, b"\x00" + b"\xff" * 4, b"\x00" + known, None]
    rows = [(topic, 0, i, v) for i, v in enumerate(values * 2) for topic in ("t", None)]
    spark.createDataFrame(rows, "topic string, partition int, offset long, value binary").write.parquet(f"{tmp_path}/messages")
    bad = cdc.frame_quarantine(spark.read.parquet(f"{tmp_path}/messages"), schemas)
    reasons = ["short", "short", "magic", "unknown_schema", "undecodable", None] * 2
    assert sorted((r["topic"] or "", r["offset"], r["reason"]) for r in bad.collect()) == [
        (topic, i, reason) for topic in ("", "t") for i, reason in enumerate(reasons) if reason]
    assert bad._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_encode_restores_every_byte(spark, odd):
    out = jobs.cdc_encode(spark, odd)
    original = spark.read.parquet(f"{odd}/change_messages.parquet")
    joined = out.join(original, ["topic", "partition", "offset"])
    assert out.count() > 0
    assert joined.filter("value_out != value").count() == 0


def test_route_law(spark, odd):
    routed = jobs.cdc_route(spark, odd)
    assert routed.count() > 0 and routed.filter("routed_topic != topic").count() == 0


def test_latest_state_decodes_each_message_once(spark, small):
    plan = jobs.ticker_latest_apply_deletes(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latest_schema_decode_agrees_for_latest_writers(spark, odd):
    pinned = {(r["partition"], r["offset"]): r for r in jobs.decode_latest_schema(spark, odd).collect()}
    own = {(r["partition"], r["offset"]): r for r in jobs.cdc_decode(spark, odd).collect()
           if r["topic"] == jobs.TICKER_TOPIC}
    latest = {r["schema_id"] for r in pinned.values()}
    assert len(latest) == 1
    older = [r for r in pinned.values() if r["own_schema_id"] != r["schema_id"]]
    assert older, "the ticker topic holds messages of an older schema"
    for key, r in pinned.items():
        if r["own_schema_id"] == r["schema_id"] and key in own:
            assert r["reason"] is None and r["after"] == own[key]["after"]


def test_snapshot_envelopes_carry_every_ticker_row(spark, odd):
    from collections import Counter

    got = Counter(tuple(r) for r in jobs.cdc_snapshot(spark, odd).collect())
    rows = spark.read.parquet(f"{odd}/ticker_rows.parquet").collect()
    want = Counter(("r", True, r["symbol"], r["price"], "public", "tickers", r["seq"]) for r in rows)
    assert got == want
