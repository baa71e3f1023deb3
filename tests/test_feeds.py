"""Change feeds against plain versions: listings, old messages, repeated deliveries and snapshots."""

from __future__ import annotations

import pytest
from helpers import assert_same

from tickflow.functions.resolution import ResolutionError, Resolver
from tickflow.operators import cdc, fields
from tickflow.plans import feeds
from tickflow.session import new_work_dir, shared_root

IMAGE = ["symbol", "status", "baseAsset", "quoteAsset", "filters", "permissions", "permissionSets",
         "allowedSelfTradePreventionModes", "orderTypes"]


def table(spark, base, name):
    return spark.read.parquet(f"{base}/{name}.parquet")


def usable(symbol):
    return symbol is not None and symbol.strip(" ") != ""


def test_payload_fields_match_sql(spark, small):
    assert_same(feeds.payload_fields(spark, small), small, fields.PAYLOAD_FIELDS_SQL)


def test_payload_fields_of_odd_bodies(spark):
    bodies = [(1, "a", 200, '{"x": [1, "1", null, {"y.z": true}]}'), (2, "a", 200, '{"x": [2.5], "new": {}}'), (3, "a", 200, "NaN"),
              (4, "a", 200, None), (5, "a", 503, '{"gone": 1}'), (6, "b", 200, "null"), (6, "b", 200, "[" * 5000)]
    got = fields.payload_fields(spark.createDataFrame(bodies, "run_id long, endpoint string, http_status int, body string")).collect()
    assert {tuple(r) for r in got} == {
        ("a", "$", "object", 1, 2, 2), ("a", "$.x", "array", 1, 2, 2), ("a", "$.x[]", "number", 1, 2, 2), ("a", "$.x[]", "string", 1, 1, 1),
        ("a", "$.x[]", "null", 1, 1, 1), ("a", "$.x[]", "object", 1, 1, 1), ("a", "$.x[].y.z", "boolean", 1, 1, 1),
        ("a", "$.new", "object", 2, 2, 1), ("b", "$", "null", 6, 6, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listing_changes_rebuild_every_listing(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows = table(spark, base, "pair_rows").collect()
    listings = {r["run_id"]: {} for r in sorted(rows, key=lambda r: r["run_id"])}
    for r in sorted(rows, key=lambda r: r["seq"]):
        if usable(r["symbol"]):
            listings[r["run_id"]][r["symbol"]] = {f: r[f] for f in IMAGE}
    want, before = {}, None
    for run, now in listings.items():
        for symbol in now.keys() | (before or {}).keys():
            old, new = (before or {}).get(symbol), now.get(symbol)
            if old != new:
                want[run, symbol] = ("r" if before is None else "c" if old is None else "d" if new is None else "u", old, new)
        before = now
    got = feeds.pair_change_capture(spark, base).collect()
    assert len(got) == len(want) and {(r["run_id"], r["symbol"]): (r["op"], r["before"], r["after"]) for r in got} == want


def test_published_listing_changes_decode_to_their_images(spark, small):
    got = feeds.pair_change_capture(spark, small).collect()
    sent = spark.read.parquet(f"{shared_root(spark)}/pair-changes-*/messages").filter("NOT tombstone").selectExpr(
        "topic", "0 AS partition", "seq AS offset", "value")
    read = cdc.decode_frames(sent, table(spark, small, "schema_versions")).collect()
    assert got and all(r["reason"] is None for r in read)
    image = lambda r: tuple(None if r[c] is None else tuple(sorted(r[c].items())) for c in ("before", "after"))
    assert {(r["op"], *image(r)) for r in got} <= {(r["op"], *image(r)) for r in read}


def test_deletes_are_followed_by_tombstones(spark):
    messages = spark.createDataFrame([("t", 1, "c", b"a"), ("t", 2, "d", b"b")], "topic string, seq long, op string, value binary")
    got = [(r["seq"], r["tombstone"], r["value"] and bytes(r["value"])) for r in feeds.with_tombstones(messages).collect()]
    assert got == [(1, False, b"a"), (2, False, b"b"), (2, True, None)]


def test_old_messages_read_with_the_newest_schema(spark, small):
    messages, schemas = table(spark, small, "change_messages"), table(spark, small, "schema_versions")
    plain = {(r["topic"], r["partition"], r["offset"]): r for r in cdc.cdc_decode(messages, schemas).collect()}
    got = feeds.decode_resolved_schema(spark, small).collect()
    assert len(got) == len(plain)
    for r in got:
        own = plain[r["topic"], r["partition"], r["offset"]]
        more = {"volume": None} if r["topic"].endswith("tickers") else {}
        assert r["compatible"] and r["op"] == own["op"] and r["reader_schema_id"] >= r["schema_id"] == own["schema_id"]
        assert all(r[c] == (None if own[c] is None else more | own[c]) for c in ("before", "after"))
    alone = feeds.decode_resolved(messages, schemas.filter("subject NOT LIKE '%pairs%' OR version > 1").union(
        schemas.filter("subject LIKE '%pairs%'").selectExpr("'other' AS subject", "version", "schema_id", "schema")))
    assert {(r["reader_schema_id"], r["compatible"], r["op"], r["after"]) for r in alone.filter("topic LIKE '%pairs'").select(
        "reader_schema_id", "compatible", "op", "after").collect()} == {(None, False, None, None)}


def test_schema_resolution_rules():
    record = lambda *fields, name="a.R": {"type": "record", "name": name, "fields": [dict(f) for f in fields]}
    number, gone = {"name": "n", "type": "int"}, {"name": "old", "type": "string"}
    wide = record({"name": "n", "type": ["null", "double"]}, {"name": "new", "type": "string", "default": "-"}, name="b.R")
    assert Resolver(record(number, gone), wide).read({"n": 3, "old": "x"}) == {"n": 3.0, "new": "-"}
    renamed = record({"name": "count", "aliases": ["n"], "type": "long"})
    assert Resolver(record(number), renamed).read({"n": 3}) == {"count": 3}
    colour = lambda *s, **more: {"type": "enum", "name": "E", "symbols": list(s), **more}
    assert Resolver(colour("red", "blue"), colour("red", default="red")).read("blue") == "red"
    optional = Resolver(["null", "string"], "string")  # only some values fit
    assert optional.read("x") == "x"
    for resolver, value in ((optional, None), (Resolver("long", "int"), 1), (Resolver(record(number), record(gone)), {"n": 1}),
                            (Resolver(colour("red", "blue"), colour("red")), "blue"), (Resolver("string", ["null", "long"]), "x")):
        with pytest.raises(ResolutionError):
            resolver.read(value)


@pytest.mark.parametrize("chunks", [1, 5])
def test_snapshot_in_chunks_equals_the_newest_state(spark, odd, chunks):
    state = {}
    for r in table(spark, odd, "book_rows").collect():
        state.setdefault((r["symbol"], r["lastUpdateId"]), []).append((r["seq"], 0, r["bids"], r["asks"]))
    decoded = cdc.decode_frames(table(spark, odd, "market_messages"), table(spark, odd, "schema_versions"))
    for r in feeds.book_change_rows(decoded.filter(f"topic = '{feeds.BOOK_TOPIC}'")).collect():
        state.setdefault((r["symbol"], r["lastupdateid"]), []).append((r["seq"], 2 if r["_deleted"] else 1, r["bids"], r["asks"]))
    newest = {k: max(v, key=lambda x: x[:2]) for k, v in state.items() if usable(k[0]) and k[1] is not None}
    want = {(*k, v[2], v[3], v[0]) for k, v in newest.items() if v[1] != 2}
    root = new_work_dir(spark, "snapshot-test")
    if chunks > 1:  # broken off after two chunks, then taken up again
        assert feeds.incremental_snapshot(spark, odd, root, chunks, at_most=2).count() <= len(want)
    got = feeds.incremental_snapshot(spark, odd, root, chunks).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert sorted(r[0] for r in spark.read.parquet(f"{root}/finished").collect()) == list(range(chunks))
