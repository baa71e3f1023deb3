"""Order books, tickers and pairs: projections, quarantine and keyed upserts."""

from __future__ import annotations

import pytest
from tickflow.schemas import TICKER_SERVING
from tickflow.sinks.keyed import KeyedTable


def _changes(spark, rows):
    return spark.createDataFrame(rows, "seq long, op string, symbol string, last_price string, _deleted boolean")


# Changes in arrival order: (seq, op, symbol, price); ``d`` deletes the symbol.
KEYED_CASE = [
    (1, "c", "AAA", "10", False), (4, "u", "AAA", "12", False), (2, "u", "AAA", "11", False),
    (3, "c", "BBB", "5", False), (5, "d", "BBB", None, True), (6, "c", "CCC", "7", False),
    (7, "u", "CCC", None, False),
]


@pytest.mark.parametrize("deletes,want", [
    ("ignore", {("AAA", "12"), ("BBB", "5"), ("CCC", None)}),
    ("apply", {("AAA", "12"), ("CCC", None)}),
])
def test_keyed_upsert_hand_case(spark, tmp_path, deletes, want):
    table = KeyedTable(spark, str(tmp_path / "t"), TICKER_SERVING, ["symbol"], order=["seq"])
    rows = [r for r in KEYED_CASE if deletes == "apply" or not r[4]]
    # three batches in arrival order, then the middle one replayed
    table.upsert(_changes(spark, rows[:3]), 0)
    table.upsert(_changes(spark, rows[3:5]), 1)
    table.upsert(_changes(spark, rows[5:]), 2)
    table.upsert(_changes(spark, rows[3:5]), 1)
    got = {(r["symbol"], r["last_price"]) for r in table.read().collect()}
    assert got == want
    assert all(r["price_change"] is None and r["volume"] is None for r in table.read().collect())


def test_compaction_keeps_state_and_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), TICKER_SERVING, ["symbol"], order=["seq"])
    table.upsert(_changes(spark, KEYED_CASE[:3]), 0)
    table.upsert(_changes(spark, KEYED_CASE[3:]), 1)
    compact = table.compact_into(str(tmp_path / "c"))
    assert sorted(compact.read().collect()) == sorted(table.read().collect())
    assert compact.history().count() == table.read().count()
    # an older change arriving later still loses to the compacted newer one
    compact.upsert(_changes(spark, [(3, "u", "AAA", "9", False)]), 1)
    assert {r["symbol"]: r["last_price"] for r in compact.read().collect()}["AAA"] == "12"
