"""Column functions: number text, symbols, book levels and event time."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tickflow.functions import event_time, is_valid_symbol, parse_decimal, parse_float


def test_number_text(spark):
    cases = {
        "1E-8": Decimal("0.00000001"), "12.5e3": Decimal("12500"), "-0.00000000": Decimal("0"),
        " 12.5 ": Decimal("12.5"), "+3.5": Decimal("3.5"), "1.": Decimal("1"), "-.5": Decimal("-0.5"),
        "67123.45678901": Decimal("67123.45678901"),
        "NaN": None, "n/a": None, "1,234.5": None, "": None, "  ": None, "\t": None,
        "12\t": None, "Infinity": None, "0x10": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", parse_decimal("s").alias("d")).collect()}
    assert got == cases


def test_float_text_rounds_to_nearest_float(spark):
    df = spark.createDataFrame([("67123.45678901",), ("NaN",)], "s string")
    got = [r["f"] for r in df.select(parse_float("s").alias("f")).collect()]
    assert got == [67123.453125, None]


def test_valid_symbol_trims_spaces_only(spark):
    rows = [("AAA", True), (" AAA", True), ("", False), ("  ", False), ("\t", True), (None, False), ("aaa", True)]
    df = spark.createDataFrame(rows, "s string, want boolean")
    for r in df.select("want", is_valid_symbol("s").alias("got")).collect():
        assert r["got"] is r["want"]


def test_event_time_is_utc_instant(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1704067200123,)], "t long")
        got = df.select(F.unix_micros(event_time("t")).alias("us")).first()["us"]
        assert got == 1704067200123000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    row = spark.createDataFrame([(1704067200123,)], "t long").select(event_time("t").alias("e")).first()
    assert row["e"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
