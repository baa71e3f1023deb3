"""Normalisation of archived API responses into raw-table rows.

``payloads`` holds one row per HTTP response of a poll run:
``run_id, endpoint, symbol, http_status, body, error, fetched_at``.  The two
market-wide endpoints (``ticker``, ``trading_pairs``) have a null symbol; the
per-symbol endpoints (``order_book``, ``candlestick``) carry the symbol they
were requested for.  Exact repeated rows (responses archived twice) count once.

Bodies are parsed with ``from_json`` against explicit schemas, so all parsing
stays inside Spark's code-generated expressions; values that are JSON strings
keep their text exactly as the exchange wrote it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions import levels_to_text
from tickflow.schemas import CANDLE_FIELDS, CANDLE_INT_FIELDS, CANDLE_ROWS, PAIR_NESTED_FIELDS

MARKET_ENDPOINTS = ("ticker", "trading_pairs")
SYMBOL_ENDPOINTS = ("order_book", "candlestick")

TICKER_BODY = "array<struct<symbol: string, price: string>>"
BOOK_BODY = "struct<lastUpdateId: string, bids: array<array<string>>, asks: array<array<string>>>"
CANDLE_BODY = "array<array<string>>"
PAIRS_BODY = "struct<symbols: array<map<string, variant>>>"
PAIRS_TEXT_BODY = "struct<symbols: array<map<string, string>>>"
# Column order of the nested pair fields in normalised pair rows.
PAIR_ROW_NESTED_ORDER = [
    "orderTypes", "filters", "permissions", "permissionSets", "allowedSelfTradePreventionModes",
]


def responses(payloads: DataFrame, endpoints: Sequence[str], ok_only: bool = True) -> DataFrame:
    """Distinct responses of ``endpoints`` (status 200 when ``ok_only``).

    The filter runs before the de-duplication so only the wanted responses
    are shuffled.
    """
    cond = F.col("endpoint").isin(*endpoints)
    if ok_only:
        cond = cond & (F.col("http_status") == 200)
    return payloads.filter(cond).dropDuplicates()


# A bare number in JSON text, with what stands before it; strings are passed over.
_BARE_NUMBER = r'\G((?:[^"\-0-9]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def quoted_numbers(body: Column) -> Column:
    """JSON text with its bare numbers as strings, so that parsing keeps their digits."""
    return F.regexp_replace(body, _BARE_NUMBER, '$1"$2"')


def _is_json_array(body: Column) -> Column:
    return body.rlike(r"^\s*\[")


def _is_json_object(body: Column) -> Column:
    return F.coalesce(F.size(F.json_object_keys(body)) >= 0, F.lit(False))


def snapshot_scan(payloads: DataFrame) -> DataFrame:
    """Every distinct whole-market response (tickers and pairs), any status."""
    return responses(payloads, MARKET_ENDPOINTS, ok_only=False).select(
        "run_id", "endpoint", "http_status", "body", "error", "fetched_at"
    )


def payload_route(payloads: DataFrame) -> DataFrame:
    """Usable responses: status 200 with a body that is not null, ``{}`` or ``[]``."""
    # an empty object or list, spaces allowed; fails fast on bodies with content
    empty = F.col("body").rlike(r"^\s*(\{\s*\}|\[\s*\])\s*$")
    usable = (F.col("http_status") == 200) & F.col("body").isNotNull() & ~empty
    return payloads.filter(usable).dropDuplicates().select(
        "run_id", "endpoint", "symbol", "body", "fetched_at"
    )


def ticker_elements(payloads: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per element of each ticker response: ``run_id, position, symbol, price``.

    A body that is not a JSON array gives no rows; nothing is filtered.
    """
    body = F.col("body")
    parsed = F.when(_is_json_array(body), F.from_json(body, TICKER_BODY))
    return responses(payloads, ["ticker"]).select(
        "run_id", *extra, F.posexplode(parsed).alias("position", "e")
    ).select(
        "run_id", F.col("position").cast("int").alias("position"), *extra,
        F.col("e.symbol").alias("symbol"), F.col("e.price").alias("price"),
    )


def tickers_normalize(payloads: DataFrame) -> DataFrame:
    """Raw ticker rows, one per listed symbol and run."""
    return ticker_elements(payloads)


def symbol_universe(payloads: DataFrame) -> DataFrame:
    """Symbols named by each run's ticker response, as written (no dedup or trim)."""
    return ticker_elements(payloads).select("run_id", "position", "symbol")


def request_fanout(payloads: DataFrame, interval: str = "1m") -> DataFrame:
    """The per-symbol requests a run derives from its ticker list.

    Each listed symbol gives an ``order_book`` request and a ``candlestick``
    request with the candle ``interval``.
    """
    requests = F.array(
        F.struct(F.lit("order_book").alias("endpoint"), F.lit(None).cast("string").alias("interval")),
        F.struct(F.lit("candlestick").alias("endpoint"), F.lit(interval).alias("interval")),
    )
    return ticker_elements(payloads).select(
        "run_id", "position", "symbol", F.inline(requests)
    ).select("run_id", "position", "endpoint", "symbol", "interval")


def payload_bundle(payloads: DataFrame) -> DataFrame:
    """Each symbol's book and candle bodies side by side per run.

    When a run holds two different responses for one symbol and endpoint, the
    later fetched one wins.
    """
    rows = responses(payloads, SYMBOL_ENDPOINTS)

    def pick(endpoint: str) -> Column:
        is_it = F.col("endpoint") == endpoint
        return F.max_by(F.when(is_it, F.col("body")), F.when(is_it, F.col("fetched_at"))).alias(endpoint)

    return rows.groupBy("run_id", "symbol").agg(pick("order_book"), pick("candlestick"))


def payload_failures(payloads: DataFrame) -> DataFrame:
    """Runs that cannot be loaded, with their first failed response.

    ``responses_before`` counts the run's distinct responses fetched strictly
    earlier than that failure.  Bodies are replaced by a digest before the
    de-duplication, so the shuffle stays narrow.
    """
    narrow = payloads.select(
        "run_id", "endpoint", "symbol", "http_status", "error", "fetched_at",
        F.sha2(F.col("body"), 256).alias("_body_digest"), F.length("body").alias("_body_len"),
    ).dropDuplicates()
    by_time = Window.partitionBy("run_id").orderBy("fetched_at")
    ranked = narrow.withColumn("responses_before", (F.rank().over(by_time) - 1).cast("long"))
    failed = ranked.filter(~F.col("http_status").between(200, 299))
    first = Window.partitionBy("run_id").orderBy(
        F.col("fetched_at").asc(), F.col("endpoint").asc_nulls_first(), F.col("symbol").asc_nulls_first()
    )
    return failed.withColumn("_n", F.row_number().over(first)).filter("_n = 1").select(
        "run_id", "endpoint", "symbol", "http_status", "error", "responses_before"
    )


def _variant_json(v: Column) -> Column:
    """JSON text of a variant value; JSON null and absence give null."""
    return F.when(~F.is_variant_null(v), F.to_json(v))


def _variant_text(v: Column) -> Column:
    """A variant scalar as text (strings unquoted); null for JSON null or absence."""
    return F.when(~F.is_variant_null(v), F.variant_get(v, "$", "string"))


def pair_elements(payloads: DataFrame, body_schema: str = PAIRS_BODY) -> DataFrame:
    """One row per element of each pairs response's ``symbols`` list, as a map."""
    return responses(payloads, ["trading_pairs"]).select(
        "run_id", F.posexplode(F.from_json("body", body_schema).getField("symbols")).alias("position", "e")
    ).withColumn("position", F.col("position").cast("int"))


def pairs_normalize(payloads: DataFrame) -> DataFrame:
    """Raw trading-pair rows: the known scalar fields, nested fields as JSON text.

    Sibling keys of ``symbols`` (rate limits, server time) are dropped; a body
    without ``symbols`` gives no rows.
    """
    e = F.col("e")
    scalars = [_variant_text(e.getItem(k)).alias(k) for k in ("symbol", "status", "baseAsset", "quoteAsset")]
    nested = [_variant_json(e.getItem(k)).alias(k) for k in PAIR_ROW_NESTED_ORDER]
    return pair_elements(payloads).select("run_id", "position", *scalars, *nested)


def pairs_normalize_all_fields(payloads: DataFrame) -> DataFrame:
    """Raw trading-pair rows keeping every field of each entry in a text map.

    Strings appear without quotes; numbers, booleans, lists and objects as
    JSON text; a JSON null is a null entry.  Fields the exchange adds later
    are therefore never lost, unlike with a fixed schema.
    """
    return pair_elements(payloads, PAIRS_TEXT_BODY).select("run_id", "position", F.col("e").alias("fields"))


def nested_to_json(df: DataFrame, columns: Sequence[str] = PAIR_NESTED_FIELDS) -> DataFrame:
    """Serialise the list- and object-valued ``columns`` to JSON text.

    Absent columns are skipped.  Array, map and struct columns become JSON
    text; variant columns become JSON text when they hold a list or object and
    their scalar text otherwise; other columns pass through unchanged.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for name in columns:
        dtype = types.get(name)
        if dtype is None:
            continue
        c = F.col(name)
        if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
            out[name] = F.to_json(c)
        elif isinstance(dtype, T.VariantType):
            kind = F.schema_of_variant(c)
            nested = kind.startswith("ARRAY") | kind.startswith("OBJECT")
            out[name] = F.when(nested, F.to_json(c)).otherwise(_variant_text(c))
    return df.withColumns(out) if out else df


def _book_bodies(payloads: DataFrame) -> DataFrame:
    body = F.col("body")
    return responses(payloads, ["order_book"]).filter(_is_json_object(body)).select(
        *(c for c in payloads.columns if c not in ("http_status", "body", "error")), F.json_object_keys(body).alias("_keys"),
        F.from_json(quoted_numbers(body), BOOK_BODY).alias("b"),
    )


def books_normalize(payloads: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Raw order-book rows: one per non-empty book response, sides as brace text.

    An empty side gives ``{}``, a missing side null; a body ``{}`` gives no row.
    """
    return _book_bodies(payloads).filter(F.size("_keys") > 0).select(
        "run_id", "symbol", *extra,
        F.col("b.lastUpdateId").try_cast("bigint").alias("lastUpdateId"),
        levels_to_text(F.col("b.bids")).alias("bids"),
        levels_to_text(F.col("b.asks")).alias("asks"),
    )


def book_side_text(payloads: DataFrame) -> DataFrame:
    """Brace text of every book side present as a list, per run and symbol."""
    sides = F.array(
        F.struct(F.lit("bids").alias("side"), F.col("b.bids").alias("levels")),
        F.struct(F.lit("asks").alias("side"), F.col("b.asks").alias("levels")),
    )
    return _book_bodies(payloads).select("run_id", "symbol", F.inline(sides)).filter(
        F.col("levels").isNotNull()
    ).select("run_id", "symbol", "side", levels_to_text("levels").alias("text"))


def candles_normalize(payloads: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Raw candle rows: one per entry of each candle response, named by position.

    ``open_time``, ``close_time`` and ``number_of_trades`` become 64-bit
    integers whether written as numbers or strings; the other values stay text
    exactly as written.  An entry without exactly 12 values fails the job.
    """
    body = F.col("body")
    parsed = F.when(_is_json_array(body), F.from_json(quoted_numbers(body), CANDLE_BODY))
    rows = responses(payloads, ["candlestick"]).select(
        "run_id", "symbol", *extra, F.posexplode(parsed).alias("position", "e")
    )
    bad = F.raise_error(F.concat(
        F.lit("candle entry without 12 values in run "), F.col("run_id").cast("string"),
        F.lit(" for symbol "), F.coalesce(F.col("symbol"), F.lit("null")),
    ))
    checked = F.when(F.coalesce(F.size("e"), F.lit(-1)) == len(CANDLE_FIELDS), F.col("e")).otherwise(bad)
    values = []
    for i, name in enumerate(CANDLE_FIELDS):
        v = F.get(F.col("_e"), i)
        values.append((v.try_cast("bigint") if name in CANDLE_INT_FIELDS else v).alias(name))
    return rows.select(
        "run_id", "symbol", *extra, F.col("position").cast("int").alias("position"), checked.alias("_e")
    ).select("run_id", "symbol", "position", *extra, *values)


def union_batches(frames: Sequence[DataFrame], schema: T.StructType = CANDLE_ROWS) -> DataFrame:
    """Concatenate candle frames by column name, keeping duplicates.

    Columns missing from a frame are null; the result has exactly the columns
    of ``schema`` in order, and no frames give an empty frame of that schema.
    """
    names = [f.name for f in schema.fields]

    def shape(df: DataFrame) -> DataFrame:
        present = set(df.columns)
        return df.select(*[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ])

    if not frames:
        return SparkSession.active().createDataFrame([], schema)
    out = shape(frames[0])
    for df in frames[1:]:
        out = out.unionByName(shape(df))
    return out.select(*names)
