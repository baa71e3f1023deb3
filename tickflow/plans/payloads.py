"""Batch jobs over the archive of API responses (``api_payloads``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import payloads as ops
from tickflow.sources import read_table


def _payloads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_payloads")


def snapshot_scan(spark: SparkSession, base: str) -> DataFrame:
    """Archived whole-market ticker and pair responses of every run."""
    return ops.snapshot_scan(_payloads(spark, base))


def payload_route(spark: SparkSession, base: str) -> DataFrame:
    """Usable responses of the archive."""
    return ops.payload_route(_payloads(spark, base))


def symbol_universe(spark: SparkSession, base: str) -> DataFrame:
    """Symbols listed by each run's ticker response."""
    return ops.symbol_universe(_payloads(spark, base))


def tickers_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Raw ticker rows from ticker responses."""
    return ops.tickers_normalize(_payloads(spark, base))


def request_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Per-symbol book and candle requests derived from each ticker list."""
    return ops.request_fanout(_payloads(spark, base))


def payload_bundle(spark: SparkSession, base: str) -> DataFrame:
    """Book and candle bodies paired per run and symbol."""
    return ops.payload_bundle(_payloads(spark, base))


def payload_failures(spark: SparkSession, base: str) -> DataFrame:
    """Runs with a failed request and their first failure."""
    return ops.payload_failures(_payloads(spark, base))


def pairs_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Raw trading-pair rows from exchange-information responses."""
    return ops.pairs_normalize(_payloads(spark, base))


def pairs_normalize_all_fields(spark: SparkSession, base: str) -> DataFrame:
    """Trading-pair entries with every field they carry."""
    return ops.pairs_normalize_all_fields(_payloads(spark, base))


def books_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Raw order-book rows from book responses."""
    return ops.books_normalize(_payloads(spark, base))


def levels_to_text(spark: SparkSession, base: str) -> DataFrame:
    """Brace text of every book side in the archived book responses."""
    return ops.book_side_text(_payloads(spark, base))


def candles_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Raw candle rows from candle responses."""
    return ops.candles_normalize(_payloads(spark, base))


def union_batches(spark: SparkSession, base: str) -> DataFrame:
    """Loaded raw candles plus candles normalised from the archive, by column name."""
    archived = ops.candles_normalize(_payloads(spark, base)).drop("position")
    return ops.union_batches([read_table(spark, base, "candle_rows"), archived])


_OK = "(SELECT DISTINCT * FROM api_payloads WHERE endpoint = '{e}' AND http_status = 200)"

SNAPSHOT_SCAN_SQL = """
SELECT DISTINCT run_id, endpoint, http_status, body, error, fetched_at FROM (
  SELECT DISTINCT * FROM api_payloads WHERE endpoint IN ('ticker', 'trading_pairs')) AS t
"""

PAYLOAD_ROUTE_SQL = """
SELECT run_id, endpoint, symbol, body, fetched_at FROM (SELECT DISTINCT * FROM api_payloads) AS t
WHERE http_status = 200 AND body IS NOT NULL
  AND NOT regexp_full_match(body, '\\s*(\\{\\s*\\}|\\[\\s*\\])\\s*')
"""

TICKERS_NORMALIZE_SQL = f"""
WITH r AS {_OK.format(e='ticker')},
l AS (SELECT run_id, json_extract(body, '$[*]') AS items FROM r WHERE json_type(body) = 'ARRAY'),
e AS (SELECT run_id, unnest(range(CAST(len(items) AS BIGINT))) AS i, unnest(items) AS v FROM l)
SELECT run_id, CAST(i AS INTEGER) AS position,
       json_extract_string(v, '$.symbol') AS symbol, json_extract_string(v, '$.price') AS price
FROM e
"""

SYMBOL_UNIVERSE_SQL = f"SELECT run_id, position, symbol FROM ({TICKERS_NORMALIZE_SQL}) AS t"

REQUEST_FANOUT_SQL = f"""
SELECT run_id, position, 'order_book' AS endpoint, symbol, CAST(NULL AS VARCHAR) AS interval
FROM ({TICKERS_NORMALIZE_SQL}) AS t
UNION ALL
SELECT run_id, position, 'candlestick', symbol, '1m' FROM ({TICKERS_NORMALIZE_SQL}) AS t
"""

PAYLOAD_BUNDLE_SQL = """
WITH r AS (SELECT DISTINCT * FROM api_payloads
           WHERE endpoint IN ('order_book', 'candlestick') AND http_status = 200)
SELECT run_id, symbol,
       arg_max(body, fetched_at) FILTER (WHERE endpoint = 'order_book') AS order_book,
       arg_max(body, fetched_at) FILTER (WHERE endpoint = 'candlestick') AS candlestick
FROM r GROUP BY run_id, symbol
"""

PAYLOAD_FAILURES_SQL = """
WITH d AS (SELECT DISTINCT * FROM api_payloads),
r AS (SELECT *, rank() OVER (PARTITION BY run_id ORDER BY fetched_at) - 1 AS responses_before FROM d)
SELECT run_id, endpoint, symbol, http_status, error, CAST(responses_before AS BIGINT) AS responses_before
FROM r WHERE http_status NOT BETWEEN 200 AND 299
QUALIFY row_number() OVER (PARTITION BY run_id
        ORDER BY fetched_at, endpoint NULLS FIRST, symbol NULLS FIRST) = 1
"""

BOOKS_NORMALIZE_SQL = f"""
WITH r AS {_OK.format(e='order_book')},
b AS (SELECT run_id, symbol, body FROM r
      WHERE json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0)
SELECT run_id, symbol, TRY_CAST(json_extract_string(body, '$.lastUpdateId') AS BIGINT) AS lastUpdateId,
       CASE WHEN json_type(body, '$.bids') = 'ARRAY' THEN '{{' || array_to_string(list_transform(
            CAST(json_extract(body, '$.bids') AS VARCHAR[][]),
            lambda l: '{{' || array_to_string(l, ',') || '}}'), ',') || '}}' END AS bids,
       CASE WHEN json_type(body, '$.asks') = 'ARRAY' THEN '{{' || array_to_string(list_transform(
            CAST(json_extract(body, '$.asks') AS VARCHAR[][]),
            lambda l: '{{' || array_to_string(l, ',') || '}}'), ',') || '}}' END AS asks
FROM b
"""

CANDLES_NORMALIZE_SQL = f"""
WITH r AS {_OK.format(e='candlestick')},
l AS (SELECT run_id, symbol, json_extract(body, '$[*]') AS items FROM r WHERE json_type(body) = 'ARRAY'),
e AS (SELECT run_id, symbol, unnest(range(CAST(len(items) AS BIGINT))) AS i, unnest(items) AS v FROM l)
SELECT run_id, symbol, CAST(i AS INTEGER) AS position,
""" + ",\n".join(
    (f"  TRY_CAST(json_extract_string(v, '$[{k}]') AS BIGINT) AS {n}"
     if n in ("open_time", "close_time", "number_of_trades")
     else f"  json_extract_string(v, '$[{k}]') AS {n}")
    for k, n in enumerate(ops.CANDLE_FIELDS)
) + "\nFROM e\n"

UNION_BATCHES_SQL = (
    "SELECT * FROM candle_rows UNION ALL SELECT "
    + ", ".join(ops.CANDLE_FIELDS)
    + ", symbol, run_id, CAST(NULL AS BIGINT) AS seq FROM (" + CANDLES_NORMALIZE_SQL + ") AS c"
)


def rest_fetch(spark: SparkSession, base: str) -> DataFrame:
    """Poll again every run of the response archive, answering from the archive.

    The poller is the one used live (market lists, then a book and a candle
    request per listed symbol); only the transport and the rate differ.  A run
    stops at its first failed request, which is kept.
    """
    from tickflow.session import new_work_dir
    from tickflow.sources.rest import PAYLOAD_COLUMNS, Archive, poll

    payloads = _payloads(spark, base)
    return poll(payloads.select("run_id"), Archive(payloads), new_work_dir(spark, "poll"),
                tasks=8, rate_per_second=None, on_error="record").select(*PAYLOAD_COLUMNS)
