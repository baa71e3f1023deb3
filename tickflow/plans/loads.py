"""The daily batch load: archived poll runs into the four raw tables.

A run loads only as a whole: every one of its responses must have succeeded
(HTTP 2xx) and every candle entry must have its twelve values; otherwise the
run writes nothing.  Each raw row gets a repeatable ``seq``: ``run_id * 10**7``
plus the row's position among that table's rows of the run, ordered by the
response's fetch time and then by position in the body.  Loading a run again
replaces it instead of doubling it.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.operators import payloads as ops
from tickflow.schemas import BOOK_ROWS, CANDLE_FIELDS, CANDLE_ROWS, PAIR_ROWS, SEQ_RUN_FACTOR, TICKER_ROWS
from tickflow.session import new_work_dir
from tickflow.sinks.fs import path_exists
from tickflow.sinks.raw import FILES_PER_RUN, store_append, store_read
from tickflow.sources import read_table
from tickflow.sources.archive import read_archive, write_archive
from tickflow.sources.rest import Archive, poll

# Raw table written for each payload table name, with its row schema.
LOAD_TABLES = {
    "tickers": TICKER_ROWS,
    "trading_pairs": PAIR_ROWS,
    "order_books": BOOK_ROWS,
    "candlestick_data": CANDLE_ROWS,
}


def accepted(payloads: DataFrame) -> DataFrame:
    """Responses with any success status, which from here on count as status 200."""
    return payloads.filter(F.col("http_status").between(200, 299)).withColumn("http_status", F.lit(200))


def loadable_runs(payloads: DataFrame) -> DataFrame:
    """Runs whose responses all succeeded and whose candle entries all have 12 values."""
    distinct = payloads.select("run_id", "http_status").dropDuplicates()
    ok = distinct.groupBy("run_id").agg(F.bool_and(F.col("http_status").between(200, 299)).alias("ok"))
    body = F.col("body")
    entries = ops.responses(accepted(payloads), ["candlestick"]).select(
        "run_id", F.explode(F.when(body.rlike(r"^\s*\["), F.from_json(body, ops.CANDLE_BODY))).alias("e")
    )
    bad = entries.filter(F.coalesce(F.size("e"), F.lit(-1)) != len(CANDLE_FIELDS)).select("run_id").distinct()
    return ok.filter("ok").select("run_id").join(bad, "run_id", "left_anti")


def row_offsets(responses: DataFrame) -> DataFrame:
    """For each response its ``offset``: the rows that the run's earlier ones of the same endpoint give.

    Entries are counted in the bodies' text, and only the counts are sorted, not the bodies.
    """
    body, endpoint = F.col("body"), F.col("endpoint")
    rows = (F.when(endpoint == "trading_pairs", F.json_array_length(F.get_json_object(body, "$.symbols")))
            .when(endpoint == "order_book", (F.size(F.json_object_keys(body)) > 0).cast("int"))
            .otherwise(F.json_array_length(body)))
    before = Window.partitionBy("run_id", "endpoint").orderBy(
        F.col("fetched_at").asc(), F.col("symbol").asc_nulls_first(), "response").rowsBetween(Window.unboundedPreceding, -1)
    counted = responses.select("run_id", "endpoint", "fetched_at", "symbol", "response", F.coalesce(rows, F.lit(0)).alias("rows"))
    return counted.select("run_id", "response", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))


def _shape(df: DataFrame, schema: T.StructType) -> DataFrame:
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def _ticker_rows(responses: DataFrame) -> DataFrame:
    body = F.col("body")
    parsed = F.when(body.rlike(r"^\s*\["), F.from_json(body, ops.TICKER_BODY))
    return responses.filter(F.col("endpoint") == "ticker").select(
        "run_id", "offset", F.posexplode(parsed).alias("position", "e")).select("run_id", "offset", "position", "e.*")


def _pair_rows(responses: DataFrame) -> DataFrame:
    elements = responses.filter(F.col("endpoint") == "trading_pairs").select(
        "run_id", "offset", F.posexplode(F.from_json("body", ops.PAIRS_BODY).getField("symbols")).alias("position", "e"))
    e = F.col("e")
    values = []
    for f in PAIR_ROWS.fields:
        if f.name in ("run_id", "seq"):
            continue
        v = e.getItem(f.name)
        present = ~F.is_variant_null(v)
        if f.name in ops.PAIR_NESTED_FIELDS:
            values.append(F.when(present, F.to_json(v)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            values.append(F.when(present, F.variant_get(v, "$", "string")).alias(f.name))
        else:
            values.append(F.try_variant_get(v, "$", f.dataType.simpleString()).alias(f.name))
    return elements.select("run_id", "offset", "position", *values)


def normalized_tables(responses: DataFrame) -> dict[str, DataFrame]:
    """Rows of the four raw tables, with ``seq``, from distinct responses with their ``offset``."""
    tables = {
        "tickers": _ticker_rows(responses),
        "trading_pairs": _pair_rows(responses),
        "order_books": ops.books_normalize(responses, extra=["offset"]).withColumn("position", F.lit(0)),
        "candlestick_data": ops.candles_normalize(responses, extra=["offset"]),
    }
    seq = F.col("run_id") * SEQ_RUN_FACTOR + F.col("offset") + F.col("position")
    return {name: _shape(rows.withColumn("seq", seq), LOAD_TABLES[name]) for name, rows in tables.items()}


def load_runs(spark: SparkSession, payloads: DataFrame, target: str) -> DataFrame:
    """Load every loadable run into the raw tables under ``target``.

    The rows of a load stay out of sight until its last step lists its runs in the
    table ``loads``; :func:`read_loaded` shows the latest listed load of each run.  A load
    that breaks off therefore shows nothing, and loading a run again replaces all its
    rows, also where it now has fewer or none.

    Returns one row per loaded run and table with the rows written, zeros included.
    """
    work = new_work_dir(spark, "load")
    loadable_runs(payloads).write.parquet(f"{work}/runs")
    runs = spark.read.schema("run_id bigint").parquet(f"{work}/runs")
    kept = accepted(payloads).join(runs, "run_id", "left_semi").dropDuplicates()
    kept.withColumn("response", F.xxhash64(*kept.columns)).write.parquet(f"{work}/responses")
    responses = spark.read.parquet(f"{work}/responses")
    row_offsets(responses).write.parquet(f"{work}/offsets")
    responses = responses.join(spark.read.parquet(f"{work}/offsets"), ["run_id", "response"]).drop("response")
    load = time.time_ns()
    for name, rows in normalized_tables(responses).items():
        salt = F.pmod(F.xxhash64("seq"), F.lit(FILES_PER_RUN))
        (rows.repartition("run_id", salt).withColumn("load", F.lit(load)).write.mode("append")
         .partitionBy("load", "run_id").parquet(f"{target}/{name}"))
    runs.withColumn("load", F.lit(load)).coalesce(1).write.mode("append").parquet(f"{target}/loads")
    counts = None
    for name in LOAD_TABLES:
        c = read_loaded(spark, target, name).join(runs, "run_id", "left_semi").groupBy("run_id").agg(
            F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    grid = runs.select("run_id", F.explode(F.array(*[F.lit(n) for n in LOAD_TABLES])).alias("table_name"))
    return grid.join(counts, ["run_id", "table_name"], "left").select(
        "run_id", "table_name", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def read_loaded(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Rows of raw table ``name`` under ``target`` from the latest finished load of each run."""
    schema = LOAD_TABLES[name]
    loads = spark.read.schema("run_id bigint, load bigint").parquet(f"{target}/loads")
    latest = loads.groupBy("run_id").agg(F.max("load").alias("load"))
    stored = T.StructType([*schema.fields, T.StructField("load", T.LongType())])
    if not path_exists(spark, f"{target}/{name}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(stored).parquet(f"{target}/{name}").join(latest, ["run_id", "load"], "left_semi").select(*schema.names)


def daily_batch_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the archived runs into fresh raw tables and report rows per run and table."""
    return load_runs(spark, read_table(spark, base, "api_payloads"), new_work_dir(spark, "raw-load"))


def poll_and_load(spark: SparkSession, base: str, transport=None, runs: DataFrame | None = None, root: str | None = None,
                  tasks: int = 4, rate_per_second: float | None = None) -> DataFrame:
    """The daily task: poll the exchange, archive the responses, load complete polls into the raw tables.

    By default every run of the response archive under ``base`` is polled again, and the
    archive answers.  Live, pass :func:`tickflow.sources.rest.http_transport`, the new ``runs``
    (``run_id``), the rate, and a ``root`` that stays: responses go to its ``archive``, rows to its ``raw``
    tables.  A failed poll is archived but loads nothing, and a run that is loaded again
    replaces its rows.  One row per run: requests made, the failed one, and rows loaded per table.
    """
    root = root or new_work_dir(spark, "daily")
    if transport is None:
        payloads = read_table(spark, base, "api_payloads")
        transport, runs = Archive(payloads), payloads.select("run_id") if runs is None else runs
    polled = poll(runs, transport, new_work_dir(spark, "poll"), tasks=tasks, rate_per_second=rate_per_second, on_error="record")
    write_archive(polled, f"{root}/archive")
    failure = F.max(F.when(F.col("failed"), F.struct("endpoint", "symbol", "http_status")))
    report = polled.groupBy("run_id").agg(F.count("*").alias("requests"), failure.alias("failure"))
    complete = report.filter("failure IS NULL").select("run_id")
    # a symbol that is listed twice is asked for twice, but loaded once
    first = Window.partitionBy("run_id", "endpoint", "symbol").orderBy("fetched_at", F.xxhash64("body"))
    responses = (read_archive(spark, f"{root}/archive").join(complete, "run_id", "left_semi")
                 .withColumn("n", F.row_number().over(first)).filter("n = 1").drop("n"))
    loaded = load_runs(spark, responses, f"{root}/raw").groupBy("run_id").agg(
        *(F.sum(F.when(F.col("table_name") == name, F.col("rows"))).alias(name) for name in LOAD_TABLES))
    return report.join(loaded, "run_id", "left").select(
        "run_id", "requests", F.col("failure.endpoint").alias("failed_endpoint"), F.col("failure.symbol").alias("failed_symbol"),
        F.col("failure.http_status").alias("http_status"), *(F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in LOAD_TABLES))


# Raw table read for each table of a store, and the column that stands for its contents.
STORE_TABLES = {
    "tickers": ("ticker_rows", "price"),
    "trading_pairs": ("pair_rows", "filters"),
    "order_books": ("book_rows", "bids"),
    "candlestick_data": ("candle_rows", "close"),
}


def raw_store_append(spark: SparkSession, base: str, format: str = "parquet", options: dict[str, str] | None = None,
                     table_option: str = "path") -> DataFrame:
    """Append the four raw tables to a store and read them back.

    ``format`` and ``options`` choose the store (see :func:`tickflow.sinks.raw.store_append`);
    without options the tables go to a new folder of files.
    """
    options = options or {"path": new_work_dir(spark, "raw-store")}
    out = None
    for name, (source, content) in STORE_TABLES.items():
        store_append(read_table(spark, base, source), name, format, options, table_option)
        rows = store_read(spark, name, LOAD_TABLES[name], format, options, table_option).select(
            F.lit(name).alias("table_name"), "run_id", "seq", "symbol", F.col(content).alias("content"))
        out = rows if out is None else out.unionByName(rows)
    return out


DAILY_BATCH_LOAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM api_payloads),
bad_candles AS (
  SELECT DISTINCT run_id FROM (
    SELECT run_id, unnest(json_extract(body, '$[*]')) AS v
    FROM d WHERE endpoint = 'candlestick' AND http_status BETWEEN 200 AND 299 AND json_type(body) = 'ARRAY') AS e
  WHERE json_type(v) <> 'ARRAY' OR json_array_length(v) <> 12),
runs AS (
  SELECT run_id FROM d GROUP BY run_id HAVING bool_and(http_status BETWEEN 200 AND 299)
  EXCEPT SELECT run_id FROM bad_candles),
ok AS (SELECT * FROM d WHERE run_id IN (SELECT run_id FROM runs)),
n AS (
  SELECT run_id, 'tickers' AS table_name,
         CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) ELSE 0 END AS k
  FROM ok WHERE endpoint = 'ticker'
  UNION ALL
  SELECT run_id, 'trading_pairs',
         CASE WHEN json_type(body, '$.symbols') = 'ARRAY' THEN json_array_length(body, '$.symbols') ELSE 0 END
  FROM ok WHERE endpoint = 'trading_pairs'
  UNION ALL
  SELECT run_id, 'order_books', CASE WHEN json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 THEN 1 ELSE 0 END
  FROM ok WHERE endpoint = 'order_book'
  UNION ALL
  SELECT run_id, 'candlestick_data',
         CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) ELSE 0 END
  FROM ok WHERE endpoint = 'candlestick'),
grid AS (SELECT run_id, t.table_name FROM runs,
         (VALUES ('tickers'), ('trading_pairs'), ('order_books'), ('candlestick_data')) AS t(table_name))
SELECT g.run_id, g.table_name, CAST(coalesce(sum(n.k), 0) AS BIGINT) AS rows
FROM grid AS g LEFT JOIN n ON n.run_id = g.run_id AND n.table_name = g.table_name
GROUP BY g.run_id, g.table_name
"""
