"""Polling the exchange's REST endpoints as a Spark job.

A poll run first fetches the two whole-market lists (tickers and trading pairs),
then one order-book and one candle request per symbol of the ticker list.  It ends
at its first failed request.  The requests of a run depend on one another, so one task
sends them, in order; runs are dealt evenly to at most ``tasks`` tasks.

All tasks together keep to ``rate_per_second``: it is shared among the tasks that have
runs, and each sends its next request when its share allows, however long the last one
took.  A single run therefore gets the whole rate.

Spark may run a task again, which repeats its requests; :func:`poll` writes the responses
before it reads them, so that nothing else does.

The transport is injected: :func:`http_transport` speaks HTTP over one connection for
each task, and an :class:`Archive` answers from earlier responses, which replays polls
offline.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import time
import urllib.parse
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.ordering import ordered_rank
from tickflow.operators.payloads import request_fanout
from tickflow.session import ship_package

# An answer is (status, body, error); the status is None if there was none.
Answer = tuple[int | None, str | None, str | None]
# A transport answers (run_id, endpoint, symbol, params).
Transport = Callable[[int, str, str | None, dict], Answer]

PAYLOAD_COLUMNS = ["run_id", "endpoint", "symbol", "http_status", "body", "error", "fetched_at"]
RESPONSE_DDL = ("run_id bigint, endpoint string, symbol string, http_status int, body string, "
                "error string, fetched_at timestamp, position int, failed boolean")

# Request timeout of a live poll, in seconds.
TIMEOUT_S = 10.0


class FetchError(RuntimeError):
    """A request failed, which fails the poll run."""


class Archive(NamedTuple):
    """Earlier responses that answer requests; the earliest one for a run, endpoint and symbol counts."""

    payloads: DataFrame

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add what the archive answers to each request as ``answer`` (null if it has no response)."""
        order = F.struct("fetched_at", "http_status", "body", "error")
        keys = ("run_id", "endpoint", "symbol")
        answers = self.payloads.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(F.min(order).alias("answer"))
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        return requests.join(answers, same, "left").drop(*(f"_{k}" for k in keys))


def http_transport(base_url: str, paths: dict[str, str], headers: dict[str, str] | None = None,
                   timeout_s: float = TIMEOUT_S, connect: Callable | None = None) -> Callable[[], Transport]:
    """Factory of HTTP transports: ``paths`` maps endpoint names to URL paths.

    A transport keeps its connection open between requests, and opens a new one once if
    the server has closed it.  ``connect`` makes a connection for (host, timeout).
    """
    parts = urllib.parse.urlsplit(base_url)
    secure = parts.scheme == "https"

    def make() -> Transport:
        opener = connect or (http.client.HTTPSConnection if secure else http.client.HTTPConnection)
        connection = opener(parts.netloc, timeout=timeout_s)

        def get(run_id, endpoint, symbol, params):
            target = parts.path.rstrip("/") + paths[endpoint] + ("?" + urllib.parse.urlencode(params) if params else "")
            for again in (False, True):
                try:
                    connection.request("GET", target, headers=headers or {})
                    response = connection.getresponse()
                    body = response.read().decode("utf-8", "replace")
                    return response.status, body, None if response.status < 300 else f"{response.status} {response.reason}"
                except (http.client.RemoteDisconnected, BrokenPipeError, ConnectionResetError) as e:
                    connection.close()
                    if again:
                        return None, None, str(e)
                except (OSError, http.client.HTTPException) as e:
                    connection.close()
                    return None, None, str(e) or type(e).__name__
        return get
    return make


def _problem(status: int | None, body: str | None, error: str | None) -> str | None:
    """Why an answer fails its run, if it does."""
    if status is None:
        return error or "no answer"
    if not 200 <= status <= 299:
        return error or f"status {status}"
    try:
        json.loads(body or "")
    except ValueError:
        return "not JSON"
    return None


def _fetch_partitions(make_transport: Callable[[], Transport] | None, pause_s: float, on_error: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get, failed, due = make_transport and make_transport(), set(), 0.0
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                if r.run_id in failed:
                    continue
                now = time.monotonic()
                if due > now:
                    time.sleep(due - now)
                due = max(due, now) + pause_s
                if get is None:
                    kept = r.answer
                    status, body, error = (None, None, "not in archive") if kept is None else (
                        kept["http_status"], kept["body"], kept["error"])
                else:
                    params = {"symbol": r.symbol} if r.symbol is not None else {}
                    if r.interval is not None:
                        params["interval"] = r.interval
                    status, body, error = get(int(r.run_id), r.endpoint, r.symbol, params)
                problem = _problem(status, body, error)
                if problem and on_error == "raise":
                    raise FetchError(f"run {r.run_id}: {r.endpoint} {r.symbol!r} failed: {status} {problem}")
                if problem:
                    failed.add(r.run_id)
                fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                out.append((r.run_id, r.endpoint, r.symbol, status, body, error or problem, fetched, r.position, bool(problem)))
            yield pd.DataFrame(out, columns=[*PAYLOAD_COLUMNS, "position", "failed"]).astype({"http_status": "Int32"})
    return run


def fetch(requests: DataFrame, transport: Callable[[], Transport] | Archive, tasks: int = 4,
          rate_per_second: float | None = 5.0, on_error: str = "raise") -> DataFrame:
    """Send ``requests`` (run_id, task, position, endpoint, symbol, interval) and return the responses.

    Tasks are numbered from 0, and ``tasks`` of them have runs.  A request fails without an
    answer, with a status outside 200-299, or with a body that is not JSON.
    ``on_error="raise"`` then fails the job; ``"record"`` keeps the failed response as the
    last one of its run.
    """
    pause = 0.0 if not rate_per_second else tasks / rate_per_second
    ship_package(requests.sparkSession)
    archived = isinstance(transport, Archive)
    requests = transport.answer(requests) if archived else requests
    spread = requests.repartitionById(tasks, F.col("task").cast("int")).sortWithinPartitions(
        "run_id", "position", F.desc("endpoint"))
    return spread.mapInPandas(_fetch_partitions(None if archived else transport, pause, on_error), RESPONSE_DDL)


def poll(runs: DataFrame, transport: Callable[[], Transport] | Archive, work: str, interval: str = "1m",
         tasks: int = 4, rate_per_second: float | None = 5.0, on_error: str = "raise") -> DataFrame:
    """A full poll of every run: ticker and pair lists, then book and candles per listed symbol.

    Each stage's responses are written under ``work`` and read back.  Besides the payload
    columns they have ``position`` (of the symbol in the ticker list) and ``failed``.
    """
    spark = runs.sparkSession
    numbered = ordered_rank(runs.select("run_id").distinct(), "run_id", name="number")
    tasks = max(1, min(tasks, numbered.count()))
    dealt = numbered.select("run_id", (F.col("number") % tasks).alias("task"))
    lists = F.array(*(F.struct(F.lit(i).alias("position"), F.lit(e).alias("endpoint"))
                      for i, e in enumerate(("ticker", "trading_pairs"))))
    none = F.lit(None).cast("string")
    market = dealt.select("run_id", "task", F.inline(lists)).select("*", none.alias("symbol"), none.alias("interval"))
    fetch(market, transport, tasks, rate_per_second, on_error).write.parquet(f"{work}/market")
    market = spark.read.schema(RESPONSE_DDL).parquet(f"{work}/market")
    going = dealt.join(market.filter("failed").select("run_id"), "run_id", "left_anti")
    per_symbol = request_fanout(market.withColumn("http_status", F.lit(200)), interval).join(going, "run_id")
    fetch(per_symbol, transport, tasks, rate_per_second, on_error).write.parquet(f"{work}/per_symbol")
    return market.unionByName(spark.read.schema(RESPONSE_DDL).parquet(f"{work}/per_symbol"))
