"""Running streaming queries to completion and reading their progress."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


def await_all(queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait for every query to finish, without a limit unless ``timeout_s`` sets one.

    If one fails, the rest are stopped and its error is raised.
    """
    try:
        for q in queries:
            if timeout_s is None:
                q.awaitTermination()
            elif not q.awaitTermination(timeout_s):
                raise TimeoutError(f"stream {q.name or q.id} did not finish in {timeout_s}s")
            if q.exception() is not None:
                raise q.exception()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def await_any(queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    """Block until one of ``queries`` ends, then stop the others (one application, one fate).

    Other queries of the session, running or ended, make no difference.  A
    failure of the query that ended is raised.
    """
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    try:
        while all(q.isActive for q in queries) and (deadline is None or time.monotonic() < deadline):
            queries[0].awaitTermination(0.5)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


# Name under which streams count rows that they drop as late before the watermark does.
LATE_ROWS = "late_rows"


class ProgressLog(StreamingQueryListener):
    """Collects one small record for every micro-batch of the session's streams.

    Spark itself keeps only the latest progress reports of a query.
    """

    def __init__(self):
        self.rows: dict[str, list[tuple]] = {}
        self.ended: dict[str, threading.Event] = {}

    def _end(self, query_id) -> threading.Event:
        return self.ended.setdefault(str(query_id), threading.Event())

    def onQueryStarted(self, event) -> None:
        self._end(event.id).clear()

    def onQueryProgress(self, event) -> None:
        p = event.progress
        late = p.observedMetrics[LATE_ROWS][0] if LATE_ROWS in p.observedMetrics else 0
        self.rows.setdefault(str(p.id), []).append((
            p.batchId, p.numInputRows, late + sum(s.numRowsDroppedByWatermark for s in p.stateOperators),
            sum(s.numRowsTotal for s in p.stateOperators), [s.customMetrics for s in p.stateOperators]))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._end(event.id).set()


def drain(spark: SparkSession, start: Callable[[], StreamingQuery], **metrics: str) -> DataFrame:
    """Run the query that ``start`` starts to its end and report every micro-batch.

    Columns: batch id, input rows, rows dropped as late and rows held as state, and one
    for each further metric of the state that ``metrics`` names.
    """
    log = ProgressLog()
    spark.streams.addListener(log)
    try:
        query = start()
        await_all([query])
        log._end(query.id).wait()
    finally:
        spark.streams.removeListener(log)
    return spark.createDataFrame(
        [(*row, *(sum(m.get(name, 0) for m in custom) for name in metrics.values()))
         for *row, custom in log.rows.get(str(query.id), [])],
        ", ".join(["batch long, input_rows long, rows_dropped_by_watermark long, state_rows long", *(f"{c} long" for c in metrics)]))
