"""Streaming writers: keyed upserts, appends and quarantines with checkpoints.

Every query keeps its source offsets (and window state, where it has any) in
its own checkpoint folder, so a stopped or failed query resumes where it left
off.  Micro-batches are written idempotently: a keyed upsert or a quarantine
write replaces the output of its batch id, so a batch replayed after a failure
adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickflow.sinks.keyed import KeyedTable

# Trigger of the live serving streams: a micro-batch every five seconds.
LIVE_TRIGGER = {"processingTime": "5 seconds"}
# Trigger that drains what is available (in bounded batches) and stops.
DRAIN_TRIGGER = {"availableNow": True}


def start_foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                        trigger: dict | None = None, name: str | None = None,
                        output_mode: str = "append") -> StreamingQuery:
    """Start ``stream`` calling ``handler(batch_df, batch_id)`` per micro-batch."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or LIVE_TRIGGER)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_upsert(stream: DataFrame, table: KeyedTable, checkpoint: str, trigger: dict | None = None,
                 name: str | None = None, reduce: bool = True) -> StreamingQuery:
    """Upsert every micro-batch of ``stream`` into ``table`` as version ``batch_id``.

    ``reduce=False`` is for streams that emit each key at most once per batch.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id, reduce=reduce)
    return start_foreach_batch(stream, upsert, checkpoint, trigger, name)


def start_append(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                 name: str | None = None, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append ``stream`` to Parquet at ``path`` (exactly once through the sink log)."""
    writer = (stream.writeStream.outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or LIVE_TRIGGER)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def write_batch_partition(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write ``batch`` as partition ``batch_id=<id>`` of ``path``, replacing it on replay."""
    from pyspark.sql import functions as F

    (batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
