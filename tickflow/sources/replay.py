"""Replay a stored table as an ordered stream of bounded micro-batches.

A live deployment reads raw changes from a message log with a per-trigger
cap (``maxOffsetsPerTrigger``).  To run the same streaming jobs over stored
history - backfills, restarts, tests - a table is laid out once as a replay
log: rows in ascending order of the given columns, numbered in batches of at
most ``rows_per_batch`` rows (column ``batch``), with one file per
``micro=<k>`` folder and modification times rising with ``k``.  A file stream
with ``maxFilesPerTrigger=1`` then reads exactly one file per micro-batch, in
order.

The log ends with one empty file.  The micro-batch that reads it is the one
that closes the windows the last watermark has passed.  Spark would close
them with a batch that reads no data, but after a restart it runs such a
batch only when new data arrives; the empty file makes the closing batch
happen whether or not the query was restarted, with the same result.

A micro-batch costs about a second however few rows it has.  So a file takes
one batch in a short history, and several in a long one, which is then read in
about ``MICRO_BATCHES`` micro-batches, or ``LONG_MICRO_BATCHES`` if it has over
``LONG_HISTORY`` batches.  What depends on the batch that a row came in has to
go by its ``batch`` number.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.operators.ordering import ordered_rank
from tickflow.sinks.fs import list_files, list_files_recursive, set_modification_time

# Modification time of the first replay file; later files are one second apart.
REPLAY_EPOCH_MS = 1_000_000_000_000
# Micro-batches that a long history is read in, unless they would get too large for their tasks.
MICRO_BATCHES = 24
LONG_HISTORY, LONG_MICRO_BATCHES = 100, 8
MICRO_BATCH_ROWS = 1_000_000
# Small enough for several tasks to read a file.
ROW_GROUP_BYTES = 1 << 20


def stage_replay_log(df: DataFrame, path: str, order: str | Sequence[str],
                     rows_per_batch: int = 5000, single: bool = False, long_history: int | None = None) -> int:
    """Write ``df`` at ``path`` as a replay log; returns the number of micro-batches with data.

    The closing empty one comes after them.  ``single`` keeps every batch in a
    micro-batch of its own, however long the history is.  ``long_history`` replaces
    ``LONG_HISTORY`` for streams whose micro-batches cost more than usual.
    """
    spark = df.sparkSession
    ranked = ordered_rank(df, order, name="_rank")
    rows = (ranked.agg(F.max("_rank")).first()[0] or 0) + 1
    numbered = ceil(rows / rows_per_batch)
    parts = MICRO_BATCHES if numbered <= (long_history or LONG_HISTORY) else LONG_MICRO_BATCHES
    together = 1 if single else max(1, min(ceil(numbered / parts), MICRO_BATCH_ROWS // rows_per_batch))
    batched = ranked.withColumn("batch", F.floor(F.col("_rank") / rows_per_batch).cast("int")).withColumn(
        "micro", F.floor(F.col("batch") / together).cast("int")).drop("_rank")
    # dealt out in turn: hashed, several large files would fall to one task while others have none
    tasks = min(ceil(numbered / together), int(spark.conf.get("spark.sql.shuffle.partitions")))
    (batched.repartitionById(tasks, "micro").sortWithinPartitions("micro", *([order] if isinstance(order, str) else order))
     .write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy("micro").parquet(path))
    written: dict[int, list[str]] = {}
    for name in list_files_recursive(spark, path, ".parquet"):
        folder = name.rsplit("/", 2)[-2]
        if folder.startswith("micro="):
            written.setdefault(int(folder[len("micro="):]), []).append(name)
    batches = len(written)
    if sorted(written) != list(range(batches)):
        raise RuntimeError("replay batches are not numbered 0..n-1")
    for k, files in written.items():
        if len(files) != 1:
            raise RuntimeError(f"replay batch {k} was written as {len(files)} files")
        set_modification_time(spark, files[0], REPLAY_EPOCH_MS + 1000 * k)
    closing = f"{path}/micro={batches}"
    batched.drop("micro").limit(0).write.parquet(closing)
    files = list_files(spark, closing, ".parquet")
    if len(files) != 1:
        raise RuntimeError(f"closing replay batch was written as {len(files)} files")
    set_modification_time(spark, files[0], REPLAY_EPOCH_MS + 1000 * batches)
    return batches


def replay_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stream a replay log one file per micro-batch; rows keep ``batch``."""
    full = T.StructType([*schema.fields, T.StructField("batch", T.IntegerType()), T.StructField("micro", T.IntegerType())])
    return spark.readStream.schema(full).option("maxFilesPerTrigger", 1).parquet(path).drop("micro")
