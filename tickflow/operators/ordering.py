"""Global ordering of a table without funnelling it through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition.  Instead, rows are range-partitioned on the ordering columns, each
range is numbered locally, and the ranges are shifted by the row counts of the
ranges before them.  Only the per-range counts - one row per range - are
combined in one place, and they are broadcast back (their number is the range
count, a fixed bound).

Range bounds come from sampling, and a recomputed sample may draw other
bounds, so the numbered ranges are written under the session's checkpoint
folder before the counts and the numbering are read from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.session import new_work_dir


def _stored(df: DataFrame) -> DataFrame:
    """``df`` as written to a new working folder, in one pass over its input."""
    path = new_work_dir(df.sparkSession, "ranges")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ordered_rank(df: DataFrame, order: str | Sequence[str], ranges: int | None = None,
                 name: str = "rank") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ascending ``order``.

    Rows equal on ``order`` get consecutive positions in no particular order.
    ``ranges`` is the number of range partitions (default: the session's
    shuffle partitions).
    """
    cols = [order] if isinstance(order, str) else list(order)
    spark = df.sparkSession
    n = int(ranges or spark.conf.get("spark.sql.shuffle.partitions"))
    # the id holds the number of the range in its upper bits and the position in it below them
    local = _stored(df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).withColumn("_id", F.monotonically_increasing_id()))
    local = local.withColumns({"_range": F.shiftright("_id", 33), "_pos": F.col("_id").bitwiseAND((1 << 33) - 1)})
    counts = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return local.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_offset") + F.col("_pos")).cast("long").alias(name)
    )


def running_max(df: DataFrame, order: str, value: str, name: str = "running_max",
                ranges: int | None = None) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over all rows up to this one in
    ascending ``order`` (ties on ``order`` must not matter to the caller).

    Computed per range partition, then combined with the maxima of the
    earlier ranges, so no single task sees the whole table.
    """
    spark = df.sparkSession
    n = int(ranges or spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, order).withColumn("_range", F.spark_partition_id())
    upto = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = _stored(ranged.withColumn("_local", F.max(value).over(upto)))
    per_range = local.groupBy("_range").agg(F.max(value).alias("_m"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_range.select("_range", F.max("_m").over(before).alias("_prefix"))
    return local.join(F.broadcast(prefix), "_range").select(
        *df.columns, F.greatest(F.col("_local"), F.col("_prefix")).alias(name)
    )
