"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.texts import unused_name

#: Rows of one key that are numbered together in one task.
TOGETHER = 20_000


def number_within(rows: DataFrame, key: str, into: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 in a new column ``into``.

    A key with many rows is dealt into several groups by a hash of the row; the groups
    are numbered side by side and then moved up by the sizes of those before them.
    ``rows`` should be a stored table, as it is read more than once.  Null keys form a
    group of their own.
    """
    groups, group, before = (unused_name(rows, c) for c in ("groups", "group", "before"))
    others = [f"`{c}`" for c in rows.columns if c != key]
    sizes = rows.groupBy(F.col(key).alias("k")).agg(F.ceil(F.count("*") / TOGETHER).alias(groups))
    dealt = (rows.join(sizes, F.col(key).eqNullSafe(F.col("k"))).drop("k")
             .withColumn(group, F.pmod(F.xxhash64(*others), groups)).drop(groups))
    starts = (dealt.groupBy(F.col(key).alias("k"), F.col(group).alias("g")).count()
              .withColumn(before, F.sum("count").over(Window.partitionBy("k").orderBy("g")) - F.col("count")).drop("count"))
    return (dealt.withColumn(into, F.row_number().over(Window.partitionBy(key, group).orderBy(*others)) - 1)
            .join(starts, F.col(key).eqNullSafe(F.col("k")) & (F.col(group) == F.col("g")))
            .withColumn(into, F.col(into) + F.col(before)).drop(before, group, "k", "g"))
