"""Newest row per key.

Raw tables are append-only and change streams replay; the current state of a
key is its row with the highest ordering value (``seq``, the log position).
Written as ``row_number() == 1`` over a key window so that Spark inserts a
partial ``WindowGroupLimit`` before the shuffle: each map task forwards at most
one row per key, which keeps a hot key from flooding a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: str | Sequence[str] = "seq") -> DataFrame:
    """One row per distinct ``keys`` (null is a key value): the one ranked first
    by ``order`` descending.  All columns pass through unchanged.

    Rows tied on ``order`` must be identical copies for the result to be
    deterministic; for raw tables this holds for ``seq``.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_cols])
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
