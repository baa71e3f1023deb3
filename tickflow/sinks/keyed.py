"""Keyed serving tables with upsert semantics on plain Parquet.

A keyed table is a Parquet dataset partitioned by ``_version``: every upsert
writes the batch, reduced to one row per key, into its own version partition
with dynamic partition overwrite.  Writing the same version again replaces it,
so a replayed micro-batch or a retried job adds nothing.  Readers resolve the
current state with :func:`~tickflow.operators.latest.latest_by_key`, ordering
by the table's ordering columns (``seq`` where the rows carry a log position)
and then by version.  Rows flagged ``_deleted`` remove their key when they are
the newest change.  A written null replaces an older value; columns never
written read as null.

This is the offline stand-in for a key-value serving store (for example a
wide-column database upserting on its primary key): the same ``upsert`` call
sits in a streaming ``foreachBatch``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.operators.latest import latest_by_key
from tickflow.sinks.fs import path_exists

VERSION = "_version"
DELETED = "_deleted"


class KeyedTable:
    """A serving table at ``path`` keyed by ``keys``.

    ``schema`` lists the served columns (keys included).  ``order`` names the
    columns that decide which change of a key is newest; the version of the
    write breaks ties, so a table without an ordering column keeps the last
    write per key.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 keys: Sequence[str], order: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.order = list(order)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def _stored_schema(self) -> T.StructType:
        extra = [T.StructField(c, T.LongType()) for c in self.order if c not in self.columns]
        return T.StructType(list(self.schema.fields) + extra + [T.StructField(DELETED, T.BooleanType())])

    def upsert(self, changes: DataFrame, version: int | str, reduce: bool = True) -> None:
        """Upsert ``changes`` as write ``version``; re-running a version replaces it.

        ``changes`` holds the served columns, the ordering columns and
        optionally a boolean ``_deleted``.  Missing served columns are null.
        ``version`` is a batch number, or the name of a column of ``changes``
        that assigns each row to its batch (for example ``run_id``), in which
        case all batches are written by one job.  ``reduce=False`` skips the
        reduction to one row per key and version, for inputs that already hold
        each key once per batch (windows emitted once in append mode).
        """
        stored = self._stored_schema()
        present = set(changes.columns)
        cols = [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in stored.fields
        ]
        if DELETED not in present:
            cols[-1] = F.lit(False).alias(DELETED)
        if isinstance(version, str):
            cols.append(F.col(version).cast("long").alias(VERSION))
        else:
            cols.append(F.lit(int(version)).cast("long").alias(VERSION))
        shaped = changes.select(*cols)
        batch_keys = [*self.keys, VERSION]
        if not reduce:
            reduced = shaped
        elif self.order:
            reduced = latest_by_key(shaped, batch_keys, self.order)
        else:
            reduced = shaped.dropDuplicates(batch_keys)
        (reduced.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(VERSION)
         .parquet(self.path))

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def history(self) -> DataFrame:
        """Every stored change with its version (empty before the first write)."""
        if not self.exists():
            empty = T.StructType(list(self._stored_schema().fields) + [T.StructField(VERSION, T.LongType())])
            return self.spark.createDataFrame([], empty)
        return self.spark.read.schema(
            T.StructType(list(self._stored_schema().fields) + [T.StructField(VERSION, T.LongType())])
        ).parquet(self.path)

    def read(self) -> DataFrame:
        """The current state: newest change per key, deletes applied."""
        current = latest_by_key(self.history(), self.keys, [*self.order, VERSION])
        return current.filter(~F.coalesce(F.col(DELETED), F.lit(False))).select(*self.columns)

    def compact_into(self, path: str) -> "KeyedTable":
        """Write the current state as the only version of a new table at ``path``.

        Readers of a long-running table resolve every stored change per key;
        the compacted table holds one row per live key (deleted keys dropped)
        with its ordering columns, so later upserts into it still order
        correctly.  The old table is left as it is.
        """
        current = latest_by_key(self.history(), self.keys, [*self.order, VERSION])
        live = current.filter(~F.coalesce(F.col(DELETED), F.lit(False))).drop(VERSION)
        target = KeyedTable(self.spark, path, self.schema, self.keys, self.order)
        target.upsert(live, 0, reduce=False)
        return target
