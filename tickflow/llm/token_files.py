"""Token ids in Parquet list columns, in one running order of documents.

Each file holds a range of document ids in ascending order.  The ids of a
document are one list; its id, its number of tokens and its place in the file
are columns of their own, so readers can fetch either without the other.
Parquet version 2 pages encode ids by dictionary and the counts as deltas, and
row groups and pages have set sizes, so a reader skips to the pages it needs.

Documents with a null id come first, null texts count as empty, and repeated
ids are ordered by a hash of their texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.texts import text_slices
from tickflow.llm.tokens import encode_texts
from tickflow.session import ship_package

FILE_COLUMNS = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, root: str, path: str, end_id: int, files: int | None = None,
                      row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode ``docs`` with the tokenizer file ``path`` and write them under ``root``.

    Every document ends with ``end_id``.  ``files`` defaults to the session's
    number of shuffle partitions.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch, "text"):
                ids, bounds = encode_texts(rows.column("text"), path, end_id)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(rows), part, np.int32)),
                     pa.array(start + bounds[:-1]), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32)))],
                    ["doc_id", "part", "part_start", "n_tokens", "ids"])
                start += int(bounds[-1])

    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .withColumn("tie", F.xxhash64("text"))
     .repartitionByRange(files, "doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
     .mapInArrow(encode, FILE_COLUMNS)
     .write.option("compression", "zstd").option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", "true").option("parquet.block.size", row_group_bytes)
     .option("parquet.page.size", page_bytes).parquet(root))


def read_token_files(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the files: see ``FILE_COLUMNS``; ``part_start`` counts the ids before a row in its file."""
    return spark.read.schema(FILE_COLUMNS).parquet(root)


def with_start(rows: DataFrame, root: str) -> DataFrame:
    """Replace ``part`` and ``part_start`` by ``start``: the ids of all documents before a row.

    The files' totals come from their count column alone.  They are one row for
    each file, so they are broadcast.
    """
    totals = (read_token_files(rows.sparkSession, root).groupBy("part")
              .agg(F.sum("n_tokens").alias("total")))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    return (rows.join(F.broadcast(before), "part")
            .withColumn("start", F.col("before") + F.col("part_start")).drop("before", "part", "part_start"))


def id_checksums(rows: DataFrame) -> DataFrame:
    """Replace the ids by ``ids_crc32``: the CRC-32 of the ids as little-endian 32-bit integers."""
    kept = [c for c in rows.columns if c != "ids"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept),
                 pa.array(checksums(lists.values.to_numpy(), lists.offsets.to_numpy()))], [*kept, "ids_crc32"])

    schema = rows.select(*kept).withColumn("ids_crc32", F.lit(0).cast("long")).schema
    ship_package(rows.sparkSession)
    return rows.select(*kept, "ids").mapInArrow(check, schema)


def checksums(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """CRC-32 of each run ``ids[bounds[i]:bounds[i + 1]]`` of 32-bit ids."""
    data, ends = memoryview(np.ascontiguousarray(ids)).cast("B"), (4 * bounds.astype(np.int64)).tolist()
    return np.fromiter((zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])), np.int64, len(ends) - 1)
