"""Raw tables: partitioned by poll run on Parquet, or appended to any store Spark can write.

A load writes its rows into the table's ``run_id`` partitions with dynamic
partition overwrite: the runs in the write replace their earlier rows and all
other runs stay untouched.  Loading a run again (a retried task) therefore
never doubles it, and the first write creates the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Files that the rows of one run are spread over, so that a long run is written by several tasks.
FILES_PER_RUN = 4


# Options that make a text format keep spaces, quotes, line ends and empty text as they are.
# A lone control character stands for null, which is otherwise read like empty text.
EXACT_TEXT = {"csv": {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"',
                      "multiLine": "true", "nullValue": "\x01"}}


def raw_append(df: DataFrame, path: str, partition_by: str = "run_id", files_per_run: int = FILES_PER_RUN) -> None:
    """Write ``df`` into the run-partitioned table at ``path``, replacing its runs.

    Each run gets at most ``files_per_run`` files, however many tasks made its rows.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c != partition_by]
    (df.repartition(partition_by, F.pmod(F.xxhash64(*others), F.lit(files_per_run)))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by)
     .parquet(path))


def read_raw(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a run-partitioned raw table back with its declared columns and types."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def store_append(df: DataFrame, name: str, format: str, options: dict[str, str], table_option: str = "path") -> None:
    """Append ``df`` to table ``name`` of a store, creating it if absent.

    ``format`` and ``options`` are those of a Spark data source.  ``table_option`` is the
    option that names the table: ``dbtable`` for a relational database, ``path`` for
    files, where ``options["path"]`` is the folder that holds the tables.
    """
    df.write.format(format).options(**_located(name, format, options, table_option)).mode("append").save()


def store_read(spark: SparkSession, name: str, schema: T.StructType, format: str, options: dict[str, str],
               table_option: str = "path") -> DataFrame:
    """Read table ``name`` of a store back with the types of ``schema``."""
    reader = spark.read.format(format).options(**_located(name, format, options, table_option))
    if table_option == "path":
        reader = reader.schema(schema)
    return reader.load().select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))


def _located(name: str, format: str, options: dict[str, str], table_option: str) -> dict[str, str]:
    folder = f"{options['path'].rstrip('/')}/" if table_option == "path" else ""
    return EXACT_TEXT.get(format.lower(), {}) | options | {table_option: folder + name}
