"""Batch scans of the raw tables.

Tables are Parquet datasets named after the table under a base folder
(``<base>/<name>.parquet``).  Reading goes through ``spark.read.parquet`` so
that column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.schemas import RAW_TABLES


def table_path(base: str, name: str) -> str:
    """Location of raw table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table; columns come back in the declared order."""
    df = spark.read.parquet(table_path(base, name))
    schema = RAW_TABLES.get(name)
    if schema is not None:
        present = set(df.columns)
        df = df.select([f.name for f in schema.fields if f.name in present])
    return df
