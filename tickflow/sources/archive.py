"""The response archive as JSON-lines files.

Pollers append each run's responses to an archive folder, one JSON object per
response, under ``run_id=<id>/endpoint=<name>/``.  Reading uses an explicit
schema (no inference pass) and partition discovery, so a filter on ``run_id``
or ``endpoint`` prunes whole folders before any file is opened, and bodies are
only read when the query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.schemas import API_PAYLOADS

_FILE_FIELDS = [f for f in API_PAYLOADS.fields if f.name not in ("run_id", "endpoint")]
_PARTITIONS = [T.StructField("run_id", T.LongType()), T.StructField("endpoint", T.StringType())]
# Timestamps keep microseconds and their UTC offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_archive(payloads: DataFrame, path: str) -> None:
    """Write responses into the archive at ``path``, replacing the runs they belong to."""
    (payloads.select(*[f.name for f in API_PAYLOADS.fields])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("timestampFormat", TIMESTAMP_FORMAT).option("ignoreNullFields", "false")
     .partitionBy("run_id", "endpoint").json(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive at ``path`` with the payload table's columns and types."""
    schema = T.StructType(_FILE_FIELDS + _PARTITIONS)
    df = (spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT)
          .option("mode", "FAILFAST").json(path))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in API_PAYLOADS.fields])
