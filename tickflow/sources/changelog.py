"""The live change log: topics of a Kafka-compatible message broker.

Each raw table's changes arrive on topic ``<prefix>.<schema>.<table>``; the
message ``value`` is a framed Avro envelope (see :mod:`tickflow.operators.cdc`).
Reading starts from the earliest offsets and takes at most ``max_per_batch``
messages per micro-batch, the bound that keeps a backlog from flooding one
micro-batch.  The stream has the columns ``key, value, topic, partition,
offset, timestamp, timestampType``, the same as the stored change-log table,
so every job accepts either.

This needs Spark's Kafka connector on the classpath; without it, stored
change logs are streamed through :mod:`tickflow.sources.replay` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Messages per micro-batch at most, and where a new query starts reading.
MAX_PER_BATCH = 5000
STARTING_OFFSETS = "earliest"


def topic_stream(spark: SparkSession, servers: str, topics: Sequence[str],
                 max_per_batch: int = MAX_PER_BATCH, options: dict[str, str] | None = None) -> DataFrame:
    """Stream the messages of ``topics`` from the brokers at ``servers``."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", STARTING_OFFSETS)
              .option("maxOffsetsPerTrigger", str(max_per_batch)))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()
