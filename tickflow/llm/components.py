"""Connected components of large graphs by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns (node, component) for every node of ``edges``, whose first two columns are its ends.

    A component is named by its smallest node.  Every round links the larger
    neighbours of each node, then its smaller ones, to the smallest; the number of
    rounds grows with the logarithm of the graph's size.  Each round is written to
    the cluster's shared folder, so neither the plan nor the loss of an executor grows
    with the number of rounds.
    """
    spark, root = edges.sparkSession, new_work_dir(edges.sparkSession, "components")
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    now = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node > to").distinct()
    state, step = None, 0
    while True:
        now.write.parquet(f"{root}/{step}")
        now = spark.read.schema(now.schema).parquet(f"{root}/{step}")
        last, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == last:
            return now.select("node", F.col("to").alias("component")).union(now.select("to", "to")).distinct()
        # larger neighbours of each node go to the smallest among the node and its neighbours
        both = now.union(now.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        larger = (both.join(least, "node").where("to > node")
                  .select(F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct())
        # so do its smaller neighbours and the node itself
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        now = (larger.join(least, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
               .union(least).distinct())
        step += 1
