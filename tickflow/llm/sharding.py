"""Shards of near-equal bytes whose rows have similar metadata, by a k-d tree.

The tree splits a set of rows along the metadata dimension in which it is widest, at the
weighted median: the place where the bytes on both sides match the numbers of shards
wanted there.  Medians are found by sums over ever finer stretches of the dimension, so
rows are neither sorted nor moved.  Ties are split by a hash of the row's id; one very
common value therefore does not make an uneven shard.

A null coordinate counts as the smallest.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.numbering import number_within
from tickflow.llm.texts import unused_name
from tickflow.session import new_work_dir

#: A place on a dimension is a number of this many bits, followed by as many bits of hash.
#: Each pass over the rows decides so many bits of a median.
PLACE_BITS = 16


def kd_shards(rows: DataFrame, size: str, dimensions: dict[str, Column], row_id: str, target: int | None = None,
              shards: int | None = None, into: str = "shard", whole: DataFrame | None = None) -> DataFrame:
    """Append a shard number to ``rows``, which should be a stored table.

    If the rows carry more than the tree needs, ``whole`` can give them in full, with the
    same columns besides; the numbers are then appended to it, and it is read only once.

    ``size`` names a column of positive weights and ``dimensions`` numeric coordinates.
    Splitting ends at ``shards`` leaves or, without it, at leaves of about ``target``
    bytes.  The driver holds one row for each leaf.
    """
    spans = [f(c.cast("double")) for c in dimensions.values() for f in (F.min, F.max)]
    total, *ends = rows.agg(F.sum(size), *spans).first()
    leaves = (shards or max(1, round(total / target))) if total else 1
    tie = F.shiftrightunsigned(F.xxhash64(row_id), 64 - PLACE_BITS)
    places = []
    for column, low, high in zip(dimensions.values(), ends[::2], ends[1::2]):
        scale = ((1 << PLACE_BITS) - 1) / (high - low) if low is not None and high > low else 0.0
        place = F.coalesce(((column.cast("double") - F.lit(low)) * scale).cast("long"), F.lit(0).cast("long"))
        places.append(F.shiftleft(place, PLACE_BITS).bitwiseOR(tie))
    # a node is named by its first shard; `wide` is the dimension it is split along
    start = {"_node": F.lit(0).cast("long"), "_places": F.array(*places), "_size": F.col(size)}
    tree, out = rows.withColumns(start), (rows if whole is None else whole).withColumns(start)
    nodes = {0: leaves}
    while any(n > 1 for n in nodes.values()):
        cuts = _split(tree.select("_node", "_places", "_size"), {k: n for k, n in nodes.items() if n > 1}, len(places))
        table = F.broadcast(_small_table(rows, cuts, "_node", "_wide", "_cut", "_right"))
        side = F.when(F.get("_places", F.col("_wide").cast("int")) > F.col("_cut"), F.col("_right")).otherwise(F.col("_node"))
        tree, out = (t.join(table, "_node", "left").withColumn("_node", side).drop("_wide", "_cut", "_right")
                     for t in (tree, out))
        nodes = {k: n for node, left in nodes.items() for k, n in (
            [(node, left // 2), (node + left // 2, left - left // 2)] if left > 1 else [(node, left)])}
    return out.withColumn(into, F.col("_node").cast("int")).drop("_node", "_places", "_size")


def _small_table(like: DataFrame, rows: list[tuple], *names: str) -> DataFrame:
    """A table of the driver's rows, one for each node of the tree."""
    values = ", ".join(f"({', '.join(f'{v}L' if isinstance(v, int) else f'{v!r}D' for v in row)})" for row in rows)
    return like.sparkSession.sql(f"SELECT * FROM VALUES {values} AS t({', '.join(names)})")


def _split(tree: DataFrame, nodes: dict[int, int], dimensions: int) -> list[tuple[int, int, int, int]]:
    """For each node (node, dimension, last place on the left, name of the right side)."""
    tree = tree.where(F.col("_node").isin(list(nodes)))
    width = [(F.max(F.col("_places")[i]) - F.min(F.col("_places")[i])).alias(f"w{i}") for i in range(dimensions)]
    state = {}
    for row in tree.groupBy("_node").agg(F.sum("_size").alias("size"), *width).collect():
        widest = max(range(dimensions), key=lambda i: row[f"w{i}"])
        state[row["_node"]] = (widest, 0, float(row["size"] * (nodes[row["_node"]] // 2) / nodes[row["_node"]]))
    shift = 2 * PLACE_BITS
    while shift and state:
        before, shift = shift, max(0, shift - PLACE_BITS)
        table = F.broadcast(_small_table(tree, [(k, *v) for k, v in state.items()], "_node", "wide", "start", "want"))
        place = F.get("_places", F.col("wide").cast("int"))
        sums = (tree.join(table, "_node").where(F.shiftright(place, before) == F.shiftright("start", before))
                .groupBy("_node", "want", F.shiftright(place, shift).alias("stretch")).agg(F.sum("_size").alias("size")))
        upto = F.sum("size").over(Window.partitionBy("_node").orderBy("stretch"))
        sums = sums.withColumn("upto", upto)
        if shift:  # the stretch that holds the median, and what is wanted of it
            rest = F.struct("stretch", (F.col("want") - F.col("upto") + F.col("size")).alias("rest"))
            found = sums.where("upto >= want").groupBy("_node").agg(F.min_by(rest, "stretch").alias("s"))
            state = {r["_node"]: (state[r["_node"]][0], r["s"]["stretch"] << shift, r["s"]["rest"]) for r in found.collect()}
        else:  # the last place that brings the left side closer to what is wanted
            found = dict(sums.where("upto - size / 2 < want").groupBy("_node").agg(F.max("stretch")).collect())
            state = {k: (wide, found.get(k, start - 1), 0) for k, (wide, start, _) in state.items()}
    return [(k, wide, cut, k + nodes[k] // 2) for k, (wide, cut, _) in state.items()]


def write_shards(docs: DataFrame, path: str, shards: int) -> DataFrame:
    """Write the whole rows of ``docs`` under ``path``, a folder for each shard, and return them as read back.

    Documents are split by length, language and source.  The latter two take places by
    their hash, which keeps equal values together.  A document's size is the bytes of its
    text plus one.  The shard's number is the last column.
    """
    spark, into = docs.sparkSession, unused_name(docs, "shard")
    full = docs.select("doc_id", text_size().alias("size"), F.xxhash64("lang").alias("lang"),
                       F.xxhash64("source").alias("source"), F.struct("*").alias("row"))
    root = new_work_dir(spark, "shards")
    full.drop("row").write.parquet(root)
    dimensions = {"length": F.log2("size"), "lang": F.col("lang"), "source": F.col("source")}
    dealt = kd_shards(spark.read.parquet(root), "size", dimensions, "doc_id", shards=shards, into=into, whole=full)
    # a shard's rows come together in tasks of even size, so that it has few files however many tasks read it
    dealt.select("row.*", into).hint("rebalance", F.col(into)).write.partitionBy(into).parquet(path)
    return spark.read.schema(T.StructType([*docs.schema, T.StructField(into, T.IntegerType())])).parquet(path)


def text_size() -> Column:
    """The bytes of ``text`` plus one."""
    return (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Write ``docs`` as shards and measure what they hold: doc_id, size, text_crc32, shard, slot."""
    root = new_work_dir(docs.sparkSession, "sharded")
    held = write_shards(docs, f"{root}/documents", shards)
    held.select("doc_id", text_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                F.col(held.columns[-1]).alias("shard")).write.parquet(f"{root}/measured")
    return number_within(docs.sparkSession.read.parquet(f"{root}/measured"), "shard", "slot")
