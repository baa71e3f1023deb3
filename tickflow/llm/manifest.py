"""Merkle manifest of a dataset: one root hash, and for every row a proof that leads to it.

Every row is a leaf.  The leaves of a group, in the order of their ids, are hashed in
runs of 16, then those hashes, until one is left; the groups' hashes lead to the root
in the same way.

A leaf's place is its rank among the ids of its group.  Ranks come from bitmaps instead
of a sort: ids set bits in 64-bit words, partly merged before the shuffle, and only
filled words are kept.  A popcount directory says how many leaves lie before each word;
it is summed up level by level, 65,536 entries at most at a time.  A leaf's rank is the
word's count and the bits before its own.  Places then key the slots of the runs, and a
run is hashed when its slots are together, so no group is ever in one task.

Null ids come first.  Rows that repeat an id in their group follow one another in the
order of a hash of the row.  Null groups come first, and the others in the order of their
UTF-8 bytes.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.numbering import number_within
from tickflow.operators.ordering import ordered_rank
from tickflow.session import new_work_dir

RUN = 16
#: Bits of an id within a word, and of a word's number within an entry of the next level.
WORD_BITS, LEVEL_BITS, LEVELS = 6, 16, 4
#: Stands before all words of ids, for rows without one.
_NO_WORD = -(1 << 57) - 1


def field_text(value: Column) -> Column:
    """A value as its length in UTF-8 bytes, a colon and its text; null as a dash."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(values: Sequence[Column]) -> Column:
    """SHA-256 over all ``values``, in lower-case hex."""
    return F.sha2(F.concat(*map(field_text, values)), 256)


def _directory(nodes: DataFrame, level: int = 0) -> DataFrame:
    """How many leaves lie ``before`` each node (tree, node, n) of its tree."""
    up = F.shiftright("node", LEVEL_BITS) if level < LEVELS - 1 else F.lit(0).cast("long")
    nodes = nodes.withColumn("up", up)
    order = Window.partitionBy("tree", "up").orderBy("node")
    nodes = nodes.withColumn("before", F.sum("n").over(order) - F.col("n"))
    if level == LEVELS - 1:
        return nodes.drop("up")
    parents = _directory(nodes.groupBy("tree", F.col("up").alias("node")).agg(F.sum("n").alias("n")), level + 1)
    parents = parents.select("tree", F.col("node").alias("up"), F.col("before").alias("start"))
    return (nodes.join(parents, ["tree", "up"])
            .withColumn("before", F.col("before") + F.col("start")).drop("up", "start"))


def with_rank(leaves: DataFrame) -> DataFrame:
    """Add each row's ``place`` among the ids ``doc_id`` of its ``tree``, from 0.

    ``leaves`` has to be a stored table with columns tree, doc_id and word, as it is read
    more than once.
    """
    root = new_work_dir(leaves.sparkSession, "ranks")
    at = f"cast(coalesce(doc_id, 0) & {(1 << WORD_BITS) - 1} as int)"
    bit, lower = F.expr(f"shiftleft(1L, {at})"), F.expr(f"~shiftleft(-1L, {at})")
    leaves.groupBy("tree", F.col("word").alias("node")).agg(
        F.bit_or(bit).alias("bits"), F.count("*").alias("n")).write.parquet(f"{root}/bitmaps")
    bitmaps = leaves.sparkSession.read.parquet(f"{root}/bitmaps")
    words = _directory(bitmaps).withColumnRenamed("node", "word")
    joined = leaves.join(words, ["tree", "word"])
    single = F.bit_count("bits") == F.col("n")
    ranked = joined.where(single).withColumn("place", F.col("before") + F.bit_count(F.col("bits").bitwiseAND(lower)))
    ranked = ranked.select(*leaves.columns, "place")
    crowded = bitmaps.where(~single).select("tree", F.col("node").alias("word"))
    if crowded.isEmpty():
        return ranked
    # words with repeated ids: count their rows for each id, and number those of one id
    rows = leaves.join(crowded, ["tree", "word"], "left_semi").select(F.struct("tree", "doc_id").alias("of"), *leaves.columns)
    earlier = Window.partitionBy("tree", "word").orderBy("doc_id")
    ids = (rows.groupBy("of", "tree", "word", "doc_id").agg(F.count("*").alias("copies"))
           .withColumn("start", F.sum("copies").over(earlier) - F.col("copies")).select(F.col("of").alias("same"), "start"))
    repeated = (number_within(rows, "of", "turn").join(ids, F.col("of").eqNullSafe(F.col("same")))
                .join(words, ["tree", "word"]).withColumn("place", F.col("before") + F.col("start") + F.col("turn")))
    return ranked.unionByName(repeated.select(*leaves.columns, "place"))


def _height(n: int) -> int:
    """Levels of runs above ``n`` leaves."""
    levels = 0
    while n > 1:
        n, levels = -(-n // RUN), levels + 1
    return levels



class _Trees:
    """Runs of hashes over the leaves of many trees, stored level by level.

    ``leaves`` has tree, n (its leaves), place and digest; further columns stay in the slots.
    """

    def __init__(self, leaves: DataFrame, most: int, root: str):
        self.levels, spark = [], leaves.sparkSession
        self.height, nodes = _height(most), leaves
        for level in range(max(1, self.height)):
            slot = F.struct("place", *(c for c in nodes.columns if c not in ("tree", "n", "place")))
            runs = (nodes.groupBy("tree", "n", F.expr(f"place div {RUN}").alias("run"))
                    .agg(F.array_sort(F.collect_list(slot)).alias("slots")))
            runs.write.parquet(f"{root}/{level}")
            runs = spark.read.parquet(f"{root}/{level}")
            self.levels.append(runs)
            joined = F.sha2(F.array_join("slots.digest", ""), 256)
            # a tree that is down to one node is done and passes it on as it is
            nodes = runs.select("tree", "n", F.col("run").alias("place"), F.when(
                F.col("n") > RUN ** level, joined).otherwise(F.col("slots")[0]["digest"]).alias("digest"))
        self.tops = nodes.select("tree", "n", "digest")

    def with_paths(self, above: DataFrame) -> DataFrame:
        """The leaves' slots with their ``path``: for each level the hashes to the left and right.

        ``above`` has tree, path (what follows after the tree's own levels) and any other columns.
        """
        nodes = above.withColumn("run", F.lit(0).cast("long"))
        for level in reversed(range(len(self.levels))):
            hashes = F.col("slots.digest")
            beside = F.struct(
                F.array_join(F.slice(hashes, F.lit(1), F.col("i")), "").alias("left"),
                F.array_join(F.slice(hashes, F.col("i") + 2, F.lit(RUN)), "").alias("right"))
            path = F.when(F.col("n") > RUN ** level, F.concat(F.array(beside), "path")).otherwise(F.col("path"))
            others = [c for c in above.columns if c not in ("tree", "path")]
            nodes = (self.levels[level].join(nodes, ["tree", "run"])
                     .select("tree", "n", "slots", "path", *others, F.posexplode("slots").alias("i", "slot"))
                     .select("tree", path.alias("path"), *others, "slot", F.col("slot.place").alias("run")))
            if level:
                nodes = nodes.drop("slot")
        return nodes.drop("run")


def check_against_manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                           received: dict[str, str] | None = None, doc_id: str = "doc_id", group: str = "source") -> DataFrame:
    """Build the manifest of ``docs`` over ``columns`` and check every row as it was received.

    ``received`` names, for columns that may have changed on the way, those that hold what
    arrived.  Returns for each row doc_id, leaf, subroot (its group's hash), root,
    proof_sha256 (a hash of all hashes beside its way to the root), folded_root (what the
    received row and these hashes lead to) and verified (whether that is the root).
    """
    spark, root = docs.sparkSession, new_work_dir(docs.sparkSession, "manifest")
    quoted, received = (lambda c: F.col(f"`{c}`")), received or {}
    same = F.lit(True)
    for old, new in received.items():
        same = same & quoted(old).eqNullSafe(quoted(new))
    number = quoted(doc_id).cast("long")
    docs.select(
        F.coalesce(F.concat(F.lit(":"), quoted(group).cast("string")), F.lit("")).alias("tree"), number.alias("doc_id"),
        F.coalesce(F.shiftright(number, WORD_BITS), F.lit(_NO_WORD)).alias("word"),
        leaf_hash([quoted(c) for c in columns]).alias("digest"),
        F.when(~same, leaf_hash([quoted(received.get(c, c)) for c in columns])).alias("changed"),
    ).write.parquet(f"{root}/leaves")
    leaves = spark.read.parquet(f"{root}/leaves")
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("n"))
    n_trees, most = sizes.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()
    groups = _Trees(with_rank(leaves).drop("word").join(sizes, "tree"), most, f"{root}/groups")
    tops = ordered_rank(groups.tops.select(F.col("tree").alias("name"), "digest"), "name", name="place")
    whole = _Trees(tops.withColumns({"tree": F.lit(""), "n": F.lit(n_trees).cast("long")}), n_trees, f"{root}/whole")
    none = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    paths = whole.with_paths(whole.tops.select("tree", F.col("digest").alias("root"), none.alias("path")))
    above = paths.select(F.col("slot.name").alias("tree"), "path", F.col("slot.digest").alias("subroot"), "root")
    rows = groups.with_paths(above).select("slot.doc_id", F.col("slot.digest").alias("leaf"), "subroot", "root", "path", "slot.changed")
    folded = F.aggregate("path", F.coalesce("changed", "leaf"), lambda now, at: F.sha2(F.concat(at["left"], now, at["right"]), 256))
    beside = F.array_join(F.transform("path", lambda at: F.concat(at["left"], at["right"])), "")
    return (rows.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
