"""Exact comparison of candidate groups of documents by their sets of shingles.

A group's documents are compared inside tasks, and pairs that are connected already
are skipped, so a group of n documents yields at most n - 1 links.  A large group is
dealt into blocks, and its work grows with its size, not with the square:

1. A few documents of the group, its leaders, go to every block.  Each block links
   its own documents and the leaders, which ties near copies of all blocks together.
2. Only strays, the documents outside the group's largest component, can still have
   links that nobody has seen.  They are compared with every block; a group without
   strays is finished.

A group of many documents that resemble each other but are not similar enough leaves
many strays, and costs up to the product of their blocks and the group's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.components import connected_components
from tickflow.llm.texts import text_slices
from tickflow.session import new_work_dir

#: Shingles compared in one task.
BLOCK_SHINGLES = 1_000_000
#: Documents of a large group that every one of its blocks is compared with.
LEADERS = 12


class Rule(NamedTuple):
    """Documents are similar if their sets of ``words``-word shingles overlap by ``percent`` of their union."""

    words: int = 5
    percent: int = 80

    def similar(self, shared, a, b):
        """Whether sets of sizes a and b with that many shared shingles are similar."""
        return 100 * shared >= self.percent * (a + b - shared)


def prefix_length(n: int, percent: int, matches: int) -> int:
    """Shingles among which a set of n shares ``matches`` with every similar set."""
    return n + percent * -n // 100 + matches


def link_documents(keys: list[np.ndarray], matches: np.ndarray, side: np.ndarray, percent: int | None,
                   known: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect the documents as all similar pairs would.

    ``keys`` are sets in one common order, and a pair is compared if its prefixes share
    the smaller of its ``matches``.  With two sides, only pairs across them are compared.
    Documents with equal ``known`` count as connected.  Without ``percent``, ``keys`` are
    prefixes alone, and documents with enough matches are linked unchecked.
    """
    rule, n = Rule(percent=percent or 0), np.array([len(k) for k in keys])
    bounds, number = np.concatenate([[0], np.cumsum(n)]), np.arange(len(keys))
    codes = np.unique(np.concatenate(keys), return_inverse=True)[1]
    cut = np.array([prefix_length(int(x), percent, int(m)) for x, m in zip(n, matches)]) if percent else n
    places = np.repeat(bounds[:-1] - (np.cumsum(cut) - cut), cut) + np.arange(cut.sum())
    owners, codes_there = np.repeat(number, cut), codes[places]
    order = np.argsort(codes_there, kind="stable")
    owners, ends = owners[order], np.concatenate([[0], np.cumsum(np.bincount(codes_there, minlength=codes.max() + 1))])
    group = number.copy() if known is None else np.unique(known, return_inverse=True)[1]
    mine, links, two = np.zeros(codes.max() + 1, bool), [], side.min() != side.max()
    for i in number:
        if (group[i:] == group[i]).all():
            continue
        own = codes[bounds[i]:bounds[i + 1]]
        met = [owners[ends[c]:ends[c + 1]] for c in own[:cut[i]].tolist() if ends[c + 1] - ends[c] > 1]
        if not met:
            continue
        shared = np.bincount(np.concatenate(met), minlength=len(keys))
        maybe = np.flatnonzero((shared >= np.minimum(matches, matches[i])) & (group != group[i]) & (number > i)
                               & rule.similar(np.minimum(n, n[i]), n, n[i]))
        if two:
            maybe = maybe[side[maybe] != side[i]]
        if not len(maybe):
            continue
        if percent is None:
            links += [(int(i), j) for j in maybe[np.unique(group[maybe], return_index=True)[1]].tolist()]
            group[np.isin(group, group[maybe])] = group[i]
            continue
        mine[own] = True
        starts = np.cumsum(n[maybe]) - n[maybe]
        places = np.repeat(bounds[maybe] - starts, n[maybe]) + np.arange(n[maybe].sum())
        same = np.add.reduceat(mine[codes[places]], starts, dtype=np.int64)
        mine[own] = False
        for j in maybe[rule.similar(same, n[maybe], n[i])].tolist():
            if group[j] != group[i]:
                links.append((int(i), j))
                group[group == group[j]] = group[i]
    return links


def set_marks(sets: list[np.ndarray]) -> list[pa.Array]:
    """The columns n_shingles, set_a and set_b: each set's size and a 128-bit hash of it."""
    marks = np.array([(s.sum(), (s * (s >> np.uint64(32) | np.uint64(1))).sum()) for s in sets], np.uint64)
    return [pa.array([len(s) for s in sets], pa.int64()),
            *(pa.array(m.copy().view(np.int64)) for m in marks.reshape(-1, 2).T)]


def first_of_equals(rows: DataFrame) -> DataFrame:
    """For each set of shingles among ``rows`` the smallest id that has it, in a column ``first``."""
    return rows.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))


def named_components(rows: DataFrame, links: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of all ``rows``, given links between the first ids of equal sets."""
    found = connected_components(links)
    named = (first_of_equals(rows).join(found, F.col("first") == F.col("node"), "left")
             .select("set_a", "set_b", F.coalesce("component", "first").alias("linked")))
    return (rows.join(named, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("linked", "doc_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def lists_of(arrays: list[np.ndarray]) -> pa.Array:
    """An Arrow column with one list of 64-bit integers for each array."""
    bounds = np.concatenate([[0], np.cumsum([len(a) for a in arrays], dtype=np.int64)])
    return pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), pa.array(np.concatenate(arrays) if arrays else np.zeros(0, np.int64)))


def linked_ids(table: pa.Table, side: np.ndarray, percent: int | None, known: np.ndarray | None = None) -> pa.Table:
    """:func:`link_documents` for a table of doc_id, matches and keys; returns the linked ids (a, b)."""
    lists = table["keys"].combine_chunks()
    values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    ids = table["doc_id"].to_numpy()
    found = link_documents([values[a:b] for a, b in zip(ends, ends[1:])], table["matches"].to_numpy(), side, percent, known)
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def confirmed_links(docs: DataFrame, groups: DataFrame, rule: Rule,
                    keys_of: Callable[[pa.Array], list[np.ndarray]]) -> DataFrame:
    """Links (a, b) that connect the documents of each candidate group as all their similar pairs would.

    ``docs`` has doc_id and text.  ``groups`` has one row for each document to compare:
    doc_id, component (its group), n_shingles and matches.  ``keys_of`` gives the sets
    of texts as sorted integers whose order is the same in all texts.
    """
    spark, root = docs.sparkSession, new_work_dir(docs.sparkSession, "confirm")
    sizes = groups.groupBy("component").agg(F.sum("n_shingles").alias("size"))
    together = max(1, int((sizes.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES) * 2)
    sizes = sizes.select("component", F.ceil(F.col("size") / BLOCK_SHINGLES).alias("blocks"))
    members_path, links = f"{root}/members", "a long, b long"
    groups.join(sizes, "component").select(
        "doc_id", "component", "n_shingles", F.col("matches").cast("int").alias("matches"), "blocks",
        F.pmod(F.xxhash64("doc_id"), "blocks").alias("block")).write.parquet(members_path)
    members = spark.read.parquet(members_path)
    names = ["doc_id", "matches", "places"]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in names), lists_of(keys_of(part.column("text")))], [*names, "keys"])

    def dealt(rows: DataFrame, place: str) -> DataFrame:
        """Bring ``rows`` to their texts once each, then their sets to all their places."""
        schema = f"doc_id long, matches int, places array<struct<{place}>>, keys array<long>"
        return (docs.join(rows.hint("merge"), "doc_id").select(*names, "text").mapInArrow(keys, schema)
                .select("doc_id", "matches", F.explode("places").alias("at"), "keys").select("doc_id", "matches", "at.*", "keys"))

    def link(table: pa.Table) -> pa.Table:
        return linked_ids(table, np.zeros(len(table), int), rule.percent)

    # small groups share tasks; leaders of large ones go to all blocks
    large = members.where("blocks > 1")
    first = Window.partitionBy("component").orderBy(F.xxhash64("doc_id"), "doc_id")
    leaders = (large.withColumn("n", F.row_number().over(first)).where(F.col("n") <= LEADERS)
               .select("doc_id", F.lit(True).alias("leads")))
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    place = lambda block: F.struct(F.col("component").alias("part"), block.alias("task"))
    spread = (F.when(F.col("blocks") == 1, F.array(F.struct(
                  F.lit(None).cast("long").alias("part"), F.pmod(F.xxhash64("component"), F.lit(together)).alias("task"))))
              .when(F.col("leads"), F.transform(all_blocks, place)).otherwise(F.array(place(F.col("block")))))
    (dealt(members.join(leaders, "doc_id", "left").withColumn("places", spread).select(*names), "part: long, task: long")
     .groupBy("part", "task").applyInArrow(link, links).write.parquet(f"{root}/links"))
    found = spark.read.schema(links).parquet(f"{root}/links")
    if large.isEmpty():
        return found

    # strays are compared with all blocks of their group
    known = connected_components(found).select(F.col("node").alias("doc_id"), F.col("component").alias("known"))
    large = large.join(known, "doc_id", "left").withColumn("known", F.coalesce("known", "doc_id"))
    most = (large.groupBy("component", "known").agg(F.sum("n_shingles").alias("size"))
            .groupBy("component").agg(F.max_by("known", F.struct("size", "known")).alias("most"), F.sum("size").alias("all"),
                                      F.max("size").alias("top"))
            .where("top < `all`").select("component", "most", F.ceil((F.col("all") - F.col("top")) / BLOCK_SHINGLES).alias("turns")))
    large.join(most, "component").write.parquet(f"{root}/strays")
    rest = spark.read.parquet(f"{root}/strays")
    if rest.isEmpty():
        return found
    all_turns = F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)
    turn = F.pmod(F.xxhash64("doc_id", F.lit(1)), "turns")
    spot = lambda stray, turn, block: F.struct(
        F.col("component").alias("part"), turn.alias("turn"), block.alias("task"), F.lit(stray).alias("stray"), "known")
    spread = F.transform(all_turns, lambda t: spot(False, t, F.col("block")))
    spread = F.when(F.col("known") == F.col("most"), spread).otherwise(
        F.concat(spread, F.transform(all_blocks, lambda b: spot(True, turn, b))))

    def link_strays(table: pa.Table) -> pa.Table:
        return linked_ids(table, table["stray"].to_numpy(), rule.percent, table["known"].to_numpy())

    (dealt(rest.withColumn("places", spread).select(*names), "part: long, turn: long, task: long, stray: boolean, known: long")
     .groupBy("part", "turn", "task").applyInArrow(link_strays, links).write.parquet(f"{root}/more"))
    return found.union(spark.read.schema(links).parquet(f"{root}/more"))
