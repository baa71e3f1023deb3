"""Signature join, hard negatives and manifests against plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from corpus import clashing, documents, prose, rows
from pyspark.sql import functions as F

from tickflow.llm import confirm, hard_negatives, manifest, signature_join


def near_copies() -> list[tuple]:
    """Families of texts that differ in a few words, some of them around the threshold."""
    rnd, made = random.Random(8), []
    for family in range(3):
        base = prose(500 + family, 120).split()
        for i in range(40):
            copy = list(base)
            for _ in range(rnd.randrange(7)):
                copy[rnd.randrange(len(copy))] = rnd.choice("qrstuv")
            made.append((1000 + 100 * family + i, " ".join(copy), None, None, 0))
    return made


@pytest.mark.parametrize("block, many", [(1_000_000, 20_000), (1500, 30)])
def test_signature_join_against_all_pairs(spark, monkeypatch, block, many):
    monkeypatch.setattr(confirm, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(signature_join, "MANY", many)
    more = near_copies()
    docs = clashing(documents(spark, [*more, more[0], (None, more[0][1], None, None, 0)]), "component_id", "marks")
    sets = {}
    for i, text, *_ in [*rows(), *more]:
        w = (text or "").lower().encode().split()
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    want = {i: i for i in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * (n := len(sets[a] & sets[b])) >= 80 * (len(sets[a]) + len(sets[b]) - n)]
    for _ in sets:
        for a, b in pairs:
            want[a] = want[b] = min(want[a], want[b])
    got = signature_join.signature_duplicates(docs, confirm.Rule(4, 80)).collect()
    assert len(got) == docs.count()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None} == {
        (i, len(s), want[i]) for i, s in sets.items()}
    assert signature_join.signature_duplicates(docs.limit(0)).count() == 0


def test_lists_are_linked_as_trees():
    marks = np.random.default_rng(1).integers(0, 3, (60, signature_join.COORDINATES)).astype(np.int32)
    close = (marks[:, None] == marks).sum(2) >= signature_join.MATCHES
    reach = np.linalg.matrix_power(close.astype(float), 60) > 0
    links = signature_join.merge_list(marks)
    tree = np.eye(60, dtype=bool)
    for a, b in links:
        assert close[a, b]
        tree[a, b] = tree[b, a] = True
    assert len(links) == 60 - len({tuple(r) for r in reach})
    assert (np.linalg.matrix_power(tree.astype(float), 60) > 0).tolist() == reach.tolist()


def test_hard_negatives_against_all_pairs(spark):
    rnd = random.Random(3)
    vectors = [(i, rnd.randrange(3), [rnd.randrange(-3, 4) / 4 for _ in range(6)]) for i in range(150)]
    vectors += [(200 + i, 1, vectors[7][2]) for i in range(20)]  # ties
    bad = [(300, None, vectors[0][2]), (310, 1, None), (320, 1, [None] * 6), (330, 1, [math.nan] * 6),
           (340, 1, [math.inf] + [0.0] * 5), (None, 1, vectors[0][2]), (350, 1, [1e30] * 6)]
    short = [(360, 2, [1.5]), (370, 2, [])]
    table = spark.createDataFrame([*vectors, *bad, *short], "vec_id long, label int, embedding array<float>").repartition(5)
    got = hard_negatives.hard_negatives(clashing(table, "id", "score", "vector"), F.col("vec_id") % 10 == 0).collect()
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in [*vectors, *short]]
    want = set()
    for a, label, v in usable:
        if a % 10 == 0:
            scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, other, w in usable if i != a)
            for p, i, _ in [s for s in scored if s[2]][:5]:
                found = [(n, j) for n, j, same in scored if not same and 80 * -p <= 100 * -n <= 100 * -p][:5]
                want |= {(a, i, k + 1, j, -p, -n) for k, (n, j) in enumerate(found)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list]]:
    """The top hash and, for each leaf, the hashes to its left and right on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, path in enumerate(paths):
            run = at[k] // 16 * 16
            path.append(("".join(nodes[run:at[k]]), "".join(nodes[at[k] + 1:run + 16])))
            at[k] //= 16
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def test_manifest_against_plain_trees(spark):
    ids = [-(1 << 63), -70_000, -65, -64, -1, *range(290), 1 << 22, (1 << 22) + 1, 1 << 40, (1 << 63) - 1]
    made = [(i, None if k % 11 == 0 else prose(k, 3), None, ["hot", "hot", "Ä", "b", None][k % 5], k) for k, i in enumerate(ids)]
    made.append((5000, "alone", "en", "single", 1))
    docs = clashing(documents(spark).where("false").union(spark.createDataFrame(made, documents(spark).schema)), "leaf", "tree", "n")
    docs = docs.withColumn("arrived", F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text")))
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: digest(field(r[0]) + field(r[3]) + field(r[2]) + field(r[4]) + field(text))
    groups = {}
    for r in sorted(made):
        groups.setdefault(r[3], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf(r, r[1]) for r in groups[name]]) for name in names]
    root, above = plain_tree([t[0] for t in trees])
    want = set()
    for name, (top, paths), rest in zip(names, trees, above):
        for r, path in zip(groups[name], paths):
            now = leaf(r, r[1].upper() if r[1] and r[0] % 3 == 0 else r[1])
            for left, right in path + rest:
                now = digest(left + now + right)
            want.add((r[0], leaf(r, r[1]), top, root, digest("".join(a + b for a, b in path + rest)), now, now == root))
    got = manifest.check_against_manifest(docs, received={"text": "arrived"}).collect()
    assert len(got) == len(made) and {tuple(r) for r in got} == want


def test_manifest_of_repeated_and_missing_ids(spark):
    odd = [(None, f"no id {i % 3}", None, "hot", 0) for i in range(40)] + [(2, f"copy {i % 4}", None, "hot", 0) for i in range(30)]
    docs = documents(spark, odd)
    first, again = (sorted(map(tuple, manifest.check_against_manifest(d).collect()), key=repr) for d in (docs, docs.repartition(7)))
    assert len(first) == docs.count() and all(r[-1] for r in first) and first == again  # whatever the partitions
    changed = docs.withColumn("arrived", F.concat("text", F.lit("!")))
    assert not any(r["verified"] for r in manifest.check_against_manifest(changed, received={"text": "arrived"})
                   .where("doc_id = 2 or doc_id is null").collect())
    assert manifest.check_against_manifest(docs.limit(0)).count() == 0
