"""Near duplicates, shards, url verdicts and archives against brute force and round trips."""

from __future__ import annotations

import hashlib
import random

from corpus import clashing, documents, prose, rows
from pyspark.sql import functions as F

from tickflow.llm import captures, confirm, near_duplicates, reputation, sharding
from tickflow.llm.components import connected_components


def classes(pairs, nodes):
    """Smallest reachable node of each node."""
    name = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            name[a] = name[b] = min(name[a], name[b])
    return name


def test_components_of_a_long_path_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    random.Random(1).shuffle(pairs)
    got = dict(map(tuple, connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()))
    assert got == classes(pairs, {n for p in pairs for n in p})


def test_near_duplicates_against_all_pairs(spark, monkeypatch):
    rnd, texts = random.Random(4), []
    for family in range(4):
        base = prose(100 + family, 90).split()
        for _ in range(25):
            copy = list(base)
            for _ in range(rnd.randrange(5)):
                copy[rnd.randrange(len(copy))] = rnd.choice("qrst")
            texts.append(" ".join(copy))
    more = [(1000 + i, t.upper() if i % 7 == 0 else t, None, None, 0) for i, t in enumerate(texts)]
    docs = clashing(documents(spark, [*more, more[0], (None, texts[0], None, None, 0)]), "component_id", "matches")
    for words, percent, block in ((3, 90, 1_000_000), (5, 80, 1000)):  # in one block, and in many
        monkeypatch.setattr(confirm, "BLOCK_SHINGLES", block)
        sets = {}
        for i, text, *_ in [*rows(), *more]:
            w = (text or "").lower().encode().split()
            sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
        ids = sorted(sets)
        pairs = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
                 and 100 * (n := len(sets[a] & sets[b])) >= percent * (len(sets[a]) + len(sets[b]) - n)]
        want = classes(pairs, ids)
        rule = near_duplicates.Rule(words, percent)
        got = near_duplicates.near_duplicates(docs, rule).collect()
        assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None} == {
            (i, len(sets[i]), want[i]) for i in ids}
        assert len(got) == docs.count()
    kept = near_duplicates.drop_near_duplicates(docs, rule)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in ids if want[i] == i]
    alone = documents(spark, [(None, prose(77, 30), None, None, 0)] * 3)  # copies without an id, like nothing else
    assert near_duplicates.drop_near_duplicates(alone).where("doc_id is null").count() == 1
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_candidates_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(F, "broadcast", None)
    assert near_duplicates.near_duplicates(documents(spark)).count() == len(rows())


def test_shards_are_even_and_slots_gapless(spark):
    more = [(100 + i, prose(i, 50 + i % 9), "de" if i % 3 else "fr", "hot" if i % 2 else f"s{i % 5}", 0) for i in range(600)]
    docs = clashing(spark.createDataFrame(more, documents(spark).schema), "shard", "slot", "size")
    out = sharding.shard_documents(docs.drop("shard", "slot", "size"), 5).toPandas()
    sizes = out.groupby("shard")["size"].sum()
    assert len(out) == 600 and len(sizes) == 5 and sizes.max() - sizes.min() < 0.03 * sizes.sum()
    assert all(sorted(s) == list(range(len(s))) for _, s in out.groupby("shard").slot)
    assert sharding.shard_documents(documents(spark), 4).count() == len(rows())
    assert sharding.shard_documents(documents(spark).limit(0), 4).count() == 0


def test_shards_hold_the_whole_documents(spark, tmp_path):
    docs = clashing(documents(spark, [rows()[4], (None, "no id", None, None, 5)]), "shard", "size")
    held = sharding.write_shards(docs, f"{tmp_path}/shards", 4)
    assert held.columns == [*docs.columns, "shard_"]
    assert sorted(map(repr, held.drop("shard_").collect())) == sorted(map(repr, docs.collect()))
    folders = {p.name for p in (tmp_path / "shards").glob("shard_=*")}
    assert folders == {f"shard_={r[0]}" for r in held.select("shard_").distinct().collect()} and len(folders) > 1


def test_shards_have_few_files_however_many_tasks_read_them(spark, tmp_path):
    sharding.write_shards(documents(spark).repartition(12), f"{tmp_path}/shards", 4)
    files = [len(list(folder.glob("*.parquet"))) for folder in (tmp_path / "shards").glob("shard=*")]
    assert len(files) > 1 and set(files) == {1}


def test_cuts_become_a_table_within_sql(spark, monkeypatch):
    like = spark.range(1)
    monkeypatch.delattr(type(spark), "createDataFrame")
    rows = [(0, -1, 1 << 40, 1e22), (7, 2, 3, 0.1)]
    table = sharding._small_table(like, rows, "_node", "wide", "start", "want")
    assert [t for _, t in table.dtypes] == ["bigint"] * 3 + ["double"] and [tuple(r) for r in table.collect()] == rows


def test_url_verdicts(spark):
    urls = ["http://A.Example.net/en/x?q#f", "https://b.net/y", "http://c.net", "no scheme", None, "http://fr.org/fr/", "http://x.co.uk/a"]
    pages = [(i, u, None) for i, u in enumerate(urls)]
    pages += [(100 + i, f"http://p{i}.spam.com/", True) for i in range(60)] + [(200 + i, f"http://p{i}.good.com/", False) for i in range(60)]
    pages += [(300, "http://new.spam.com/", None), (301, "http://new.good.com/", None)]
    judged = reputation.judge_urls(clashing(spark.createDataFrame(pages, "page_id long, url string, bad boolean"), "bad_hosts", "n"),
                                   block=["net/"], allow=["example.net/en/", "org/fr/"])
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged.collect()}
    assert got[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[1] == ("b.net", "/y", "net/", "block")
    assert got[2][:3] == ("c.net", "", None) and got[3][:2] == got[4][:2] == ("", "")
    assert got[5][2:] == ("org/fr/", "allow")
    # a host without labelled pages has the reputation of its domain
    assert got[300][3] == got[130][3] == "block" and got[301][3] == got[230][3] == "allow"
    none = spark.createDataFrame([], "page_id long, url string, bad boolean")
    assert reputation.judge_urls(none, ["net/"], []).count() == 0


def test_url_verdicts_with_further_suffixes(spark):
    pages = [(i, f"http://p{i}.spam.com.sg/", True) for i in range(60)] + [(100 + i, f"http://p{i}.s{i}.com.sg/", False) for i in range(200)]
    pages = spark.createDataFrame([*pages, (300, "http://new.spam.com.sg/", None)], "page_id long, url string, bad boolean")
    for suffixes, verdict in ((reputation.LONG_SUFFIXES, "allow"), ([*reputation.LONG_SUFFIXES, "com.sg"], "block")):
        judged = reputation.judge_urls(pages, [], [], long_suffixes=suffixes)
        assert judged.where("page_id = 300").first()["verdict"] == verdict


def test_archives_read_back(spark, monkeypatch):
    monkeypatch.setattr(captures, "BLOCK_LINES", 3)
    long = "<p>" + "ä" * 200
    html = ["<p>a", "<p>a", long, long, long, None, "", "\r\n\r\n x", "y" * 3_000_000]
    pages = [(i, f"http://Host{i % 3}.org/a b?{i}\n" if i != 4 else None, h) for i, h in enumerate(html)] + [(7, "http://again.org/", html[7])]
    docs = clashing(spark.createDataFrame(pages, "page_id long, url string, html string"), "digest", "key")
    got = sorted(tuple(r) for r in captures.archive_digest(docs).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect())
    want = [(i, len(data := (h or "").encode()), hashlib.sha256(data).hexdigest(), *(("revisit", 2) if i in (3, 4) else ("response", None)))
            for i, _, h in pages]
    assert got == sorted(want)
    assert captures.archive_digest(docs.limit(0)).count() == 0
