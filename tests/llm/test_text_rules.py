"""Repetition rules, benchmark passages and toxicity against plain versions of the same rules."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from corpus import clashing, documents, prose, rows
from pyspark.sql import functions as F

from tickflow.llm import contamination, repetition, toxicity

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def test_repeat_lengths_against_all_pairs_of_places():
    rnd = random.Random(3)
    for _ in range(100):
        texts = [[rnd.randrange(k) for _ in range(rnd.randrange(25))] for k in (1, 2, 3, 4)]
        want = []
        for w in texts:
            for i in range(len(w)):
                common = [next((k for k in range(len(w)) if max(i, j) + k >= len(w) or w[i + k] != w[j + k]), len(w))
                          for j in range(len(w)) if j != i]
                want.append(max(common, default=0))
        bounds = np.cumsum([0, *map(len, texts)])
        assert repetition.repeat_lengths(np.array(sum(texts, []), np.int32), bounds).tolist() == want


def test_repetition_measures(spark):
    docs = clashing(documents(spark), "repetition_", "n_words")
    got = {r["doc_id"]: r["repetition"] for r in repetition.with_repetition(docs).collect()}
    for i, text, *_ in rows():
        words, marked, lines, repeated = SPACED.findall(text or ""), set(), set(), 0
        windows = Counter(zip(words, words[1:], words[2:]))
        for k in range(len(words) - 2):
            marked |= {k, k + 1, k + 2} if windows[tuple(words[k:k + 3])] > 1 else set()
        for line in (text or "").split("\n"):
            if SPACED.search(line):
                repeated += line in lines
                lines.add(line)
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_symbols"], got[i]["n_dup_lines"], got[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(marked))
    kept = repetition.drop_repetitive(docs)
    assert kept.columns == docs.columns
    # short texts, the repeated line and the text that holds its passage twice go
    assert {r["doc_id"] for r in kept.collect()} == {0, 1, 2, 3, 10}
    assert repetition.drop_repetitive(docs.limit(0)).count() == 0


def test_benchmark_hits(spark):
    items = [(1, prose(1, 300)[:400]), (2, prose(3, 30)), (3, "One, TWO"), (4, None), (5, " .. "), (3, "one two"), (None, prose(9, 20))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = clashing(documents(spark, [(99, "a " + prose(9, 20).upper() + " z one two", None, None, 0)]), "hits_", "places")
    windows = defaultdict(set)
    for i, text in items:
        words = ALNUM.findall((text or "").translate(LOWER))
        for k in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[k:k + 13])].add("" if i is None else str(i))
    for block_bytes in (1 << 20, 150):  # in one block, and in several
        found = contamination.with_benchmark_hits(docs, benchmark, block_bytes=block_bytes)
        for row in found.collect():
            words, hit, names = ALNUM.findall((row["text"] or "").translate(LOWER)), set(), set()
            for n in {len(w) for w in windows}:
                for k in range(len(words) - n + 1):
                    if ids := windows.get(tuple(words[k:k + n])):
                        hit |= set(range(k, k + n))
                        names |= ids
            assert (row["hits"]["n_words"], row["hits"]["places"], row["hits"]["items"]) == (len(words), sorted(hit), sorted(names))
    clean = contamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and {0, 1, 99} & {r["doc_id"] for r in clean.collect()} == set()
    assert contamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_toxicity_chain_on_held_out_texts(spark):
    # insults invented for the test stand in for real ones
    made = [(i, prose(i, 80) + (" zzblockhead" * 3 + " zzfoolish" if i % 4 == 0 else ""), None, None, 0) for i in range(400)]
    docs = clashing(documents(spark).where("doc_id < 0").union(spark.createDataFrame(made, documents(spark).schema)), "toxicity")
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 8 == 0).alias("rude"), (F.col("doc_id") % 4 == 0).alias("toxic"))
    chain = toxicity.train_chain(docs, labels, ("rude", "toxic"), max_rows=150)
    kept = toxicity.drop_toxic(docs, chain, ("rude", "toxic"))
    assert kept.columns == docs.columns
    wrong = {r["doc_id"] for r in kept.collect()} ^ {i for i in range(400) if i % 4}
    assert len(wrong) <= 4  # 99 of 100 are right, most of them held out from training
    odd = toxicity.drop_toxic(documents(spark), chain, ("rude", "toxic"))
    assert {5, 6, 7} <= {r["doc_id"] for r in odd.collect()}  # texts without words stay


def test_toxicity_without_labelled_documents(spark):
    docs = documents(spark)
    labels = docs.limit(0).selectExpr("doc_id", "true AS rude", "true AS toxic")
    chain = toxicity.train_chain(docs, labels, ("rude", "toxic"))
    assert toxicity.drop_toxic(docs, chain, ("rude", "toxic")).count() == docs.count()
    assert toxicity.train_chain(docs.limit(0), labels, ("toxic",))[0].weights.max() == 0
