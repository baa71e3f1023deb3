"""Global rank and running maximum against brute force."""

from __future__ import annotations

import random

from tickflow.operators.ordering import ordered_rank, running_max


def test_ordered_rank_is_a_permutation_in_order(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 500), i) for i in range(3000)]
    ranked = ordered_rank(spark.createDataFrame(rows, "k long, i long"), "k", ranges=5).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(len(rows)))
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [r["k"] for r in by_rank] == sorted(k for k, _ in rows)


def test_running_max_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, rnd.randint(0, 10_000)])) for i in range(500)]
    got = {r["i"]: r["m"] for r in running_max(spark.createDataFrame(rows, "i long, v long"), "i", "v", "m",
                                                ranges=4).collect()}
    best = None
    for i, v in rows:
        if v is not None:
            best = v if best is None else max(best, v)
        assert got[i] == best
