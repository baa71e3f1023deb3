"""Laws: codec round trips, level text round trips and replay invariance."""

from __future__ import annotations

import json
import random
from hypothesis import strategies as st

SCHEMA = json.dumps({"type": "record", "name": "Row", "fields": [
    {"name": "s", "type": ["null", "string"]},
    {"name": "n", "type": ["null", "long"]},
    {"name": "b", "type": ["null", "boolean"]},
    {"name": "d", "type": ["null", "double"]},
    {"name": "i", "type": "int"},
]})

rows = st.fixed_dictionaries({
    "s": st.none() | st.text(),
    "n": st.none() | st.integers(min_value=-(2**63), max_value=2**63 - 1),
    "b": st.none() | st.booleans(),
    "d": st.none() | st.floats(allow_nan=False),
    "i": st.integers(min_value=-(2**31), max_value=2**31 - 1),
})


def test_keyed_upserts_ignore_batch_order_and_replays(spark, tmp_path):
    from tickflow.schemas import TICKER_SERVING
    from tickflow.sinks.keyed import KeyedTable

    rnd = random.Random(9)
    changes = [(seq, rnd.choice(["AAA", "BBB", "CCC", " AAA", None]), str(rnd.randint(0, 99)))
               for seq in range(300)]
    batches = [changes[i:i + 37] for i in range(0, len(changes), 37)]
    want = {}
    for seq, sym, price in changes:
        if sym is not None:
            want[sym] = price  # seq rises, so the last change per symbol is the newest

    def run(order, path):
        table = KeyedTable(spark, str(tmp_path / path), TICKER_SERVING, ["symbol"], order=["seq"])
        for version in order:
            rows = [(s, sym, p) for s, sym, p in batches[version] if sym is not None]
            table.upsert(spark.createDataFrame(rows, "seq long, symbol string, last_price string"), version)
        return {r["symbol"]: r["last_price"] for r in table.read().collect()}

    forward = list(range(len(batches)))
    shuffled = forward[:]
    rnd.shuffle(shuffled)
    assert run(forward, "a") == want
    assert run(shuffled + shuffled[:3], "b") == want
