"""Token counts, token files and packing against the tokenizers library itself."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from corpus import clashing, documents, rows

from tickflow.llm import packing, token_counts, token_files
from tickflow.llm.tokens import encode_texts, load_tokenizer, tokenizer_path

BYTES, WORDS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("word_bpe_49k.json")


def plain_ids(path, texts):
    return [e.ids for e in load_tokenizer(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_pieces_encode_like_whole_texts(path):
    rnd = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "a", "The", "'s", "é", "à", "\x1c", "!", "...", "<|endoftext|>", "12", "Σ", "́", "日",
             "　", "\x85", " ", "İ", "😀", "'", "Ɯ", "Ⱥb", " word"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(12))) for _ in range(4000)] + [None]
    ids, bounds = encode_texts(pa.array(texts), path)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == plain_ids(path, texts)


def test_token_counts(spark):
    docs = clashing(documents(spark), "n_tokens", "counts")
    got = {r["doc_id"]: r for r in token_counts.with_token_counts(docs, BYTES, into="found").collect()}
    for (i, text, *_), ids in zip(rows(), plain_ids(BYTES, [r[1] for r in rows()])):
        assert (got[i]["found"]["n_bytes"], got[i]["found"]["n_tokens"]) == (len((text or "").encode()), len(ids))
        assert got[i]["counts"] == got[i]["n_tokens"] == "kept"
    assert token_counts.with_token_counts(docs.limit(0), BYTES).count() == 0


def test_token_files_read_back(spark, tmp_path):
    docs = clashing(documents(spark, [(None, "no id", None, None, 5)]), "ids", "part")
    token_files.write_token_files(docs, f"{tmp_path}/t", BYTES, end_id=2, files=3)
    back = token_files.with_start(token_files.id_checksums(token_files.read_token_files(spark, f"{tmp_path}/t")), f"{tmp_path}/t")
    start, want = 0, []
    texts = [(None, "no id"), *(r[:2] for r in rows())]  # a null id comes first
    for (i, _), ids in zip(texts, plain_ids(BYTES, [t for _, t in texts])):
        want.append((i, start, len(ids) + 1, crc([*ids, 2])))
        start += len(ids) + 1
    got = back.orderBy("start").select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert [tuple(r) for r in got] == want
    token_files.write_token_files(docs.limit(0), f"{tmp_path}/none", BYTES, end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_packing_places_every_piece_once(spark):
    docs = clashing(documents(spark, [rows()[4]] * 3), "length", "offset")  # repeated rows are packed too
    packed = packing.pack_documents(docs, WORDS, end_id=0, capacity=512).toPandas()
    texts = [(r[0], r[1]) for r in [*rows(), *[rows()[4]] * 3]]
    want = sorted((i, p // 512, p, len(part := [*ids, 0][p:p + 512]), part)
                  for (i, _), ids in zip(texts, plain_ids(WORDS, [t for _, t in texts])) for p in range(0, len(ids) + 1, 512))
    got = packed[["doc_id", "piece", "start", "length", "ids"]].itertuples(index=False, name=None)
    assert sorted((*place, ids.tolist()) for *place, ids in got) == want
    # the pieces of a sequence follow each other in the table
    follows = packed.sequence_id.eq(packed.sequence_id.shift())
    assert (~follows).sum() == packed.sequence_id.nunique()
    assert (packed.offset == (packed.offset + packed.length).shift(fill_value=0).where(follows, 0)).all()
    for _, one in packed.sort_values("offset").groupby("sequence_id"):
        assert list(one.offset) == list(one.length.cumsum() - one.length) and one.length.sum() <= 512
    assert packed.sequence_id.nunique() == -(-packed.length.sum() // 512)
    assert packing.pack_documents(docs.limit(0), WORDS, end_id=0).count() == 0


def test_fullest_combination_is_the_best_one():
    rnd = random.Random(2)
    for _ in range(200):
        counts = {rnd.randrange(1, 30): rnd.randrange(1, 4) for _ in range(5)}
        room, sums = rnd.randrange(0, 60), {0}
        for n, c in counts.items():
            sums = {s + n * k for s in sums for k in range(c + 1)}
        used = packing.fullest(counts, room)
        assert all(used[n] <= counts[n] for n in used)
        assert sum(n * k for n, k in used.items()) == max(s for s in sums if s <= room)
