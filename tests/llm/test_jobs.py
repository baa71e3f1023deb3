"""The corpus jobs and the pipeline on stored tables: columns, sums and verdicts as stated."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tickflow.llm import jobs
from tickflow.llm.tokens import load_tokenizer, tokenizer_path
from tickflow.session import new_work_dir


def frame(df, *columns):
    """The rows in pandas; ``columns`` have to be there in this order."""
    assert df.columns[:len(columns)] == list(columns)
    return df.toPandas()


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}


def ids_of(text, name, end):
    return [*load_tokenizer(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids, end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_repetition_verdicts(spark, small, texts):
    got = frame(jobs.repetition_verdicts(spark, small), "doc_id", "n_words")
    assert dict(zip(got.doc_id, got.n_words)) == {i: len((t or "").encode().split()) for i, t in texts.items()}
    assert (got.base_failed == ((got.n_words < 50) | (100 * got.n_repeat_words > 50 * got.n_words))).all()
    assert not (got.kept & got.base_failed).any() and got.kept.any()


def test_benchmark_hits(spark, small, texts):
    got = frame(jobs.benchmark_hits(spark, small), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert set(got.doc_id) == set(texts)
    assert ((got.items_sha256 == hashlib.sha256(b"").hexdigest()) == (got.n_items == 0)).all()
    assert (got.contaminated == ((got.n_hit > 0) & (20 * got.n_hit >= got.n_words))).all()


def test_token_jobs_agree_with_the_library(spark, small, texts):
    counts = frame(jobs.document_token_counts(spark, small), "doc_id", "n_bytes", "n_tokens", "over_limit").set_index("doc_id")
    files = frame(jobs.token_file_digest(spark, small), "doc_id", "start", "n_tokens", "ids_crc32").set_index("doc_id").sort_index()
    start = 0
    for i in sorted(texts):
        ids = ids_of(texts[i], "byte_bpe_50k.json", 2)
        assert tuple(counts.loc[i]) == (len((texts[i] or "").encode()), len(ids) - 1, len(ids) > 513)
        assert tuple(files.loc[i]) == (start, len(ids), crc(ids))
        start += len(ids)


def test_packed_sequences(spark, small, texts):
    got = frame(jobs.packed_sequences(spark, small), "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    for i, pieces in got.sort_values("piece").groupby("doc_id"):
        ids = ids_of(texts[i], "word_bpe_49k.json", 0)
        assert [crc(ids[s:s + n]) for s, n in zip(pieces.start, pieces.length)] == list(pieces.ids_crc32)
        assert pieces.length.sum() == len(ids)
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048


def test_shards_and_groups(spark, small, texts):
    shards = frame(jobs.document_shards(spark, small), "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    assert dict(zip(shards.doc_id, shards["size"])) == {i: len((t or "").encode()) + 1 for i, t in texts.items()}
    assert all(sorted(s) == list(range(len(s))) for _, s in shards.groupby("shard").slot) and shards.shard.between(0, 15).all()
    found = frame(jobs.signature_components(spark, small), "doc_id", "n_shingles", "component_id", "kept")
    assert (found.kept == (found.doc_id == found.component_id)).all() and set(found.doc_id) == set(texts)


def test_pipeline_stages_on_stored_and_empty_tables(spark, small, texts):
    got = corpus_pipeline.run(spark, small).select("doc_id", "length").toPandas()
    assert set(got.doc_id) < set(texts) and len(got)
    empty = new_work_dir(spark, "empty")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
