"""Corpus jobs of ``(spark, base_dir)`` over the tables ``documents``, ``pages``, ``benchmark`` and ``labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import (captures, contamination, near_duplicates, packing, repetition, reputation, sharding,
                          signature_join, token_counts, token_files, toxicity)
from tickflow.llm.tokens import tokenizer_path
from tickflow.session import new_work_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and check the ids of each piece at its place."""
    packed = packing.pack_documents(
        _table(spark, base_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=0, capacity=2048)
    return token_files.id_checksums(packed).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_file_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and check each document's ids."""
    root = new_work_dir(spark, "tokens")
    token_files.write_token_files(
        _table(spark, base_dir, "documents"), root, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    rows = token_files.id_checksums(token_files.read_token_files(spark, root))
    return token_files.with_start(rows, root).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, marking those over 512 tokens."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, tokenizer_path("byte_bpe_50k.json")).select(
        "doc_id", "counts.n_bytes", "counts.n_tokens", (F.col("counts.n_tokens") > 512).alias("over_limit"))


def repetition_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document's repetition, and whether it passes the quality rules."""
    docs = repetition.with_repetition(_table(spark, base_dir, "documents").select("doc_id", "text"))
    found = F.col("repetition")
    failed = repetition.base_failed(found)
    return docs.select(
        "doc_id", *(found[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"), (~failed & repetition.acceptable(found)).alias("kept"),
        found["n_covered_words"].alias("n_covered_words"), found["longest_repeat"].alias("longest_repeat"))


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document benchmark passages cover, and which items they come from."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = F.col("hits")
    return contamination.with_benchmark_hits(docs, _table(spark, base_dir, "benchmark")).select(
        "doc_id", found["n_words"].alias("n_words"), F.size(found["places"]).cast("long").alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        contamination.contaminated(found).alias("contaminated"))


#: Categories that the toxicity chain predicts, in its order.
TOXICITY_CHAIN = ("low_quality", "toxic")


def toxicity_chain(spark: SparkSession, docs: DataFrame, base_dir: str) -> list[toxicity.LinearModel]:
    """The toxicity chain fitted on the labelled rows among ``docs``."""
    labels = _table(spark, base_dir, "labels").select(
        "doc_id", (F.col("quality") == 0).alias("low_quality"), (F.col("toxic") == 1).alias("toxic"))
    return toxicity.train_chain(docs, labels, TOXICITY_CHAIN)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of each category of the toxicity chain, and the verdict."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = F.col("toxicity")
    return toxicity.with_toxicity(docs, toxicity_chain(spark, docs, base_dir), TOXICITY_CHAIN).select(
        "doc_id", *(found[c].alias(f"p_{c}") for c in TOXICITY_CHAIN),
        toxicity.is_toxic(found).alias("toxic"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles overlap by at least 90 percent."""
    return near_duplicates.near_duplicates(_table(spark, base_dir, "documents"), near_duplicates.Rule(3, 90))


def signature_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents whose sets of four-word shingles overlap by at least 80 percent, and the row that stays."""
    found = signature_join.signature_duplicates(_table(spark, base_dir, "documents"), near_duplicates.Rule(4, 80))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents into 16 shards of near-equal bytes and similar metadata."""
    return sharding.shard_documents(_table(spark, base_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every page's url by rules and host reputation.

    A page is bad if the label with its id says low quality or toxic.
    """
    bad = _table(spark, base_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    pages = _table(spark, base_dir, "pages").select("page_id", "url").join(bad, "page_id", "left")
    return reputation.judge_urls(pages, block=["net/", "example.com/de/"], allow=["example.net/en/", "org/fr/"]).select(
        "page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back through the capture index and measure them."""
    return captures.archive_digest(_table(spark, base_dir, "pages"))
