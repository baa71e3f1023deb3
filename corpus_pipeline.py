"""Clean and pack a corpus: one stage after the other over ``documents``.

Every stage takes (spark, docs, base_dir) and works on all rows the one before it kept.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.llm import contamination, jobs, near_duplicates, packing, repetition, toxicity
from tickflow.llm.tokens import tokenizer_path
from tickflow.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the toxicity chain, fitted on the labelled ones, finds toxic."""
    return toxicity.drop_toxic(docs, jobs.toxicity_chain(spark, docs, base_dir), jobs.TOXICITY_CHAIN)


def drop_repetitive(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat their own passages too much."""
    return repetition.drop_repetitive(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that benchmark passages cover to a notable share."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens; one row for each piece with its ids and place."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("repetition", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows are stored before the next one reads them."""
    root = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
