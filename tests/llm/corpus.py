"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    """``n`` invented words."""
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randrange(1, 7))) for _ in range(n))


def rows() -> list[tuple]:
    """Texts that are null, empty, blank, very long, repeated, or full of odd characters."""
    base = prose(1, 300)
    texts = [base, base, base.replace(" ", "\n", 3), base + " end", prose(2, 40), None, "", " \n\t ", "one", "one two",
             prose(3, 30_000), "x" * 200_000, "naïve café — 日本語 　 text with  spaces \r\n\x1c end",
             "It's <|endoftext|> here, isn't it?\n\nYes!!", "same line here\n" * 60, prose(4, 120) + " " + prose(4, 120)]
    return [(i, t, "en" if i % 3 else None, "hot" if i % 2 else None, len(t or "")) for i, t in enumerate(texts)]


def documents(spark: SparkSession, more: list[tuple] = ()) -> DataFrame:
    """The rows above in several partitions."""
    return spark.createDataFrame([*rows(), *more], SCHEMA).repartition(3)


def clashing(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with further columns that have the given names."""
    for name in names:
        docs = docs.selectExpr("*", f"'kept' AS `{name}`")
    return docs
