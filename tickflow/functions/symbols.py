"""Symbol predicates shared by every dataset."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_symbol(symbol: Column | str = "symbol") -> Column:
    """True when the symbol is not null and not empty after trimming spaces.

    Only the space character is trimmed (a tab-only symbol is content), and the
    symbol itself is never rewritten, so ``" AAA"`` and ``"AAA"`` stay distinct.
    A null symbol yields false, never null, so the predicate is safe in filters
    and in ``when`` branches alike; the explicit null test also lets Spark push
    ``IsNotNull(symbol)`` into the Parquet scan.
    """
    c = F.col(symbol) if isinstance(symbol, str) else symbol
    return c.isNotNull() & F.coalesce(F.trim(c) != F.lit(""), F.lit(False))
