"""Parsing of decimal text as the exchange writes it.

Prices and quantities arrive as text such as ``"0.00000100"``.  A value counts
as a number when it is a plain decimal, optionally signed, with an optional
exponent and surrounding spaces (``"1E-8"``, ``"12.5e3"``, ``"-0.00000000"``).
Everything else - empty or blank text, ``"NaN"``, thousands separators, words -
is not a number and parses to null; no row ever fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction, exponent and surrounding spaces.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"

# Exact type of parsed measures: every raw value fits 20 integer and 8 fraction digits.
MEASURE_DECIMAL = "decimal(28,8)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(text: Column | str) -> Column:
    """True when ``text`` is a decimal number; null for null input."""
    return _col(text).rlike(NUMBER_PATTERN)


def parse_decimal(text: Column | str, dtype: str = MEASURE_DECIMAL) -> Column:
    """Exact decimal value of number text, null for anything that is not a number."""
    c = _col(text)
    return F.when(is_number_text(c), F.trim(c).try_cast(dtype))


def parse_float(text: Column | str) -> Column:
    """Nearest 32-bit float of number text, null for anything that is not a number."""
    c = _col(text)
    return F.when(is_number_text(c), F.trim(c).try_cast("float"))
