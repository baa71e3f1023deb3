"""Event-time helpers: epoch milliseconds to instants and window bounds."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_MS = {
    "millisecond": 1, "second": 1_000, "minute": 60_000, "hour": 3_600_000,
    "day": 86_400_000, "week": 604_800_000,
}


def event_time(epoch_ms: Column | str = "open_time") -> Column:
    """The instant ``epoch_ms`` milliseconds after 1970-01-01 00:00 UTC.

    The result is a ``TIMESTAMP`` (an instant), exact to the millisecond and
    independent of the session time zone.
    """
    c = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    return F.timestamp_millis(c)


def duration_ms(duration: str) -> int:
    """Milliseconds in a fixed duration such as ``"1 minute"`` or ``"2 hours"``.

    Calendar units (months, years) have no fixed length and are rejected.
    """
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+?)s?\s*", duration)
    if not m or m.group(2).lower() not in _UNIT_MS:
        raise ValueError(f"not a fixed duration: {duration!r}")
    return int(m.group(1)) * _UNIT_MS[m.group(2).lower()]


def window_start_ms(epoch_ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned, half-open window of ``size_ms`` holding ``epoch_ms``."""
    c = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    return c - F.pmod(c, F.lit(size_ms))
