"""Per-minute candle statistics as a stream with a clock for each symbol.

A single watermark closes the windows of all symbols when one of them runs ahead, and
drops the history of the others as late.  Here each symbol has a clock of its own, the
highest ``open_time`` seen for it.  A row is late if its window ended at least ``delay``
before the clock that earlier rows had set, and a window closes when the clock gets that
far.  Clocks and open windows are the state of the stream and are kept in its checkpoint.

Only the order of rows counts, not how they are cut into micro-batches.  No more windows
than fit into the delay are open for a symbol, so its state stays small.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickflow.functions import duration_ms, is_valid_symbol, window_start_ms
from tickflow.operators.candles import PARTS_DDL, PRICE_UNITS, with_measures
from tickflow.session import ship_package

# One row for each closed window; rows without a window count late rows of a micro-batch.
CLOSED_DDL = f"symbol string, window_ms long, late_rows long, {PARTS_DDL}"
_DIGITS = 10 ** 38

# An open window: number, sum and sum of squares of its prices in units of 1e-8, number and
# sum of its volumes, highest high and lowest low.
_EMPTY = [0, 0, 0, 0, 0, None, None]


def _add(windows: dict[int, list], rows: pd.DataFrame) -> None:
    """Add each row to its window."""
    columns = (rows[c].tolist() for c in ("window_ms", "price", "trade_volume", "price_high", "price_low"))
    for start, price, volume, high, low in zip(*columns):
        window = windows.setdefault(start, list(_EMPTY))
        if price is not None:
            price = int(price)
            window[0] += 1
            window[1] += price
            window[2] += price * price
        if volume is not None:
            window[3] += 1
            window[4] += int(volume)
        if high is not None:
            window[5] = int(high) if window[5] is None else max(window[5], int(high))
        if low is not None:
            window[6] = int(low) if window[6] is None else min(window[6], int(low))


def _parts(window: list) -> tuple:
    """A window in the columns of ``PARTS_DDL``."""
    n, total, squares, n_volumes, volume, high, low = window
    money = lambda units: None if units is None else Decimal(units).scaleb(-8)
    deviation = None
    if squares >= _DIGITS and n > 1:
        deviation = (max(n * squares - total * total, 0) / (n * (n - 1))) ** 0.5 / PRICE_UNITS
    return (money(total) if n else None, n, Decimal(total) if n else None, Decimal(squares) if n and squares < _DIGITS else None,
            n, money(volume) if n_volumes else None, deviation, money(high), money(low))


def _advance(size: int, delay: int):
    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        clock, text = state.get if state.exists else (None, "{}")
        windows = {int(k): v for k, v in json.loads(text).items()}
        rows = pd.concat(list(frames)).sort_values("seq", kind="stable")
        times = rows["open_time"].to_numpy(np.int64)
        start = times[0] if clock is None else clock
        clocks = np.maximum.accumulate(np.r_[start, times])
        late = rows["window_ms"].to_numpy(np.int64) + size <= clocks[:-1] - delay
        _add(windows, rows[~late])
        clock = int(clocks[-1])
        closed = sorted(w for w in windows if w + size <= clock - delay)
        out = [(key[0], w, None, *_parts(windows.pop(w))) for w in closed]
        if late.any():
            out.append((key[0], None, int(late.sum()), *(None,) * 9))
        state.update((clock, json.dumps(windows)))
        names = [c.split()[0] for c in CLOSED_DDL.replace("38,", "").replace("28,", "").split(", ")]
        kinds = {"window_ms": "Int64", "late_rows": "Int64", "_n_price": "Int64", "_n_squares": "Int64", "_stddev": "Float64"}
        yield pd.DataFrame(out, columns=names).astype(kinds)
    return run


def symbol_clock_windows(candles: DataFrame, window: str = "1 minute", delay: str = "2 minutes") -> DataFrame:
    """Windows that each symbol's own clock closes, and counts of its late rows: see ``CLOSED_DDL``.

    ``candles`` is a stream whose micro-batches come in the order of ``seq``.
    """
    ship_package(candles.sparkSession)
    size = duration_ms(window)
    units = {c: (F.col(c) * F.lit(PRICE_UNITS)).cast("decimal(38,0)") for c in ("price", "price_high", "price_low", "trade_volume")}
    rows = with_measures(candles.filter(is_valid_symbol("symbol"))).withColumns(units).select(
        "symbol", "seq", "open_time", window_start_ms("open_time", size).alias("window_ms"), *units)
    return rows.groupBy("symbol").applyInPandasWithState(
        _advance(size, duration_ms(delay)), CLOSED_DDL, "clock long, windows string", "append", GroupStateTimeout.NoTimeout)
