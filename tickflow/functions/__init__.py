"""Column functions: symbol checks, number parsing, book levels and event time."""
from tickflow.functions.numbers import is_number_text, parse_decimal, parse_float
from tickflow.functions.symbols import is_valid_symbol
from tickflow.functions.times import duration_ms, event_time, window_start_ms

__all__ = [
    "duration_ms", "event_time", "is_number_text",
    "is_valid_symbol",
    "parse_decimal", "parse_float", "window_start_ms",
]
