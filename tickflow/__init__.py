"""tickflow: exchange market-data jobs on Apache Spark.

The package turns raw exchange API payloads (tickers, trading pairs, order books
and one-minute candles) into typed raw tables, produces and decodes change-data
streams, computes windowed candle statistics and top-of-book quotes, and keeps
keyed serving tables current, in batch and as Structured Streaming queries.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code serves batch and streaming input.  Nothing here
starts a session or touches storage at import time.
"""

__version__ = "0.1.0"
