"""Sinks: run-partitioned raw tables and keyed serving tables."""
