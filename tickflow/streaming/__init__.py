"""Structured Streaming jobs: replay logs, windowed statistics and keyed serving streams."""
