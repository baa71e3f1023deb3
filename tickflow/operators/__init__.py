"""Batch and streaming transforms, each a ``DataFrame -> DataFrame`` function."""
