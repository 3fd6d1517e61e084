"""Streaming jobs that update tables as record files and releases arrive."""
