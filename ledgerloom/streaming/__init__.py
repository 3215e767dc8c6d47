"""Structured Streaming jobs that keep a warehouse up to date. Late-arriving data is never dropped."""
