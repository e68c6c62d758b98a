"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job takes a streaming DataFrame and a ``StreamOutput``, and returns the queries it started.
The stored results are independent of micro-batch boundaries and restarts.
"""
