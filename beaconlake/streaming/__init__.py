"""Structured Streaming jobs over folders of raw Parquet files.

Readings can arrive days late and must never be dropped, so watermarks cannot be used to evict
state. The jobs therefore keep state in partitioned tables rather than in executor memory, and each
micro-batch reads only the data it affects. Batches are applied idempotently, which together with
the stream's checkpoint gives exactly-once output.
"""
