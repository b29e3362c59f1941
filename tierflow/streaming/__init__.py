"""Structured Streaming jobs over the result topic.

Sources are Kafka topics in production (``fmt='kafka'``) or folders of Parquet
topic records (``partition, offset, timestamp, ..., value``) read as file
streams. Every micro-batch output goes through ``foreachBatch`` to sinks keyed
by batch id, so a replayed batch replaces, never duplicates, what it wrote.
"""
