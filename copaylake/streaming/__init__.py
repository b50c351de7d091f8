"""Structured Streaming jobs that process feed files as they arrive in input folders.

Rows can arrive weeks late and must still be included, so jobs can't drop them with a watermark, and a
state store would grow to the size of the feed. Instead, the jobs maintain Parquet tables, partitioned by
day or bucketed by key, and each micro-batch rewrites only the affected partitions. This also lets adaptive
query execution split skewed keys, which it can't do for stateful operators. Every write is either keyed
by batch ID or derived from writes that are, so replaying a batch is idempotent.
"""
