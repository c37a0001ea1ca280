"""Spark-native analytics for LLM gateway usage logs.

The package turns the gateway's raw JSONL spend logs into a typed clean request
table partitioned by ingest day, and computes usage reports (cost, tokens,
models, client sources, sessions, users, cache hits, latency) over it.  Every
operator is a function from DataFrame to DataFrame built from Spark SQL
expressions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
