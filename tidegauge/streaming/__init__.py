"""Structured Streaming jobs that keep warehouse tables up to date.

Data may arrive days late and must still be counted, so none of these jobs drops late rows with a
watermark. Without one, Spark's state store would grow unbounded, so state is kept in partitioned
tables instead, and each micro-batch reads only the partitions it needs.

Every ``start_*`` function returns the running query. A restarted query resumes from its checkpoint in
the warehouse, and micro-batch writes are idempotent.
"""
