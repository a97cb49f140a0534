"""Stablecoin bridge flows, briefings and attestations on Apache Spark.

Package layers, from lowest to highest:

- ``functions``: column expressions (local dates, exact amounts, strict JSON, Keccak, ABI).
- ``sources``: readers with explicit schemas, and the Parquet tables that the jobs maintain.
- ``operators`` and ``models``: DataFrame-to-DataFrame transformations.
- ``jobs`` and ``streaming``: restartable batch and streaming jobs that keep a warehouse up to date.
- ``plans``: predefined queries over a directory of input tables.

The optional ``llm`` package prepares training corpora. It depends on these layers, but none of them depends on it.
"""
