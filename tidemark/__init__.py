"""tidemark: incremental table replication and current-state analytics on Spark.

A source table is copied into an append-only version log by high-water mark;
the log is resolved to the latest version of every key, and reports,
reconciliation checks, compaction, backfills and change-stream replication run
on top of it.  Every operator is a DataFrame -> DataFrame function driven by a
:class:`tidemark.spec.TableSpec`; I/O happens at the edges (``sources``).
"""

__version__ = "0.1.0"
