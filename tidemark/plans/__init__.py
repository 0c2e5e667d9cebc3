"""Jobs: each reads a dataset folder's tables and returns its result DataFrame.

Every job takes ``(spark, folder)`` where ``folder`` holds the Parquet tables
(``visits``, ``visit_log``, ``visit_changes``, ...).  Parameters a job needs
have defaults derived from the data, so a job can run on any dataset; the
library functions underneath take them explicitly.  Reference SQL for checking
a job with DuckDB lives in ``plans/sql/<job>.sql``.
"""

from __future__ import annotations

import importlib.resources


def reference_sql(name: str) -> str:
    """The DuckDB reference SQL of a job, over views named like the tables."""
    return importlib.resources.files("tidemark.plans").joinpath("sql", f"{name}.sql").read_text()
