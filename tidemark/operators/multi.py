"""Syncing several source tables, each with its own key, version and mark.

A table's schema comes from its source; its version may be a derived column
(e.g. epoch milliseconds of a date).  Each table is synced independently:
its mark is read from the mark store, its delta appended to its own log, and
its mark committed after the write.  A failure is reported for that table and
the others continue.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from tidemark.functions.columns import epoch_ms_utc
from tidemark.operators.incremental import changed_predicate, conform
from tidemark.operators.marks import commit_mark, latest_mark_value
from tidemark.operators.sync import write_observed
from tidemark.spec import BATCH_COL, TableSpec

log = logging.getLogger("tidemark.sync")

REPORT_SCHEMA = "table_name string, mark_before bigint, rows_copied bigint, mark_after bigint, status string"


@dataclass(frozen=True)
class SourceTable:
    """A source to sync: how to read it, its key, and its version column.

    ``version_from`` names a timestamp or date column whose UTC epoch
    milliseconds become the version column ``version``.
    """

    name: str
    read: Callable[[], DataFrame]
    key: str
    version: str
    fallback: str | None = None
    version_from: str | None = None
    month_source: str | None = None


def _prepare(t: SourceTable) -> tuple[DataFrame, TableSpec]:
    src = t.read()
    if t.version_from:
        src = src.withColumn(t.version, epoch_ms_utc(t.version_from, src.schema[t.version_from].dataType))
    spec = TableSpec(name=t.name, key=t.key, version=t.version, schema=src.schema, fallback=t.fallback,
                     defaults={t.version: 0}, month_source=t.month_source or t.version)
    return src, spec


def sync_tables(spark: SparkSession, tables: list[SourceTable], marks: DataFrame, log_root: str,
                mark_store: str) -> DataFrame:
    """Sync every table; one report row per table with its marks, rows and status."""
    out = []
    for t in tables:
        mark = latest_mark_value(marks, t.name)
        try:
            src, spec = _prepare(t)
            batch = int((marks.where(F.col("table_name") == t.name).agg(F.max(BATCH_COL)).first()[0] or 0)) + 1
            delta = conform(src.where(changed_predicate(mark, spec)), spec)
            rows, top = write_observed(delta, posixpath.join(log_root, t.name), batch, spec)
            after = max(mark, top or 0)
            if rows:
                commit_mark(spark, mark_store, t.name, after, batch)
            out.append((t.name, mark, rows, after, "ok"))
        except Exception as exc:
            log.error("sync of %s failed: %s", t.name, exc)
            out.append((t.name, mark, 0, mark, "failed"))
    return spark.createDataFrame(out, REPORT_SCHEMA)

