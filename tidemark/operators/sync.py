"""Sync runs: extract, conform, write one batch, then commit the mark.

A run reads its mark from the target (or the mark store), builds the delta with
the inclusive rule, writes it as one new ``_batch`` folder of the log and
reports the mark and the number of rows written.  The count is observed during
the write itself, so the source is read once and the reported count is exactly
what was written.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.incremental import delta_batch, marked_delta, month_reload, read_mark
from tidemark.operators.marks import commit_group_marks, commit_mark, committed_mark, group_marks, read_marks
from tidemark.sources.attempts import path_exists
from tidemark.sources.logstore import last_batch, next_batch, note_commit, noted_commit, read_batch, read_log, write_batch
from tidemark.spec import BATCH_COL, TableSpec, VISITS

log = logging.getLogger("tidemark.sync")


@dataclass
class SyncResult:
    """What one sync run did: marks before and after, its batch and rows written."""
    table: str
    mark_before: int
    batch: int
    rows_written: int
    mark_after: int


def write_observed(delta: DataFrame, root: str, batch: int, spec: TableSpec = VISITS,
                   max_rows_per_file: int | None = None) -> tuple[int, int | None]:
    """Write a batch; return (rows written, greatest version written).

    Both figures are read back from the written files (two columns of the new
    batch only), so the count is exactly what reached storage.  An empty delta
    writes nothing, unless it replaces an earlier attempt of the same batch.
    """
    if delta.isEmpty() and read_batch(delta.sparkSession, root, batch) is None:
        return 0, None
    path = write_batch(delta, root, batch, spec, max_rows_per_file)
    schema = T.StructType([f for f in delta.schema.fields if f.name != BATCH_COL])
    written = delta.sparkSession.read.schema(schema).parquet(path)
    row = written.agg(F.count(F.lit(1)).alias("rows"), F.max(spec.version).alias("top")).first()
    return int(row["rows"] or 0), (None if row["top"] is None else int(row["top"]))


def sync_once(src: DataFrame, log_df: DataFrame, sink_root: str, spec: TableSpec = VISITS,
              lookback_ms: int = 0, mark_store: str | None = None,
              max_rows_per_file: int | None = None) -> SyncResult:
    """One incremental run of ``src`` into the log stored at ``sink_root``.

    ``log_df`` is the log as it stands (its mark and last batch are read from
    it); ``None`` means an empty target, i.e. a full load as batch 1.  An empty delta writes no files.  With ``mark_store`` the new mark is
    committed after the data.
    """
    mark, batch = (0, 1) if log_df is None else read_mark(log_df, spec)
    batch = max(batch, last_batch(src.sparkSession, sink_root) + 1) if log_df is not None else batch
    if mark_store is not None:
        note_commit(src.sparkSession, sink_root, batch - 1)
    delta = delta_batch(src, mark, batch, spec, lookback_ms)
    rows, top = write_observed(delta, sink_root, batch, spec, max_rows_per_file)
    mark_after = max(mark, top or 0)
    log.info("sync %s: mark %d, batch %d, %d rows written", spec.name, mark, batch, rows)
    if mark_store is not None and rows > 0:
        commit_mark(src.sparkSession, mark_store, spec.name, mark_after, batch)
    if rows > 0 and noted_commit(src.sparkSession, sink_root) is not None:
        note_commit(src.sparkSession, sink_root, batch)
    return SyncResult(spec.name, mark, batch, rows, mark_after)


def batch_rows(spark: SparkSession, root: str, batch: int, spec: TableSpec = VISITS) -> DataFrame:
    """The rows of one written batch, read back in the log's column order."""
    df = read_batch(spark, root, batch)
    if df is None:
        return empty_log(spark, spec)
    cols = [F.col(f.name).cast(f.dataType) for f in spec.schema.fields]
    return df.select(*cols, F.lit(int(batch)).cast("bigint").alias(BATCH_COL))


def empty_log(spark: SparkSession, spec: TableSpec = VISITS) -> DataFrame:
    """An empty log frame with the spec's columns and ``_batch`` (built JVM-side)."""
    cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    return spark.range(0).select(*cols, F.lit(None).cast("bigint").alias(BATCH_COL))


def written_or_empty(spark: SparkSession, root: str, result: SyncResult, spec: TableSpec = VISITS) -> DataFrame:
    """The rows a sync run wrote, or an empty log frame when it wrote none."""
    if result.rows_written == 0:
        return empty_log(spark, spec)
    return batch_rows(spark, root, result.batch, spec)


def resume_once(src: DataFrame, log_root: str, mark_store: str, spec: TableSpec = VISITS,
                lookback_ms: int = 0) -> SyncResult:
    """A sync run that is safe after a stop between data write and mark commit.

    The committed mark W and batch B come from the mark store (exact table
    name).  Batches above B in the log are uncommitted: readers and upkeep leave
    them out, and this run's batch B + 1 replaces whatever an earlier attempt wrote.
    The new mark is committed only after the data is written, so a rerun
    after any stop yields the same rows exactly once.
    """
    spark = src.sparkSession
    mark, committed = committed_mark(read_marks(spark, mark_store), spec.name) if path_exists(spark, mark_store) \
        else (0, 0)
    batch = next_batch(spark, log_root, committed)
    note_commit(spark, log_root, committed)
    rows, top = write_observed(delta_batch(src, mark, batch, spec, lookback_ms), log_root, batch, spec)
    after = max(mark, top or 0)
    commit_mark(spark, mark_store, spec.name, after, batch)
    note_commit(spark, log_root, batch)
    log.info("resumed sync %s: mark %d, batch %d, %d rows written", spec.name, mark, batch, rows)
    return SyncResult(spec.name, mark, batch, rows, after)


def backfill_once(src: DataFrame, months: list[int] | None, log_root: str, mark_store: str,
                  spec: TableSpec = VISITS) -> SyncResult:
    """Reload creation months of the source as a committed batch that leaves the mark as it is.

    The next :func:`resume_once` starts from the same mark as without the
    backfill, so changes of other months that no run has copied yet are not
    skipped, and the reloaded rows stay.
    """
    spark = src.sparkSession
    mark, committed = committed_mark(read_marks(spark, mark_store), spec.name) if path_exists(spark, mark_store) \
        else (0, 0)
    batch = next_batch(spark, log_root, committed)
    note_commit(spark, log_root, committed)
    rows, _ = write_observed(month_reload(src, months, batch, spec), log_root, batch, spec)
    commit_mark(spark, mark_store, spec.name, mark, batch)
    note_commit(spark, log_root, batch)
    return SyncResult(spec.name, mark, batch, rows, mark)


def sync_groups(src: DataFrame, log_root: str, mark_store: str, batch: int, only: list[str] | None = None,
                spec: TableSpec = VISITS, group: str = "store_id") -> DataFrame:
    """Sync each group (or only those named) from its own kept mark; the rows written, read back.

    The groups' new marks are committed after the data, so one group's newer
    versions never hide changes of another, nor does a stopped run.
    """
    spark = src.sparkSession
    delta = marked_delta(src, group_marks(spark, mark_store, group), batch, only, spec, group)
    if write_observed(delta, log_root, batch, spec)[0] == 0:
        return empty_log(spark, spec)
    written = batch_rows(spark, log_root, batch, spec)
    commit_group_marks(written, mark_store, spec.version, group)
    return written


def feed_targets(src: DataFrame, targets: dict[str, DataFrame], spec: TableSpec = VISITS) -> tuple[int, int]:
    """Write one new batch to several targets, from one read of the source.

    ``targets`` maps each target's log folder to its log as it stands.  The
    delta starts at the lowest of their marks and gets a number above all their
    batches.  The first target is written from the source and the others from
    its files, so all hold the same rows even if the source changes meanwhile.
    Returns (batch, rows written).
    """
    marks = [read_mark(log_df, spec) for log_df in targets.values()]
    mark, batch = min(m for m, _ in marks), max(b for _, b in marks)
    first, *others = targets
    rows, _ = write_observed(delta_batch(src, mark, batch, spec), first, batch, spec)
    for root in others if rows else ():
        write_observed(batch_rows(src.sparkSession, first, batch, spec), root, batch, spec)
    return batch, rows


def committed_log(spark: SparkSession, log_root: str, mark_store: str, spec: TableSpec = VISITS) -> DataFrame:
    """The stored log without batches newer than the last committed one."""
    _, committed = committed_mark(read_marks(spark, mark_store), spec.name)
    return read_log(spark, log_root, spec, committed_batch=committed)
