"""Sync jobs: full and incremental loads, resumes, backfills and variants.

The dataset's ``visit_log`` is the target as it stands; each job writes its new
batch into a fresh log folder under the shared root and returns the rows it
wrote, read back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import incremental as inc
from tidemark.operators.marks import commit_group_marks, committed_mark, read_marks
from tidemark.functions.columns import epoch_ms_utc
from tidemark.operators.multi import SourceTable, sync_tables
from tidemark.operators.quality import constraint_violations as check_constraints
from tidemark.operators.quality import month_checksums
from tidemark.operators.sync import batch_rows, empty_log, feed_targets, resume_once, sync_groups, sync_once, write_observed, written_or_empty
from tidemark.operators.together import Dependency, read_together, sync_together
from tidemark.plans.common import max_of, visit_log, visits
from tidemark.session import fresh_path
from tidemark.sources.logstore import read_log, write_base
from tidemark.sources.ranges import range_scan
from tidemark.sources.tables import read_table
from tidemark.spec import BATCH_COL, VISITS, VISITS_NOT_NULL

log = logging.getLogger("tidemark.jobs")


def full_load_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Initial load: every eligible source visit into an empty log as batch 1."""
    root = fresh_path(spark, "visit_log")
    result = sync_once(visits(spark, folder), None, root)
    log.info("full load wrote %d rows", result.rows_written)
    return written_or_empty(spark, root, result)


def incremental_visit_sync(spark: SparkSession, folder: str) -> DataFrame:
    """One incremental run against the dataset's log; returns the new batch."""
    root = fresh_path(spark, "visit_log")
    result = sync_once(visits(spark, folder), visit_log(spark, folder), root)
    return written_or_empty(spark, root, result)


def changed_since_lookback(spark: SparkSession, folder: str, lookback_ms: int = 60_000) -> DataFrame:
    """The delta since the log's mark lowered by a safety buffer (not written)."""
    mark, _ = inc.read_mark(visit_log(spark, folder))
    return inc.conform(inc.changed_since(visits(spark, folder), mark, lookback_ms=lookback_ms))


def conform_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Source visits in the target's columns, types and defaults."""
    return inc.conform(visits(spark, folder))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NOT NULL and primary-key violations of the source, one row per check."""
    return check_constraints(visits(spark, folder), VISITS_NOT_NULL, "id")


def chunked_append(spark: SparkSession, folder: str, max_rows: int = 100_000) -> DataFrame:
    """An incremental run written in files of at most ``max_rows`` rows each."""
    root = fresh_path(spark, "visit_log")
    result = sync_once(visits(spark, folder), visit_log(spark, folder), root, max_rows_per_file=max_rows)
    return written_or_empty(spark, root, result)


def backfill_months(spark: SparkSession, folder: str, months: list[int] | None = None) -> DataFrame:
    """Reload chosen creation months of the source as one new batch, ignoring the mark."""
    lg = visit_log(spark, folder)
    _, batch = inc.read_mark(lg)
    root = fresh_path(spark, "visit_log")
    rows, _ = write_observed(inc.month_reload(visits(spark, folder), months, batch), root, batch)
    return batch_rows(spark, root, batch) if rows else empty_log(spark)


def busiest_stores(src: DataFrame, k: int = 3) -> list[str]:
    """Default store subset: the ``k`` stores with the most source visits."""
    rows = src.groupBy("store_id").count().orderBy(F.desc("count"), "store_id").limit(k).collect()
    return [r["store_id"] for r in rows]


def sync_store_subset(spark: SparkSession, folder: str, stores: list[str] | None = None) -> DataFrame:
    """Sync only chosen stores, each against its own mark (default: the three busiest)."""
    src, lg = visits(spark, folder), visit_log(spark, folder)
    stores = stores if stores is not None else busiest_stores(src)
    _, batch = inc.read_mark(lg)
    marks = fresh_path(spark, "store_marks")
    commit_group_marks(lg.where(F.col("store_id").isin(stores)), marks)
    return sync_groups(src, fresh_path(spark, "visit_log"), marks, batch, stores)


def dual_write_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Feed an old and a new target from one source read, then validate both.

    Both targets start as the dataset's log; the delta starts at the lower of
    their marks.
    """
    lg = visit_log(spark, folder)
    old_root, new_root = fresh_path(spark, "old_target"), fresh_path(spark, "new_target")
    batch, rows = feed_targets(visits(spark, folder), {old_root: lg, new_root: lg})
    if rows == 0:
        return empty_log(spark)
    a = month_checksums(batch_rows(spark, old_root, batch), VISITS.log_columns)
    b = month_checksums(batch_rows(spark, new_root, batch), VISITS.log_columns)
    diff = a.join(b, "created_month", "full_outer").where(
        ~(a["rows"].eqNullSafe(b["rows"])) | ~(a["checksum"].eqNullSafe(b["checksum"])))
    if diff.limit(1).count():
        raise RuntimeError("dual write: targets differ after the write")
    return batch_rows(spark, new_root, batch)


def resume_visit_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Resume after a stop between data write and mark commit.

    The dataset's mark store says which run was committed last.  The stored log
    keeps the batches up to that one and discards newer ones; the new run
    (committed batch + 1) is written so that a rerun replaces it, and its mark
    is committed after the data, into a copy of the mark store.
    """
    store = fresh_path(spark, "sync_marks")
    read_table(spark, folder, "sync_marks").write.parquet(store)
    root = fresh_path(spark, "visit_log")
    _, committed = committed_mark(read_marks(spark, store), VISITS.name)
    write_base(visit_log(spark, folder).where(F.col(BATCH_COL) <= committed), root, committed)
    result = resume_once(visits(spark, folder), root, store)
    return written_or_empty(spark, root, result)


def apply_bulk_update(spark: SparkSession, folder: str, as_of_ms: int | None = None) -> DataFrame:
    """Mark lapsed source visits expired with a new version (default time: latest creation)."""
    src = visits(spark, folder)
    t = as_of_ms if as_of_ms is not None else max_of(src, "created_at")
    return inc.expire_lapsed(src, t)


def evolve_log_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Sync a source that gained columns; the log adopts them, older rows read NULL.

    The log is stored under a spec that has the new columns; later syncs under
    that spec write them, and files from before read NULL for them.
    """
    src, lg = visits(spark, folder), visit_log(spark, folder)
    added = inc.new_columns(src, lg)
    wide = VISITS.widened([src.schema[c] for c in added])
    root = fresh_path(spark, "visit_log")
    write_base(lg, root, inc.read_mark(lg)[1] - 1)
    sync_once(src, lg, root, wide)
    return read_log(spark, root, wide).select(*lg.columns, *added)


def parallel_range_extract(spark: SparkSession, folder: str, column: str = "created_at", ranges: int = 8,
                           lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Read the source in parallel ranges of a numeric column, losing no row.

    Each range is its own pushed-down scan; rows below ``lo``, at or above
    ``hi`` and NULL go to the first and last ranges, like a partitioned JDBC
    read.  Default bounds are the column's quartiles of its span.
    """
    src = visits(spark, folder)
    if lo is None or hi is None:
        r = src.agg(F.min(column), F.max(column)).first()
        span = (r[1] - r[0]) if r[0] is not None else 0
        lo = lo if lo is not None else r[0] + span // 4 if r[0] is not None else 0
        hi = hi if hi is not None else r[1] - span // 4 if r[1] is not None else 1
    return range_scan(src, column, int(lo), int(hi), ranges)


def sync_many_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Sync visits and orders, each with its own key, version and mark.

    visits: key ``id``, version ``updated_at`` with the ``created_at``
    fallback.  orders: key ``o_orderkey``, version = UTC epoch ms of
    ``o_orderdate``.  Marks come from the dataset's mark store.
    """
    tables = [
        SourceTable("visits", lambda: visits(spark, folder), key="id", version="updated_at",
                    fallback="created_at", month_source="created_at"),
        SourceTable("orders", lambda: read_table(spark, folder, "orders"), key="o_orderkey",
                    version="o_version_ms", version_from="o_orderdate"),
    ]
    marks = read_table(spark, folder, "sync_marks")
    return sync_tables(spark, tables, marks, fresh_path(spark, "logs"), fresh_path(spark, "sync_marks"))


def store_subset_marks(spark: SparkSession, folder: str, stores: list[str] | None = None) -> DataFrame:
    """Per chosen store: its own mark before a subset sync, rows copied and mark after.

    The same stores and rule as ``sync_store_subset`` (default: the three
    busiest source stores); nothing is written.
    """
    src, lg = visits(spark, folder), visit_log(spark, folder)
    stores = stores if stores is not None else busiest_stores(src)
    marks = inc.store_marks(lg, stores)
    rows = src.where(F.col("store_id").isin(stores)).join(marks, "store_id")
    copied = rows.where(inc.changed_predicate(F.col("_mark"))).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows_copied"), F.max(F.coalesce("updated_at", F.lit(0))).alias("_top"))
    j = marks.join(copied, "store_id", "left")
    return j.select(
        "store_id", F.col("_mark").alias("mark_before"),
        F.coalesce("rows_copied", F.lit(0)).cast("bigint").alias("rows_copied"),
        F.greatest(F.col("_mark"), F.coalesce("_top", F.lit(0))).cast("bigint").alias("mark_after"),
    )


ORDERS = Dependency("orders", key="o_orderkey", version="version", child_key="l_orderkey")


def sync_orders_with_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sync orders together with their lines up to one cut-off; per copied order its lines and their total price."""
    orders, kept = read_table(spark, folder, "orders"), read_table(spark, folder, "sync_marks")
    orders = orders.withColumn("version", epoch_ms_utc("o_orderdate", orders.schema["o_orderdate"].dataType))
    row = kept.where(F.col("table_name") == ORDERS.name).orderBy(F.desc_nulls_last("updated_at"), F.desc("watermark")).first()
    batch = (kept.where(F.col("table_name") == ORDERS.name).agg(F.max(BATCH_COL)).first()[0] or 0) + 1
    root, marks = fresh_path(spark, "orders_with_lines"), fresh_path(spark, "sync_marks")
    sync_together(orders, read_table(spark, folder, "lineitem"), ORDERS, row["watermark"] if row else 0, batch, root, marks)
    copied, lines = read_together(spark, root, batch)
    sums = lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("l_extendedprice").cast("double").alias("total_price"))
    return copied.select("o_orderkey", "version").join(sums, "o_orderkey", "left").select(
        F.col("o_orderkey").cast("bigint"), "version", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "total_price")
