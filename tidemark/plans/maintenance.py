"""Storage upkeep jobs: month layout, compaction, retention, reclustering, purges.

Each job writes a new table under the shared root and leaves its input alone;
the result returned is the new table read back from storage.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import DAY_MS, month_key
from tidemark.operators.layout import opened_share, write_clustered
from tidemark.operators.maintenance import scan_range
from tidemark.operators.quality import kept_in_source
from tidemark.operators.state import latest_state
from tidemark.plans.common import max_of, visit_log, visits
from tidemark.session import fresh_path
from tidemark.sources.attempts import remove_own
from tidemark.sources.logstore import last_batch, read_log, read_month_partitioned, write_base, write_month_partitioned as write_by_month
from tidemark.spec import BATCH_COL, VISITS

log = logging.getLogger("tidemark.jobs")
LOG_COLUMNS = VISITS.log_columns


def month_store(spark: SparkSession, df: DataFrame, label: str) -> str:
    """Write rows month-partitioned and key-sorted to a new folder; return its path."""
    path = fresh_path(spark, label)
    write_by_month(df, path)
    return path


def write_month_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """The log written month-partitioned and sorted by id, read back with its month."""
    path = month_store(spark, visit_log(spark, folder), "visit_log_by_month")
    return read_month_partitioned(spark, path, LOG_COLUMNS)


def compact_visit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Keep only each id's winning version, written to a new month-partitioned table."""
    path = month_store(spark, latest_state(visit_log(spark, folder)), "visit_log_compacted")
    return spark.read.parquet(path).select(*LOG_COLUMNS)


def month_of_ms(ms: int) -> int:
    """UTC ``YYYYMM`` of an epoch-ms value, computed on the driver for a parameter."""
    d = dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)
    return d.year * 100 + d.month


def default_min_month(log: DataFrame) -> int:
    """Default retention: keep the months of the last 90 days of creation times."""
    return month_of_ms((max_of(log, "created_at") or 0) - 90 * DAY_MS)


def retain_months(spark: SparkSession, folder: str, min_month: int | None = None) -> DataFrame:
    """Drop month partitions older than ``min_month`` from a month-partitioned log.

    The kept months are written once, as the new month-partitioned table.
    """
    lg = visit_log(spark, folder)
    min_month = default_min_month(lg) if min_month is None else min_month
    out = month_store(spark, lg.where(month_key("created_at") >= F.lit(int(min_month))), "visit_log_retained")
    return spark.read.schema(lg.schema).parquet(out).select(*LOG_COLUMNS)


def recluster_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the log ordered by store, then creation time; content unchanged.

    Range partitioning on (store_id, created_at) splits a hot store across
    many files instead of one task.
    """
    path = fresh_path(spark, "visit_log_by_store")
    (visit_log(spark, folder).repartitionByRange("store_id", "created_at")
     .sortWithinPartitions("store_id", "created_at").write.parquet(path))
    return spark.read.parquet(path).select(*LOG_COLUMNS)


def default_range(log: DataFrame) -> tuple[int, int]:
    """Default scan range, for each bound that is not given: the 30 days before the latest creation time."""
    hi = max_of(log, "created_at") or 0
    return hi - 30 * DAY_MS, hi


def scan_month_range(spark: SparkSession, folder: str, lo_ms: int | None = None, hi_ms: int | None = None) -> DataFrame:
    """Stored versions created in [lo_ms, hi_ms), reading only the months it touches.

    The dataset's log is one flat table, so it is first laid out by month as
    the sync jobs store it; on a stored log, ``scan_range`` applies directly.
    """
    lg = visit_log(spark, folder)
    if lo_ms is None or hi_ms is None:
        lo, hi = default_range(lg)
        lo_ms, hi_ms = (lo if lo_ms is None else lo_ms), (hi if hi_ms is None else hi_ms)
    laid_out = month_store(spark, lg, "visit_log_by_month")
    return scan_range(spark.read.parquet(laid_out), lo_ms, hi_ms).select(*LOG_COLUMNS)


def purge_hard_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from the replica every visit whose id left the source.

    All stored versions of purged ids are dropped (a semi join of the log on
    the source keys); the purged log is written anew and its current state
    returned.
    """
    lg, src = visit_log(spark, folder), visits(spark, folder)
    kept = kept_in_source(lg, src)
    path = month_store(spark, kept, "visit_log_purged")
    purged_log = spark.read.parquet(path).select(*LOG_COLUMNS)
    before, after = (df.agg(F.count_distinct("id")).first()[0] for df in (lg, purged_log))
    purged = before - after
    log.info("purged %d ids hard-deleted at the source", purged)
    return latest_state(purged_log)


def cluster_log_for_lookups(spark: SparkSession, folder: str, files: int = 256) -> DataFrame:
    """Rewrite the log so that lookups by store, customer or creation day each open a small share of its files.

    The share is measured for some stores, customers and days, and logged.  It
    falls with the number of files, so a large log needs a file per gigabyte or so.
    """
    path, columns = fresh_path(spark, "visit_log_clustered"), ["store_id", "customer_id", "created_at"]
    bounds = write_clustered(visit_log(spark, folder), path, columns, files)
    out = spark.read.parquet(path).select(*LOG_COLUMNS)
    looked_up = {c: [(v, v + DAY_MS if c == "created_at" else v) for v in cuts[::4]] for c, cuts in bounds.items()}
    for column, share in opened_share(out, looked_up).items():
        log.info("a lookup by %s opens %.0f%% of the files", column, 100 * share)
    return out


def expire_history(spark: SparkSession, root: str, oldest: int, superseded: list[str]) -> None:
    """Keep of each id one version up to run ``oldest`` and all later ones, then free the storage of the rest.

    The kept rows are stored as a new base before anything is removed, and
    readers take the newest finished base, so the log stays readable if this
    stops midway.  ``superseded`` are folders that the caller wrote in this run.
    """
    lg = read_log(spark, root)
    kept = lg.where(F.col(BATCH_COL) > oldest).union(latest_state(lg.where(F.col(BATCH_COL) <= oldest)).select(lg.columns))
    write_base(kept, root, last_batch(spark, root))
    for path in superseded:
        remove_own(spark, path)


def expire_log_history(spark: SparkSession, folder: str, oldest: int = 289) -> DataFrame:
    """Free the storage of versions that no reader needs, keeping time travel to every run from ``oldest`` on."""
    lg, root = visit_log(spark, folder), fresh_path(spark, "visit_log")
    stored = write_base(lg, root, max_of(lg, BATCH_COL) or 0)
    expire_history(spark, root, oldest, [stored])
    return read_log(spark, root)
