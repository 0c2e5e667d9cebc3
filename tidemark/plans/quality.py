"""Reconciliation and data-quality jobs between the source and the replica."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import quality as q
from tidemark.operators.incremental import read_mark
from tidemark.operators.quality import reconcile_months
from tidemark.operators.state import latest_state
from tidemark.plans.common import current, max_of, visit_log, visits
from tidemark.session import fresh_path
from tidemark.sources.tables import read_table

log = logging.getLogger("tidemark.jobs")

# Source catalog type names mapped to Spark types.
SOURCE_TYPES = {
    "text": "string",
    "character varying": "string",
    "varchar": "string",
    "character": "string",
    "char": "string",
    "integer": "int",
    "int": "int",
    "bigint": "bigint",
    "smallint": "smallint",
    "double precision": "double",
}


def reconcile_hard_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Replicated visits whose id no longer exists in the source."""
    return q.orphans(current(spark, folder, ["is_deleted", "store_id"]), visits(spark, folder)).select(
        "id", "updated_at", "is_deleted", "store_id")


def apply_delete_log(spark: SparkSession, folder: str) -> DataFrame:
    """Current state with hard deletes from the delete log applied at query time."""
    return q.apply_delete_log(current(spark, folder), read_table(spark, folder, "visit_deletes"))


def compare_source_target(spark: SparkSession, folder: str, verify_checksums: bool = True) -> DataFrame:
    """Per creation month: row counts, missing and extra versions, and whether in sync.

    One full outer join of the source with the current state by id
    does all the matching; each row carries a checksum of the shared columns,
    so per-month checksums come out of the same aggregate and are compared on
    the small per-month result.
    """
    src, lg = visits(spark, folder), visit_log(spark, folder)
    months = reconcile_months(src, latest_state(lg), [c for c in src.columns if c in lg.columns])
    if verify_checksums:
        path = fresh_path(spark, "months")
        months.write.parquet(path)
        months = spark.read.parquet(path)
        differing = [r["created_month"] for r in months.where(~F.col("checksums_equal")).select("created_month").collect()]
        if differing:
            log.warning("months whose shared-column checksums differ: %s", sorted(differing))
    return months.drop("checksums_equal")


def freshness_check(spark: SparkSession, folder: str, now_ms: int | None = None,
                    max_lag_ms: int = 3_600_000) -> DataFrame:
    """Alert when nothing new reached the replica for longer than ``max_lag_ms``.

    ``now_ms`` defaults to the latest creation time in the log, so the check
    is reproducible on a dataset; production callers pass the wall clock.
    """
    lg = visit_log(spark, folder)
    now = max_of(lg, "created_at") if now_ms is None else now_ms
    now_c = F.lit(int(now or 0)).cast("bigint")
    agg = lg.agg(F.max("updated_at").alias("newest_version"))
    lag = now_c - F.col("newest_version")
    return agg.select(
        "newest_version",
        lag.alias("lag_ms"),
        F.coalesce(lag > F.lit(int(max_lag_ms)), F.lit(True)).alias("stale"),
        F.coalesce(F.col("newest_version") > now_c, F.lit(False)).alias("future"),
    )


def missed_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Source visits the replica lacks or holds in an older version."""
    lg = visit_log(spark, folder)
    mark, _ = read_mark(lg)
    src = visits(spark, folder).select("id", F.col("updated_at").alias("source_version"))
    cur = current(spark, folder, []).select("id", F.col("updated_at").alias("target_version"))
    s = F.coalesce(F.col("source_version"), F.lit(0))
    j = src.join(cur, "id", "left")
    return j.where(F.col("target_version").isNull() | (F.col("target_version") < s)).select(
        "id", "source_version", "target_version",
        F.when(F.col("target_version").isNull(), F.lit("absent")).otherwise(F.lit("stale")).alias("reason"),
        (s < F.lit(mark)).alias("below_mark"),
    )


def future_versions(spark: SparkSession, folder: str, now_ms: int | None = None) -> DataFrame:
    """Rows of the source or the log whose version lies after ``now_ms``.

    ``now_ms`` defaults to the latest creation time in the source.
    """
    src, lg = visits(spark, folder), visit_log(spark, folder)
    now = max_of(src, "created_at") if now_ms is None else now_ms
    t = F.lit(int(now or 0)).cast("bigint")
    a = src.where(F.col("updated_at") > t).select(F.lit("visits").alias("table_name"), "id", "updated_at", "created_at")
    b = lg.where(F.col("updated_at") > t).select(F.lit("visit_log").alias("table_name"), "id", "updated_at", "created_at")
    return a.unionByName(b)


def null_version_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Source visits without a version, and whether the replica holds their id."""
    src = visits(spark, folder).where(F.col("updated_at").isNull())
    # Log ids are first reduced to those of version-less source rows, so only
    # matching ids are deduplicated.
    hits = (visit_log(spark, folder).select("id").join(src.select("id"), "id", "left_semi")
            .distinct().withColumn("in_log", F.lit(True)))
    j = src.join(hits, "id", "left")
    return j.select("id", "created_at", F.col("created_at").isNull().alias("both_null"),
                    F.coalesce("in_log", F.lit(False)).alias("in_log"))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Columns added, missing or retyped between the source catalog and the log."""
    cat = read_table(spark, folder, "source_columns").where(F.col("table_name") == "visits")
    mapping = F.create_map(*[x for k, v in SOURCE_TYPES.items() for x in (F.lit(k), F.lit(v))])
    base = F.lower(F.trim(F.regexp_replace("data_type", r"\(.*\)", "")))
    src = cat.select("column_name", F.coalesce(mapping[base], base).alias("source_type")).distinct()
    log_schema = visit_log(spark, folder).schema
    tgt_rows = [(f.name, f.dataType.simpleString()) for f in log_schema.fields if f.name != "_batch"]
    tgt = spark.createDataFrame(tgt_rows, "column_name string, target_type string")
    j = src.join(tgt, "column_name", "full_outer")
    status = (F.when(F.col("target_type").isNull(), F.lit("added"))
              .when(F.col("source_type").isNull(), F.lit("missing"))
              .when(F.col("source_type") != F.col("target_type"), F.lit("type_changed"))
              .otherwise(F.lit("same")))
    return j.select("column_name", "source_type", "target_type", status.alias("status"))


def phone_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Source visits whose phone number is not ten ASCII digits starting 05."""
    return q.phone_audit(visits(spark, folder))



def store_replication_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: newest source version, newest replicated version and the gap.

    Source versions count with NULL as 0, as they would be stored.  A store
    the replica has never seen has a NULL replica version.
    """
    src = visits(spark, folder).groupBy("store_id").agg(
        F.max(F.coalesce("updated_at", F.lit(0))).alias("source_version"))
    rep = visit_log(spark, folder).groupBy("store_id").agg(F.max("updated_at").alias("replica_version"))
    j = src.join(rep, "store_id", "full_outer")
    return j.select("store_id", "source_version", "replica_version",
                    (F.col("source_version") - F.col("replica_version")).alias("lag_ms"))
