"""Current-state jobs: resolution, verification reports and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import reports
from tidemark.operators.incremental import high_water_mark as hwm
from tidemark.operators.state import current_where, latest_state
from tidemark.operators.verification import print_reports
from tidemark.plans.common import current, live, visit_log, visits
from tidemark.functions import month_key


def current_visits(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every visit (soft-deleted and fraud rows kept)."""
    return current(spark, folder)


def live_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Current state without soft-deleted visits (filtered after resolution)."""
    return live(spark, folder)


def current_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored versions, current rows and exact distinct ids of the replica."""
    log = visit_log(spark, folder)
    return reports.log_counts(log, latest_state(log, columns=[]))


def points_by_phone_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 phone numbers by total current points, with visit counts."""
    return reports.points_by_phone(current(spark, folder, ["phone_number", "points"]), 10)


def duplicate_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Ids stored more than once in the raw log, most copies first."""
    return reports.duplicate_versions(visit_log(spark, folder))


def earliest_visits(spark: SparkSession, folder: str) -> DataFrame:
    """The ten earliest-created current visits."""
    return reports.earliest_visits(current(spark, folder, reports.EARLIEST_COLUMNS), 10)


def busiest_phone(cur: DataFrame) -> str | None:
    """Default lookup phone: the non-NULL number with the most current visits."""
    row = (cur.where(F.col("phone_number").isNotNull()).groupBy("phone_number").count()
           .orderBy(F.desc("count"), F.asc("phone_number")).first())
    return None if row is None else row["phone_number"]


def recent_visits_by_phone(spark: SparkSession, folder: str, phone: str | None = None) -> DataFrame:
    """A customer's three most recently updated current visits, by phone number."""
    log = visit_log(spark, folder)
    if phone is None:
        phone = busiest_phone(current(spark, folder, ["phone_number"]))
    matching = current_where(log, F.col("phone_number") == F.lit(phone), columns=["phone_number", "points"])
    return reports.recent_visits(matching, phone, 3)


def visit_lookup(spark: SparkSession, folder: str, equals: dict | None = None) -> DataFrame:
    """Current visits equal on every given column (default: the busiest customer and store)."""
    if equals is None:
        row = (current(spark, folder, ["customer_id", "store_id"]).groupBy("customer_id", "store_id").count()
               .orderBy(F.desc("count"), "customer_id", "store_id").first())
        equals = {"customer_id": row["customer_id"], "store_id": row["store_id"]}
    return current_where(visit_log(spark, folder), reports.equality(equals))


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The replication mark and the number of log rows exactly at it."""
    return hwm(visit_log(spark, folder))


def visit_month_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each source visit's month partition key (UTC, 197001 for NULL)."""
    return visits(spark, folder).select("id", "created_at", month_key("created_at").alias("created_month"))


def verify_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Print the verification reports; one row with the verdict, or an error if current rows differ from distinct ids."""
    summary = print_reports(visit_log(spark, folder))
    if not summary["passed"]:
        raise RuntimeError(f"the replica is not sound: {summary}")
    return spark.createDataFrame([summary], "total_rows long, distinct_ids long, duplicate_ids long, passed boolean")
