"""History jobs: time travel, change feeds, run replays and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import history as hist
from tidemark.operators.intervals import known_at, known_by_time
from tidemark.operators.marks import latest_marks as latest
from tidemark.operators.periods import points_ledger, timeline
from tidemark.operators.state import changes_between, state_as_of, version_history as vh
from tidemark.plans.common import max_of, visit_log
from tidemark.sources.tables import read_table
from tidemark.spec import BATCH_COL, VISITS
from tidemark.streaming.events import event_version, parse, typed_events


def middle_batch(log: DataFrame) -> int:
    """Default time-travel point: half of the last run number."""
    return (max_of(log, BATCH_COL) or 0) // 2


def current_state_as_of_batch(spark: SparkSession, folder: str, batch: int | None = None) -> DataFrame:
    """The current state as it stood after run ``batch`` (default: the middle run)."""
    lg = visit_log(spark, folder)
    return state_as_of(lg, middle_batch(lg) if batch is None else batch)


def changes_between_batches(spark: SparkSession, folder: str, b1: int | None = None, b2: int | None = None) -> DataFrame:
    """Visits whose state changed between two runs (default: the middle and the last)."""
    lg = visit_log(spark, folder)
    b1 = middle_batch(lg) if b1 is None else b1
    b2 = (max_of(lg, BATCH_COL) or 0) if b2 is None else b2
    j = changes_between(lg, b1, b2)
    return j.select(
        "id",
        F.when(F.col("old_id").isNull(), F.lit("inserted")).otherwise(F.lit("updated")).alias("change_kind"),
        F.col("old_updated_at"), F.col("updated_at").alias("new_updated_at"),
        F.col("old_points"), F.col("points").alias("new_points"),
        F.col("old_is_deleted"), F.col("is_deleted").alias("new_is_deleted"),
    )


def change_feed_since_batch(spark: SparkSession, folder: str, batch: int | None = None) -> DataFrame:
    """Inserts, updates and soft deletes since run ``batch``, as full new rows."""
    lg = visit_log(spark, folder)
    b = middle_batch(lg) if batch is None else batch
    j = changes_between(lg, b)
    kind = (F.when(F.col("old_id").isNull(), F.lit("insert"))
            .when((F.col("is_deleted") == 1) & ~F.col("old_is_deleted").eqNullSafe(F.lit(1)), F.lit("soft_delete"))
            .otherwise(F.lit("update")))
    return j.select(*VISITS.log_columns, kind.alias("change_type"))


def replay_sync_history(spark: SparkSession, folder: str) -> DataFrame:
    """After each run: rows it wrote, visits in the state, visits it changed, the mark."""
    return hist.replay(visit_log(spark, folder))


def sync_metrics_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: rows, distinct visits, version range and the mark reached."""
    return hist.batch_metrics(visit_log(spark, folder))


def mark_commit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every run checked against the mark store: missing or repeated commits and drift."""
    return hist.commit_audit(visit_log(spark, folder), read_table(spark, folder, "sync_marks"), "visits")


def latest_marks(spark: SparkSession, folder: str) -> DataFrame:
    """The latest committed mark of every table name in the mark store."""
    return latest(read_table(spark, folder, "sync_marks"))


def batch_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Versions stored more than once, across runs or within one run."""
    return hist.replays(visit_log(spark, folder))


def moved_month_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids whose stored versions span more than one creation month."""
    return hist.moved_months(visit_log(spark, folder))


def visit_validity_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every visit with the period in which it was valid, from the initial load and the change events."""
    versions = timeline(visit_log(spark, folder), read_table(spark, folder, "visit_changes"))
    return versions.where(~F.col("deleted")).drop("deleted")


def store_points_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and day of the change events: points held at first, added, used or withdrawn, and held at last."""
    messages = read_table(spark, folder, "visit_changes")
    versions = timeline(visit_log(spark, folder), messages)
    span = parse(messages).where("valid").agg(F.min("env.ts_ms"), F.max("env.ts_ms")).first()
    return points_ledger(versions if span[0] is not None else versions.limit(0), span[0] or 0, span[1] or 0)


def version_history(spark: SparkSession, folder: str) -> DataFrame:
    """How points, balance, state and flags changed between stored versions."""
    return vh(visit_log(spark, folder), ["points", "remaining", "state", "is_deleted", "is_fraud"])


def replica_version_at_event(spark: SparkSession, folder: str) -> DataFrame:
    """For each change event, the version of the visit that the replica held when the event was published.

    The event finds the last run committed by then, and that run the greatest
    version copied so far.
    """
    commits = (read_table(spark, folder, "sync_marks").where((F.col("table_name") == VISITS.name) & F.col(BATCH_COL).isNotNull())
               .groupBy(F.col(BATCH_COL).alias("replica_batch")).agg(F.min(F.unix_micros("updated_at")).alias("_at")).where("_at is not null"))
    events = event_version(typed_events(parse(read_table(spark, folder, "visit_changes")))).select(
        "partition_no", "log_offset", "id", F.col("_version").alias("event_version"), F.unix_micros("published_at").alias("_at"))
    held = known_by_time(events, commits, "_at", "replica_batch", width=86_400_000_000).drop("_at")
    versions = visit_log(spark, folder).select("id", F.col(BATCH_COL).alias("replica_batch"), F.col("updated_at").alias("replica_version"))
    return known_at(held, versions, ["id"], "replica_batch", "replica_version").select(
        "partition_no", "log_offset", "id", "event_version", "replica_batch", "replica_version")
