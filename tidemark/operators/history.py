"""Run-by-run views of the log: replays, per-run metrics and commit audits.

Per-run reports first reduce the log to one row per (key, run) or per run with
hash aggregates, so the windows that follow run over the small per-run table
(one row per sync run), never over raw log rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import month_key
from tidemark.spec import BATCH_COL, VISITS, TableSpec



def _runs_so_far():
    """Running frame over the per-run table (one row per sync run)."""
    return Window.orderBy(BATCH_COL).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def batch_metrics(log: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """Per run: rows, distinct keys, version range and the mark reached afterwards."""
    per = log.groupBy(BATCH_COL).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(spec.key).alias("distinct_ids"),
        F.min(spec.version).alias("min_version"),
        F.max(spec.version).alias("max_version"),
    )
    return per.withColumn("mark_after", F.max("max_version").over(_runs_so_far()))


def replay(log: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """Rebuild the state run by run: rows, current keys, changed keys and the mark.

    A key's state changes at run b exactly when b holds a version above every
    version of the key in earlier runs (or the key is new at b), so only the
    per-(key, run) maxima are needed.
    """
    k, v = spec.key, spec.version
    per_key_run = log.groupBy(k, BATCH_COL).agg(F.max(v).alias("_top"))
    w = Window.partitionBy(k).orderBy(BATCH_COL).rowsBetween(Window.unboundedPreceding, -1)
    flagged = per_key_run.withColumn("_before", F.max("_top").over(w)).select(
        BATCH_COL,
        F.col("_before").isNull().alias("_new"),
        (F.col("_before").isNull() | (F.col("_top") > F.col("_before"))).alias("_changed"),
    )
    per_run_keys = flagged.groupBy(BATCH_COL).agg(
        F.count_if("_new").alias("_new_ids"), F.count_if("_changed").alias("changed_ids"))
    per_run = log.groupBy(BATCH_COL).agg(F.count(F.lit(1)).alias("rows_in_batch"), F.max(v).alias("_top"))
    j = per_run.join(per_run_keys, BATCH_COL, "left")
    return j.select(
        F.col(BATCH_COL),
        F.col("rows_in_batch"),
        F.sum(F.coalesce("_new_ids", F.lit(0))).over(_runs_so_far()).cast("bigint").alias("current_rows"),
        F.coalesce("changed_ids", F.lit(0)).cast("bigint").alias("changed_ids"),
        F.max("_top").over(_runs_so_far()).alias("mark_after"),
    )


def commit_audit(log: DataFrame, marks: DataFrame, table: str, spec: TableSpec = VISITS) -> DataFrame:
    """Every run of the log or the mark store, with its rows, commits and marks."""
    commits = marks.where((F.col("table_name") == F.lit(table)) & F.col(BATCH_COL).isNotNull())
    w = Window.partitionBy(BATCH_COL).orderBy(F.desc_nulls_last("updated_at"), F.desc("watermark"))
    per_commit = commits.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(BATCH_COL))) \
        .withColumn("_rn", F.row_number().over(w)).where("_rn = 1") \
        .select(BATCH_COL, F.col("_n").alias("commits"), F.col("watermark").alias("committed_watermark"))
    per_run = log.groupBy(BATCH_COL).agg(F.count(F.lit(1)).alias("log_rows"), F.max(spec.version).alias("_top"))
    j = per_run.join(per_commit, BATCH_COL, "full_outer")
    return j.select(
        F.col(BATCH_COL),
        F.coalesce("log_rows", F.lit(0)).cast("bigint").alias("log_rows"),
        F.coalesce("commits", F.lit(0)).cast("bigint").alias("commits"),
        F.col("committed_watermark"),
        F.max("_top").over(_runs_so_far()).alias("log_mark"),
    )


def replays(log: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """(key, version) pairs stored more than once, with runs and exact copies.

    The pairs are found from their two columns; whole rows are compared only for them.
    """
    pairs = (log.groupBy(F.col(spec.key).alias("_key"), F.col(spec.version).alias("_at")).agg(F.count(F.lit(1)).alias("_n"))
             .where("_n > 1"))
    again = log.join(pairs, F.col(spec.key).eqNullSafe(F.col("_key")) & F.col(spec.version).eqNullSafe(F.col("_at")), "left_semi")
    g = again.groupBy(spec.key, spec.version).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(BATCH_COL).alias("batches"),
        F.count_distinct(F.struct(*[F.col(c) for c in log.columns])).alias("_rows"),
    )
    return g.select(spec.key, spec.version, "copies", "batches", (F.col("copies") - F.col("_rows")).alias("exact_copies"))


def moved_months(log: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """Keys whose stored versions fall in more than one creation month."""
    m = month_key(spec.month_source)
    g = log.groupBy(spec.key).agg(
        F.count_distinct(m).alias("months"), F.min(m).alias("first_month"), F.max(m).alias("last_month"))
    return g.where(F.col("months") > 1)
