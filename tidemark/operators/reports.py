"""Verification reports and analytics over a resolved current state.

Every top-k has a total order (NULLs last, then the key) so results are
reproducible; it plans as ``TakeOrderedAndProject``, a per-task top-k merged
on one task, never a global sort.  Grouped reports use ordinary hash
aggregation with map-side partial aggregates, so a hot group (one store with a
large share of all visits) is combined before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import month_key, utc_day
from tidemark.spec import VISITS, TableSpec

def one_row(spark, **values: DataFrame) -> DataFrame:
    """One row of named scalars, each a one-row, one-column aggregate.

    Each aggregate becomes a scalar subquery (Spark merges those over the same
    input into one pass), so no join is needed to put them side by side.
    """
    return spark.range(1).select(*[df.scalar().alias(name) for name, df in values.items()])


def nullable_sum(c: str) -> Column:
    """Sum of non-NULL values, NULL when all are NULL (SQL ``sum``)."""
    return F.sum(F.col(c))


def log_counts(log: DataFrame, current: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """Stored versions, current rows and exact distinct keys in one row."""
    return one_row(
        log.sparkSession,
        log_rows=log.agg(F.count(F.lit(1))),
        current_rows=current.agg(F.count(F.lit(1))),
        distinct_ids=log.agg(F.count_distinct(spec.key)),
    )


def verification_summary(log: DataFrame, current: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """The replica's invariant: current rows equal distinct keys."""
    per_key = log.groupBy(spec.key).agg(F.count(F.lit(1)).alias("n"))
    out = one_row(
        log.sparkSession,
        total_rows=current.agg(F.count(F.lit(1))),
        distinct_ids=per_key.agg(F.count(F.lit(1))),
        duplicate_ids=per_key.agg(F.count_if(F.col("n") > 1)),
    )
    return out.select(
        F.col("total_rows").cast("bigint"),
        F.col("distinct_ids").cast("bigint"),
        F.col("duplicate_ids").cast("bigint"),
        (F.col("total_rows") == F.col("distinct_ids")).alias("passed"),
    )


def points_by_phone(current: DataFrame, k: int = 10) -> DataFrame:
    """Visits and total points per phone number (as stored, NULL one group), top ``k`` by points."""
    g = current.groupBy("phone_number").agg(
        F.count(F.lit(1)).alias("visits"), nullable_sum("points").alias("total_points")
    )
    return g.orderBy(F.desc_nulls_last("total_points"), F.asc_nulls_last("phone_number")).limit(k)


def duplicate_versions(log: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """Keys stored more than once in the raw log, most copies first, then by key."""
    g = log.groupBy(spec.key).agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") > 1)
    return g.orderBy(F.desc("versions"), F.asc(spec.key))


EARLIEST_COLUMNS = ["id", "phone_number", "points", "receipt", "remaining", "state", "created_at", "updated_at"]


def earliest_visits(current: DataFrame, k: int = 10, columns: list[str] = EARLIEST_COLUMNS) -> DataFrame:
    """The ``k`` earliest-created rows (NULL creation last, then by id)."""
    return current.orderBy(F.asc_nulls_last("created_at"), F.asc("id")).limit(k).select(*columns)


def recent_visits(current: DataFrame, phone: str, k: int = 3) -> DataFrame:
    """The ``k`` most recently updated rows with this exact phone number."""
    rows = current.where(F.col("phone_number") == F.lit(phone))
    return rows.orderBy(F.desc_nulls_last("updated_at"), F.asc("id")).limit(k).select(
        "id", "phone_number", "points", "updated_at"
    )


def equality(equals: dict):
    """All named columns equal their values; NULL never matches."""
    return reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in equals.items()])


def lookup(current: DataFrame, equals: dict) -> DataFrame:
    """Rows whose named columns equal all given values; NULL never matches."""
    return current.where(equality(equals))


def window_totals(current: DataFrame, width_ms: int = 86_400_000, time_col: str = "created_at") -> DataFrame:
    """Visits, points and receipts per fixed window aligned to the epoch (UTC)."""
    t = F.col(time_col)
    start = F.floor(t / F.lit(width_ms)).cast("bigint") * F.lit(width_ms)
    g = current.where(t.isNotNull()).groupBy(start.alias("_start")).agg(
        F.count(F.lit(1)).alias("visits"),
        nullable_sum("points").alias("total_points"),
        nullable_sum("receipt").alias("total_receipt"),
    )
    return g.select(
        F.timestamp_millis("_start").alias("window_start"),
        F.timestamp_millis(F.col("_start") + F.lit(width_ms)).alias("window_end"),
        "visits", "total_points", "total_receipt",
    )


def store_daily(live: DataFrame) -> DataFrame:
    """Per store and UTC day of creation: visits, distinct customers, points and receipts."""
    rows = live.where(F.col("created_at").isNotNull())
    return rows.groupBy("store_id", utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("customer_id").alias("customers"),
        nullable_sum("points").alias("total_points"),
        nullable_sum("receipt").alias("total_receipt"),
    )


def outstanding_points(live: DataFrame, as_of_ms: int) -> DataFrame:
    """Per store: unspent balance of rows neither expired nor past expiry at ``as_of_ms``."""
    t = F.lit(int(as_of_ms)).cast("bigint")
    counting = live.where(
        (F.col("expired").isNull() | (F.col("expired") == 0))
        & (F.col("expires_at").isNull() | (F.col("expires_at") > t))
    )
    return counting.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.coalesce(F.sum("remaining"), F.lit(0.0)).alias("outstanding"),
    )


def customer_summary(live: DataFrame) -> DataFrame:
    """Per customer: visits, stores, points, spend and first and last creation time."""
    return live.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("store_id").alias("stores"),
        nullable_sum("points").alias("total_points"),
        nullable_sum("receipt").alias("total_receipt"),
        F.min("created_at").alias("first_visit"),
        F.max("created_at").alias("last_visit"),
    )


def fraud_share(current: DataFrame) -> DataFrame:
    """Per store: visits, fraud-flagged visits and their share."""
    g = current.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_visits"),
    )
    return g.withColumn("fraud_share", F.col("fraud_visits") / F.col("visits"))


def cashier_activity(live: DataFrame) -> DataFrame:
    """Per branch and cashier: visits, total and mean receipt."""
    return live.groupBy("branch_id", "cashier_id").agg(
        F.count(F.lit(1)).alias("visits"),
        nullable_sum("receipt").alias("total_receipt"),
        F.avg("receipt").alias("avg_receipt"),
    )


def expiring_points(live: DataFrame, as_of_ms: int, horizon_days: int = 30) -> DataFrame:
    """Per customer: balance expiring in ``[as_of_ms, as_of_ms + horizon)`` and the earliest expiry."""
    t = F.lit(int(as_of_ms)).cast("bigint")
    end = t + F.lit(int(horizon_days) * 86_400_000)
    counting = live.where(
        (F.col("remaining") > 0)
        & (F.col("expired").isNull() | (F.col("expired") == 0))
        & (F.col("expires_at") >= t)
        & (F.col("expires_at") < end)
    )
    return counting.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("remaining").alias("points_expiring"),
        F.min("expires_at").alias("earliest_expiry"),
    )


def store_monthly_rank(live: DataFrame, top: int = 5) -> DataFrame:
    """Stores ranked by points within each creation month; ties share a rank.

    The per-(month, store) aggregate is small (months x stores); the rank
    window then partitions by month only over that aggregate.
    """
    rows = live.where(F.col("created_at").isNotNull())
    g = rows.groupBy(month_key("created_at").alias("created_month"), "store_id").agg(
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("total_points")
    )
    w = Window.partitionBy("created_month").orderBy(F.desc("total_points"))
    ranked = g.withColumn("store_rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("store_rank") <= top)


def versions_histogram(log: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """How many keys have 1, 2, ... distinct versions in the log."""
    per_key = log.groupBy(spec.key).agg(F.count_distinct(spec.version).alias("versions"))
    return per_key.groupBy("versions").agg(F.count(F.lit(1)).alias("ids"))


def nearest_rank(values: DataFrame, group: str, value: str, percents: list[int], bits: int = 20) -> DataFrame:
    """Exact nearest-rank percentiles per group: the smallest value that at least p% of the rows do not exceed.

    Whole-numbered values are first counted in ranges of ``2 ** bits``, whose
    running totals tell which ranges hold a percentile; only the distinct values
    of those are ranked.  No task thus orders all distinct values of a group.
    """
    counts = values.groupBy(group, F.shiftright(value, bits).alias("_range"), value).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy("_group").orderBy("_at")
    ranges = (values.groupBy(F.col(group).alias("_group"), F.shiftright(value, bits).alias("_at")).agg(F.count(F.lit(1)).alias("_rows"))
              .select("_group", "_at", "_rows", F.sum("_rows").over(upto).alias("_last"), F.sum("_rows").over(Window.partitionBy("_group")).alias("_total"))
              .withColumn("_before", F.col("_last") - F.col("_rows")))
    holds = [(F.col("_before") * 100 < F.col("_total") * p) & (F.col("_last") * 100 >= F.col("_total") * p) for p in percents]
    held = ranges.where(reduce(Column.__or__, holds)).select("_group", "_at", "_before", "_total")
    inside = Window.partitionBy(group, "_range").orderBy(value)
    ranked = (counts.join(held, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_at")))
              .select(group, value, "_total", (F.col("_before") + F.sum("_n").over(inside)).alias("_upto")))
    return ranked.groupBy(group).agg(*[
        F.min(F.when(F.col("_upto") * 100 >= F.col("_total") * p, F.col(value))).alias(f"p{p}") for p in percents])


def update_latency(src: DataFrame) -> DataFrame:
    """Nearest-rank p50/p90 of update delay per creation month, exactly, plus rows and max."""
    rows = src.where(
        F.col("created_at").isNotNull() & F.col("updated_at").isNotNull() & (F.col("updated_at") >= F.col("created_at"))
    ).select(month_key("created_at").alias("created_month"), (F.col("updated_at") - F.col("created_at")).alias("d"))
    stats = rows.groupBy("created_month").agg(F.count(F.lit(1)).alias("rows"), F.max("d").alias("max_ms"))
    pct = nearest_rank(rows, "created_month", "d", [50, 90])
    return stats.join(pct, "created_month").select(
        "created_month", "rows", F.col("p50").cast("bigint").alias("p50_ms"),
        F.col("p90").cast("bigint").alias("p90_ms"), "max_ms")
