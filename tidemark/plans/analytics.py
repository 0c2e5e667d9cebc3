"""Business reports over the current (or live) state of the replica."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions import month_key
from tidemark.operators import customers, intervals, sketches
from tidemark.operators import reports as r
from tidemark.operators.approx import distinct_per_group, heavy_hitters, quantiles_per_group
from tidemark.plans.common import current, live, max_of, visit_log, visits
from tidemark.session import fresh_path, shared_root


def window_totals(spark: SparkSession, folder: str, width_ms: int = 86_400_000) -> DataFrame:
    """Visits, points and receipts per fixed creation-time window (default one day)."""
    return r.window_totals(current(spark, folder, ["created_at", "points", "receipt"]), width_ms)


def store_daily_points(spark: SparkSession, folder: str) -> DataFrame:
    """Daily visits, points, receipts and distinct customers per store (live visits)."""
    return r.store_daily(live(spark, folder, ["store_id", "created_at", "customer_id", "points", "receipt"]))


def as_of_default(spark: SparkSession, folder: str) -> int:
    """Default reporting time: the latest creation time in the log."""
    return max_of(visit_log(spark, folder), "created_at") or 0


def outstanding_points_by_store(spark: SparkSession, folder: str, as_of_ms: int | None = None) -> DataFrame:
    """Unspent, unexpired points held per store as of a time."""
    t = as_of_default(spark, folder) if as_of_ms is None else as_of_ms
    return r.outstanding_points(live(spark, folder, ["store_id", "expired", "expires_at", "remaining"]), t)


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: visits, stores, points, spend, first and last visit."""
    return r.customer_summary(live(spark, folder, ["customer_id", "store_id", "points", "receipt", "created_at"]))


def fraud_share_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Share of current visits flagged as fraud per store."""
    return r.fraud_share(current(spark, folder, ["store_id", "is_fraud"]))


def cashier_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and receipt totals per branch and cashier (live visits)."""
    return r.cashier_activity(live(spark, folder, ["branch_id", "cashier_id", "receipt"]))


def expiring_points(spark: SparkSession, folder: str, as_of_ms: int | None = None, horizon_days: int = 30) -> DataFrame:
    """Points expiring per customer within a horizon, for reminder campaigns."""
    t = as_of_default(spark, folder) if as_of_ms is None else as_of_ms
    return r.expiring_points(live(spark, folder, ["customer_id", "remaining", "expired", "expires_at"]), t, horizon_days)


def update_latency_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-rank p50/p90 and max of update delay per creation month (source)."""
    return r.update_latency(visits(spark, folder))


def store_monthly_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Top five stores by points per creation month, ties sharing a rank."""
    return r.store_monthly_rank(live(spark, folder, ["store_id", "created_at", "points"]), 5)


def versions_per_id_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many ids have 1, 2, ... distinct versions in the log."""
    return r.versions_histogram(visit_log(spark, folder))


def approx_distinct_phones_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct phone numbers per store over the current state."""
    return distinct_per_group(current(spark, folder, ["store_id", "phone_number"]), "store_id", "phone_number")


def approx_receipt_quantiles_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 receipt per store over live current visits."""
    return quantiles_per_group(live(spark, folder, ["store_id", "receipt"]), "store_id", "receipt")


def approx_top_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Phone numbers holding at least about 0.15% of current visits, with counts."""
    return heavy_hitters(current(spark, folder, ["phone_number"]), "phone_number")


def fraud_score_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud risk of every current visit, from a model trained on flagged visits.

    The feature table is checkpointed to the shared checkpoint folder, so the
    training passes (and a lost executor) read it back instead of recomputing
    the state resolution and feature joins.
    """
    from tidemark.operators import fraud
    shared_root(spark)
    feats = fraud.features(current(spark, folder)).checkpoint()
    model = fraud.fit(feats)
    return fraud.score(model, feats)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the customers who first came in a month, how many came again in each later month."""
    return customers.retention(live(spark, folder, ["customer_id", "created_at"]).where("created_at is not null"))


def customer_return_score(spark: SparkSession, folder: str, at_ms: int = 1_756_684_800_000) -> DataFrame:
    """How likely each customer is to come back within 30 days from ``at_ms``, for choosing whom to remind."""
    shared_root(spark)  # the features are checkpointed
    return customers.return_scores(live(spark, folder, ["customer_id", "created_at", "receipt"]).where("created_at is not null"), at_ms)


def visits_in_two_stores(spark: SparkSession, folder: str, within_ms: int = 1_800_000) -> DataFrame:
    """Pairs of one customer's visits in different stores within minutes of each other, as a sign of fraud."""
    rows = live(spark, folder, ["customer_id", "store_id", "created_at"]).where("created_at is not null")
    return intervals.close_pairs(rows, within_ms)


def customer_sessions(spark: SparkSession, folder: str, pause_ms: int = 1_800_000) -> DataFrame:
    """Each customer's visits grouped into sessions, separated by pauses of 30 minutes or more."""
    rows = live(spark, folder, ["customer_id", "store_id", "created_at", "receipt"]).where("created_at is not null")
    return intervals.sessions(rows, pause_ms)


def receipt_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts per cashier with subtotals per branch and store and a grand total."""
    return intervals.receipt_subtotals(live(spark, folder, ["store_id", "branch_id", "cashier_id", "receipt"]))


def store_customers_by_month_span(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers per store for every span of months, from stored monthly summaries alone."""
    rows = live(spark, folder, ["customer_id", "store_id", "created_at"]).where("created_at is not null")
    path = fresh_path(spark, "monthly_customers")
    sketches.monthly_summaries(rows, month_key("created_at")).write.parquet(path)
    return sketches.month_spans(spark.read.parquet(path))
