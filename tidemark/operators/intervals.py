"""Joins and groups in time: facts known at a time, pairs close in time, sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.reports import nullable_sum


def known_at(events: DataFrame, facts: DataFrame, keys: list[str], at: str, value: str) -> DataFrame:
    """``events`` with ``value``: the greatest one among the facts of the same keys at or before ``at``.

    Both tables are merged in the order of ``at`` per key and the value is
    carried along, so neither is compared row by row with the other.  Events
    with a null ``at``, or before the first fact, get NULL.
    """
    columns = [c for c in events.columns if c not in (*keys, at)]
    left = events.select(*keys, at, F.lit(1).alias("_side"), F.struct(*columns).alias("_event"), F.lit(None).cast("bigint").alias(value))
    right = facts.where(F.col(at).isNotNull()).select(*keys, at, F.lit(0), F.lit(None).cast(left.schema["_event"].dataType), F.col(value).cast("bigint"))
    so_far = Window.partitionBy(*keys).orderBy(F.asc_nulls_first(at), "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = left.union(right).withColumn(value, F.max(value).over(so_far))
    return merged.where("_side = 1").select(*keys, at, "_event.*", value)


def known_by_time(events: DataFrame, steps: DataFrame, at: str, value: str, width: int = 86_400_000) -> DataFrame:
    """Like :func:`known_at` for facts that hold for all keys, split by spans of ``width`` so that many tasks share it.

    Each span starts with the greatest value of the spans before it.
    """
    span = lambda c: F.floor(F.col(c) / F.lit(width)).cast("bigint")
    tops = steps.where(F.col(at).isNotNull()).groupBy(span(at).alias("_span")).agg(F.max(value).alias("_top"))
    # One row per span: few enough for one window.
    before = Window.partitionBy(F.lit(1)).orderBy("_span")
    spans = events.where(F.col(at).isNotNull()).select(span(at).alias("_span")).distinct().join(tops, "_span", "full_outer")
    carried = spans.withColumn("_top", F.max("_top").over(before.rowsBetween(Window.unboundedPreceding, -1))).where("_top is not null")
    facts = steps.select(span(at).alias("_span"), at, value).union(
        carried.select("_span", (F.col("_span") * width).alias(at), "_top"))
    return known_at(events.withColumn("_span", span(at)), facts, ["_span"], at, value).drop("_span")


def close_pairs(visits: DataFrame, within_ms: int) -> DataFrame:
    """Pairs of one customer's visits in different stores at most ``within_ms`` apart, each pair once.

    Time is cut into buckets as long as that, so a visit can only meet those of
    its own bucket and of the next; a busy customer is spread over many buckets.
    """
    width = max(int(within_ms), 1)
    bucket = F.floor(F.col("created_at") / F.lit(width)).cast("bigint")
    side = lambda name, place: visits.select(
        "customer_id", place.alias("_bucket"), F.col("id").alias(f"{name}_id"), F.col("store_id").alias(f"{name}_store"), F.col("created_at").alias(f"{name}_at"))
    pairs = side("first", F.explode(F.array(bucket, bucket + 1))).join(side("second", bucket), ["customer_id", "_bucket"])
    gap = F.col("second_at") - F.col("first_at")
    ordered = (gap > 0) | ((gap == 0) & (F.col("first_id") < F.col("second_id")))
    return pairs.where(ordered & (gap <= int(within_ms)) & (F.col("first_store") != F.col("second_store"))).select(
        "first_id", "second_id", "customer_id", "first_store", "second_store", gap.alias("gap_ms"))


def sessions(visits: DataFrame, pause_ms: int) -> DataFrame:
    """Each customer's visits grouped into sessions; a pause of ``pause_ms`` starts a new one.

    Spark merges sessions that touch, so its gap is one millisecond shorter.
    Visits at the same time are added up first.
    """
    moments = visits.groupBy("customer_id", "created_at").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("store_id").alias("stores"),
        F.sum(F.col("receipt").cast("decimal(38,10)")).alias("receipt"))
    window = F.session_window(F.timestamp_millis("created_at"), f"{int(pause_ms) - 1} milliseconds")
    grouped = moments.groupBy("customer_id", window).agg(
        F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"), F.sum("n").alias("visits"),
        F.size(F.array_distinct(F.flatten(F.collect_list("stores")))).cast("bigint").alias("stores"),
        F.sum("receipt").cast("double").alias("total_receipt"))
    return grouped.select("customer_id", "started_at", "ended_at", "visits", "stores", "total_receipt")


LEVELS = {"cashier": ["store_id", "branch_id", "cashier_id"], "branch": ["store_id", "branch_id"], "store": ["store_id"], "total": []}


def receipt_subtotals(live: DataFrame) -> DataFrame:
    """Visits and receipts per cashier, branch and store and in total, from one pass.

    The level comes from the grouping itself, so a subtotal is told from an id that is NULL.
    """
    ids = LEVELS["cashier"]
    groups = live.groupingSets([[F.col(c) for c in columns] for columns in LEVELS.values()], *[F.col(c) for c in ids])
    totals = groups.agg(F.grouping_id(*ids).alias("_set"), F.count(F.lit(1)).alias("visits"), nullable_sum("receipt").alias("total_receipt"))
    level: Column = F.lit(None)
    for name, columns in LEVELS.items():
        level = F.when(F.col("_set") == (1 << (len(ids) - len(columns))) - 1, F.lit(name)).otherwise(level)
    return totals.select(level.alias("level"), *ids, "visits", "total_receipt")
