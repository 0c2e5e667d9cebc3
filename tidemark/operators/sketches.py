"""Distinct counts for any span of months, from stored monthly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Registers of a summary, as a power of two: a standard error of 0.8% at up to 16 kB.
PRECISION = 14


def monthly_summaries(visits: DataFrame, month, group: str = "store_id", counted: str = "customer_id") -> DataFrame:
    """``group, month, summary``: one mergeable summary of the distinct ``counted`` values per group and month."""
    return visits.groupBy(group, month.alias("month")).agg(F.hll_sketch_agg(counted, F.lit(PRECISION)).alias("summary"))


def month_spans(summaries: DataFrame, group: str = "store_id", name: str = "approx_customers") -> DataFrame:
    """The estimate for every pair of first and last month of a group.

    A group's summaries are merged month by month from each first month on; a
    group holds one summary per month, however many visits it has.
    """
    months = summaries.groupBy(group).agg(F.array_sort(F.collect_list(F.struct("month", "summary"))).alias("months"))
    starts = months.select(group, F.posexplode("months").alias("at", "first"), "months")
    step = lambda done, new: F.struct(
        F.hll_union(done["summary"], new["summary"]).alias("summary"),
        F.array_append(done["spans"], F.struct(
            new["month"].alias("last_month"), F.hll_sketch_estimate(F.hll_union(done["summary"], new["summary"])).alias(name))).alias("spans"))
    empty = F.array().cast(f"array<struct<last_month: int, {name}: bigint>>")
    spans = F.aggregate(F.slice("months", F.col("at") + 1, F.size("months")),
                        F.struct(F.col("first.summary").alias("summary"), empty.alias("spans")), step, lambda done: done["spans"])
    return starts.select(group, F.col("first.month").alias("first_month"), F.explode(spans).alias("s")).select(
        group, "first_month", "s.last_month", f"s.{name}")
