"""Customers who come back: retention by cohort, and a score of who will return.

Both work on live visits with a creation time.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import DAY_MS, month_key

HORIZON_MS = 30 * DAY_MS
HABITS = ["visits", "recent", "last_days", "known_days", "days", "spent"]


def retention(visits: DataFrame) -> DataFrame:
    """``cohort_month, months_later, customers, cohort_customers, retention`` for ``visits(customer_id, created_at)``.

    A customer belongs to the month of the first visit.  Each customer is
    reduced to the distinct months of their visits, whose number is small.
    """
    month = month_key("created_at")
    number = F.floor(month / 100) * 12 + month % 100 - 1
    seen = visits.groupBy("customer_id").agg(F.collect_set(number).alias("months"))
    start = F.array_min("months")
    later = seen.select(start.alias("start"), F.explode("months").alias("month")).groupBy(
        "start", (F.col("month") - F.col("start")).cast("int").alias("months_later")).agg(F.count("*").alias("customers"))
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("start"))
    return later.withColumn("cohort_customers", everyone).select(
        (F.floor(F.col("start") / 12) * 100 + F.col("start") % 12 + 1).cast("int").alias("cohort_month"), "months_later", "customers",
        "cohort_customers", (F.col("customers") / F.col("cohort_customers")).alias("retention"))


def habits(visits: DataFrame, at: int) -> DataFrame:
    """What each customer's visits before ``at`` tell about their habits, one row per customer."""
    since = (F.lit(at).cast("bigint") - F.col("created_at")) / DAY_MS
    g = visits.where(F.col("created_at") < at).groupBy("customer_id").agg(
        F.log1p(F.count("*")).alias("visits"), F.log1p(F.count_if(since <= 30)).alias("recent"), F.log1p(F.min(since)).alias("last_days"),
        F.log1p(F.max(since)).alias("known_days"), F.log1p(F.approx_count_distinct(F.floor(since))).alias("days"),
        F.log1p(F.greatest(F.coalesce(F.avg("receipt"), F.lit(0.0)), F.lit(0.0))).alias("spent"))
    return g.select("customer_id", *HABITS)


def return_scores(visits: DataFrame, at: int) -> DataFrame:
    """``customer_id, score``: how likely each customer seen before ``at`` comes within the 30 days from it.

    A logistic regression learns from the habits up to 30 days earlier who came
    in those 30 days, so nothing from ``at`` on is used.  Where the earlier
    visits don't show both outcomes, the share that came back is everyone's score.
    """
    past = at - HORIZON_MS
    came = visits.where((F.col("created_at") >= past) & (F.col("created_at") < at)).select("customer_id").distinct()
    learnt = habits(visits, past).join(came.withColumn("label", F.lit(1.0)), "customer_id", "left").fillna(0.0, ["label"]).checkpoint()
    known = learnt.agg(F.count("*").alias("n"), F.avg("label").alias("rate")).first()
    scored = habits(visits, at)
    if not known["n"] or known["rate"] in (0.0, 1.0):
        return scored.select("customer_id", F.lit(float(known["rate"] or 0.0)).alias("score"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=HABITS, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="x"),
        LogisticRegression(featuresCol="x", labelCol="label", maxIter=20, regParam=0.001)]).fit(learnt)
    return model.transform(scored).select("customer_id", vector_to_array("probability")[1].alias("score"))
