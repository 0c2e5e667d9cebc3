"""Fraud risk scoring of visits, learned from visits already flagged.

Features are built with DataFrame expressions and aggregates: the visit's own
amounts (points against receipt, the balance left), and leave-one-out fraud
rates of its store, cashier and customer, so a visit's own label never leaks
into its features.  A logistic regression (Spark ML, distributed L-BFGS) is
trained on all rows and scores each one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import phone_issue

LABEL = "is_fraud"
NUMERIC = ["points", "receipt", "remaining", "state"]


def _loo_rate(df: DataFrame, group: str, name: str, prior: float = 10.0) -> DataFrame:
    """Leave-one-out fraud rate of the row's group, shrunk towards the global rate."""
    g = df.groupBy(group).agg(F.count(F.lit(1)).alias(f"_{name}_n"), F.sum(LABEL).alias(f"_{name}_k"))
    j = df.join(g, group, "left")
    n = F.col(f"_{name}_n") - 1
    k = F.col(f"_{name}_k") - F.col(LABEL)
    rate = (k + F.lit(prior) * F.col("_base")) / (n + F.lit(prior))
    return j.withColumn(name, rate).drop(f"_{name}_n", f"_{name}_k")


def features(current: DataFrame) -> DataFrame:
    """Per current visit: its amounts, flags and leave-one-out group fraud rates, with the label."""
    base = current.select("id", "store_id", "cashier_id", "customer_id", *NUMERIC, "phone_number", "is_bulk_points",
                          "seen", "expires_at", "order_id", "sync_mechanism",
                          F.col(LABEL).cast("double").alias(LABEL))
    df = base.withColumn("_base", base.agg(F.avg(LABEL)).scalar())
    for group, name in [("store_id", "store_rate"), ("cashier_id", "cashier_rate"), ("customer_id", "customer_rate")]:
        df = _loo_rate(df, group, name)
    p, r, rem = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("points", "receipt", "remaining"))
    return df.select(
        "id", "store_id", LABEL,
        p.alias("f_points"), r.alias("f_receipt"), rem.alias("f_remaining"),
        (p - r).alias("f_points_over_receipt"),
        F.when(r > 0, p / r).otherwise(F.lit(0.0)).alias("f_points_ratio"),
        F.coalesce(F.col("state"), F.lit(-1)).cast("double").alias("f_state"),
        (p > r).cast("double").alias("f_points_above_receipt"),
        (rem == p).cast("double").alias("f_unspent"),
        F.when(p > 0, rem / p).otherwise(F.lit(0.0)).alias("f_unspent_share"),
        F.col("seen").isNotNull().cast("double").alias("f_seen"),
        F.col("expires_at").isNull().cast("double").alias("f_no_expiry"),
        F.col("order_id").isNull().cast("double").alias("f_no_order"),
        F.coalesce(F.col("sync_mechanism") == "messaging_queue", F.lit(False)).cast("double").alias("f_queue"),
        phone_issue("phone_number").isNotNull().cast("double").alias("f_phone_odd"),
        (F.col("is_bulk_points") == "true").cast("double").alias("f_bulk"),
        F.coalesce("store_rate", "_base").alias("f_store_rate"),
        F.coalesce("cashier_rate", "_base").alias("f_cashier_rate"),
        F.coalesce("customer_rate", "_base").alias("f_customer_rate"),
    ).fillna(0.0)


FEATURES = ["f_points", "f_receipt", "f_remaining", "f_points_over_receipt", "f_points_ratio", "f_state",
            "f_points_above_receipt", "f_unspent", "f_unspent_share", "f_seen", "f_no_expiry", "f_no_order", "f_queue",
            "f_phone_odd", "f_bulk", "f_store_rate", "f_cashier_rate", "f_customer_rate"]


def fit(train: DataFrame):
    """Fit the scaled logistic-regression pipeline on a feature table."""
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x"),
        LogisticRegression(featuresCol="_x", labelCol=LABEL, maxIter=20, regParam=0.01),
    ])
    return pipe.fit(train)


def score(model, feats: DataFrame) -> DataFrame:
    """Fraud probability of every visit in a feature table."""
    out = model.transform(feats)
    return out.select("id", "store_id", F.col(LABEL).cast("smallint").alias(LABEL),
                      vector_to_array("probability")[1].alias("fraud_score"))
