"""Approximate aggregates with bounded per-group state.

HyperLogLog++ for distinct counts and Greenwald-Khanna sketches for quantiles
are Spark built-ins: each group keeps a fixed-size sketch, partial sketches
merge map-side, so a hot store costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_group(df: DataFrame, group: str, col: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values of ``col`` per group (relative std. error ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(col, rsd).alias("approx_phones"))


def quantiles_per_group(df: DataFrame, group: str, col: str, qs=(0.5, 0.9, 0.99),
                        accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate quantiles (rank error at most n/accuracy)."""
    rows = df.where(F.col(col).isNotNull())
    g = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(col, list(qs), accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100))}" for q in qs]
    return g.select(group, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, share: float = 0.0015) -> DataFrame:
    """Values of ``col`` (non-NULL) holding at least ``share`` of the non-NULL rows.

    Counting is an ordinary partial/final hash aggregate, so the reported
    counts are exact; the threshold is compared with the non-NULL total,
    which enters the plan as a scalar subquery (no join, no single task).
    """
    rows = df.where(F.col(col).isNotNull())
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias("approx_visits"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_visits") >= total * F.lit(share)).select(col, "approx_visits")
