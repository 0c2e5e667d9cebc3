"""Range-split reads of a numeric column.

The same split a partitioned JDBC read uses: ``k`` ranges between ``lo`` and
``hi``; the first range also takes NULLs and values below ``lo``, the last
takes values at or above ``hi``, so no row is lost.  A database reads each
range by its own query; stored files hold all ranges, so they are read once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_predicates(column: str, lo: int, hi: int, k: int) -> list[Column]:
    """The ``k`` range predicates; the first and last also take NULL and out-of-bounds values."""
    c = F.col(column)
    k = max(1, int(k))
    if hi <= lo:
        return [F.lit(True)]
    stride = max(1, (hi - lo) // k)
    bounds = [lo + i * stride for i in range(k)] + [None]
    preds = []
    for i in range(k):
        lower, upper = bounds[i], bounds[i + 1]
        p = F.lit(True) if i == 0 else (c >= F.lit(lower))
        if upper is not None:
            p = p & (c < F.lit(upper))
        if i == 0:
            p = p | c.isNull()
        preds.append(p)
    return preds


def range_scan(df: DataFrame, column: str, lo: int, hi: int, k: int) -> DataFrame:
    """Every row exactly once, dealt to tasks by range after a single scan; a range with very many rows is split further."""
    number = reduce(lambda n, p: F.when(p[1], F.lit(p[0])).otherwise(n), enumerate(range_predicates(column, lo, hi, k)), F.lit(0))
    return df.withColumn("_range", number).hint("rebalance", "_range").drop("_range")
