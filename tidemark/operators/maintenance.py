"""Range scans over a month-partitioned log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import month_key
from tidemark.spec import MONTH_COL


def scan_range(month_partitioned: DataFrame, lo_ms: int, hi_ms: int, time_col: str = "created_at") -> DataFrame:
    """Rows with ``lo_ms <= time < hi_ms``.

    The month predicate is derived from the bounds (the upper bound is
    exclusive, so its own month counts only if the range reaches into it) and
    stated on the partition column, so Spark prunes whole month folders; the exact predicate on the
    time column is pushed into the Parquet reader for the months kept.
    """
    lo_month = month_key(F.lit(int(lo_ms)).cast("bigint"))
    hi_month = month_key(F.lit(int(hi_ms) - 1).cast("bigint"))
    t = F.col(time_col)
    return month_partitioned.where(
        (F.col(MONTH_COL) >= lo_month) & (F.col(MONTH_COL) <= hi_month)
        & (t >= F.lit(int(lo_ms))) & (t < F.lit(int(hi_ms)))
    )
