"""Incremental extraction by high-water mark.

The mark is the greatest version already in the target log.  The delta is the
source rows at or after it (the boundary is inclusive, so rows exactly at the
mark are read again; replays are absorbed by the current-state resolution).
A NULL version falls back to the creation time for the filter and is then
stored as 0, so it never raises the mark.  Rows with both times NULL are never
extracted by the incremental rule; :func:`month_reload` repairs them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import month_key
from tidemark.spec import BATCH_COL, VISITS, TableSpec


def mark_and_batch(log: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """One row: the log's mark (0 if empty) and the next batch number (1 if empty)."""
    aggs = [F.coalesce(F.max(spec.version), F.lit(0)).cast("bigint").alias("watermark")]
    if BATCH_COL in log.columns:
        aggs.append((F.coalesce(F.max(BATCH_COL), F.lit(0)) + 1).cast("bigint").alias("next_batch"))
    else:
        aggs.append(F.lit(1).cast("bigint").alias("next_batch"))
    return log.agg(*aggs)


def read_mark(log: DataFrame, spec: TableSpec = VISITS) -> tuple[int, int]:
    """The mark and next batch as Python ints, from a one-row aggregate."""
    row = mark_and_batch(log, spec).first()
    return int(row["watermark"]), int(row["next_batch"])


def high_water_mark(log: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """One row: ``watermark`` (greatest version, 0 if empty) and ``rows_at_mark``.

    Two cheap scans instead of a shuffle: the max reads one column with one
    partial maximum per task, and the equality filter on the mark is pushed
    into the reader, where row-group statistics skip nearly everything.
    """
    mark, _ = read_mark(log, spec)
    at_mark = log.where(F.col(spec.version) == F.lit(mark).cast("bigint")).agg(F.count(F.lit(1)).alias("rows_at_mark"))
    return at_mark.select(F.lit(mark).cast("bigint").alias("watermark"), F.col("rows_at_mark").cast("bigint"))


def changed_predicate(mark, spec: TableSpec = VISITS) -> Column:
    """The inclusive extraction rule, on the raw source columns."""
    m = mark if isinstance(mark, Column) else F.lit(int(mark)).cast("bigint")
    v = F.col(spec.version)
    rule = v >= m
    if spec.fallback:
        rule = rule | (v.isNull() & (F.col(spec.fallback) >= m))
    return rule


def changed_since(src: DataFrame, mark: int, spec: TableSpec = VISITS, lookback_ms: int = 0) -> DataFrame:
    """Source rows changed since ``mark`` lowered by ``lookback_ms`` (never below 0)."""
    effective = max(int(mark) - int(lookback_ms), 0)
    return src.where(changed_predicate(effective, spec))


def conform(df: DataFrame, spec: TableSpec = VISITS, extra: list[str] = ()) -> DataFrame:
    """Give rows the target's columns, order, types and defaults.

    Columns absent from the source are NULL (or their default); source columns
    absent from the target are dropped unless named in ``extra`` (appended
    after the target's, for schema evolution).  Strings are untouched.
    """
    present = set(df.columns)
    out = []
    for f in spec.schema.fields:
        c = F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)
        if f.name in spec.defaults:
            c = F.coalesce(c, F.lit(spec.defaults[f.name]).cast(f.dataType))
        out.append(c.alias(f.name))
    return df.select(*out, *[F.col(c) for c in extra])


def delta_batch(src: DataFrame, mark: int, batch: int, spec: TableSpec = VISITS, lookback_ms: int = 0) -> DataFrame:
    """Filter first, default second: the conformed delta stamped with ``batch``."""
    delta = conform(changed_since(src, mark, spec, lookback_ms), spec)
    return delta.withColumn(BATCH_COL, F.lit(int(batch)).cast("bigint"))


def new_columns(src: DataFrame, log: DataFrame) -> list[str]:
    """Source columns the log does not have yet, in source order."""
    have = set(log.columns)
    return [c for c in src.columns if c not in have]


def month_bounds_ms(month: int) -> tuple[int, int]:
    """[start, end) of a UTC calendar month ``YYYYMM`` in epoch milliseconds."""
    y, m = divmod(int(month), 100)
    start = dt.datetime(y, m, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(y + (m == 12), m % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return int(start.timestamp() * 1000), int(end.timestamp() * 1000)


def months_predicate(months: list[int], time_col: str) -> Column:
    """Rows whose UTC creation month is in ``months`` (197001 also takes NULL).

    Stated as ranges of the raw column so the reader can skip row groups and
    partitions; the month key itself is checked as well for exactness.
    """
    t = F.col(time_col)
    ranges = []
    for m in sorted({int(x) for x in months}):
        lo, hi = month_bounds_ms(m)
        ranges.append((t >= F.lit(lo)) & (t < F.lit(hi)))
        if m == 197001:
            ranges.append(t.isNull())
    if not ranges:
        return F.lit(False)
    return reduce(lambda a, b: a | b, ranges) & month_key(time_col).isin(sorted({int(x) for x in months}))


def month_reload(src: DataFrame, months: list[int] | None, batch: int, spec: TableSpec = VISITS) -> DataFrame:
    """Backfill: source rows of the given creation months, whatever their times."""
    rows = src
    if months is not None:
        rows = src.where(months_predicate(months, spec.month_source))
    return conform(rows, spec).withColumn(BATCH_COL, F.lit(int(batch)).cast("bigint"))


def store_marks(log: DataFrame, stores: list[str], spec: TableSpec = VISITS, group: str = "store_id") -> DataFrame:
    """Per chosen group value, the greatest version in the log (0 if none).

    A value listed more than once has one mark.
    """
    seeds = log.sparkSession.createDataFrame([(s,) for s in dict.fromkeys(stores)], f"{group} string")
    marks = log.where(F.col(group).isin(stores)).groupBy(group).agg(F.max(spec.version).alias("_mark"))
    return seeds.join(marks, group, "left").select(group, F.coalesce("_mark", F.lit(0)).cast("bigint").alias("_mark"))


def subset_delta(src: DataFrame, log: DataFrame, stores: list[str], batch: int, spec: TableSpec = VISITS,
                 group: str = "store_id") -> DataFrame:
    """Delta of the chosen groups only, each against its own mark."""
    marks = store_marks(log, stores, spec, group)
    rows = src.where(F.col(group).isin(stores)).join(marks, group, "inner")
    rows = rows.where(changed_predicate(F.col("_mark"), spec)).drop("_mark")
    return conform(rows, spec).withColumn(BATCH_COL, F.lit(int(batch)).cast("bigint"))


def marked_delta(src: DataFrame, marks: DataFrame, batch: int, only: list[str] | None = None, spec: TableSpec = VISITS,
                 group: str = "store_id") -> DataFrame:
    """Delta of each group against its own mark in ``marks(group, _mark)``, 0 if it has none.

    With ``only``, other groups are left out.
    """
    rows = src if only is None else src.where(F.col(group).isin(list(dict.fromkeys(only))))
    rows = rows.join(marks, group, "left").where(changed_predicate(F.coalesce("_mark", F.lit(0)), spec)).drop("_mark")
    return conform(rows, spec).withColumn(BATCH_COL, F.lit(int(batch)).cast("bigint"))


def apply_update(df: DataFrame, cond: Column, assignments: dict) -> DataFrame:
    """``UPDATE ... SET ... WHERE cond`` as one projection over ``df``."""
    sets = {c: F.when(cond, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(c)).cast(df.schema[c].dataType)
            for c, v in assignments.items()}
    return df.withColumns(sets)


def expire_lapsed(src: DataFrame, as_of_ms: int) -> DataFrame:
    """Bulk correction: lapsed visits become expired with version ``as_of_ms``."""
    t = F.lit(int(as_of_ms)).cast("bigint")
    cond = (F.col("expires_at") < t) & (F.col("expired").isNull() | (F.col("expired") != 1))
    return apply_update(src, cond, {"expired": 1, "updated_at": t})
