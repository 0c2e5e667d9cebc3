"""Resolving a version log to the current state, and time travel over it.

The log is append-only: a key appears once per sync run that copied a new
version of it, exact duplicates included.  The current state keeps, per key,
the row with the greatest version, then the greatest ``_batch``.  Remaining
ties (exact duplicates, or rows that differ but tie on both) are broken by a
row hash so that a recomputed task picks the same row.

Plan shape: ``row_number() == 1`` over ``partitionBy(key)`` becomes a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each map
task sends at most one row per key: a hot key is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.spec import BATCH_COL, VISITS, TableSpec

_RN = "_tm_rn"
_TIE = "_tm_tie"


def top_per_key(df: DataFrame, key: str | list[str], order: list, keep: int = 1) -> DataFrame:
    """The first ``keep`` rows per key under ``order`` (a total order is added)."""
    keys = [key] if isinstance(key, str) else list(key)
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    w = Window.partitionBy(*keys).orderBy(*order, F.col(_TIE).desc())
    return (
        df.withColumn(_TIE, tie)
        .withColumn(_RN, F.row_number().over(w))
        .where(F.col(_RN) <= keep)
        .drop(_RN, _TIE)
    )


def latest_state(log: DataFrame, spec: TableSpec = VISITS, columns: list[str] | None = None) -> DataFrame:
    """Current state: per key, the row with the greatest (version, _batch).

    With ``columns``, only the key, version, batch and those columns are
    resolved (and read): the tie-break hash covers the same columns, so the
    Parquet scan is pruned to what the caller uses.
    """
    if columns is not None:
        keep = [spec.key, spec.version] + ([BATCH_COL] if BATCH_COL in log.columns else [])
        log = log.select(*dict.fromkeys(keep + list(columns)))
    order = [F.col(spec.version).desc()]
    if BATCH_COL in log.columns:
        order.append(F.col(BATCH_COL).desc_nulls_last())
    return top_per_key(log, spec.key, order)


def current_where(log: DataFrame, cond, spec: TableSpec = VISITS, columns: list[str] | None = None) -> DataFrame:
    """Current rows that satisfy ``cond``, resolving only keys that could.

    A key's current row can satisfy ``cond`` only if one of its versions does,
    so the keys with a matching version are found first (a filtered scan) and
    only their versions are resolved; the condition is then applied to the
    current rows, so an older matching version never reappears.  A point
    lookup shuffles a handful of keys instead of the whole log.
    """
    candidates = log.where(cond).select(spec.key).distinct()
    return latest_state(log.join(candidates, spec.key, "left_semi"), spec, columns).where(cond)


def latest_by_argmax(log: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """Current state by aggregation: per key, ``max_by`` of the row by (version, _batch).

    The same answer as :func:`latest_state` for a full-history table, as one
    grouped aggregate; the row travels as a struct through a sort-based
    aggregate with map-side partial results.
    """
    cols = [c for c in log.columns if c != spec.key]
    order = [F.col(spec.version)] + ([F.col(BATCH_COL)] if BATCH_COL in log.columns else [])
    order.append(F.xxhash64(*[F.col(c) for c in log.columns]))
    g = log.groupBy(spec.key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    return g.select(spec.key, "_row.*").select(*log.columns)


def live_rows(current: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """Hide soft-deleted rows; must run after :func:`latest_state`."""
    return current.where(F.col(spec.delete_flag) == 0)


def state_as_of(log: DataFrame, batch: int, spec: TableSpec = VISITS) -> DataFrame:
    """Time travel: the current state as it stood after sync run ``batch``."""
    return latest_state(log.where(F.col(BATCH_COL) <= F.lit(batch)), spec)


def version_history(log: DataFrame, cols: list[str], spec: TableSpec = VISITS) -> DataFrame:
    """Each stored version with the previous version's values of ``cols``.

    Replays of a version collapse to the last batch.  Both windows group by the
    key alone, so the log is shuffled once, with the needed columns only.
    """
    log = log.select(spec.key, spec.version, BATCH_COL, *cols)
    w = Window.partitionBy(spec.key).orderBy(spec.version)
    last = Window.partitionBy(spec.key).orderBy(
        spec.version, F.col(BATCH_COL).desc_nulls_last(), F.xxhash64(*[F.col(c) for c in log.columns]).desc())
    v = log.withColumn(_TIE, F.lag(spec.version).over(last)).where(~F.col(_TIE).eqNullSafe(F.col(spec.version))).drop(_TIE)
    out = [F.col(spec.key), F.col(spec.version), F.lag(spec.version).over(w).alias(f"prev_{spec.version}")]
    for c in cols:
        out += [F.col(c), F.lag(c).over(w).alias(f"prev_{c}")]
    return v.select(*out)


def changes_between(log: DataFrame, b1: int, b2: int | None = None, spec: TableSpec = VISITS,
                    keep_old: tuple[str, ...] = ("points", "is_deleted")) -> DataFrame:
    """Keys whose state after run ``b2`` (default: the last) differs in version from after ``b1``, or is new.

    Returns the later rows with ``old_<key>``, ``old_<version>`` and ``old_<c>``
    for ``c`` in ``keep_old``, NULL for inserted keys.  Only keys with a row
    written in runs (b1, b2] can differ, so only their rows are resolved: one
    grouping keeps the latest row of either run.
    """
    upto = log if b2 is None else log.where(F.col(BATCH_COL) <= F.lit(b2))
    touched = upto.where(F.col(BATCH_COL) > F.lit(b1)).select(F.col(spec.key).alias("_key")).distinct()
    scoped = upto.join(touched, F.col(spec.key).eqNullSafe(F.col("_key")), "left_semi")
    order = F.struct(F.col(spec.version), F.col(BATCH_COL), F.xxhash64(*[F.col(c) for c in log.columns]))
    old = list(dict.fromkeys([spec.key, spec.version, *keep_old]))
    both = scoped.groupBy(F.col(spec.key).alias("_key")).agg(
        F.max_by(F.struct(*log.columns), order).alias("_new"),
        F.max_by(F.struct(*old), F.when(F.col(BATCH_COL) <= F.lit(b1), order)).alias("_old"))
    changed = F.col("_old").isNull() | (F.col(f"_new.{spec.version}") != F.col(f"_old.{spec.version}"))
    return both.where(changed).select("_new.*", *[F.col(f"_old.{c}").alias(f"old_{c}") for c in old])
