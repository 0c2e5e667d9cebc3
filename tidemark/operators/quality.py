"""Data-quality and reconciliation checks between source and replica.

Key comparisons are exact string matches.  Source-versus-replica checks are
anti/semi joins on the key: both sides are shuffled on the key once (the
resolved state is already partitioned on it), and no side is broadcast, since
both grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import month_key, phone_issue, row_checksum
from tidemark.functions.columns import row_checksum_of


def constraint_violations(src: DataFrame, not_null: list[str], key: str) -> DataFrame:
    """One row per check: NULL counts per NOT NULL column, and duplicated keys."""
    names = [f"not_null:{c}" for c in not_null]
    counts = src.agg(*[F.count_if(F.col(c).isNull()).alias(n) for c, n in zip(not_null, names)])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(f"`{n}`").cast("bigint").alias("violations")) for n in names
    ])).alias("c")).select("c.*")
    dupes = (src.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")
             .agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
             .select(F.lit("duplicate_key").alias("check_name"), "violations"))
    return stacked.unionByName(dupes)


def orphans(current: DataFrame, src: DataFrame, key: str = "id") -> DataFrame:
    """Replica rows whose key no longer exists in the source (hard deletes)."""
    return current.join(src.select(key), key, "left_anti")


def kept_in_source(current: DataFrame, src: DataFrame, key: str = "id") -> DataFrame:
    """Replica rows whose key still exists in the source."""
    return current.join(src.select(key), key, "left_semi")


def apply_delete_log(current: DataFrame, deletes: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """Drop current rows deleted by an entry with an equal key and a version at or after theirs.

    Repeated entries are collapsed to the latest per key first, so the join
    is key-unique on the delete side.
    """
    latest = deletes.groupBy(key).agg(F.max("version").alias("_del_version"))
    j = current.join(latest, key, "left")
    return j.where(F.col("_del_version").isNull() | (F.col("_del_version") < F.col(version))).drop("_del_version")


def phone_audit(src: DataFrame) -> DataFrame:
    """Source rows whose phone number is not canonical, with the kind of problem."""
    return src.select("id", "phone_number", phone_issue("phone_number").alias("issue")).where(
        F.col("issue").isNotNull())


def month_checksums(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per creation month: rows and the summed checksum of ``cols``."""
    return df.groupBy(month_key("created_at").alias("created_month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row_checksum(cols)).alias("checksum"))


def reconcile_months(src: DataFrame, current: DataFrame, shared: list[str], key: str = "id",
                     version: str = "updated_at") -> DataFrame:
    """Per creation month: source and replica rows, unmatched version pairs, checksums.

    Source versions are taken with NULL as 0, as they would be stored.  Both
    sides are unique per key, so the full outer join on the key, by which the
    replica is partitioned already, keeps every row of each side exactly once;
    each joined row is then counted in its source month and in its replica month.
    """
    def side(df: DataFrame, tag: str) -> DataFrame:
        v = F.coalesce(F.col(version), F.lit(0).cast("bigint"))
        cols = [v.alias(version) if c == version else F.col(c) for c in shared]
        return df.select(F.col(key), v.alias(f"{tag}_v"), month_key("created_at").alias(f"{tag}_m"),
                         row_checksum_of(cols).alias(f"{tag}_ck"))

    j = side(src, "s").join(side(current, "t"), key, "full_outer")
    same = F.coalesce(F.col("s_v") == F.col("t_v"), F.lit(False))
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    no_sum = F.lit(0).cast("decimal(38,0)")
    s_part = F.when(F.col("s_m").isNotNull(), F.struct(
        F.col("s_m").alias("m"), one.alias("sr"), zero.alias("tr"),
        F.when(same, zero).otherwise(one).alias("mi"), zero.alias("ex"),
        F.col("s_ck").alias("sck"), no_sum.alias("tck")))
    t_part = F.when(F.col("t_m").isNotNull(), F.struct(
        F.col("t_m").alias("m"), zero.alias("sr"), one.alias("tr"), zero.alias("mi"),
        F.when(same, zero).otherwise(one).alias("ex"),
        no_sum.alias("sck"), F.col("t_ck").alias("tck")))
    recs = j.select(F.explode(F.array(s_part, t_part)).alias("r")).where(F.col("r").isNotNull()).select("r.*")
    g = recs.groupBy(F.col("m").alias("created_month")).agg(
        F.sum("sr").alias("source_rows"), F.sum("tr").alias("target_rows"),
        F.sum("mi").alias("missing_in_target"), F.sum("ex").alias("extra_in_target"),
        F.sum("sck").alias("_sck"), F.sum("tck").alias("_tck"))
    return g.select(
        "created_month",
        *[F.col(c).cast("bigint").alias(c) for c in ["source_rows", "target_rows", "missing_in_target", "extra_in_target"]],
        ((F.col("missing_in_target") == 0) & (F.col("extra_in_target") == 0)
         & (F.col("source_rows") == F.col("target_rows"))).alias("in_sync"),
        F.col("_sck").eqNullSafe(F.col("_tck")).alias("checksums_equal"),
    )
