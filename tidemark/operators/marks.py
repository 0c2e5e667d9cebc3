"""The mark store: an append-only table of committed high-water marks.

Columns: ``table_name string, watermark bigint, updated_at timestamp`` (commit
time) and ``_batch bigint`` (the run whose data the mark covers).  A mark is
committed only after its batch's data is written, so a crash in between leaves
the old mark and the rerun replaces the uncommitted batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.spec import BATCH_COL

MARK_SCHEMA = "table_name string, watermark bigint, updated_at timestamp, _batch bigint"


def latest_marks(marks: DataFrame) -> DataFrame:
    """Per table name (exact), the latest commit: by updated_at, then _batch (NULL lowest)."""
    w = Window.partitionBy("table_name").orderBy(F.desc_nulls_last("updated_at"), F.desc_nulls_last("_batch"),
                                                 F.desc("watermark"))
    top = marks.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return top.select("table_name", "watermark", "_batch", "updated_at")


def committed_mark(marks: DataFrame, table: str) -> tuple[int, int]:
    """(watermark, batch) of the table's commit with the greatest batch, ties by latest commit.

    Returns ``(0, 0)`` when the table has no commit.
    """
    row = (marks.where((F.col("table_name") == F.lit(table)) & F.col("_batch").isNotNull())
           .orderBy(F.desc("_batch"), F.desc_nulls_last("updated_at"), F.desc("watermark"))
           .select("watermark", "_batch").first())
    if row is None:
        return 0, 0
    return int(row["watermark"]), int(row["_batch"])


def latest_mark_value(marks: DataFrame, table: str) -> int:
    """Watermark of the table's latest commit by commit time (a manual reset counts); 0 if none."""
    row = (marks.where(F.col("table_name") == F.lit(table))
           .orderBy(F.desc_nulls_last("updated_at"), F.desc_nulls_last("_batch"), F.desc("watermark"))
           .select("watermark").first())
    return 0 if row is None else int(row["watermark"])


def commit_mark(spark: SparkSession, store_path: str, table: str, watermark: int, batch: int | None,
                when: dt.datetime | None = None) -> None:
    """Append one commit row to the mark store."""
    when = when or dt.datetime.now(dt.timezone.utc)
    row = spark.createDataFrame([(table, int(watermark), when, batch)], MARK_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(store_path)


def group_marks(spark: SparkSession, store_path: str, group: str = "store_id") -> DataFrame:
    """``(group, _mark)``: the mark of each group value in a store of group marks.

    A mark never falls, so it is the greatest one committed.
    """
    rows = spark.read.schema(f"{group} string, watermark bigint, {BATCH_COL} bigint").parquet(store_path)
    return rows.groupBy(group).agg(F.max("watermark").alias("_mark"))


def commit_group_marks(written: DataFrame, store_path: str, version: str = "updated_at", group: str = "store_id") -> None:
    """Append the greatest version of each group in ``written`` to the store of group marks."""
    tops = written.groupBy(group).agg(F.max(version).alias("watermark"), F.max(BATCH_COL).alias(BATCH_COL))
    tops.write.mode("append").parquet(store_path)


def read_marks(spark: SparkSession, store_path: str) -> DataFrame:
    """The mark store at ``store_path`` with its declared schema."""
    return spark.read.schema(MARK_SCHEMA).parquet(store_path)
