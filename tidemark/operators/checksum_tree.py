"""A tree of checksums over groups of keys, which finds differing rows without reading the others.

Keys are hashed into leaves.  A leaf holds the number of its rows and the sum of
their checksums, and each node above it the totals of 16 nodes.  Two tables are
compared from the root down, so equal parts end the search at once.  The tree is
stored with its rows, which lie in the order of their leaves: a reader that asks
for some leaves skips the rest by file statistics.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import row_checksum
from tidemark.sources.attempts import finish_attempt, latest_per_partition, new_attempt_path
from tidemark.spec import BATCH_COL, VISITS, TableSpec

#: Levels below the root, and bits of a node's place that each adds.
DEPTH, FAN_BITS = 3, 4
LEAVES = 1 << (DEPTH * FAN_BITS)
WRITE, LEAF, SUM = "_write", "_leaf", "_sum"


def measured(rows: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """Rows with their leaf and checksum."""
    return rows.withColumn(LEAF, F.pmod(F.xxhash64(spec.key), F.lit(LEAVES)).cast("int")).withColumn(SUM, row_checksum(spec.columns))


def measured_state(log: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """The current rows of a log, measured; a key whose latest rows differ gets a checksum that equals no other.

    Rows move once, to the range of leaves that holds their key.
    """
    key = Window.partitionBy(LEAF, spec.key)
    latest = key.orderBy(F.desc(spec.version), F.desc_nulls_last(BATCH_COL))
    top = measured(log, spec).repartitionByRange(LEAF).withColumn("_rank", F.rank().over(latest)).where("_rank = 1").drop("_rank")
    tied = F.min(SUM).over(key) != F.max(SUM).over(key)
    first = F.row_number().over(key.orderBy(SUM))
    return (top.withColumn("_tied", tied).withColumn("_first", first).where("_first = 1")
            .withColumn(SUM, F.when(F.col("_tied"), F.lit(-1)).otherwise(F.col(SUM)).cast("decimal(38,0)")).drop("_tied", "_first"))


def tree(rows: DataFrame, leaves: list[int] | None = None) -> DataFrame:
    """``level, node, rows, total`` of measured rows; given ``leaves`` appear even if no row is in them."""
    found = rows.groupBy(F.col(LEAF).alias("leaf")).agg(F.count(F.lit(1)).alias("rows"), F.sum(SUM).alias("total"))
    if leaves is not None:
        asked = rows.sparkSession.range(LEAVES).select(F.col("id").cast("int").alias("leaf")).where(F.col("leaf").isin(leaves))
        found = asked.join(found, "leaf", "left").fillna(0, ["rows"])
    return rolled_up(found)


def rolled_up(leaves: DataFrame) -> DataFrame:
    """The whole tree above ``leaves(leaf, rows, total)``."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("level")
    node = F.expr(f"shiftright(leaf, {FAN_BITS} * ({DEPTH} - level))")
    return leaves.select("*", levels).groupBy("level", node.alias("node")).agg(
        F.sum("rows").alias("rows"), F.sum(F.coalesce("total", F.lit(0))).cast("decimal(38,0)").alias("total"))


def differing_leaves(a: DataFrame, b: DataFrame) -> list[int]:
    """The leaves in which two stored trees differ, found from the root down."""
    nodes = [0]
    for level in range(DEPTH + 1):
        side = lambda t, name: t.where((F.col("level") == level) & F.col("node").isin(nodes)).select("node", F.struct("rows", "total").alias(name))
        both = side(a, "a").join(side(b, "b"), "node", "full_outer")
        differing = [r["node"] for r in both.where(~F.col("a").eqNullSafe(F.col("b"))).select("node").collect()]
        nodes = differing if level == DEPTH else [(n << FAN_BITS) + k for n in differing for k in range(1 << FAN_BITS)]
        if not nodes:
            break
    return sorted(nodes)


def write_state(rows: DataFrame, root: str, leaves: list[int] | None = None) -> None:
    """Store measured rows and their tree; with ``leaves``, they replace what is stored in those leaves.

    Rows stay in their partitions, which should be ranges of leaves.
    """
    spark = rows.sparkSession
    path = new_attempt_path(posixpath.join(root, f"{WRITE}={max(latest_per_partition(spark, root, WRITE), default=-1) + 1}"))
    stored = posixpath.join(path, "rows")
    rows.sortWithinPartitions(LEAF).write.parquet(stored)
    tree(spark.read.schema(rows.schema).parquet(stored), leaves).write.parquet(posixpath.join(path, "tree"))
    finish_attempt(spark, path)


def _stored_tree(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(path, "tree"))


def read_state(spark: SparkSession, root: str, leaves: list[int] | None = None) -> DataFrame:
    """The stored rows, each leaf from the newest write that holds it; optionally of some leaves only."""
    out, newer = None, []
    writes = latest_per_partition(spark, root, WRITE)
    for number in sorted(writes, reverse=True):
        rows = spark.read.parquet(posixpath.join(writes[number], "rows")).where(~F.col(LEAF).isin(newer))
        rows = rows if leaves is None else rows.where(F.col(LEAF).isin(leaves))
        out = rows if out is None else out.union(rows)
        newer += [r["node"] for r in _stored_tree(spark, writes[number]).where(F.col("level") == DEPTH).select("node").collect()] if number else []
    return out


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """The tree of the stored rows, from the stored trees alone."""
    leaves, newer = None, []
    writes = latest_per_partition(spark, root, WRITE)
    for number in sorted(writes, reverse=True):
        part = _stored_tree(spark, writes[number]).where((F.col("level") == DEPTH) & ~F.col("node").isin(newer))
        newer += [r["node"] for r in part.select("node").collect()]
        leaves = part if leaves is None else leaves.union(part)
    return rolled_up(leaves.where("rows > 0").select(F.col("node").alias("leaf"), "rows", "total"))
