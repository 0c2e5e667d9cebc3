"""Jobs that change a replica between its regular syncs and show that the next sync goes on rightly.

Each combines a repair, a purge, a migration or a wider scope with the sync that
follows.  The mark of that sync is kept in a mark store, so neither reloaded nor
purged rows can move it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import month_key, row_checksum
from tidemark.operators import checksum_tree as ct
from tidemark.operators.incremental import conform, new_columns, read_mark
from tidemark.operators.marks import commit_group_marks, commit_mark
from tidemark.operators.quality import kept_in_source
from tidemark.operators.state import latest_state, top_per_key
from tidemark.operators.sync import backfill_once, batch_rows, committed_log, feed_targets, resume_once, sync_groups, sync_once
from tidemark.operators.verification import print_reports
from tidemark.plans.common import visit_log, visits
from tidemark.plans.sync import busiest_stores
from tidemark.session import fresh_path
from tidemark.sources.logstore import compact, note_commit, read_log, write_base, write_batch
from tidemark.spec import BATCH_COL, VISITS

log = logging.getLogger("tidemark.jobs")


def kept_mark(spark: SparkSession, lg: DataFrame) -> tuple[str, int]:
    """A new mark store that holds the log's mark, and the log's last batch."""
    mark, batch = read_mark(lg)
    store = fresh_path(spark, "marks")
    commit_mark(spark, store, VISITS.name, mark, batch - 1)
    return store, batch - 1


def nightly_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Purge hard-deleted visits and superseded versions, then sync and verify; the current state afterwards."""
    lg, src = visit_log(spark, folder), visits(spark, folder)
    marks, last = kept_mark(spark, lg)
    root = fresh_path(spark, "visit_log")
    write_base(kept_in_source(latest_state(lg), src), root, last)
    purged = lg.agg(F.count_distinct("id")).first()[0] - read_log(spark, root).count()
    log.info("purged %d ids hard-deleted at the source", purged)
    resume_once(src, root, marks)
    maintained = committed_log(spark, root, marks)
    summary = print_reports(maintained)
    if not summary["passed"]:
        raise RuntimeError(f"the maintained log is not sound: {summary}")
    return latest_state(maintained)


def repair_months_between_syncs(spark: SparkSession, folder: str, months: tuple[int, ...] = (202508,)) -> DataFrame:
    """Reload chosen months as one batch, then run the next sync from the mark before; the rows of both batches."""
    src = visits(spark, folder)
    marks, last = kept_mark(spark, visit_log(spark, folder))
    root = fresh_path(spark, "visit_log")
    backfill_once(src, list(months), root, marks)
    resume_once(src, root, marks)
    return batch_rows(spark, root, last + 1).unionByName(batch_rows(spark, root, last + 2))


def adopt_new_column(spark: SparkSession, folder: str) -> DataFrame:
    """Store the log with the columns that the source gained, filled for visits copied earlier; its current state.

    Nothing else of the source is copied and the mark stays, so the next sync
    finds the same changes.  Running the job on its own result changes nothing.
    """
    lg, src = visit_log(spark, folder), visits(spark, folder)
    added = new_columns(src, lg)
    wide = VISITS.widened([src.schema[c] for c in added])
    values = top_per_key(src.select("id", "updated_at", *added), "id", [F.desc_nulls_last("updated_at")]).drop("updated_at")
    root = fresh_path(spark, "visit_log")
    write_base(lg.join(values, "id", "left"), root, read_mark(lg)[1] - 1, wide)
    return latest_state(read_log(spark, root, wide), wide).select(wide.columns)


def migrate_to_new_target(spark: SparkSession, folder: str, seeded: int = 1) -> DataFrame:
    """Feed an old target and a new one that holds only the batches up to ``seeded``, then compare them per month.

    Both states are reduced to id, version, month and checksum before they are
    resolved.  The ids that differ are written as a table.
    """
    lg = visit_log(spark, folder)
    held = {fresh_path(spark, "old_target"): lg, fresh_path(spark, "new_target"): lg.where(F.col(BATCH_COL) <= seeded)}
    batch, _ = feed_targets(visits(spark, folder), held)

    def state(root: str, tag: str) -> DataFrame:
        rows = held[root].unionByName(batch_rows(spark, root, batch))
        narrow = rows.select("id", "updated_at", BATCH_COL, month_key("created_at").alias("month"), row_checksum(VISITS.columns).alias("sum"))
        return latest_state(narrow).select("id", *[F.col(c).alias(f"{tag}_{c}") for c in ("updated_at", "month", "sum")])

    old, new = (state(root, tag) for root, tag in zip(held, ("old", "new")))
    path = fresh_path(spark, "compared_ids")
    same = F.coalesce(F.col("old_updated_at") == F.col("new_updated_at"), F.lit(False))
    old.join(new, "id", "full_outer").withColumn("same", same).write.parquet(path)
    pairs = spark.read.parquet(path)
    differing = fresh_path(spark, "differing_ids")
    pairs.where(~(F.col("old_sum").eqNullSafe(F.col("new_sum")))).write.parquet(differing)
    log.info("ids whose rows differ between the targets are listed in %s", differing)

    side = lambda tag: pairs.where(f"{tag}_month is not null").select(
        F.col(f"{tag}_month").alias("created_month"), F.lit(tag).alias("side"), "same", F.col(f"{tag}_sum").alias("sum"))
    rows = lambda tag: F.count_if(F.col("side") == tag)
    only = lambda tag: F.count_if((F.col("side") == tag) & ~F.col("same"))
    total = lambda tag: F.sum(F.when(F.col("side") == tag, F.col("sum")))
    months = side("old").unionByName(side("new")).groupBy("created_month").agg(
        rows("old").alias("old_rows"), rows("new").alias("new_rows"), only("old").alias("only_old"), only("new").alias("only_new"),
        total("old").eqNullSafe(total("new")).alias("equal_sums"))
    wrong = sorted(r["created_month"] for r in months.where("not equal_sums").collect())
    if wrong:
        log.warning("months whose checksums differ: %s", wrong)
    return months.select("created_month", "old_rows", "new_rows", "only_old", "only_new",
                         F.expr("only_old = 0 and only_new = 0 and old_rows = new_rows").alias("agree"))


def lift_store_filter(spark: SparkSession, folder: str, stores: list[str] | None = None) -> DataFrame:
    """Sync only some stores (default: the busiest), then all, each from its own kept mark; the rows of both batches."""
    lg, src = visit_log(spark, folder), visits(spark, folder)
    stores = busiest_stores(src, 1) if stores is None else stores
    marks, root = fresh_path(spark, "store_marks"), fresh_path(spark, "visit_log")
    _, batch = read_mark(lg)
    commit_group_marks(lg, marks)
    first = sync_groups(src, root, marks, batch, stores)
    return first.unionByName(sync_groups(src, root, marks, batch + 1))


def upkeep_with_open_sync(spark: SparkSession, folder: str, committed: int = 300) -> DataFrame:
    """Compact the log while the sync after run ``committed`` is written but not committed, then resume that sync."""
    lg = visit_log(spark, folder)
    done = lg.where(F.col(BATCH_COL) <= committed)
    root, marks = fresh_path(spark, "visit_log"), fresh_path(spark, "marks")
    write_base(done, root, committed)
    commit_mark(spark, marks, VISITS.name, read_mark(done)[0], committed)
    note_commit(spark, root, committed)
    write_batch(lg.where(F.col(BATCH_COL) == committed + 1), root, committed + 1)
    compact(spark, root, root)
    resume_once(visits(spark, folder), root, marks)
    return latest_state(committed_log(spark, root, marks)).select(VISITS.columns)


def paired(source: DataFrame, replica: DataFrame) -> DataFrame:
    """``id, _leaf, s, r``: each measured source row with the replica's row of its id, and replica rows without one.

    Both tables meet in ranges of leaves, in which the repaired rows are stored.  A NULL id has no counterpart.
    """
    side = lambda rows, name: rows.select("id", ct.LEAF, F.struct("*").alias(name))
    together = side(source, "s").unionByName(side(replica, "r"), allowMissingColumns=True).repartitionByRange(ct.LEAF)
    of_id = Window.partitionBy(ct.LEAF, "id")
    other = F.when(F.col("s").isNull(), F.col("r")).when(F.col("id").isNotNull(), F.max("r").over(of_id))
    return (together.select("id", ct.LEAF, "s", other.alias("r"), F.count("s").over(of_id).alias("_sources"))
            .where("s is not null or id is null or _sources = 0").drop("_sources"))


def repair_drift(src: DataFrame, root: str, batch: int) -> DataFrame:
    """Make a stored, measured state equal to the source; returns the ids that differed.

    Only leaves whose checksums differ are read in full and written again.  A
    difference that remains raises an error.
    """
    spark = src.sparkSession
    source = ct.measured(conform(src))
    sums = fresh_path(spark, "source_checksums")
    ct.tree(source).write.parquet(sums)
    leaves = ct.differing_leaves(spark.read.parquet(sums), ct.read_tree(spark, root))
    log.info("%d of %d groups of visits differ", len(leaves), ct.LEAVES)
    both = paired(source.where(F.col(ct.LEAF).isin(leaves)), ct.read_state(spark, root, leaves).select("id", BATCH_COL, "updated_at", ct.LEAF, ct.SUM))
    same = F.col(f"s.{ct.SUM}").eqNullSafe(F.col(f"r.{ct.SUM}"))
    issue = F.when(F.col("r").isNull(), "missing").when(F.col("s").isNull(), "extra").when(~same, "changed")
    path = fresh_path(spark, "drifted_visits")
    both.withColumn("issue", issue).write.parquet(path)
    compared = spark.read.parquet(path)
    if leaves:
        number = F.when(F.col("issue").isNull(), F.col(f"r.{BATCH_COL}")).otherwise(F.lit(int(batch)))
        ct.write_state(compared.where("s is not null").select(
            *[F.col(f"s.{c}") for c in VISITS.columns], number.cast("bigint").alias(BATCH_COL), f"s.{ct.LEAF}", f"s.{ct.SUM}"), root, leaves)
        if ct.differing_leaves(spark.read.parquet(sums), ct.read_tree(spark, root)):
            raise RuntimeError("the repaired replica still differs from the source")
    return compared.where("issue is not null").select(
        "id", "issue", F.col("s.updated_at").alias("source_version"), F.col("r.updated_at").alias("replica_version"))


def repair_replica_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find every visit whose content differs between source and replica, and repair the stored replica.

    The mark of the next sync is kept apart, so the repair does not move it.
    """
    lg = visit_log(spark, folder)
    _, last = kept_mark(spark, lg)
    root = fresh_path(spark, "visit_state")
    ct.write_state(ct.measured_state(lg), root)
    return repair_drift(visits(spark, folder), root, last + 1)


def undo_bulk_update(spark: SparkSession, folder: str, accident: int = 1758765600017, version: int = 1759212000000) -> DataFrame:
    """Give the visits that a bulk UPDATE touched their previous values back as a new version, and sync them.

    The touched visits are those whose version is still ``accident``; their
    values come from the log.  The corrected source is stored and synced.
    Touched visits without an earlier version are listed as a table.
    """
    lg, src = visit_log(spark, folder), visits(spark, folder)
    added = new_columns(src, lg)
    touched = src.where(F.col("updated_at") == accident).select("id", *added)
    earlier = latest_state(lg.where(F.col("updated_at") < accident).join(touched, "id", "left_semi"))
    path = fresh_path(spark, "restored_visits")
    (earlier.withColumn("updated_at", F.lit(version).cast("bigint")).join(touched, "id")
     .select(*VISITS.columns, *added).write.parquet(path))
    restored = spark.read.parquet(path)
    lost = fresh_path(spark, "visits_without_earlier_version")
    touched.select("id").join(restored, "id", "left_anti").write.parquet(lost)
    log.info("touched visits without an earlier version are listed in %s", lost)
    corrected = fresh_path(spark, "corrected_visits")
    src.join(restored.select("id"), "id", "left_anti").select(restored.columns).union(restored).write.parquet(corrected)
    synced = sync_once(spark.read.parquet(corrected), lg, fresh_path(spark, "visit_log"))
    log.info("the next sync copied %d rows", synced.rows_written)
    return restored
