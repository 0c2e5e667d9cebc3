"""Physical-plan checks: pruning, pushdown and map-side reduction."""

import os

from tidemark.operators import incremental as inc
from tidemark.plans import maintenance, replica


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_state_reduces_map_side_and_prunes_columns(spark, sf001):
    plan = plan_of(replica.points_by_phone_top10(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    read_schema = scan.split("ReadSchema: ")[1]
    assert "phone_number" in read_schema and "points" in read_schema
    assert "receipt" not in read_schema and "cashier_id" not in read_schema


def test_extraction_predicate_reaches_the_reader(spark, sf001):
    src = spark.read.parquet(os.path.join(sf001, "visits.parquet"))
    plan = plan_of(inc.delta_batch(src, 1_759_000_000_000, 2))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    pushed = scan.split("PushedFilters: ")[1]
    assert pushed.startswith("[Or(GreaterThanOrEqual(updated_at,1759000000000),And(IsNull(updated_at)")


def test_month_range_scan_prunes_partitions(spark, sf001):
    plan = plan_of(maintenance.scan_month_range(spark, sf001))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    partition_filters = scan.split("PartitionFilters: ")[1].split("]")[0]
    assert "created_month" in partition_filters


def test_mark_reads_two_columns_and_combines_partial_maxima(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "visit_log.parquet"))
    plan = plan_of(inc.mark_and_batch(log))
    assert "partial_max(updated_at" in plan and "Exchange SinglePartition" in plan
    assert "ReadSchema: struct<updated_at:bigint,_batch:bigint>" in plan


def test_reclustered_files_are_globally_ordered_by_store_then_time(spark, sf001):
    import pyarrow.parquet as pq
    from tidemark.plans import maintenance
    # Keep every range partition as its own file so ordering across files is exercised.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = maintenance.recluster_by_store(spark, sf001)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted(out.inputFiles(), key=lambda f: f.rsplit("/", 1)[-1])
    keys = []
    for f in files:
        t = pq.read_table(f.replace("file://", ""), columns=["store_id", "created_at"]).to_pylist()
        keys += [(r["store_id"], r["created_at"] is not None, r["created_at"] or 0) for r in t]
    assert len(files) > 1
    assert keys == sorted(keys)
    assert len(keys) == spark.read.parquet(os.path.join(sf001, "visit_log.parquet")).count()


def test_month_partitioned_writes_are_key_sorted_per_file(spark, sf001):
    import glob
    import tempfile

    import pyarrow.parquet as pq

    from tidemark.operators.incremental import delta_batch
    from tidemark.operators.sync import write_observed
    from tidemark.sources.logstore import write_month_partitioned
    src = spark.read.parquet(os.path.join(sf001, "visits.parquet"))
    log_root = tempfile.mkdtemp(prefix="tidemark-log-")
    write_observed(delta_batch(src, 0, 1), log_root, 1)
    table = tempfile.mkdtemp(prefix="tidemark-months-") + "/t"
    write_month_partitioned(spark.read.parquet(os.path.join(sf001, "visit_log.parquet")), table)
    for root in (log_root, table):
        files = glob.glob(os.path.join(root, "**", "*.parquet"), recursive=True)
        assert files and all("/created_month=" in f for f in files)
        for f in files:
            ids = pq.read_table(f, columns=["id"]).column("id").to_pylist()
            assert ids == sorted(ids)


def test_retention_keeps_no_month_folder_below_the_cut(spark, sf001):
    import re
    from tidemark.plans import maintenance
    out = maintenance.retain_months(spark, sf001, min_month=202508)
    months = {int(m) for f in out.inputFiles() for m in re.findall(r"created_month=(\d+)", f)}
    assert months and min(months) >= 202508


def test_purge_reports_the_purged_ids(spark, sf001, caplog):
    import logging

    from tests.compare import duck_views
    from tidemark.plans import maintenance
    with caplog.at_level(logging.INFO, logger="tidemark.jobs"):
        maintenance.purge_hard_deletes(spark, sf001)
    expected = duck_views(sf001).execute(
        "SELECT count(DISTINCT id) FROM visit_log WHERE id NOT IN (SELECT id FROM visits)").fetchone()[0]
    assert f"purged {expected} ids" in caplog.text


def test_month_range_scan_reads_only_the_covered_month(spark, sf001):
    import re

    from tests.compare import duck_views
    from tidemark.plans import maintenance
    lo, hi = 1756684800000, 1759276800000  # 2025-09-01 and 2025-10-01, UTC
    out = maintenance.scan_month_range(spark, sf001, lo, hi)
    scan = [ln for ln in plan_of(out).splitlines() if "FileScan parquet" in ln][0]
    partition_filters = scan.split("PartitionFilters: ")[1].split("], ")[0]
    bounds = re.findall(r"created_month#\d+ (>=|<=) (\d+)", partition_filters)
    assert sorted(bounds) == [("<=", "202509"), (">=", "202509")], partition_filters
    expected = duck_views(sf001).execute(
        f"SELECT count(*) FROM visit_log WHERE created_at >= {lo} AND created_at < {hi}").fetchone()[0]
    assert out.count() == expected > 0
