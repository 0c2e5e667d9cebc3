"""Edge cases of extraction, marks, resolution and sync runs, on small built rows."""

import tempfile

import pytest

from tests import rows
from tidemark.functions import month_key
from tidemark.operators import incremental as inc
from tidemark.operators import reports
from tidemark.operators.marks import commit_mark, committed_mark, read_marks
from tidemark.operators.state import latest_state, live_rows
from tidemark.operators.sync import sync_once
from tidemark.sources.logstore import read_log


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_boundary_is_inclusive(spark):
    src = rows.source(spark, [{"id": "a", "updated_at": 99}, {"id": "b", "updated_at": 100}, {"id": "c", "updated_at": 101}])
    assert ids(inc.changed_since(src, 100)) == ["b", "c"]


def test_null_version_falls_back_to_creation_time_then_stores_zero(spark):
    src = rows.source(spark, [{"id": "a", "updated_at": None, "created_at": 99},
                              {"id": "b", "updated_at": None, "created_at": 100},
                              {"id": "c", "updated_at": 50, "created_at": 200}])
    out = inc.delta_batch(src, 100, 2).collect()
    assert [(r["id"], r["updated_at"], r["_batch"]) for r in out] == [("b", 0, 2)]


def test_rows_without_times_are_never_extracted(spark):
    src = rows.source(spark, [{"id": "a", "updated_at": None, "created_at": None}])
    assert inc.changed_since(src, 0).count() == 0


def test_lookback_lowers_the_mark_but_not_below_zero(spark):
    src = rows.source(spark, [{"id": "a", "updated_at": 40}, {"id": "b", "updated_at": 95}])
    assert ids(inc.changed_since(src, 100, lookback_ms=10)) == ["b"]
    assert ids(inc.changed_since(src, 100, lookback_ms=1000)) == ["a", "b"]


def test_version_tie_goes_to_later_batch_and_newer_null_values_win(spark):
    lg = rows.log(spark, [{"id": "a", "updated_at": 5, "points": 1.0, "_batch": 1},
                          {"id": "a", "updated_at": 5, "points": 2.0, "_batch": 2},
                          {"id": "b", "updated_at": 1, "points": 3.0, "_batch": 1},
                          {"id": "b", "updated_at": 2, "points": None, "_batch": 2}])
    cur = {r["id"]: r["points"] for r in latest_state(lg).collect()}
    assert cur == {"a": 2.0, "b": None}


def test_soft_delete_hides_the_key_without_reviving_old_versions(spark):
    lg = rows.log(spark, [{"id": "a", "updated_at": 1, "is_deleted": 0},
                          {"id": "a", "updated_at": 2, "is_deleted": 1, "_batch": 2}])
    assert latest_state(lg).count() == 1
    assert live_rows(latest_state(lg)).count() == 0


def test_ids_differing_in_case_or_blanks_are_distinct(spark):
    lg = rows.log(spark, [{"id": "a"}, {"id": "A"}, {"id": "a "}])
    assert latest_state(lg).count() == 3


def test_top_k_orders_nulls_last_then_key(spark):
    cur = rows.log(spark, [{"id": "b", "created_at": None}, {"id": "c", "created_at": 5}, {"id": "a", "created_at": 5}])
    assert [r["id"] for r in reports.earliest_visits(cur).collect()] == ["a", "c", "b"]
    phones = rows.log(spark, [{"id": "1", "phone_number": "x", "points": 5.0}, {"id": "2", "phone_number": "w", "points": 5.0},
                              {"id": "3", "phone_number": None, "points": None}])
    assert [r["phone_number"] for r in reports.points_by_phone(phones).collect()] == ["w", "x", None]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_month_key_is_utc_in_any_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1706745599999,), (1706745600000,), (None,)], "t bigint")
        assert [r[0] for r in df.select(month_key("t")).collect()] == [202401, 202402, 197001]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_sync_runs_write_batches_and_rerun_is_harmless(spark):
    root = tempfile.mkdtemp(prefix="tidemark-log-")
    src = rows.source(spark, [{"id": "a", "updated_at": 10, "created_at": 10},
                              {"id": "b", "updated_at": 20, "created_at": 20, "is_bulk_points": ""},
                              {"id": "c", "updated_at": None, "created_at": None}])
    first = sync_once(src, None, root)
    assert (first.mark_before, first.batch, first.rows_written, first.mark_after) == (0, 1, 2, 20)
    second = sync_once(src, read_log(spark, root), root)
    assert (second.mark_before, second.batch, second.rows_written) == (20, 2, 1)
    stored = read_log(spark, root)
    assert stored.count() == 3
    cur = latest_state(stored)
    assert ids(cur) == ["a", "b"]
    bulk = {r["id"]: r["is_bulk_points"] for r in cur.collect()}
    assert bulk == {"a": None, "b": ""}


def test_empty_delta_writes_nothing(spark):
    root = tempfile.mkdtemp(prefix="tidemark-log-")
    src = rows.source(spark, [{"id": "a", "updated_at": 10}])
    sync_once(src, None, root)
    again = sync_once(src.where("false"), read_log(spark, root), root)
    assert again.rows_written == 0 and again.mark_after == 10
    assert read_log(spark, root).count() == 1


def test_rerun_of_a_batch_replaces_it(spark):
    root = tempfile.mkdtemp(prefix="tidemark-log-")
    src = rows.source(spark, [{"id": "a", "updated_at": 10}, {"id": "b", "updated_at": 11}])
    from tidemark.operators.sync import write_observed
    write_observed(inc.delta_batch(src, 0, 1), root, 1)
    write_observed(inc.delta_batch(src, 0, 1), root, 1)
    assert read_log(spark, root).count() == 2


def test_mark_is_committed_after_the_data(spark):
    root, store = tempfile.mkdtemp(prefix="tidemark-log-"), tempfile.mkdtemp(prefix="tidemark-marks-") + "/m"
    src = rows.source(spark, [{"id": "a", "updated_at": 10}])
    sync_once(src, None, root, mark_store=store)
    assert committed_mark(read_marks(spark, store), "visits") == (10, 1)
    commit_mark(spark, store, "Visits ", 99, 7)
    assert committed_mark(read_marks(spark, store), "visits") == (10, 1)


def test_future_version_blocks_older_changes_until_lookback(spark):
    lg = rows.log(spark, [{"id": "a", "updated_at": 10_000}])
    src = rows.source(spark, [{"id": "a", "updated_at": 10_000}, {"id": "b", "updated_at": 200}])
    mark, _ = inc.read_mark(lg)
    assert ids(inc.changed_since(src, mark)) == ["a"]


def test_compaction_removes_duplicate_versions(spark):
    lg = rows.log(spark, [{"id": "a", "updated_at": 1}, {"id": "a", "updated_at": 2, "_batch": 2}])
    assert reports.duplicate_versions(lg).count() == 1
    assert reports.duplicate_versions(latest_state(lg)).count() == 0


def test_constraint_report_counts_zero_rows_too(spark):
    from tidemark.operators.quality import constraint_violations
    src = rows.source(spark, [{"id": "a"}, {"id": "a"}, {"id": None, "store_id": None}])
    got = {r["check_name"]: r["violations"] for r in constraint_violations(src, ["id", "store_id", "branch_id"], "id").collect()}
    assert got == {"not_null:id": 1, "not_null:store_id": 1, "not_null:branch_id": 0, "duplicate_key": 1}


def test_bulk_update_stamps_only_lapsed_rows(spark):
    src = rows.source(spark, [{"id": "a", "expires_at": 5, "expired": None}, {"id": "b", "expires_at": 5, "expired": 1},
                              {"id": "c", "expires_at": None}, {"id": "d", "expires_at": 50}])
    out = {r["id"]: (r["expired"], r["updated_at"]) for r in inc.expire_lapsed(src, 10).collect()}
    assert out == {"a": (1, 10), "b": (1, 100), "c": (None, 100), "d": (None, 100)}


def test_delete_log_removes_only_at_or_after_the_version(spark):
    from tidemark.operators.quality import apply_delete_log
    cur = rows.log(spark, [{"id": "a", "updated_at": 5}, {"id": "b", "updated_at": 5}, {"id": "c", "updated_at": 5}])
    deletes = spark.createDataFrame([("a", 5), ("a", 6), ("b", 4), ("z", 9)], "id string, version bigint")
    assert ids(apply_delete_log(cur, deletes)) == ["b", "c"]


def test_phone_issues(spark):
    from tidemark.functions import phone_issue
    # Made-up phone numbers for the test.
    cases = [(None, "null"), ("0512345678", None), ("05123 45678", "whitespace"), (" 0512345678", "whitespace"),
             ("+966512345678", "country_prefix"), ("966512345678", "country_prefix"),
             ("٠٥١٢٣٤٥٦٧٨", "non_ascii_digits"),
             ("0512345678\n", "whitespace"), ("05123456", "other")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "p string")
    assert [r[0] for r in df.select(phone_issue("p")).collect()] == [e for _, e in cases]


def test_backfill_of_chosen_months_includes_rows_without_times(spark):
    src = rows.source(spark, [{"id": "a", "created_at": 1706745599999, "updated_at": None},
                              {"id": "b", "created_at": 1706745600000, "updated_at": 5},
                              {"id": "c", "created_at": None, "updated_at": None},
                              {"id": "d", "created_at": 1709251200000}])
    assert ids(inc.month_reload(src, [202401, 197001], 9)) == ["a", "c"]
    assert ids(inc.month_reload(src, [202402], 9)) == ["b"]
    assert ids(inc.month_reload(src, None, 9)) == ["a", "b", "c", "d"]
    assert {r["updated_at"] for r in inc.month_reload(src, [202401], 9).collect()} == {0}


def test_chunked_append_bounds_every_file(spark, sf001):
    import glob
    import os
    from tidemark.sources.tables import read_table
    root = tempfile.mkdtemp(prefix="tidemark-log-")
    src = read_table(spark, sf001, "visits")
    result = sync_once(src, None, root, max_rows_per_file=500)
    files = glob.glob(os.path.join(root, "_batch=1", "**", "*.parquet"), recursive=True)
    counts = [spark.read.parquet(f).count() for f in files]
    assert max(counts) <= 500 and sum(counts) == result.rows_written > 500


def test_command_line_sync_then_verify(spark, sf001):
    import os
    from tidemark import cli
    scratch = tempfile.mkdtemp(prefix="tidemark-cli-")
    env = {"TIDEMARK_SOURCE": os.path.join(sf001, "visits.parquet"), "TIDEMARK_LOG": os.path.join(scratch, "log"),
           "TIDEMARK_MARKS": os.path.join(scratch, "marks")}
    assert cli.run_sync(spark, env) == 0
    assert cli.run_sync(spark, env) == 0
    assert read_log(spark, env["TIDEMARK_LOG"]).select("_batch").distinct().count() == 2
    assert cli.run_verify(spark, env) == 0
    env["TIDEMARK_COMPACT_TO"] = os.path.join(scratch, "compacted")
    assert cli.run_compact(spark, env) == 0
    compacted = spark.read.parquet(env["TIDEMARK_COMPACT_TO"])
    assert compacted.count() == compacted.select("id").distinct().count() == latest_state(
        read_log(spark, env["TIDEMARK_LOG"])).count()
    assert cli.main(["nonsense"]) == 2


def test_resume_after_a_stop_before_the_commit_loses_and_repeats_nothing(spark):
    from tidemark.operators.sync import committed_log, resume_once, write_observed
    root = tempfile.mkdtemp(prefix="tidemark-log-")
    store = tempfile.mkdtemp(prefix="tidemark-marks-") + "/m"
    src1 = rows.source(spark, [{"id": "a", "updated_at": 10}])
    resume_once(src1, root, store)
    src2 = rows.source(spark, [{"id": "a", "updated_at": 10}, {"id": "b", "updated_at": 20}])
    # A run that wrote batch 2 and stopped before committing its mark.
    write_observed(inc.delta_batch(src2, 10, 2), root, 2)
    assert committed_log(spark, root, store).count() == 1
    src3 = rows.source(spark, [{"id": "a", "updated_at": 10}, {"id": "b", "updated_at": 25}])
    again = resume_once(src3, root, store)
    assert (again.mark_before, again.batch, again.rows_written, again.mark_after) == (10, 2, 2, 25)
    stored = committed_log(spark, root, store)
    assert sorted((r["id"], r["updated_at"], r["_batch"]) for r in stored.collect()) == [
        ("a", 10, 1), ("a", 10, 2), ("b", 25, 2)]


def test_argmax_resolution_equals_window_resolution(spark, sf001):
    import os
    from tidemark.operators.state import latest_by_argmax
    lg = spark.read.parquet(os.path.join(sf001, "visit_log.parquet"))
    a, b = latest_state(lg), latest_by_argmax(lg)
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hot_key_with_a_third_of_the_rows_resolves_to_one_row(spark):
    hot = [{"id": "hot", "updated_at": i % 50, "_batch": i % 7 + 1, "points": float(i % 50)} for i in range(600)]
    cold = [{"id": f"k{i}", "updated_at": i} for i in range(1200)]
    lg = rows.log(spark, hot + cold).repartition(9)
    cur = latest_state(lg)
    assert cur.count() == 1201
    top = cur.where("id = 'hot'").first()
    assert (top["updated_at"], top["_batch"]) == (49, max(i % 7 + 1 for i in range(600) if i % 50 == 49))


def test_compact_keeps_current_state_of_a_stored_log(spark):
    from tidemark.sources.logstore import compact
    root = tempfile.mkdtemp(prefix="tidemark-log-")
    sync_once(rows.source(spark, [{"id": "a", "updated_at": 1}, {"id": "b", "updated_at": 2}]), None, root)
    sync_once(rows.source(spark, [{"id": "a", "updated_at": 3}, {"id": "b", "updated_at": 2}]), read_log(spark, root), root)
    out = compact(spark, root, tempfile.mkdtemp(prefix="tidemark-compact-") + "/t")
    assert sorted((r["id"], r["updated_at"]) for r in out.collect()) == [("a", 3), ("b", 2)]
    assert reports.duplicate_versions(out).count() == 0


def test_scale_conf_sizes_partitions_from_input():
    from tidemark.session import scale_conf
    big = scale_conf(100 * 2**40)
    assert int(big["spark.sql.shuffle.partitions"]) == 200_000
    assert int(scale_conf(10 * 2**20)["spark.sql.shuffle.partitions"]) == 8


def test_unfinished_attempt_is_ignored_and_nothing_is_deleted(spark):
    import glob
    import os
    from tidemark.operators.sync import write_observed
    root = tempfile.mkdtemp(prefix="tidemark-log-")
    write_observed(inc.delta_batch(rows.source(spark, [{"id": "a", "updated_at": 1}]), 0, 1), root, 1)
    # An attempt that crashed before its commit: data but no _SUCCESS marker.
    crashed = os.path.join(root, "_batch=1", "_attempt=9999999999999-crashed")
    rows.source(spark, [{"id": "zz", "updated_at": 5}]).write.parquet(crashed)
    os.remove(os.path.join(crashed, "_SUCCESS"))
    assert ids(read_log(spark, root)) == ["a"]
    write_observed(inc.delta_batch(rows.source(spark, [{"id": "b", "updated_at": 2}]), 0, 1), root, 1)
    assert ids(read_log(spark, root)) == ["b"]
    assert len(glob.glob(os.path.join(root, "_batch=1", "_attempt=*"))) == 3


def test_inserted_rows_round_trip_with_empty_strings_and_nulls(spark):
    from tidemark.sources.logstore import insert_rows
    path = tempfile.mkdtemp(prefix="tidemark-insert-") + "/t"
    insert_rows(spark, [("a", ""), ("b", None)], "id string, is_bulk_points string", path)
    insert_rows(spark, [("c", " ")], "id string, is_bulk_points string", path)
    got = {r["id"]: r["is_bulk_points"] for r in spark.read.parquet(path).collect()}
    assert got == {"a": "", "b": None, "c": " "}


def test_a_failing_table_does_not_stop_the_others(spark):
    from tidemark.operators.marks import MARK_SCHEMA
    from tidemark.operators.multi import SourceTable, sync_tables
    marks = spark.createDataFrame([], MARK_SCHEMA)
    good = rows.source(spark, [{"id": "a", "updated_at": 7}, {"id": "b", "updated_at": None, "created_at": None}])

    def unreadable():
        return spark.read.parquet(tempfile.mkdtemp(prefix="tidemark-missing-") + "/absent")

    tables = [SourceTable("broken", unreadable, key="id", version="updated_at"),
              SourceTable("visits", lambda: good, key="id", version="updated_at", fallback="created_at",
                          month_source="created_at")]
    store = tempfile.mkdtemp(prefix="tidemark-marks-") + "/m"
    out = {r["table_name"]: (r["mark_before"], r["rows_copied"], r["mark_after"], r["status"])
           for r in sync_tables(spark, tables, marks, tempfile.mkdtemp(prefix="tidemark-logs-"), store).collect()}
    assert out == {"broken": (0, 0, 0, "failed"), "visits": (0, 1, 7, "ok")}
    assert committed_mark(read_marks(spark, store), "visits") == (7, 1)


def test_freshness_boundary_and_empty_log(spark):
    from tidemark.plans.quality import freshness_check
    folder = tempfile.mkdtemp(prefix="tidemark-fresh-")
    rows.log(spark, [{"id": "a", "updated_at": 1_000_000}]).write.parquet(folder + "/visit_log.parquet")
    at_limit = freshness_check(spark, folder, now_ms=1_000_000 + 3_600_000).first()
    past_limit = freshness_check(spark, folder, now_ms=1_000_000 + 3_600_001).first()
    assert (at_limit["lag_ms"], at_limit["stale"], at_limit["future"]) == (3_600_000, False, False)
    assert (past_limit["lag_ms"], past_limit["stale"]) == (3_600_001, True)
    ahead = freshness_check(spark, folder, now_ms=999_999).first()
    assert ahead["future"] is True and ahead["stale"] is False
    empty = tempfile.mkdtemp(prefix="tidemark-fresh-")
    rows.log(spark, []).write.parquet(empty + "/visit_log.parquet")
    got = freshness_check(spark, empty, now_ms=5).first()
    assert (got["newest_version"], got["stale"], got["future"]) == (None, True, False)


def test_filtered_resolution_never_revives_an_older_matching_version(spark):
    from pyspark.sql import functions as F
    from tidemark.operators.state import current_where
    lg = rows.log(spark, [{"id": "a", "updated_at": 1, "phone_number": "p1"},
                          {"id": "a", "updated_at": 2, "phone_number": "p2", "_batch": 2},
                          {"id": "b", "updated_at": 1, "phone_number": "p1"},
                          {"id": "c", "updated_at": 5, "phone_number": None}])
    assert ids(current_where(lg, F.col("phone_number") == "p1")) == ["b"]
    assert ids(current_where(lg, F.col("phone_number") == "p2")) == ["a"]
    assert current_where(lg, F.col("phone_number") == "zz").count() == 0


def test_changes_between_runs_consider_only_later_rows(spark):
    from tidemark.operators.state import changes_between
    lg = rows.log(spark, [{"id": "still", "updated_at": 1, "_batch": 1},
                          {"id": "replayed", "updated_at": 3, "_batch": 1},
                          {"id": "replayed", "updated_at": 3, "_batch": 3},
                          {"id": "updated", "updated_at": 1, "_batch": 1},
                          {"id": "updated", "updated_at": 4, "_batch": 3},
                          {"id": "new", "updated_at": 5, "_batch": 2},
                          {"id": "late", "updated_at": 9, "_batch": 4}])
    got = {r["id"]: (r["old_updated_at"], r["updated_at"]) for r in changes_between(lg, 1, 3).collect()}
    assert got == {"updated": (1, 4), "new": (None, 5)}
    assert sorted(r["id"] for r in changes_between(lg, 1).collect()) == ["late", "new", "updated"]


def test_checksums_tell_null_placement_and_single_changes_apart(spark):
    from pyspark.sql import functions as F
    from tidemark.functions import row_checksum
    from tidemark.operators.quality import month_checksums
    pairs = spark.createDataFrame([("a", None), (None, "a"), ("", None), (None, None)], "x string, y string")
    sums = [r[0] for r in pairs.select(row_checksum(["x", "y"])).collect()]
    assert len(set(sums)) == 4
    a = rows.log(spark, [{"id": "a", "created_at": 5, "points": 1.0}, {"id": "b", "created_at": 6}])
    b = a.withColumn("points", F.when(F.col("id") == "a", F.lit(2.0)).otherwise(F.col("points")))
    ca = {r["created_month"]: (r["rows"], r["checksum"]) for r in month_checksums(a, a.columns).collect()}
    cb = {r["created_month"]: (r["rows"], r["checksum"]) for r in month_checksums(b, b.columns).collect()}
    assert ca.keys() == cb.keys() and all(ca[m][0] == cb[m][0] for m in ca) and ca != cb


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_epoch_of_wall_clock_dates_is_utc_in_any_zone(spark, zone):
    import datetime as dt
    from tidemark.functions.columns import epoch_ms_utc
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(dt.datetime(1998, 10, 3),)], "d timestamp_ntz")
        assert df.select(epoch_ms_utc("d", df.schema["d"].dataType)).first()[0] == 907372800000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
