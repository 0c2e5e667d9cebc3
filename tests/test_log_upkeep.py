"""Stored logs stay usable after upkeep, backfills and empty runs; late and odd events are kept apart rightly."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests import rows
from tidemark import cli
from tidemark.operators.reports import nearest_rank
from tidemark.operators.state import latest_state
from tidemark.operators.sync import backfill_once, committed_log, resume_once, sync_once, write_observed
from tidemark.plans.maintenance import expire_history
from tidemark.plans.stream import deliveries
from tidemark.sources.logstore import compact, last_batch, read_log, write_base
from tidemark.streaming import apply as ap
from tidemark.streaming import events as ev

JAN, FEB = 1_736_000_000_000, 1_739_000_000_000


def state(log) -> dict:
    return {r.id: r.updated_at for r in latest_state(log).collect()}


def test_a_compacted_log_goes_on_syncing(spark, tmp_path):
    log, small = f"{tmp_path}/log", f"{tmp_path}/small"
    sync_once(rows.source(spark, [{"id": "a", "updated_at": 1}, {"id": "b", "updated_at": 2}]), None, log)
    sync_once(rows.source(spark, [{"id": "a", "updated_at": 3}]), read_log(spark, log), log)
    assert cli.run_compact(spark, {"TIDEMARK_LOG": log, "TIDEMARK_COMPACT_TO": small}) == 0
    assert state(read_log(spark, small)) == {"a": 3, "b": 2} and read_log(spark, small).count() == 2
    sync_once(rows.source(spark, [{"id": "b", "updated_at": 5}]), read_log(spark, small), small)
    assert state(read_log(spark, small)) == {"a": 3, "b": 5} and last_batch(spark, small) == 3
    assert cli.run_verify(spark, {"TIDEMARK_LOG": small}) == 0


def test_an_empty_first_run_writes_nothing_and_other_folders_are_refused(spark, tmp_path):
    log = f"{tmp_path}/log"
    assert sync_once(rows.source(spark, [{"id": "a", "updated_at": 1}]).where("false"), None, log).rows_written == 0
    assert not (tmp_path / "log").exists() and read_log(spark, log).count() == 0
    assert sync_once(rows.source(spark, [{"id": "a", "updated_at": 1}]), read_log(spark, log), log).rows_written == 1
    spark.range(3).withColumn("k", F.lit(1)).write.partitionBy("k").parquet(f"{tmp_path}/other")
    with pytest.raises(ValueError):
        read_log(spark, f"{tmp_path}/other")


def test_a_backfill_hides_no_pending_change_and_stays(spark, tmp_path):
    log, marks = f"{tmp_path}/log", f"{tmp_path}/marks"
    first = [{"id": "jan", "created_at": JAN, "updated_at": FEB + 10}, {"id": "feb", "created_at": FEB, "updated_at": FEB + 5}]
    resume_once(rows.source(spark, first), log, marks)
    changed = [{"id": "jan", "created_at": JAN, "updated_at": FEB + 90}, {"id": "feb", "created_at": FEB, "updated_at": FEB + 50}]
    assert backfill_once(rows.source(spark, changed), [202501], log, marks).rows_written == 1
    resume_once(rows.source(spark, changed), log, marks)
    assert state(committed_log(spark, log, marks)) == {"jan": FEB + 90, "feb": FEB + 50}
    assert last_batch(spark, log) == 3


def message(offset: int, payload: str | None, minutes: int) -> tuple:
    return "visits", 0, offset, "k", payload, dt.datetime(2025, 1, 10) + dt.timedelta(minutes=minutes)


def event(key: str, minutes: int) -> str:
    at = int(dt.datetime(2025, 1, 10, tzinfo=dt.timezone.utc).timestamp() * 1000) + minutes * 60_000
    return json.dumps({"before": None, "after": {"id": key}, "op": "c", "ts_ms": at})


@pytest.mark.parametrize("files", [1, 3])
def test_late_events_survive_any_split_into_micro_batches(spark, tmp_path, files):
    days = 24 * 60
    sent = [message(1, event("a", 0), 1), message(2, event("b", 8 * days), 8 * days + 1), message(3, event("late", 2 * days), 8 * days + 2),
            message(4, event("a", 0), 8 * days + 3), message(5, None, 5), message(6, event("x", 1) + "}", 6)]
    for k in range(files):
        spark.createDataFrame(sent[k::files], ev.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
    topic = spark.readStream.schema(ev.MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/topic")
    got = {r.id: (r.log_offset, r.delay_ms // 60_000) for r in deliveries(spark, topic).collect()}
    assert got == {"a": (1, 1), "b": (2, 1), "late": (3, 6 * days + 2)}


def test_text_after_the_object_is_malformed(spark):
    good = event("a", 0)
    payloads = [good, f" {good} ", good + " trailing", good + good, good + "}", f"{good},{good}", "[]", None]
    parsed = ev.parse(spark.createDataFrame([message(k, p, 0) for k, p in enumerate(payloads)], ev.MESSAGE_SCHEMA))
    assert [r.valid for r in parsed.orderBy("log_offset").collect()] == [True, True, *[False] * 6]


def test_percentiles_with_many_equal_values_and_several_partitions(spark):
    values = [0] * 50 + list(range(1, 51)) + [7]
    table = spark.createDataFrame([(1, v) for v in values] + [(2, 5)], "g int, v long").repartition(6)
    ordered = sorted(values)
    got = {r.g: (r.p50, r.p90) for r in nearest_rank(table, "g", "v", [50, 90]).collect()}
    assert got == {1: (ordered[-(-101 * 50 // 100) - 1], ordered[-(-101 * 90 // 100) - 1]), 2: (5, 5)}


@pytest.mark.parametrize("forced", [None, 2])
def test_upkeep_with_an_open_sync_costs_no_visit(spark, tmp_path, forced):
    log, marks = f"{tmp_path}/log", f"{tmp_path}/marks"
    resume_once(rows.source(spark, [{"id": "a", "updated_at": 10}]), log, marks)
    # Stopped after its data and before its commit.
    write_observed(rows.log(spark, [{"id": "a", "updated_at": 20}, {"id": "gone", "updated_at": 15}]), log, 2)
    compact(spark, log, log, committed_batch=forced)
    source = rows.source(spark, [{"id": "a", "updated_at": 20}, {"id": "late", "updated_at": 12}])
    resume_once(source, log, marks)
    want = {"a": 20, "late": 12} | ({"gone": 15} if forced else {})
    assert state(committed_log(spark, log, marks)) == want and state(read_log(spark, log)) == want


def test_a_delete_wins_ties_whatever_the_other_values(spark):
    base = rows.log(spark, [{"id": "a", "updated_at": 5}]).drop("_batch")
    for points in range(12):
        sent = [json.dumps({"before": {"id": "a"}, "op": "d", "ts_ms": 9}),
                json.dumps({"after": {"id": "a", "updated_at": 9, "points": points}, "op": "u", "ts_ms": 9})]
        events = ap.event_rows(spark.createDataFrame([message(k, p, 0) for k, p in enumerate(sent)], ev.MESSAGE_SCHEMA))
        assert ap.resolve(base, events).isEmpty()


def test_expired_history_frees_storage_and_keeps_time_travel(spark, tmp_path):
    log = rows.log(spark, [{"id": "a", "updated_at": v, "_batch": v} for v in (1, 2, 3, 4)] + [{"id": "b", "updated_at": 1, "_batch": 1}] * 2)
    root = f"{tmp_path}/log"
    stored = write_base(log, root, 4)
    before = {k: state(log.where(F.col("_batch") <= k)) for k in (3, 4)}
    expire_history(spark, root, 3, [stored])
    kept = read_log(spark, root)
    assert sorted((r.id, r.updated_at) for r in kept.collect()) == [("a", 3), ("a", 4), ("b", 1)]
    assert {k: state(kept.where(F.col("_batch") <= k)) for k in (3, 4)} == before
    assert len(list((tmp_path / "log" / "_base=4").iterdir())) == 1
    expire_history(spark, root, 0, [])
    assert read_log(spark, root).count() == 3
