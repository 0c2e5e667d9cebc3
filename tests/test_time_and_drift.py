"""Joins in time, sessions, lost offsets, summaries, joint syncs and drift repair on small rows worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests import rows
from tests.compare import duck_views
from tidemark.operators import checksum_tree as ct
from tidemark.operators import intervals, together
from tidemark.operators.marks import committed_mark, read_marks
from tidemark.plans import analytics, upkeep
from tidemark.plans.stream import quick_deletes
from tidemark.streaming import events as ev
from tidemark.streaming.losses import lost_ranges

HALF_HOUR = 1_800_000


def test_facts_known_at_an_equal_time_count_and_earlier_events_get_none(spark):
    events = spark.createDataFrame([("a", 1, "x"), ("a", 5, "y"), ("a", 9, "z"), ("b", 5, "u"), ("a", None, "v")], "id string, t long, e string")
    facts = spark.createDataFrame([("a", 5, 50), ("a", 7, 40), ("a", 6, 60), ("c", 1, 1)], "id string, t long, n long")
    got = {r.e: r.n for r in intervals.known_at(events, facts, ["id"], "t", "n").collect()}
    assert got == {"x": None, "y": 50, "z": 60, "u": None, "v": None}
    for width in (1, 3, 1000):
        got = {r.e: r.n for r in intervals.known_by_time(events, facts.drop("id"), "t", "n", width).collect()}
        assert got == {"x": 1, "y": 50, "z": 60, "u": 50, "v": None}


def visit(key, customer, store, at, receipt=1.0):
    return key, customer, store, at, receipt


VISIT = "id string, customer_id string, store_id string, created_at long, receipt double"


def test_close_visits_pair_once_across_bucket_edges(spark):
    t = HALF_HOUR - 1  # the last millisecond of a bucket
    visits = spark.createDataFrame([visit("a", "k", "s1", t), visit("b", "k", "s2", t + 1), visit("c", "k", "s3", t + HALF_HOUR),
                                    visit("d", "k", "s4", t + HALF_HOUR + 1), visit("e", "other", "s2", t), visit("f", "k", "s1", t)], VISIT)
    got = sorted((r.first_id, r.second_id, r.gap_ms) for r in intervals.close_pairs(visits, HALF_HOUR).collect())
    assert got == [("a", "b", 1), ("a", "c", HALF_HOUR), ("b", "c", HALF_HOUR - 1), ("b", "d", HALF_HOUR), ("c", "d", 1),
                   ("f", "b", 1), ("f", "c", HALF_HOUR)]


def test_a_pause_of_exactly_thirty_minutes_starts_a_session(spark):
    visits = spark.createDataFrame([visit("a", "k", "s1", 0), visit("b", "k", "s1", HALF_HOUR - 1, None), visit("c", "k", "s2", HALF_HOUR - 1),
                                    visit("d", "k", "s1", 2 * HALF_HOUR - 1, None)], VISIT)
    got = sorted(tuple(r) for r in intervals.sessions(visits, HALF_HOUR).collect())
    assert got == [("k", 0, HALF_HOUR - 1, 3, 2, 2.0), ("k", 2 * HALF_HOUR - 1, 2 * HALF_HOUR - 1, 1, 1, None)]


def test_subtotals_are_told_from_missing_ids(spark):
    live = spark.createDataFrame([("s", "b", None, 1.0), ("s", None, None, 2.0), ("t", "b", "k", None)],
                                 "store_id string, branch_id string, cashier_id string, receipt double")
    got = {(r.level, r.store_id, r.branch_id, r.cashier_id): (r.visits, r.total_receipt) for r in intervals.receipt_subtotals(live).collect()}
    assert got == {("cashier", "s", "b", None): (1, 1.0), ("cashier", "s", None, None): (1, 2.0), ("cashier", "t", "b", "k"): (1, None),
                   ("branch", "s", "b", None): (1, 1.0), ("branch", "s", None, None): (1, 2.0), ("branch", "t", "b", None): (1, None),
                   ("store", "s", None, None): (2, 3.0), ("store", "t", None, None): (1, None), ("total", None, None, None): (3, 3.0)}
    assert intervals.receipt_subtotals(live.where("false")).isEmpty()


def test_estimates_for_month_spans_stay_near_the_exact_counts(spark, sf001):
    got = {(r.store_id, r.first_month, r.last_month): r.approx_customers for r in analytics.store_customers_by_month_span(spark, sf001).collect()}
    exact = duck_views(sf001).execute("""
        WITH v AS (SELECT store_id, customer_id, year(epoch_ms(created_at)) * 100 + month(epoch_ms(created_at)) AS m
                   FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log)
                   WHERE rn = 1 AND is_deleted = 0 AND created_at IS NOT NULL),
        s AS (SELECT DISTINCT store_id, m FROM v)
        SELECT a.store_id, a.m, b.m, count(DISTINCT customer_id) FROM s a JOIN s b ON a.store_id = b.store_id AND a.m <= b.m
        JOIN v ON v.store_id = a.store_id AND v.m BETWEEN a.m AND b.m GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for store, first, last, n in exact:
        assert abs(got[store, first, last] - n) <= (2 if n < 40 else n * 0.05)


def message(part: int, offset: int, payload: str | None, minute: int) -> tuple:
    return "visits", part, offset, "k", payload, dt.datetime(2025, 1, 10) + dt.timedelta(minutes=minute)


GOOD = json.dumps({"after": {"id": "a"}, "op": "c", "ts_ms": 1})


@pytest.mark.parametrize("span", [1, 3, 10, 1000])
def test_lost_offsets_at_ends_and_across_spans(spark, span):
    # Made-up topic: "bad" stands for a truncated payload.
    sent = [message(0, 4, "bad", 4), message(0, 5, GOOD, 5), message(0, 6, None, 6), message(0, 8, "bad", 8), message(0, 8, "bad", 8),
            message(0, 21, GOOD, 21), message(0, 22, GOOD, 22), message(0, 22, GOOD, 22), message(0, 25, "bad", 25), message(1, 7, "bad", 1), message(2, 3, GOOD, 1)]
    minute = lambda t: None if t is None else t.minute
    got = sorted((r.partition_no, r.first_offset, r.last_offset, r.absent, r.unreadable, minute(r.published_after), minute(r.published_before))
                 for r in lost_ranges(spark.createDataFrame(sent, ev.MESSAGE_SCHEMA), span).collect())
    assert got == [(0, 4, 4, 0, 1, None, 5), (0, 7, 20, 13, 1, 6, 21), (0, 23, 25, 2, 1, 22, None), (1, 7, 7, 0, 1, None, None)]


def test_quick_deletes_survive_restarts_and_any_order(spark, tmp_path):
    start = dt.datetime(2025, 1, 10, tzinfo=dt.timezone.utc)
    at = lambda minute: int((start + dt.timedelta(minutes=minute)).timestamp() * 1000)

    def event(op: str, key: str, minute: int, late: int = 1) -> tuple:
        image = {"id": key, "store_id": "s", "cashier_id": "c"}
        payload = json.dumps({"after" if op == "c" else "before": image, "op": op, "ts_ms": at(minute)})
        return message(0, minute, payload, minute + late)

    day = 24 * 60
    sent = [event("d", "a", day), event("c", "a", 0), event("c", "b", 0), event("d", "b", day + 1), event("c", "late", 5), event("d", "late", 9, 61),
            event("c", "a", 0, 30), event("d", "back", 1), event("c", "back", 2)]
    got = []
    for k, part in enumerate((sent[:1], sent[1:5], sent[5:])):
        spark.createDataFrame(part, ev.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        topic = spark.readStream.schema(ev.MESSAGE_SCHEMA).parquet(f"{tmp_path}/topic")
        got = [(r.id, r.created_ms, r.deleted_ms) for r in quick_deletes(topic, f"{tmp_path}/run").collect()]
    assert got == [("a", at(0), at(day))]


def test_a_failing_table_leaves_both_unchanged(spark, tmp_path):
    of = together.Dependency("orders", "o", "v", "l")
    orders = spark.createDataFrame([(1, 10), (2, 20), (3, 5)], "o long, v long")
    lines = spark.createDataFrame([(1, "a"), (1, "a"), (3, "b"), (9, "c")], "l long, item string")
    root, marks = f"{tmp_path}/orders", f"{tmp_path}/marks"
    with pytest.raises(Exception, match="broken table"):
        together.sync_together(orders, lines.withColumn("item", F.raise_error(F.lit("broken table")).cast("string")), of, 10, 1, root, marks)
    assert together.read_together(spark, root, 1) is None and not (tmp_path / "marks").exists()
    together.sync_together(orders, lines, of, 10, 1, root, marks)
    copied, owned = together.read_together(spark, root, 1)
    assert sorted(r.o for r in copied.collect()) == [1, 2] and [r.l for r in owned.collect()] == [1, 1]
    assert committed_mark(read_marks(spark, marks), "orders") == (20, 1)


def test_drift_repair_reads_only_differing_groups(spark, tmp_path, caplog):
    visits = [{"id": f"v{k}", "updated_at": k, "created_at": 1} for k in range(400)]
    log = [*visits, {"id": "extra", "updated_at": 7}, {"id": "v9", "updated_at": 9, "points": 99.0}]  # v9 ties with itself
    source = visits[1:] + [{"id": "new", "updated_at": None}]
    source[4] = {**source[4], "points": None}
    root = str(tmp_path)
    ct.write_state(ct.measured_state(rows.log(spark, log)), root)
    with caplog.at_level("INFO", logger="tidemark.jobs"):
        got = {r.id: (r.issue, r.source_version, r.replica_version) for r in upkeep.repair_drift(rows.source(spark, source), root, 2).collect()}
    assert got == {"v0": ("extra", None, 0), "extra": ("extra", None, 7), "new": ("missing", 0, None), "v5": ("changed", 5, 5), "v9": ("changed", 9, 9)}
    assert f"5 of {ct.LEAVES} groups" in caplog.text
    assert {r.id for r in ct.read_state(spark, root).collect()} == {s["id"] for s in source}
    assert upkeep.repair_drift(rows.source(spark, source), root, 3).isEmpty()
    plan = ct.read_state(spark, root, [3, 8])._jdf.queryExecution().executedPlan().toString()
    assert "In(_leaf, [3,8])" in plan


def test_drift_repair_moves_rows_once(spark, tmp_path):
    log = rows.log(spark, [{"id": "a", "updated_at": 1}, {"id": "a", "updated_at": 2}, {"id": "b", "updated_at": 1}])
    state = ct.measured_state(log)
    source = ct.measured(rows.source(spark, [{"id": "a", "updated_at": 2}] * 2 + [{"id": "c", "updated_at": 1}]))
    both = upkeep.paired(source, state.select("id", "updated_at", "_batch", ct.LEAF, ct.SUM).localCheckpoint())
    for table in (state, both):
        plan = table.sortWithinPartitions(ct.LEAF)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange rangepartitioning(_leaf") == plan.count("Exchange ") == 1
    assert sorted((r.id, r.s is None, r.r is None) for r in both.collect()) == [
        ("a", False, False), ("a", False, False), ("b", True, False), ("c", False, True)]
