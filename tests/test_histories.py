"""Validity periods, the points ledger, restarts and return scores on small rows with results worked out by hand."""

import datetime as dt
import json

import pytest

from tests import rows
from tidemark.functions import DAY_MS
from tidemark.operators.customers import return_scores
from tidemark.operators.periods import points_ledger, timeline
from tidemark.streaming import events as ev

DAY = dt.date(2025, 9, 23)
START = 1_758_585_600_000  # midnight of DAY


def message(offset: int, op: str | None, at: int, **image) -> tuple:
    values = {c: image.get(c, rows.DEFAULTS[c]) for c in [*ev.IMAGE_COLUMNS[1:]]} | {"id": image.get("id")}
    payload = op and json.dumps({"before": values if op == "d" else None, "after": None if op == "d" else values, "op": op, "ts_ms": at})
    return "visits", 0, offset, image.get("id", "a"), payload, dt.datetime(2025, 9, 24)


@pytest.fixture(scope="module")
def versions(spark):
    log = rows.log(spark, [
        {"id": "a", "updated_at": START - 50, "remaining": 10.0}, {"id": "a", "updated_at": START - 90, "remaining": 99.0},
        {"id": "a", "updated_at": START - 50, "remaining": 10.0}, {"id": "b", "updated_at": START + 5, "remaining": 7.0, "store_id": "s2"},
        {"id": "a", "updated_at": START + 1, "remaining": 55.0, "_batch": 2}])
    sent = [message(1, "u", START + 10, id="a", remaining=4.0), message(2, "u", START + 10, id="a", remaining=4.0),
            message(3, "u", START + DAY_MS, id="a", remaining=6.0, store_id="s2"), message(4, "d", START + 5, id="b", store_id="s2"),
            message(5, None, 0), message(6, "c", START + 2 * DAY_MS + 1, id="b", remaining=3.0, store_id="s2", updated_at=None),
            message(7, "u", START + 2 * DAY_MS + 2, id="a", remaining=6.0, store_id="s2", is_deleted=1)]
    return timeline(log, spark.createDataFrame(sent, ev.MESSAGE_SCHEMA))


def test_periods_follow_each_other_and_deletes_end_them(versions):
    got = sorted((r.id, r.valid_from - START, r.valid_to and r.valid_to - START, r.deleted, r.updated_at == 0) for r in versions.collect())
    later = 2 * DAY_MS
    assert got == [("a", -50, 10, False, False), ("a", 10, DAY_MS, False, False), ("a", DAY_MS, later + 2, False, False), ("a", later + 2, None, False, False),
                   ("b", 5, later + 1, True, False), ("b", later + 1, None, False, True)]


def test_ledger_adds_up_and_follows_moved_visits(versions):
    got = sorted(tuple(r) for r in points_ledger(versions, START + 5, START + 2 * DAY_MS + 2).collect())
    one = dt.timedelta(days=1)
    assert got == [("s1", DAY, 10, 0, 6, 4), ("s1", DAY + one, 4, 0, 4, 0), ("s1", DAY + 2 * one, 0, 0, 0, 0),
                   ("s2", DAY, 0, 0, 0, 0), ("s2", DAY + one, 0, 6, 0, 6), ("s2", DAY + 2 * one, 6, 3, 6, 3)]


def test_return_scores_rank_regular_customers_and_ignore_later_visits(spark):
    at = 400 * DAY_MS
    visits = [(f"regular{k}", d * DAY_MS + k, 5.0) for k in range(40) for d in range(300, 430, 7)]
    visits += [(f"once{k}", (300 + k) * DAY_MS, None) for k in range(60)] + [("new", at + 1, 1.0)]
    table = spark.createDataFrame(visits, "customer_id string, created_at long, receipt double")
    scores = {r.customer_id: r.score for r in return_scores(table, at).collect()}
    assert len(scores) == 100 and min(s for c, s in scores.items() if c[0] == "r") > max(s for c, s in scores.items() if c[0] == "o")
    earlier = {r.customer_id: r.score for r in return_scores(table.where(f"created_at < {at}"), at).collect()}
    assert earlier == pytest.approx(scores)
    assert return_scores(table.limit(0), at).count() == 0
