"""The replica while scheduled syncs and the change stream both feed it, on hand-worked rows."""

import json
from datetime import datetime

from tests import rows
from tidemark.plans import cutover
from tidemark.sources.attempts import latest_per_partition
from tidemark.streaming import events as ev


def message(offset: int, op: str, ts_ms: int, **values) -> tuple:
    # A made-up change event of the topic.
    image = {k: v for k, v in {**rows.DEFAULTS, **values}.items() if k != "_batch"}
    sides = {"before": image, "after": None} if op == "d" else {"before": None, "after": image}
    return "visits", 0, offset, values["id"], json.dumps({**sides, "op": op, "ts_ms": ts_ms}), datetime(2025, 9, 30)


def test_both_ways_feed_one_replica_and_a_stopped_stream_goes_on(spark, tmp_path):
    log = rows.log(spark, [
        {"id": "old", "updated_at": 100, "_batch": 1}, {"id": "both", "updated_at": 100, "_batch": 1},
        {"id": "gone", "updated_at": 100, "_batch": 1}, {"id": "early", "updated_at": 200, "_batch": 2},
        {"id": "both", "updated_at": 300, "points": 1.0, "_batch": 3}, {"id": "unsent", "updated_at": 310, "_batch": 3},
        {"id": "later", "updated_at": 900, "_batch": 4}])
    landing, root = str(tmp_path / "topic"), str(tmp_path / "cutover")

    def publish(*messages):
        spark.createDataFrame(messages, ev.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    def replica():
        messages = spark.readStream.schema(ev.MESSAGE_SCHEMA).parquet(landing)
        found = cutover.run_side_by_side(messages, log, root, start_batch=2, last_batch=3)
        return {r.id: (r.updated_at, r.points) for r in found.collect()}

    # The mark of run 2 is 200: the delete of "early" at 199 came before the stream starts.
    publish(message(1, "d", 199, id="early"), message(2, "u", 300, id="both", updated_at=300, points=2.0),
            message(3, "d", 320, id="gone"), message(4, "c", 330, id="new", updated_at=330))
    want = {"old": (100, 10.0), "both": (300, 2.0), "early": (200, 10.0), "unsent": (310, 10.0), "new": (330, 10.0)}
    assert replica() == want

    listed = spark.read.parquet(latest_per_partition(spark, f"{root}/{cutover.DISAGREEMENTS}", "_batch")[3])
    assert {(r.id, r.issue) for r in listed.collect()} == {
        ("gone", "missing_in_stream"), ("new", "missing_in_sync"), ("unsent", "missing_in_stream")}

    publish(message(5, "u", 400, id="new", updated_at=400), message(6, "u", 300, id="both", updated_at=300, points=2.0))
    assert replica() == want | {"new": (400, 10.0)}
