"""Laws of repeated sync runs over random source histories (rows built by the test)."""

import random
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import rows
from tidemark.operators import reports
from tidemark.operators.state import latest_state
from tidemark.operators.sync import sync_once, write_observed
from tidemark.operators.incremental import delta_batch
from tidemark.sources.logstore import read_log


def state_of(df):
    return sorted((r["id"], r["updated_at"], r["points"]) for r in df.select("id", "updated_at", "points").collect())


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(0, 100_000), runs=st.integers(2, 4))
def test_repeated_syncs_converge_to_the_source(spark, seed, runs):
    rnd = random.Random(seed)
    root = tempfile.mkdtemp(prefix="tidemark-law-")
    source = {}
    clock = 1000
    marks = []
    for _ in range(runs):
        for _ in range(rnd.randint(1, 8)):
            key = f"id{rnd.randint(0, 12)}"
            clock += rnd.choice([0, 1, 5])
            source[key] = {"id": key, "updated_at": clock, "created_at": clock, "points": float(rnd.randint(0, 99))}
        src = rows.source(spark, list(source.values()))
        stored = read_log(spark, root) if marks else None
        result = sync_once(src, stored, root)
        marks.append(result.mark_after)
        assert result.mark_after >= result.mark_before
    assert marks == sorted(marks)
    log = read_log(spark, root)
    current = latest_state(log)
    assert state_of(current) == sorted((k, v["updated_at"], v["points"]) for k, v in source.items())
    counts = reports.log_counts(log, current).first()
    assert counts["current_rows"] == counts["distinct_ids"] <= counts["log_rows"]
    # Replaying the last batch under a new run number leaves the state unchanged.
    last = log.where(log["_batch"] == log.agg({"_batch": "max"}).first()[0])
    write_observed(delta_batch(last.drop("_batch"), 0, runs + 1), root, runs + 1)
    assert state_of(latest_state(read_log(spark, root))) == state_of(current)
    # Compacting leaves the state unchanged.
    assert state_of(latest_state(current)) == state_of(current)
