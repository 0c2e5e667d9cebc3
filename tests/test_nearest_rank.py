"""Distributed nearest-rank percentiles against a brute-force computation."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators.reports import nearest_rank


def brute(values, p):
    xs = sorted(values)
    return xs[math.ceil(p / 100 * len(xs)) - 1]


@settings(max_examples=5, deadline=None)
@given(seed=st.integers(0, 10_000), hot=st.integers(50, 400), bits=st.sampled_from([0, 3, 20]))
def test_matches_brute_force_with_a_hot_group(spark, seed, hot, bits):
    rnd = random.Random(seed)
    rows = [("hot", rnd.randint(0, 20)) for _ in range(hot)]
    rows += [(f"g{rnd.randint(0, 5)}", rnd.randint(-5, 1000)) for _ in range(60)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        got = {r["g"]: (r["p50"], r["p90"]) for r in nearest_rank(df, "g", "v", [50, 90], bits).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert got == {g: (brute(vs, 50), brute(vs, 90)) for g, vs in groups.items()}
