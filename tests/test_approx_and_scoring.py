"""Approximate reports checked against exact values within their error bounds,
and fraud scoring checked on held-out visits."""

import math

import pytest
from pyspark.sql import functions as F

from tests.compare import duck_views
from tidemark.operators import fraud
from tidemark.operators.state import latest_state
from tidemark.plans import analytics
from tidemark.plans.common import current

CUR = """WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER
         (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1) """


@pytest.fixture(params=["sf001", "odd_untied"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_phones_within_bounds(spark, folder):
    got = {r["store_id"]: r["approx_phones"] for r in analytics.approx_distinct_phones_by_store(spark, folder).collect()}
    exact = dict(duck_views(folder).execute(CUR + "SELECT store_id, count(DISTINCT phone_number) FROM cur GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for store, n in exact.items():
        tol = 2 if n < 40 else 0.05 * n
        assert abs(got[store] - n) <= tol, (store, got[store], n)


def test_receipt_quantiles_within_rank_bounds(spark, folder):
    got = analytics.approx_receipt_quantiles_by_store(spark, folder).collect()
    con = duck_views(folder)
    values = {}
    for store, receipt in con.execute(CUR + "SELECT store_id, receipt FROM cur WHERE is_deleted = 0 AND receipt IS NOT NULL").fetchall():
        values.setdefault(store, []).append(receipt)
    assert {r["store_id"] for r in got} == set(values)
    for r in got:
        xs = sorted(values[r["store_id"]])
        n = len(xs)
        assert r["rows"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[name]]
            assert ranks, (r["store_id"], name)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (r["store_id"], name)


def test_heavy_hitters_bounds(spark, folder):
    got = {r["phone_number"]: r["approx_visits"] for r in analytics.approx_top_phones(spark, folder).collect()}
    con = duck_views(folder)
    exact = dict(con.execute(CUR + "SELECT phone_number, count(*) FROM cur WHERE phone_number IS NOT NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    for phone, c in exact.items():
        if c >= 0.002 * n:
            assert phone in got
        if c < 0.001 * n:
            assert phone not in got
    for phone, c in got.items():
        assert abs(c - exact[phone]) <= 0.0005 * n


def test_fraud_score_ranks_held_out_fraud_higher(spark):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    feats = fraud.features(latest_state(spark.read.parquet(f"{folder}/visit_log.parquet"))).persist()
    held_out = F.abs(F.xxhash64("id")) % 10 < 3
    model = fraud.fit(feats.where(~held_out))
    scored = fraud.score(model, feats.where(held_out))
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label").evaluate(
        scored.withColumn("label", F.col("is_fraud").cast("double")))
    assert auc > 0.6, auc


def test_fraud_scores_every_current_visit(spark, sf001):
    out = analytics.fraud_score_visits(spark, sf001)
    assert out.count() == current(spark, sf001).count()
    assert out.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1) | F.col("fraud_score").isNull()).count() == 0
