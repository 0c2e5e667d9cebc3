"""Exact copies against a brute-force grouping, over rows dealt to many partitions."""

import hashlib

from tidemark.llm.exact_copies import exact_copies

SCHEMA = "doc_id long, text string, n int, digest string, run string"
TEXTS = ["a b", "ab", " a\tb ", "a b", None, "", "\n ", "ab ", "A b", "ö" * 50_000, "ö " * 50_000, "a\x1cb"]


def stripped(text: str | None) -> str:
    return (text or "").translate(dict.fromkeys(map(ord, " \t\n\x0b\f\r")))


def expected(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for k, (doc_id, text) in enumerate(rows):
        groups.setdefault(stripped(text), []).append((-len(text or ""), doc_id is None, doc_id or 0, k, doc_id))
    best = {text: min(g) for text, g in groups.items()}
    return sorted(((doc_id, best[t][4], len(groups[t]), best[t][3] == k, hashlib.sha256(t.encode()).hexdigest())
                   for k, (doc_id, text) in enumerate(rows) for t in [stripped(text)]), key=str)


def test_groups_match_brute_force_over_many_runs(spark):
    rows = [(1000 - k, TEXTS[k * k % len(TEXTS)]) for k in range(500)] + [(7, "ab"), (7, "ab"), (None, "only"), (None, "only")]
    table = spark.createDataFrame([(d, t, 1, "x", "y") for d, t in rows], SCHEMA)
    for parts in (1, 3, 70):  # 70 runs are merged in two rounds
        got = [tuple(r) for r in exact_copies(table.coalesce(1) if parts == 1 else spark.createDataFrame(
            spark.sparkContext.parallelize(table.collect(), parts), SCHEMA)).collect()]
        assert sorted(got, key=str) == expected(rows)


def test_no_rows_give_no_rows(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0
