"""Range-split reads return every row exactly once, whatever the bounds."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.sources.ranges import range_scan


@settings(max_examples=8, deadline=None)
@given(lo=st.integers(-50, 150), span=st.integers(-20, 200), k=st.integers(1, 9),
       values=st.lists(st.one_of(st.none(), st.integers(-100, 300)), min_size=0, max_size=40))
def test_every_row_once(spark, lo, span, k, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "rid int, v long")
    got = sorted(r["rid"] for r in range_scan(df, "v", lo, lo + span, k).collect())
    assert got == list(range(len(values)))
