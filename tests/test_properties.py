"""Property: generating ticks per record equals the point-in-interval join."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tracetick.operators.grid import Grid, explode_ticks

bound = st.one_of(st.none(), st.integers(min_value=-5_000, max_value=50_000))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    intervals=st.lists(st.tuples(bound, bound), min_size=0, max_size=40),
    lo=st.integers(min_value=-3_000, max_value=3_000),
    span=st.integers(min_value=0, max_value=40_000),
    step=st.integers(min_value=1, max_value=5_000),
)
def test_generated_ticks_equal_range_join(spark, intervals, lo, span, step):
    grid = Grid(lo, lo + span, step)
    rows = [(i, a, b) for i, (a, b) in enumerate(intervals)]
    df = spark.createDataFrame(rows, "id long, start_time long, end_time long")
    got = sorted((r["id"], r["time_stamp"]) for r in explode_ticks(df, grid).collect())
    ticks = range(grid.lo, grid.hi, grid.step)
    want = sorted(
        (i, t) for i, a, b in rows if a is not None and b is not None for t in ticks if a <= t < b
    )
    assert got == want
