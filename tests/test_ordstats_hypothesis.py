"""Random inputs: distributed positions and ranks equal a direct computation."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wayfarer.operators.ordstats import ordered_positions, rank_desc

values = st.lists(st.tuples(st.sampled_from(["a", "b"]),
                            st.one_of(st.none(), st.integers(-3, 6))), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=values, buckets=st.integers(2, 9))
def test_positions_and_ranks(spark, rows, buckets):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g string, v long")
    pos = {(r.g, r.v): (r.cnt, r.below, r.n)
           for r in ordered_positions(df, ["g"], "v", buckets=buckets).collect()}
    for g in ("a", "b"):
        vals = [v for gg, v in rows if gg == g and v is not None]
        for v in set(vals):
            assert pos[(g, v)] == (vals.count(v), sum(1 for x in vals if x < v), len(vals))
    ranks = {r.id: r.rk for r in rank_desc(df, ["g"], "v", "rk", ["id"], buckets=buckets).collect()}
    for i, g, v in data:
        same = [x for _, gg, x in data if gg == g]
        nulls = sum(1 for x in same if x is None)
        want = 1 if v is None else 1 + nulls + sum(1 for x in same if x is not None and x > v)
        assert ranks[i] == want
