"""Lag and frequency features against a brute-force Python computation on generated rows."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from weekcast.operators.features import frequency_stats, series_week_demand, with_lags

ROW = st.tuples(
    st.sampled_from(["A", "B"]),
    st.one_of(st.none(), st.integers(1, 3)),
    st.integers(1, 2),
    st.integers(3, 9),
    st.integers(0, 20),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_lags_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "segment string, client_id long, product_id long, week int, demand int")
    got = {
        (r["segment"], r["client_id"], r["product_id"], r["week"]): r["lag_1"]
        for r in with_lags(series_week_demand(df)).collect()
    }
    sums = defaultdict(list)
    for seg, c, p, w, d in rows:
        sums[(seg, c, p, w)].append(d)
    for (seg, c, p, w) in sums:
        prev = sums.get((seg, c, p, w - 1))
        want = None if c is None or prev is None else sum(prev) / len(prev)
        assert got[(seg, c, p, w)] == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_frequencies_match_brute_force(spark, rows):
    data = [(seg, w, 1, 1, c, p) for seg, c, p, w, _ in rows]
    df = spark.createDataFrame(data, "segment string, week int, depot_id long, route_id long, client_id long, product_id long")
    got = {(r["segment"], r["key_name"], r["key_value"]): r["freq"] for r in frequency_stats(df, 7).collect()}
    counts = defaultdict(lambda: defaultdict(int))
    for seg, w, d, rt, c, p in data:
        if w < 7:
            continue
        for name, value in (("depot_id", d), ("route_id", rt), ("client_id", c), ("product_id", p)):
            if value is not None:
                counts[(seg, name, value)][w] += 1
    want = {k: sum(v.values()) / len(v) for k, v in counts.items()}
    assert got == want
