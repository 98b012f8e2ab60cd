"""A small hand-worked example of the feature and forecast semantics.

The rows are made up for this test. Depots 1 and 2 are in segment NORTE,
depot 3 in 'SÚR, D.C.', depot 9 is unknown. The fixed model forecasts
0.4 * lag_1 + freq_depot + 0.2 units.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weekcast.operators.features import build_feature_table
from weekcast.operators.forecast import fixed_formula_scorer, recursive_forecast
from weekcast.operators.segments import segment_lookup
from weekcast.sources.tables import DELIVERIES, DEPOT_TOWNS, FORECAST_REQUESTS

T0 = dt.datetime(2026, 2, 1)

HISTORY = [  # (name, week, depot, route, client, product, demand)
    ("h1", 7, 1, 10, 100, 1, 99),
    ("h2", 8, 1, 10, 100, 1, 4),
    ("h3", 8, 2, 20, 100, 1, 8),
    ("h4", 8, 3, 10, 100, 1, 50),
    ("h5", 8, 1, 10, 101, 2, 7),
    ("h6", 9, 1, 10, 100, 1, 3),
    ("h7", 9, 1, 10, 102, 1, 0),
    ("h8", 9, 3, 10, 100, 1, 20),
    ("h9", 9, 9, 10, 100, 1, 70),
]

HORIZON = [  # (id, week, depot, route, client, product)
    (0, 10, 1, 10, 100, 1),
    (1, 10, 2, 20, 100, 1),
    (2, 10, 1, 10, 101, 2),
    (3, 10, 1, 10, 102, 1),
    (4, 10, 3, 10, 100, 1),
    (5, 11, 1, 10, 100, 1),
    (6, 11, 1, 10, 103, 1),
    (7, 10, 9, 10, 100, 1),
]

# row -> (lag_1, freq_depot, freq_route, freq_client, freq_product, forecast)
EXPECTED_TRAIN = {3: (6, 2, 2, 1, 2), 0: (0, 2, 2, 1, 2), 20: (50, 1, 1, 1, 1)}
EXPECTED_HORIZON = {
    0: (3, 2, 2, 1, 2, 3.4),
    1: (3, 0, 0, 1, 2, 1.4),
    2: (0, 2, 2, 0, 0, 2.2),
    3: (0, 2, 2, 1, 2, 2.2),
    4: (20, 1, 1, 1, 1, 9.2),
    5: (2.4, 2, 2, 1, 2, 3.16),
    6: (0, 2, 2, 0, 2, 2.2),
}


@pytest.fixture(scope="module")
def example(spark):
    depots = spark.createDataFrame([(1, "1 NORTE", "NORTE"), (2, "2 NORTE", "NORTE"), (3, "3 SUR", "SÚR, D.C.")], DEPOT_TOWNS)
    history = spark.createDataFrame(
        [(w, d, 1, r, c, p, demand, 0.0, 0, 0.0, demand, T0) for _, w, d, r, c, p, demand in HISTORY], DELIVERIES
    )
    requests = spark.createDataFrame([(i, w, d, 1, r, c, p) for i, w, d, r, c, p in HORIZON], FORECAST_REQUESTS)
    return history, requests, segment_lookup(depots)


def test_feature_rows(example):
    history, requests, lookup = example
    table = build_feature_table(history, requests, lookup).collect()
    train = {r["label"]: r for r in table if r["role"] == "train"}
    assert len(train) == 3
    for demand, want in EXPECTED_TRAIN.items():
        import math

        r = train[math.log1p(demand)]
        got = (r["lag_1"], r["freq_depot"], r["freq_route"], r["freq_client"], r["freq_product"])
        assert got == pytest.approx(want), (demand, got)
    horizon = {r["id"]: r for r in table if r["role"] == "horizon"}
    assert set(horizon) == {0, 1, 2, 3, 4, 5, 6}
    for i, want in EXPECTED_HORIZON.items():
        r = horizon[i]
        got = (r["freq_depot"], r["freq_route"], r["freq_client"], r["freq_product"])
        assert got == pytest.approx(want[1:5]), (i, got)
        if i != 5:
            assert r["lag_1"] == pytest.approx(want[0]), i


def test_recursive_forecast(example):
    history, requests, lookup = example
    table = build_feature_table(history, requests, lookup, keep_series_client=True)
    horizon = table.where(F.col("role") == "horizon")
    out = {r["id"]: r for r in recursive_forecast(horizon, fixed_formula_scorer(), materialize=False).collect()}
    assert set(out) == set(EXPECTED_HORIZON)
    for i, want in EXPECTED_HORIZON.items():
        assert out[i]["lag_1"] == pytest.approx(want[0]), i
        assert out[i]["prediction"] == pytest.approx(want[5]), i


def test_export_rounding(spark):
    df = spark.createDataFrame([(3.16,), (2.25,), (-0.05,), (0.35,), (1.0,)], "p double")
    got = [r[0] for r in df.select(F.round("p", 1)).collect()]
    assert got == [3.2, 2.3, -0.1, 0.4, 1.0]


def test_frequency_over_several_weeks(spark):
    """3 rows in week 7, none in week 8, 2 in week 9: 2.5 rows per active week."""
    from weekcast.operators.features import frequency_stats

    rows = [(7, 1), (7, 1), (7, 1), (9, 1), (9, 1)]
    df = spark.createDataFrame([("S", w, d, 5, 6, 7) for w, d in rows], "segment string, week int, depot_id long, route_id long, client_id long, product_id long")
    stats = {r["key_name"]: r["freq"] for r in frequency_stats(df, 7).collect()}
    assert stats["depot_id"] == 2.5


def test_null_client_gets_no_lag(spark):
    from weekcast.operators.features import series_week_demand, with_lags

    df = spark.createDataFrame(
        [("S", None, 1, 8, 5), ("S", None, 1, 9, 7)], "segment string, client_id long, product_id long, week int, demand int"
    )
    out = with_lags(series_week_demand(df)).where("week = 9").collect()
    assert out[0]["lag_1"] is None
