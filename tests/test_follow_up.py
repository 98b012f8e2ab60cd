"""Stock levels, previews and forecasts once week 10 is known."""

import math
import random

from pyspark.sql import functions as F

from weekcast.operators import quantiles
from weekcast.plans import saved_models


def test_quantiles_match_sorting_each_group(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "FEW", 5)
    rng = random.Random(2)
    groups = {"ties": [rng.choice((1.5, 2.5, -1.0)) for _ in range(70)], "wide": [rng.random() ** 9 * 1e12 for _ in range(500)], "one": [3.0]}
    rows = [(k, v) for k, vs in groups.items() for v in vs] + [("one", None), ("none", None)]
    frame = spark.createDataFrame(rows, "segment string, v double")
    for share in (0.01, 0.5, 0.9, 1.0):
        got = dict(quantiles.exact_quantile(frame, "segment", "v", share).collect())
        assert got == {k: sorted(vs)[math.ceil(round(share * len(vs), 9)) - 1] for k, vs in groups.items()}


def test_stock_rises_with_the_forecast(spark, sf001):
    rows = saved_models.stock_levels_for_requests(spark, sf001).orderBy("segment", "prediction").collect()
    assert rows
    for a, b in zip(rows, rows[1:]):
        assert a.segment != b.segment or (a.margin == b.margin and a.stock_level <= b.stock_level)


def test_previews_are_the_first_rows_in_order(spark, sf001):
    preview = saved_models.preview_stages(spark, sf001, rows=3)
    assert "WindowGroupLimit" in preview._jdf.queryExecution().executedPlan().toString()
    rows = preview.collect()
    assert {r.stage for r in rows} == {"history", "training", "horizon", "forecast"}
    forecasts = saved_models.rescore_saved_models(spark, sf001)
    first = forecasts.groupBy("segment").agg(F.slice(F.array_sort(F.collect_list("id")), 1, 3).alias("ids")).collect()
    for segment, ids in first:
        own = sorted((r.position, r.id) for r in rows if (r.stage, r.segment) == ("forecast", segment))
        assert own == list(enumerate(ids, start=1))


def test_week_11_is_replaced_and_week_10_stays(spark, sf001, tmp_path):
    rows = saved_models.roll_forward_week_11(spark, sf001, str(tmp_path / "out")).collect()
    stored = {r.id: r for r in spark.read.parquet(str(tmp_path / "out/forecasts")).collect()}
    earlier = {r.id: r for r in saved_models.rescore_saved_models(spark, sf001).collect()}
    assert stored.keys() == earlier.keys() and {r.id for r in rows} == {i for i, r in earlier.items() if r.week == 11}
    assert all(stored[r.id].prediction == r.prediction and earlier[r.id].prediction == r.earlier_prediction for r in rows)
    assert all(stored[i].prediction == r.prediction for i, r in earlier.items() if r.week == 10)
