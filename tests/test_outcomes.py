"""Reports on delivered forecast weeks."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_root, duck
from weekcast.plans import outcomes
from weekcast.plans.inputs import Inputs
from weekcast.plans.saved_models import saved_model_forecasts
from weekcast.plans.sql import reference_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ramp_up_matches_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(outcomes.new_client_ramp_up(spark, path), duck(path), reference_sql("new_client_ramp_up"))


def test_accuracy_and_misses_match_plain_sums(spark, sf001):
    inp = Inputs(spark, sf001)
    forecasts = {r.id: r for r in saved_model_forecasts(inp).select("id", "segment", "prediction").collect()}
    keys = outcomes.DELIVERY_KEYS
    delivered = {}
    for r in inp.horizon_deliveries.collect():
        if r.demand is not None and r.demand >= 0:
            delivered.setdefault(tuple(r[k] for k in keys), []).append(r.demand)
    errors, misses, count = {}, {}, {}
    for r in inp.requests.collect():
        if r.id not in forecasts:
            continue
        f, key = forecasts[r.id], tuple(r[k] for k in keys)
        count[f.segment, r.week] = count.get((f.segment, r.week), 0) + 1
        if None not in key and key in delivered:
            actual = sum(delivered[key]) / len(delivered[key])
            errors.setdefault((f.segment, r.week), []).append(math.log1p(f.prediction) - math.log1p(actual))
            misses.setdefault((r.product_id, r.week), []).append(actual - f.prediction)
    for r in outcomes.forecast_accuracy_by_segment_week(spark, sf001).collect():
        own = errors.get((r.segment, r.week), [])
        assert (r.forecasts, r.scored) == (count.pop((r.segment, r.week)), len(own))
        assert (r.rmsle is None) == (r.naive_rmsle is None) == (not own)
        if own:
            assert r.rmsle == pytest.approx(math.sqrt(sum(e * e for e in own) / len(own)))
    assert not count
    drops = outcomes.promotion_effect_by_product(spark, sf001).collect()
    assert drops and all(0 < r.price <= 0.9 * r.price_before for r in drops)
    for r in drops:
        own = misses.get((r.product_id, r.week))
        assert r.mean_miss == (pytest.approx(sum(own) / len(own)) if own else None)
    before = {(r.product_id, r.week): r.demand for r in inp.deliveries.unionByName(inp.horizon_deliveries).where("demand >= 0")
              .groupBy("product_id", "week").agg(F.avg("demand").alias("demand")).collect()}
    assert all(r.demand_before == before.get((r.product_id, r.week - 1)) for r in drops)
    assert all(r.demand_after == before.get((r.product_id, r.week + 1)) for r in drops)
