"""Distances between training rows and requests equal a plain comparison of all their values."""

from bisect import bisect_right
from collections import defaultdict

import pytest

from weekcast.operators import features as feat
from weekcast.plans.explanations import feature_drift_by_segment
from weekcast.plans.inputs import Inputs
from weekcast.plans.saved_models import saved_model_forecasts
from weekcast.spec import FEATURES


def test_distances_equal_plain_shares(spark, sf001):
    inp = Inputs(spark, sf001)
    train, asked = defaultdict(list), defaultdict(list)
    for r in feat.build_feature_table(inp.deliveries, inp.requests, inp.lookup).where("role = 'train'").collect():
        train[r["segment"]].append(r)
    for r in saved_model_forecasts(inp).collect():
        asked[r["segment"], r["week"]].append(r)
    wanted = {}
    for (segment, week), requests in asked.items():
        for f in FEATURES:
            a, b = (sorted(float(r[f]) for r in rows) for rows in (train[segment], requests))
            if a and f != "week":
                apart = max(abs(bisect_right(a, x) / len(a) - bisect_right(b, x) / len(b)) for x in {*a, *b})
                wanted[segment, week, f] = (sum(a) / len(a), sum(b) / len(b), apart)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in feature_drift_by_segment(spark, sf001).collect()}
    assert found.keys() == wanted.keys() and found
    assert all(found[k] == pytest.approx(wanted[k], rel=1e-9, abs=1e-9) for k in wanted)
