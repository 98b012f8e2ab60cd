"""Whole units add up for each load. The forecasts of the first test are made up."""

import math
import random
from collections import defaultdict

import pytest

from weekcast.plans.loads import plan_deliveries, whole_units


def plain_units(rows):
    loads, out = defaultdict(list), {}
    for i, week, depot, product, prediction in rows:
        loads[week, depot, product].append((i, max(prediction, 0.0)))
    for load in loads.values():
        whole = {i: math.floor(p) for i, p in load}
        missing = math.floor(math.fsum(p for _, p in load) + 0.5) - sum(whole.values())
        for i, _ in sorted(load, key=lambda r: (math.floor(r[1]) - r[1], r[0]))[:missing]:
            whole[i] += 1
        out |= whole
    return out


def test_units_equal_a_plain_rounding_of_each_load(spark):
    rng = random.Random(5)
    # Quarters are exact, so that ties and halves are real.
    rows = [(i, 10 + i % 2, i % 3, 7 if i % 5 else None, rng.randint(-4, 30) / 4) for i in range(600)]
    rows = [r for r in rows if r[3] is not None] + [(1000, 10, 9, 7, 0.5), (1001, 11, 9, 7, -0.5), (1002, 11, 8, 7, 3.0)]
    table = spark.createDataFrame(rows, "id long, week int, depot_id long, product_id long, prediction double")
    found = {r["id"]: r["units"] for r in whole_units(table).collect()}
    assert found == plain_units(rows)
    assert (found[1000], found[1001], found[1002]) == (1, 0, 3)


def test_plan_covers_all_forecasts_and_its_loading_list(spark, sf001, tmp_path):
    plan = plan_deliveries(spark, sf001, str(tmp_path / "plan")).collect()
    loads = defaultdict(lambda: [0, 0.0])
    for r in plan:
        assert r["units"] >= 0 and abs(r["units"] - max(r["prediction"], 0)) < 1
        load = loads[r["week"], r["depot_id"], r["product_id"]]
        load[0], load[1] = load[0] + r["units"], load[1] + max(r["prediction"], 0)
    assert plan and all(abs(units - total) <= 0.5 + 1e-9 for units, total in loads.values())
    listed = spark.read.parquet(str(tmp_path / "plan" / "loading_list"))
    assert listed.agg({"units": "sum"}).first()[0] == pytest.approx(sum(r["units"] for r in plan))
