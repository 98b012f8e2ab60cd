"""Hand-written ensembles, structure checks, and a learner with a planted signal.

All models and rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weekcast.operators import trees as tr
from weekcast.operators import training as trn
from weekcast.sources.tables import SAVED_MODELS
from weekcast.spec import FEATURES, BoostingParams

NAMES = list(FEATURES)


def tree(left, right, idx, cond, default_left, split_type=None):
    n = len(left)
    return (0, left, right, idx, cond, default_left, split_type or [0] * n, [0.0] * n, [1.0] * n)


def model(segment, trees, saved_at=dt.datetime(2026, 3, 1), base="5E-1", num_feature="11"):
    return (segment, saved_at, "1", NAMES, 0.0, ((base, num_feature), ((trees,),)))


def one_split(feature=6):
    # Root splits feature `feature` at 10; missing (0.0) goes right.
    return tree([1, -1, -1], [2, -1, -1], [feature, 0, 0], [10.0, 0.1, 0.3], [0, 0, 0])


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        model("A", [one_split()]),
        model("B", [one_split(), tree([-1], [-1], [0], [0.25], [0])]),
        model("BAD", [tree([-1], [-1], [0], [0.1], [0], split_type=[1])]),
        model("A", [tree([-1], [-1], [0], [9.0], [0])], saved_at=dt.datetime(2026, 1, 1)),
    ]
    return spark.createDataFrame(rows, SAVED_MODELS)


def feature_rows(spark, values):
    cols = ", ".join(f"{c} double" for c in NAMES)
    data = [(i, seg) + tuple(float(v) if c == "lag_1" else 1.0 for c in NAMES) for i, (seg, v) in enumerate(values)]
    return spark.createDataFrame(data, f"id long, segment string, {cols}")


def test_one_split_ensemble(spark, models):
    rows = feature_rows(spark, [("A", 9), ("A", 10), ("A", 0), ("A", 10.5), ("B", 9), ("BAD", 9), ("NONE", 9)])
    current = tr.current_models(models)
    out = {r["id"]: r["score"] for r in tr.score_with_trees(rows, current, FEATURES).collect()}
    assert out[0] == pytest.approx(0.6, abs=1e-6)
    assert out[1] == pytest.approx(0.8, abs=1e-6)
    assert out[2] == pytest.approx(0.8, abs=1e-6)
    assert out[3] == pytest.approx(0.8, abs=1e-6)
    assert out[4] == pytest.approx(0.85, abs=1e-6)
    assert set(out) == {0, 1, 2, 3, 4}


def test_threshold_compared_as_float(spark, models):
    # 9.9999999 rounds to 10.0f, so it is not strictly below the threshold.
    rows = feature_rows(spark, [("A", 9.9999999), ("A", 9.999)])
    out = {r["id"]: r["score"] for r in tr.score_with_trees(rows, tr.current_models(models), FEATURES).collect()}
    assert out[0] == pytest.approx(0.8, abs=1e-6)
    assert out[1] == pytest.approx(0.6, abs=1e-6)


def test_structure_checks(spark):
    rows = [
        model("ok", [one_split()]),
        model("type", [tree([-1], [-1], [0], [0.1], [0], split_type=[2])]),
        model("len", [(0, [1, -1, -1], [2, -1], [0, 0, 0], [1.0, 0.0, 0.0], [0, 0, 0], [0, 0, 0], [0.0] * 3, [1.0] * 3)]),
        model("child", [tree([5, -1, -1], [2, -1, -1], [0, 0, 0], [1.0, 0.0, 0.0], [0, 0, 0])]),
        model("half", [tree([1, -1, -1], [-1, -1, -1], [0, 0, 0], [1.0, 0.0, 0.0], [0, 0, 0])]),
        model("feat", [tree([1, -1, -1], [2, -1, -1], [11, 0, 0], [1.0, 0.0, 0.0], [0, 0, 0])]),
        model("base", [one_split()], base="abc"),
    ]
    checks = {r["segment"]: r["reason"] for r in tr.model_checks(spark.createDataFrame(rows, SAVED_MODELS)).collect()}
    assert checks == {
        "ok": None,
        "type": "split_type",
        "len": "array_length",
        "child": "child_index",
        "half": "child_index",
        "feat": "feature_index",
        "base": "base_score",
    }


def test_tree_depth(spark, models):
    table = {(r["segment"], r["tree"]): r for r in tr.tree_table(tr.current_models(models)).collect()}
    assert table[("A", 0)]["depth"] == 1 and table[("A", 0)]["leaves"] == 2
    assert table[("B", 1)]["depth"] == 0


def test_planted_signal_beats_the_mean(spark):
    """Demand is a product level times a client level plus small noise; the model must beat the mean."""
    import random

    rng = random.Random(11)
    data = []
    for i in range(3000):
        p, c = rng.randint(1, 20), rng.randint(1, 50)
        demand = max(0, int(round((p % 7 + 1) * (c % 5 + 1) + rng.gauss(0, 0.5))))
        row = {n: 0.0 for n in FEATURES}
        row.update(product_id=float(p), client_id=float(c), week=9.0, channel_id=1.0, route_id=1.0, depot_id=1.0)
        data.append(tuple(row[n] for n in FEATURES) + (float(__import__("math").log1p(demand)), i % 10 == 0))
    schema = ", ".join(f"{n} double" for n in FEATURES) + ", label double, held boolean"
    df = spark.createDataFrame(data, schema)
    train, test = df.where(~F.col("held")), df.where(F.col("held"))
    params = BoostingParams(trees=10, max_depth=6)
    fitted = trn.pipeline(params).fit(train)
    _, err = trn.rmse_of(fitted.transform(test))
    base = trn.constant_rmse(test, trn.mean_label(train))
    assert err < base


def test_walk_does_not_join_at_every_level(spark):
    """A deep tree costs lookups in its arrays, not one more join for each level."""
    inner = range(0, 12, 2)
    left = [n + 1 if n in inner else -1 for n in range(13)]
    right = [n + 2 if n in inner else -1 for n in range(13)]
    values = [float(12 - n) if n in inner else n / 100 for n in range(13)]
    deep = spark.createDataFrame([model("A", [tree(left, right, [6] * 13, values, [0] * 13)])], SAVED_MODELS)
    scored = tr.score_with_trees(feature_rows(spark, [("A", 11), ("A", 12)]), tr.current_models(deep), FEATURES)
    assert {r["id"]: round(r["score"], 6) for r in scored.collect()} == {0: 0.51, 1: 0.62}
    joins = scored._jdf.queryExecution().optimizedPlan().toString().count("Join ")
    assert joins <= 2


def test_long_walks_are_compiled_in_short_methods(spark):
    """The JVM only interprets methods of over 8,000 bytes, which makes a walk many times slower."""
    depth = 14
    inner = range(0, 2 * depth, 2)
    left = [n + 1 if n in inner else -1 for n in range(2 * depth + 1)]
    right = [n + 2 if n in inner else -1 for n in range(2 * depth + 1)]
    values = [float(2 * depth - n) if n in inner else n / 100 for n in range(2 * depth + 1)]
    deep = spark.createDataFrame([model("A", [tree(left, right, [6] * len(left), values, [0] * len(left))])], SAVED_MODELS)
    rows = feature_rows(spark, [("A", 27), ("A", 28)])
    scored = tr.score_with_trees(rows, tr.current_models(deep), FEATURES)
    assert {r["id"]: round(r["score"], 6) for r in scored.collect()} == {0: 0.51, 1: 0.78}
    stages = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(scored._jdf.queryExecution().executedPlan())
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and max(sizes) <= 8000
