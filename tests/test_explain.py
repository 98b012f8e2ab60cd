"""Effects of features on scores equal a plain enumeration of all feature sets. Trees and rows are made up."""

import datetime as dt
from itertools import combinations
from math import factorial

import pytest
from pyspark.sql import functions as F

from weekcast.operators.explain import explain_scores
from weekcast.operators.trees import current_models, score_with_trees
from weekcast.plans.explanations import explain_forecasts
from weekcast.plans.saved_models import rescore_saved_models
from weekcast.sources.tables import SAVED_MODELS
from weekcast.spec import FEATURES

NAMES = ["a", "b", "c", "d"]
# left, right, feature, threshold or leaf value, default_left, rows. Feature a is split on twice in one path,
# one split has no training rows on either side, and the last tree is a single leaf.
TREES = [
    [(1, 2, 0, 5.0, 1, 10), (3, 4, 1, 2.0, 0, 6), (-1, -1, 0, 0.7, 0, 4), (5, 6, 0, 2.0, 0, 4), (-1, -1, 0, -0.3, 0, 2),
     (-1, -1, 0, 0.1, 0, 1), (-1, -1, 0, 0.9, 0, 3)],
    [(1, 2, 2, 1.5, 0, 10), (-1, -1, 0, 0.2, 0, 0), (3, 4, 1, 4.0, 1, 10), (5, 6, 0, 3.0, 1, 0), (-1, -1, 0, 1.1, 0, 10),
     (-1, -1, 0, -2.0, 0, 0), (-1, -1, 0, 2.0, 0, 0)],
    [(-1, -1, 0, 0.25, 0, 10)],
]
ROWS = [(i, "s", float(a), float(b), float(c), 1.0) for i, (a, b, c) in enumerate(
    (a, b, c) for a in (0, 1, 2, 5) for b in (0, 1, 3, 4) for c in (0, 1, 2))]


def saved(spark):
    trees = []
    for number, nodes in enumerate(TREES):
        left, right, feature, value, default, rows = map(list, zip(*nodes))
        none = [0] * len(nodes)
        trees.append((number, left, right, feature, value, default, none, [0.0] * len(nodes), [float(r) for r in rows]))
    learner = (("5E-1", str(len(NAMES))), ((trees,),))
    return spark.createDataFrame([("s", dt.datetime(2026, 3, 1), "2", NAMES, 0.0, learner)], SAVED_MODELS)


def value(tree, x, known, node=0):
    left, right, feature, threshold, default, _ = tree[node]
    if left == -1:
        return threshold
    if feature in known:
        goes_left = default == 1 if x[feature] == 0 else x[feature] < threshold
        return value(tree, x, known, left if goes_left else right)
    n_left, n_right = tree[left][5], tree[right][5]
    share = n_left / (n_left + n_right) if n_left + n_right else 0.5
    return share * value(tree, x, known, left) + (1 - share) * value(tree, x, known, right)


def shapley(x, feature):
    others = [f for f in range(len(NAMES)) if f != feature]
    n, out = len(NAMES), 0.0
    for size in range(n):
        weight = factorial(size) * factorial(n - size - 1) / factorial(n)
        for known in combinations(others, size):
            out += weight * sum(value(t, x, {*known, feature}) - value(t, x, set(known)) for t in TREES)
    return out


def test_effects_equal_enumeration(spark):
    models = current_models(saved(spark))
    rows = spark.createDataFrame(ROWS, ["id", "segment", *NAMES])
    found = {r["id"]: r for r in explain_scores(rows, models, NAMES, keep=["segment"]).collect()}
    scores = {r["id"]: r["score"] for r in score_with_trees(rows, models, NAMES).collect()}
    assert len(found) == len(ROWS)
    expected = 0.5 + sum(value(t, (), set()) for t in TREES)
    for i, segment, *x in ROWS:
        got = found[i]
        effects = [got[f"effect_{name}"] for name in NAMES]
        assert got["segment"] == segment and got["expected"] == pytest.approx(expected, abs=1e-6)
        assert effects == pytest.approx([shapley(x, f) for f in range(len(NAMES))], abs=1e-6)
        assert got["effect_d"] == 0 and got["expected"] + sum(effects) == pytest.approx(scores[i], abs=1e-6)


def test_effects_of_forecasts_add_up_to_their_scores(spark, sf001):
    explained = explain_forecasts(spark, sf001)
    scores = rescore_saved_models(spark, sf001).select("id", F.col("score").alias("wanted"))
    total = sum((F.col(f"effect_{f}") for f in FEATURES), F.col("expected"))
    off = (F.abs(total - F.col("wanted")) < 1e-6) & (F.abs(F.col("score") - F.col("wanted")) < 1e-9)
    joined = explained.join(scores, "id", "full").select(F.coalesce(off, F.lit(False)).alias("right"), "segment", "expected").collect()
    assert joined and all(r["right"] for r in joined)
    assert len({(r["segment"], r["expected"]) for r in joined}) == len({r["segment"] for r in joined})


def test_rows_are_not_multiplied_by_the_leaves_they_meet(spark):
    rows = spark.createDataFrame(ROWS, ["id", "segment", *NAMES])
    plan = explain_scores(rows, current_models(saved(spark)), NAMES)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Join" not in plan
