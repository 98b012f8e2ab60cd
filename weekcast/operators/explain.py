"""What each feature adds to a score: exact Shapley values of tree ensembles.

A tree's value for a set S of known features follows the row at splits on
features in S and takes the mean of both sides, weighted by their training
rows, at all others. So a leaf counts with a product of one factor per feature
on its path: 1 or 0 if the feature is known and the row does or does not keep to
the path, else the share of training rows that keep to it.

A feature's Shapley value is then an integral over t in [0, 1] of the product of
``t * known + (1 - t) * unknown`` over the other features. That is a polynomial,
and a few fixed points give its integral exactly, so no subset of features is
ever listed. The leaves, which are as small as the models, go to every task, and each
leaf is worked out for a whole batch of its segment's rows at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.operators.trees import tree_table
from weekcast.sources.storage import cut_lineage

_PATH = "array<struct<feature: int, low: float, high: float, if_missing: boolean, share: double>>"


def _branches(models: DataFrame) -> DataFrame:
    """One row per inner node and side: the child there, and what rows must keep to."""
    trees = models.select("model_key", F.posexplode("trees").alias("tree", "t"))
    nodes = trees.select("model_key", "tree", "t", F.posexplode("t.left_children").alias("node", "left"))
    nodes = nodes.where("left <> -1").selectExpr(
        "model_key", "tree", "node", "left", "t.right_children[node] AS right", "t.split_indices[node] AS feature",
        "t.split_conditions[node] AS threshold", "t.default_left[node] = 1 AS default_left",
        "CAST(t.sum_hessian[left] AS DOUBLE) AS rows_left",
        "CAST(t.sum_hessian[t.right_children[node]] AS DOUBLE) AS rows_right",
    )
    rows = F.col("rows_left") + F.col("rows_right")

    def side(child: str, low: Column, high: Column, if_missing: Column) -> Column:
        share = F.when(rows == 0, 0.5).otherwise(F.try_divide(F.col(f"rows_{child}"), rows))
        split = F.struct("feature", low.alias("low"), high.alias("high"), if_missing.alias("if_missing"), share.alias("share"))
        return F.struct(F.col(child).alias("child"), split.alias("split"))

    threshold, unbounded, default = F.col("threshold"), F.lit(None).cast("float"), F.col("default_left")
    sides = F.array(side("left", unbounded, threshold, default), side("right", threshold, unbounded, ~default))
    return nodes.select("model_key", "tree", "node", F.inline(sides))


def _one_per_feature(path: Column) -> Column:
    """A path's splits with all those on one feature made into one."""

    def merged(feature: Column) -> Column:
        own = F.filter(path, lambda s: s["feature"] == feature)
        return F.struct(
            feature.alias("feature"),
            F.array_max(F.transform(own, lambda s: s["low"])).alias("low"),
            F.array_min(F.transform(own, lambda s: s["high"])).alias("high"),
            F.forall(own, lambda s: s["if_missing"]).alias("if_missing"),
            F.aggregate(own, F.lit(1.0), lambda product, s: product * s["share"]).alias("share"),
        )

    return F.transform(F.array_distinct(F.transform(path, lambda s: s["feature"])), merged)


def leaf_table(models: DataFrame) -> DataFrame:
    """``(model_key, value, path)`` of every leaf, with one condition per feature on its path."""
    branches = cut_lineage(_branches(models))
    depth = int(tree_table(models).agg(F.max("depth")).first()[0] or 0)
    at = models.select("model_key", F.posexplode("trees").alias("tree", "t"))
    at = at.select("model_key", "tree", F.lit(0).alias("node"), F.array().cast(_PATH).alias("path"))
    for _ in range(depth):
        step = at.join(branches, ["model_key", "tree", "node"], "left")
        longer = F.when(F.col("child").isNull(), F.col("path")).otherwise(F.concat("path", F.array("split").cast(_PATH)))
        at = step.select("model_key", "tree", F.coalesce("child", "node").alias("node"), longer.alias("path"))
    values = models.select("model_key", F.posexplode("trees").alias("tree", "t"))
    values = values.select("model_key", "tree", F.posexplode("t.split_conditions").alias("node", "value"))
    leaves = at.join(values, ["model_key", "tree", "node"])
    return cut_lineage(leaves.select("model_key", F.col("value").cast("double"), _one_per_feature(F.col("path")).alias("path")))


class _Leaves:
    """The leaves of one model, and what each feature on their paths adds to many rows at once."""

    def __init__(self, model: Row, leaves: list[dict]):
        self.names, self.missing, self.expected = model["feature_names"], model["missing_value"], model["expected"]
        self.leaves = [(leaf["value"], leaf["path"]) for leaf in leaves if leaf["path"]]

    def _keeps_to(self, split: dict, x: np.ndarray) -> np.ndarray:
        """Whether rows with these values of a feature keep to the path; unknown values go right, as in scoring."""
        value = x.astype(np.float32)
        low = True if split["low"] is None else ~(value < split["low"])
        high = True if split["high"] is None else value < split["high"]
        return np.where(x == self.missing, split["if_missing"], low & high)

    def effects(self, columns: dict[str, np.ndarray], n_rows: int) -> dict[str, np.ndarray]:
        unknown = np.full(n_rows, np.nan)
        x = [columns.get(name, unknown) for name in self.names]
        found = {name: np.zeros(n_rows) for name in self.names}
        for value, path in self.leaves:
            known = [self._keeps_to(s, x[s["feature"]]) for s in path]
            added = [np.zeros(n_rows) for _ in path]
            for t, weight in _points(len(path)):
                factors = [np.where(k, t + s["share"] * (1 - t), s["share"] * (1 - t)) for k, s in zip(known, path)]
                product = weight * value * reduce(np.multiply, factors)
                for total, factor in zip(added, factors):
                    # A factor of 0 means that the feature changes nothing: it is 0 whether known or not.
                    total += np.divide(product, factor, out=np.zeros(n_rows), where=factor != 0)
            for s, k, total in zip(path, known, added):
                found[self.names[s["feature"]]] += total * (k - s["share"])
        return found


@cache
def _points(n_features: int) -> list[tuple[float, float]]:
    """Points in [0, 1] and their weights that integrate a product over all but one of the features exactly."""
    at, weights = np.polynomial.legendre.leggauss((n_features + 1) // 2)
    return [(float(t + 1) / 2, float(w) / 2) for t, w in zip(at, weights)]


def explain_scores(rows: DataFrame, models: DataFrame, features, key: str = "id", keep=()) -> DataFrame:
    """``key``, the columns ``keep``, ``expected`` and ``effect_<feature>`` for rows of segments with a usable model.

    ``expected`` is the score when no feature is known; with all effects added
    it is the row's score. ``models`` is the output of
    :func:`weekcast.operators.trees.current_models`.
    """
    usable = cut_lineage(models.where("usable"))
    leaves = leaf_table(usable)
    unknown = F.aggregate("path", F.col("value"), lambda product, s: product * s["share"])
    means = leaves.groupBy("model_key").agg(F.sum(unknown).alias("mean"))
    meta = usable.join(means, "model_key").select(
        "segment", "model_key", "feature_names", "missing_value", (F.col("base_score") + F.col("mean")).alias("expected")
    )
    by_model = defaultdict(list)
    for leaf in leaves.toArrow().to_pylist():
        by_model[leaf["model_key"]].append(leaf)
    known = {m["segment"]: _Leaves(m, by_model[m["model_key"]]) for m in meta.collect()}
    kept = [key, *(c for c in keep if c != key)]
    effects = [f"effect_{f}" for f in features]

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            segment = batch.column("of_model").dictionary_encode()
            for place, name in enumerate(segment.dictionary.to_pylist()):
                own = batch.filter(pc.equal(segment.indices, place))
                columns = {f: own.column(f"x_{f}").to_numpy(zero_copy_only=False) for f in features}
                found, nothing = known[name].effects(columns, own.num_rows), np.zeros(own.num_rows)
                expected = pa.array([known[name].expected] * own.num_rows, pa.float64())
                added = [pa.array(found.get(f, nothing)) for f in features]
                yield pa.RecordBatch.from_arrays([*map(own.column, kept), expected, *added], [*kept, "expected", *effects])

    # Each row meets many leaves, so even few rows are worth many tasks.
    spread = rows.where(F.col("segment").isin(list(known))).select(
        *kept, F.col("segment").alias("of_model"), *(F.col(f).cast("double").alias(f"x_{f}") for f in features)
    ).repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
    schema = T.StructType([*(rows.schema[c] for c in kept), *(T.StructField(c, T.DoubleType()) for c in ("expected", *effects))])
    return spread.mapInArrow(explain, schema)
