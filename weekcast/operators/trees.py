"""Saved tree ensembles: validation, shape, and scoring as a Spark job.

A saved ensemble stores each tree as parallel arrays indexed by node, node 0
the root. A node whose left child is -1 is a leaf and its split condition is
the leaf value; otherwise the row goes to the left child when its feature
equals the missing marker and ``default_left`` is 1, or when the feature,
compared as a 32-bit float, is strictly below the threshold.

Scoring is relational: the ensembles become a small table with a row per tree,
which is joined to the rows by segment. The walk then only looks up places in
that tree's arrays, level by level, in compiled expressions. The cost per row is
trees x depth lookups, independent of how many nodes the models hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.sources.storage import cut_lineage

# Upper bound on tree nodes shipped to every task during scoring.
MAX_NODES = 20_000_000

_EIGHT_ARRAYS = (
    "left_children",
    "right_children",
    "split_indices",
    "split_conditions",
    "default_left",
    "split_type",
    "loss_changes",
    "sum_hessian",
)

_TREES = "learner.gradient_booster.model.trees"


def _any_tree(predicate: str) -> F.Column:
    return F.expr(f"coalesce(exists({_TREES}, t -> {predicate}), true)")


def model_checks(saved: DataFrame) -> DataFrame:
    """One row per saved model (copies removed) with structure checks.

    ``reason`` is the first failing check, in order: split_type,
    array_length, child_index, feature_index, base_score; NULL when none
    fails. ``is_current`` marks the latest save of each segment.
    """
    copies = Window.partitionBy("segment", "saved_at").orderBy("segment")
    models = saved.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1).drop("_copy")
    sizes = ", ".join(f"size(t.{a})" for a in _EIGHT_ARRAYS)
    split_type_bad = _any_tree("exists(t.split_type, s -> s IS NULL OR s <> 0)")
    length_bad = _any_tree(f"size(array_distinct(array({sizes}))) <> 1 OR size(t.left_children) < 0")
    child_bad = _any_tree(
        "exists(zip_with(t.left_children, t.right_children, (l, r) -> "
        "((l = -1) <> (r = -1)) OR (l <> -1 AND (l < 0 OR l >= size(t.left_children))) "
        "OR (r <> -1 AND (r < 0 OR r >= size(t.left_children)))), b -> coalesce(b, true))"
    )
    num_feature = "try_cast(learner.learner_model_param.num_feature AS INT)"
    feature_bad = _any_tree(
        f"exists(zip_with(t.left_children, t.split_indices, (l, s) -> "
        f"l <> -1 AND (s IS NULL OR s < 0 OR s >= {num_feature})), b -> coalesce(b, true))"
    )
    base_bad = F.expr("try_cast(learner.learner_model_param.base_score AS DOUBLE)").isNull()
    reason = (
        F.when(split_type_bad, "split_type")
        .when(length_bad, "array_length")
        .when(child_bad, "child_index")
        .when(feature_bad, "feature_index")
        .when(base_bad, "base_score")
    )
    latest = Window.partitionBy("segment").orderBy(F.col("saved_at").desc())
    return (
        models.withColumn("reason", reason)
        .withColumn("is_current", F.row_number().over(latest) == 1)
        .withColumn("trees", F.size(F.col(_TREES)).cast("int"))
        .withColumn("nodes", F.expr(f"aggregate({_TREES}, 0L, (acc, t) -> acc + size(t.left_children))"))
        .withColumn("valid", F.col("reason").isNull())
    )


def current_models(saved: DataFrame) -> DataFrame:
    """Each segment's latest save, with ``usable`` false when a split type is not 0.

    Columns: segment, saved_at, model_key, feature_names, missing_value,
    base_score, trees, usable.
    """
    latest = Window.partitionBy("segment").orderBy(F.col("saved_at").desc())
    split_type_bad = _any_tree("exists(t.split_type, s -> s IS NULL OR s <> 0)")
    # Rows equal in (segment, saved_at) are copies, so any one of them will do.
    return (
        saved.withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") == 1)
        .select(
            "segment",
            "saved_at",
            F.xxhash64("segment", "saved_at").alias("model_key"),
            "feature_names",
            "missing_value",
            F.expr("try_cast(learner.learner_model_param.base_score AS DOUBLE)").alias("base_score"),
            F.col(_TREES).alias("trees"),
            (~split_type_bad).alias("usable"),
        )
    )


def tree_depth(left: str, right: str) -> F.Column:
    """Edges on the longest path from node 0 to a leaf, walked level by level.

    The frontier starts at the root; each step replaces it with the children
    of its inner nodes, and the walk stops changing once only leaves remain.
    The number of steps is bounded by the node count, so malformed arrays
    cannot loop forever.
    """
    child = "try_element_at({arr}, i + 1)"
    lc, rc = child.format(arr=left), child.format(arr=right)
    return F.expr(
        f"aggregate(sequence(1, greatest(size({left}), 1)), named_struct('f', array(0), 'd', -1), "
        f"(acc, step) -> IF(size(acc.f) = 0, acc, named_struct("
        f"'f', flatten(transform(filter(acc.f, i -> {lc} <> -1), i -> array({lc}, {rc}))), "
        f"'d', acc.d + 1)), acc -> acc.d)"
    ).cast("int")


def tree_table(models: DataFrame) -> DataFrame:
    """One row per tree of the given models: position, nodes, leaves, depth."""
    trees = models.select("segment", "model_key", F.posexplode("trees").alias("tree", "t"))
    return trees.select(
        "segment",
        "model_key",
        F.col("tree").cast("int"),
        F.size("t.left_children").cast("int").alias("nodes"),
        F.expr("size(filter(t.left_children, c -> c = -1))").cast("int").alias("leaves"),
        tree_depth("t.left_children", "t.right_children").alias("depth"),
    )


def forest(models: DataFrame) -> DataFrame:
    """One row per tree of the given models, with its arrays; leaves lead to themselves."""
    # A model without trees keeps a row, so that its segment's rows are not lost.
    trees = models.select("segment", "feature_names", "missing_value", "base_score", F.explode_outer("trees").alias("t"))

    def child(side: str) -> F.Column:
        return F.transform(f"t.{side}_children", lambda c, node: F.when(c == -1, node).otherwise(c))

    return trees.select(
        "segment",
        "feature_names",
        "missing_value",
        "base_score",
        child("left").alias("left"),
        child("right").alias("right"),
        F.col("t.split_indices").alias("feature"),
        F.col("t.split_conditions").alias("threshold"),
        F.col("t.default_left").alias("default_left"),
    )


class PreparedTrees:
    """Usable current models, ready for scoring: their trees and the depth of the walk.

    Built once (the trees are written to the checkpoint folder) and reused by
    every scoring call, e.g. both weeks of a recursive forecast or every
    micro-batch of a stream.
    """

    def __init__(self, models: DataFrame):
        usable = cut_lineage(models.where(F.col("usable")))
        size = tree_table(usable).agg(F.max("depth").alias("depth"), F.sum("nodes").alias("nodes")).first()
        self.max_depth = int(size["depth"] or 0)
        self.small = int(size["nodes"] or 0) <= MAX_NODES
        self.trees = cut_lineage(forest(usable))

    def for_columns(self, columns) -> DataFrame:
        """The trees with each node's place in :func:`_two_sided` values of these columns."""
        names = F.transform("feature_names", lambda name: F.array_position(F.array(*map(F.lit, columns)), name).cast("int"))

        def place(feature: F.Column, default_left: F.Column) -> F.Column:
            return F.coalesce(F.get("_columns", feature), F.lit(0)) * 2 + F.when(default_left == 1, 1).otherwise(0)

        placed = self.trees.withColumn("_columns", names).withColumn("place", F.zip_with("feature", "default_left", place))
        tree = F.struct("base_score", "left", "right", "threshold", "place").alias("tree")
        placed = placed.select("segment", "missing_value", tree)
        return F.broadcast(placed) if self.small else placed


def _two_sided(columns, missing: F.Column) -> F.Column:
    """Every column's value twice, as 32-bit floats: a missing one is above all thresholds first, and then below them.

    So a node's place says which way missing values go, and each split is one
    comparison. The first pair stands for features that the rows do not have.
    """
    above, below = F.lit(float("nan")).cast("float"), F.lit(float("-inf")).cast("float")
    values = [above, above]
    for c in columns:
        x = F.col(c).cast("double")
        known = F.coalesce(x.cast("float"), above)
        values += [F.when(x == missing, side).otherwise(known) for side in (above, below)]
    return F.array(*values)


def score_with_trees(rows: DataFrame, models, feature_columns, key: str = "id") -> DataFrame:
    """Add ``score`` (base score plus one leaf per tree) to rows of segments with a usable model.

    ``rows`` needs ``key`` (unique), ``segment`` and the feature columns;
    ``models`` is the output of :func:`current_models` or a
    :class:`PreparedTrees`. Rows of segments without a usable model are
    dropped.
    """
    prepared = models if isinstance(models, PreparedTrees) else PreparedTrees(models)
    walk = rows.select(key, "segment", *(c for c in feature_columns if c != key)).join(
        prepared.for_columns(feature_columns), "segment"
    )
    # Spark compiles a level by itself if it uses all its columns more than once, as with these structs.
    # Otherwise all levels make one method, which the JVM does not compile once it is long.
    row = F.struct(F.col(key).alias("key"), _two_sided(feature_columns, F.col("missing_value")).alias("x"))
    walk = walk.select(row.alias("row"), "tree", F.lit(0).alias("node"))
    node = F.col("node")
    for _ in range(prepared.max_depth):
        goes_left = F.get("row.x", F.get("tree.place", node)) < F.get("tree.threshold", node)
        after = F.when(goes_left, F.get("tree.left", node)).otherwise(F.get("tree.right", node))
        walk = walk.select("row", "tree", after.alias("node"))
    leaves = walk.select(
        F.col("row.key").alias(key), "tree.base_score", F.get("tree.threshold", node).cast("double").alias("leaf")
    )
    scored = leaves.groupBy(key).agg((F.first("base_score") + F.sum("leaf")).alias("score"))
    return rows.join(scored, key, "inner")
