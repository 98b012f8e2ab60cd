"""Per-segment gradient-boosted tree models with MLlib.

Each segment gets its own model, fitted only on its own rows. Every fit is
an ordinary distributed MLlib job; segments run concurrently from a small
thread pool so small segments do not leave the cluster idle. Holdout and
fold membership are hashes of the row values (see ``functions.columns``),
so they do not depend on partitioning.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.spec import FEATURES, BoostingParams


def assembler(features=FEATURES) -> VectorAssembler:
    """Pack the feature columns, in model order, into one vector; NULL is an error."""
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def regressor(params: BoostingParams) -> GBTRegressor:
    """MLlib's boosted trees with squared loss, configured from ``params``."""
    return GBTRegressor(
        featuresCol="features",
        labelCol="label",
        predictionCol="score",
        lossType="squared",
        maxIter=params.trees,
        maxDepth=params.max_depth,
        stepSize=params.mllib_step_size,
        subsamplingRate=params.subsample,
        featureSubsetStrategy=str(params.feature_subsample),
        minInstancesPerNode=params.min_rows_per_leaf,
        maxBins=params.max_bins,
        seed=params.seed,
        # Cutting the lineage of the running predictions every 10 rounds pays off
        # for long runs; with 10 rounds or fewer it would only write the last one.
        checkpointInterval=10 if params.trees > 10 else -1,
    )


def pipeline(params: BoostingParams, features=FEATURES) -> Pipeline:
    return Pipeline(stages=[assembler(features), regressor(params)])


def rmse_of(scored: DataFrame, prediction: str = "score", label: str = "label"):
    """(rows, RMSE) of a scored frame, computed in one aggregate; RMSE is None when empty."""
    err = F.col(prediction) - F.col(label)
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse")).first()
    return int(row["n"]), (None if row["rmse"] is None else float(row["rmse"]))


def constant_rmse(rows: DataFrame, value: float | None, label: str = "label"):
    """RMSE of predicting one constant for every row; None when there are no rows."""
    if value is None:
        return None
    err = F.lit(value) - F.col(label)
    out = rows.agg(F.sqrt(F.avg(err * err))).first()[0]
    return None if out is None else float(out)


def mean_label(rows: DataFrame, label: str = "label"):
    v = rows.agg(F.avg(label)).first()[0]
    return None if v is None else float(v)


@dataclass
class FoldResult:
    fold: int
    rows: int
    rmse: float | None
    baseline_rmse: float | None


@dataclass
class SegmentFit:
    """What fitting one segment produced."""

    segment: str
    train_rows: int
    folds: list[FoldResult] = field(default_factory=list)
    model: PipelineModel | None = None
    holdout_rows: int = 0
    holdout_rmse: float | None = None
    baseline_rmse: float | None = None
    training_mean: float | None = None

    @property
    def cv_rmse_mean(self):
        vals = [f.rmse for f in self.folds if f.rmse is not None]
        return sum(vals) / len(vals) if vals else None

    @property
    def cv_rmse_std(self):
        vals = [f.rmse for f in self.folds if f.rmse is not None]
        if not vals:
            return None
        m = sum(vals) / len(vals)
        return math.sqrt(sum((v - m) ** 2 for v in vals) / len(vals))

    def metrics(self) -> dict:
        return {
            "segment": self.segment,
            "train_rows": self.train_rows,
            "cv_rmse_mean": self.cv_rmse_mean,
            "cv_rmse_std": self.cv_rmse_std,
            "holdout_rows": self.holdout_rows,
            "holdout_rmse": self.holdout_rmse,
            "baseline_rmse": self.baseline_rmse,
            "training_mean": self.training_mean,
            "folds": [f.__dict__ for f in self.folds],
        }


def _fold_result(rows: DataFrame, f: int, params: BoostingParams, features) -> FoldResult:
    train = rows.where(F.col("fold") != f)
    test = rows.where(F.col("fold") == f)
    if train.limit(1).count() == 0:
        return FoldResult(f, test.count(), None, None)
    model = pipeline(params, features).fit(train)
    n, err = rmse_of(model.transform(test))
    return FoldResult(f, n, err, constant_rmse(test, mean_label(train)))


def cross_validate(rows: DataFrame, params: BoostingParams, features=FEATURES) -> list[FoldResult]:
    """Fit on all folds but one and score the one left out, for every fold.

    ``rows`` carries an integer ``fold`` column. Each fold's baseline is the
    RMSE of predicting the other folds' mean label. Folds are fitted
    concurrently.
    """
    with ThreadPoolExecutor(max_workers=params.folds) as pool:
        return list(pool.map(lambda f: _fold_result(rows, f, params, features), range(params.folds)))


# Training rows per partition when a segment is spread for fitting.
ROWS_PER_PARTITION = 10_000


def spread(rows: DataFrame, n_rows: int) -> DataFrame:
    """Hash-partition a segment's rows into as many tasks as its size warrants, whatever the cluster.

    A small segment read from one file would otherwise be fitted by one
    task. Hashing the key columns keeps the layout, and so the sampled
    fits, the same from run to run.
    """
    n = max(1, -(-n_rows // ROWS_PER_PARTITION))
    return rows.repartition(n, "client_id", "product_id", "route_id", "depot_id")


def fit_segment(
    rows: DataFrame,
    segment: str,
    params: BoostingParams,
    features=FEATURES,
    with_cv: bool = True,
) -> SegmentFit:
    """Cross-validate (optionally) and refit on all non-holdout rows of one segment.

    ``rows`` holds this segment's training rows with ``is_holdout`` and
    ``fold``; holdout rows only monitor and are never fitted on. The fold
    fits and the final fit run at the same time.
    """
    n_rows = rows.count()
    rows = spread(rows, n_rows).persist()
    try:
        fit_rows = rows.where(~F.col("is_holdout"))
        holdout = rows.where(F.col("is_holdout"))
        result = SegmentFit(segment=segment, train_rows=n_rows)
        with ThreadPoolExecutor(max_workers=2) as pool:
            cv = pool.submit(cross_validate, fit_rows, params, features) if with_cv else None
            if fit_rows.limit(1).count() > 0:
                result.model = pipeline(params, features).fit(fit_rows)
            if cv is not None:
                result.folds = cv.result()
        if result.model is None:
            return result
        result.training_mean = mean_label(fit_rows)
        result.holdout_rows, result.holdout_rmse = rmse_of(result.model.transform(holdout))
        result.baseline_rmse = constant_rmse(holdout, result.training_mean)
        return result
    finally:
        rows.unpersist()


def fit_segments(
    table: DataFrame,
    segments: list[str],
    params: BoostingParams,
    features=FEATURES,
    with_cv: bool = True,
    parallelism: int = 4,
    on_done=None,
) -> list[SegmentFit]:
    """Fit every listed segment, several at a time.

    ``on_done`` is called with each finished :class:`SegmentFit` (from the
    worker thread), which is where callers save models so that a stopped
    run can resume without refitting.
    """

    def one(seg: str) -> SegmentFit:
        fit = fit_segment(table.where(F.col("segment") == F.lit(seg)), seg, params, features, with_cv)
        if on_done is not None:
            on_done(fit)
        return fit

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(one, segments))


def learning_curve(model: PipelineModel, fitted: DataFrame, holdout: DataFrame):
    """Training and holdout RMSE after each boosting round, using only the first rounds' trees.

    MLlib reports the mean squared error per round; its square root is the RMSE.
    """
    gbt: GBTRegressionModel = model.stages[-1]
    vec = model.stages[0]
    train_mse = gbt.evaluateEachIteration(vec.transform(fitted), "squared")
    hold_mse = None
    if holdout.limit(1).count() > 0:
        hold_mse = gbt.evaluateEachIteration(vec.transform(holdout), "squared")
    out = []
    for i, mse in enumerate(train_mse):
        out.append((i + 1, math.sqrt(mse), None if hold_mse is None else math.sqrt(hold_mse[i])))
    return out


def metrics_json(fit: SegmentFit) -> str:
    return json.dumps(fit.metrics(), sort_keys=True)
