"""Modelling experiments: a week-9 backtest and product-name clusters as a feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.columns import log_demand
from weekcast.operators import features as feat
from weekcast.operators.name_clusters import name_clusters
from weekcast.operators.segments import bounded_broadcast
from weekcast.operators.trees import current_models, score_with_trees
from weekcast.plans.ensembles import fitted_models
from weekcast.plans.features import with_holdout_and_fold
from weekcast.plans.inputs import Inputs
from weekcast.plans.training import prepare_features, run_dir
from weekcast.sources import sinks
from weekcast.sources.storage import cut_lineage
from weekcast.spec import FEATURES, KEY_FEATURES, BoostingParams, ForecastSpec


def product_name_clusters(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Cluster every product by the rarity-weighted words of its normalised name."""
    return name_clusters(Inputs(spark, data_dir).products, k=k)


def _shifted_rows(lab: DataFrame, week: int, lag_from: DataFrame, stats: DataFrame, role: str) -> DataFrame:
    rows = lab.where(F.col("week") == F.lit(week)).select(
        F.lit(role).alias("role"), "segment", *KEY_FEATURES, "demand", log_demand().alias("label")
    )
    rows = rows.join(feat.shifted_means(feat.series_week_demand(lag_from), 1), ["segment", "client_id", "product_id", "week"], "left")
    rows = feat.attach_frequencies(rows, stats)
    return rows


def backtest_week9(spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams()) -> DataFrame:
    """Train per segment on week 8, forecast the labelled week-9 deliveries, compare with the naive lag.

    Training rows are labelled week-8 deliveries with lag from week 7 and
    frequencies over labelled week-8 rows; the stand-in requests are the
    labelled week-9 deliveries with their demand withheld, lag from week 8.
    """
    inp = Inputs(spark, data_dir)
    lab = inp.labelled
    stats = feat.frequency_stats(lab.where(F.col("week") == 8), 8)
    train = _shifted_rows(lab, 8, lab.where(F.col("week") == 7), stats, "train")
    test = _shifted_rows(lab, 9, lab.where(F.col("week") == 8), stats, "test")
    table = feat.fill_features(train.unionByName(test), set(FEATURES))
    out_dir = run_dir(spark, "backtest_week9", data_dir, params, ForecastSpec())
    sinks.write_partitioned(table, f"{out_dir}/rows", "segment")
    stored = sinks.read_partitioned(spark, f"{out_dir}/rows", table.schema)
    # The backtest scores the withheld week itself, so every week-8 row is fitted on.
    fit_rows = with_holdout_and_fold(stored.where(F.col("role") == "train"), 0.0, params.folds)
    models = current_models(fitted_models(cut_lineage(fit_rows), params))
    test_rows = cut_lineage(stored.where(F.col("role") == "test").withColumn("id", F.monotonically_increasing_id()))
    scored = score_with_trees(test_rows, models, FEATURES).select("id", "score")
    both = test_rows.join(scored, "id", "left")
    model_err = F.col("score") - F.col("label")
    naive_err = F.log1p(F.col("lag_1")) - F.col("label")
    return both.groupBy("segment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(model_err * model_err)).alias("model_rmsle"),
        F.sqrt(F.avg(naive_err * naive_err)).alias("naive_rmsle"),
    )


def train_with_name_clusters(spark: SparkSession, data_dir: str, k: int = 20,
                             params: BoostingParams = BoostingParams()) -> DataFrame:
    """Retrain each segment with the product's name cluster as a twelfth feature and compare holdout RMSE."""
    spec = ForecastSpec()
    out_dir = run_dir(spark, "train_with_name_clusters", data_dir, params, spec, str(k))
    train, _ = prepare_features(spark, data_dir, out_dir, spec, params)
    clusters = name_clusters(Inputs(spark, data_dir).products, k=k)
    with_cluster = train.join(bounded_broadcast(clusters), "product_id", "left").withColumn(
        "name_cluster", F.coalesce(F.col("cluster"), F.lit(-1))
    ).drop("cluster")
    rows = cut_lineage(with_cluster.withColumn("row_key", F.monotonically_increasing_id()))
    seen, held_out = rows.where(~F.col("is_holdout")).drop("row_key"), rows.where(F.col("is_holdout"))
    found = rows.groupBy("segment").agg(F.count("*").alias("train_rows"))
    miss = F.col("score") - F.col("label")
    for name, features in (("base", FEATURES), ("cluster", FEATURES + ("name_cluster",))):
        scored = score_with_trees(held_out, current_models(fitted_models(seen, params, features)), features, key="row_key")
        errors = scored.groupBy("segment").agg(F.sqrt(F.avg(miss * miss)).alias(f"holdout_rmse_{name}"))
        found = found.join(errors, "segment", "left")
    return found
