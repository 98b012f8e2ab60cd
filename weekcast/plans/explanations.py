"""Jobs that show why a forecast is what it is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators import features as feat
from weekcast.operators import trees as tr
from weekcast.operators.explain import explain_scores
from weekcast.operators.running import running_totals
from weekcast.operators.segments import bounded_broadcast
from weekcast.plans.inputs import Inputs
from weekcast.plans.saved_models import saved_model_forecasts
from weekcast.sources.storage import cut_lineage
from weekcast.spec import FEATURES


def explain_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature raised or lowered the score of every request's forecast.

    ``expected`` is what the segment's model gives when it knows nothing of the
    request. With the eleven effects added, it is the request's score.
    """
    inp = Inputs(spark, data_dir)
    found = explain_scores(
        saved_model_forecasts(inp), tr.current_models(inp.saved_models), FEATURES, keep=("segment", "week", "score")
    )
    return found.select("id", "segment", "week", "score", "expected", *(f"effect_{f}" for f in FEATURES))


def feature_drift_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the features of each week's requests have moved from those that the models are trained on.

    ``distance`` is the largest difference between the shares of both sides that
    lie at or below any value: 0 if both are spread alike, 1 if they do not overlap.
    """
    inp = Inputs(spark, data_dir)
    compared = [f for f in FEATURES if f != "week"]
    values = F.inline(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in compared)))
    table = feat.build_feature_table(inp.deliveries, inp.requests, inp.lookup)
    train = table.where("role = 'train'").select("segment", values).groupBy("segment", "feature", "value").agg(F.count("*").alias("train"))
    asked = saved_model_forecasts(inp).select("segment", "week", values)
    asked = cut_lineage(asked.groupBy("segment", "week", "feature", "value").agg(F.count("*").alias("asked")))
    train = train.join(bounded_broadcast(asked.select("segment", "week").distinct()), "segment")
    group = ["segment", "week", "feature"]
    both = train.unionByName(asked, allowMissingColumns=True).groupBy(*group, "value")
    both = cut_lineage(both.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("train", "asked"))))
    totals = both.groupBy(*group).agg(
        *(F.sum(c).alias(f"{c}_rows") for c in ("train", "asked")),
        *(F.sum(F.col("value") * F.col(c)).alias(f"{c}_sum") for c in ("train", "asked")),
    )
    totals = totals.where("train_rows > 0 AND asked_rows > 0")
    apart = F.abs(F.col("train_upto") / F.col("train_rows") - F.col("asked_upto") / F.col("asked_rows"))
    found = running_totals(both, group, "value", ["train", "asked"]).join(totals, group).groupBy(*group)
    return found.agg(
        F.first(F.col("train_sum") / F.col("train_rows")).alias("train_mean"),
        F.first(F.col("asked_sum") / F.col("asked_rows")).alias("request_mean"),
        F.max(apart).alias("distance"),
    )
