"""Reports for when the forecast weeks have been delivered: how good forecasts were, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.functions.columns import is_labelled
from weekcast.operators.features import labelled_deliveries
from weekcast.plans.inputs import Inputs
from weekcast.plans.saved_models import saved_model_forecasts

DELIVERY_KEYS = ("week", "depot_id", "channel_id", "route_id", "client_id", "product_id")


def with_actuals(forecasts: DataFrame, inp: Inputs) -> DataFrame:
    """Every forecast with ``actual``, the mean labelled demand of the deliveries equal to its request in all keys."""
    delivered = (
        inp.horizon_deliveries.where(is_labelled()).groupBy(*DELIVERY_KEYS).agg(F.avg("demand").alias("actual"))
    )
    made = forecasts.select("id", "segment", "prediction")
    return inp.requests.join(made, "id").join(delivered, list(DELIVERY_KEYS), "left")


def forecast_accuracy_by_segment_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the saved ensembles' forecasts per segment and week, beside that of last week's mean demand."""
    inp = Inputs(spark, data_dir)
    rows = with_actuals(saved_model_forecasts(inp), inp)
    naive = (
        inp.labelled.where(F.col("week") == 9)
        .groupBy("segment", "client_id", "product_id")
        .agg(F.avg("demand").alias("naive"))
    )
    rows = rows.join(naive, ["segment", "client_id", "product_id"], "left")
    scored = F.col("actual").isNotNull()

    def rmsle(forecast):
        error = F.log1p(forecast) - F.log1p("actual")
        return F.sqrt(F.avg(F.when(scored, error * error)))

    return rows.groupBy("segment", "week").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.count("actual").alias("scored"),
        F.avg(F.when(scored, F.col("prediction"))).alias("mean_forecast"),
        F.avg("actual").alias("mean_actual"),
        rmsle(F.col("prediction")).alias("rmsle"),
        rmsle(F.coalesce("naive", F.lit(0.0))).alias("naive_rmsle"),
    )


def promotion_effect_by_product(spark: SparkSession, data_dir: str, drop_to: float = 0.9) -> DataFrame:
    """Demand in the week before, during and after each price drop, with the forecasts' mean miss in that week.

    A drop is a week whose unit price is at most ``drop_to`` times that of the
    calendar week before.
    """
    inp = Inputs(spark, data_dir)
    sold = F.col("pesos_sold").isNotNull() & (F.col("units_sold") > 0)
    weeks = (
        inp.deliveries.unionByName(inp.horizon_deliveries)
        .groupBy("product_id", "week")
        .agg(
            (F.sum(F.when(sold, F.col("pesos_sold"))) / F.sum(F.when(sold, F.col("units_sold")).cast("long"))).alias("price"),
            F.avg(F.when(is_labelled(), F.col("demand"))).alias("demand"),
        )
    )
    by_week = Window.partitionBy("product_id").orderBy("week")

    def in_week(column: str, shift: int):
        return F.first(column).over(by_week.rangeBetween(shift, shift))

    drops = weeks.select(
        "product_id",
        "week",
        in_week("price", -1).alias("price_before"),
        "price",
        in_week("demand", -1).alias("demand_before"),
        F.col("demand").alias("demand_during"),
        in_week("demand", 1).alias("demand_after"),
    ).where((F.col("price_before") > 0) & (F.col("price") <= drop_to * F.col("price_before")))
    misses = (
        with_actuals(saved_model_forecasts(inp), inp)
        .groupBy("product_id", "week")
        .agg(F.avg(F.col("actual") - F.col("prediction")).alias("mean_miss"))
    )
    return drops.join(misses, ["product_id", "week"], "left")


def new_client_ramp_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and typical demand of new shops per segment and week since their first delivery.

    Shops that start in the first week of the history may be older and are
    left out. ``typical_demand`` is the constant forecast with the smallest
    error on the log scale.
    """
    inp = Inputs(spark, data_dir)
    rows = labelled_deliveries(inp.deliveries.unionByName(inp.horizon_deliveries), inp.lookup)
    weeks = (
        rows.where(F.col("client_id").isNotNull())
        .groupBy("segment", "client_id", "week")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("demand").cast("long")).alias("demand"),
            F.sum(F.log1p("demand")).alias("log_demand"),
        )
        .withColumn("start", F.min("week").over(Window.partitionBy("segment", "client_id")))
    )
    first = inp.deliveries.agg(F.min("week")).first()[0]
    new = weeks.where(F.col("start") != F.lit(first)).withColumn("age", (F.col("week") - F.col("start")).cast("int"))
    return new.groupBy("segment", "age").agg(
        F.count(F.lit(1)).alias("shops"),
        F.sum("rows").alias("rows"),
        (F.sum("demand") / F.sum("rows")).alias("mean_demand"),
        F.expm1(F.sum("log_demand") / F.sum("rows")).alias("typical_demand"),
    )


def forecast_bias_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of forecast minus actual demand per sales channel and week: above 0 the channel is over-supplied."""
    inp = Inputs(spark, data_dir)
    return with_actuals(saved_model_forecasts(inp), inp).groupBy("channel_id", "week").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.count("actual").alias("scored"),
        F.avg(F.col("prediction") - F.col("actual")).alias("bias"),
    )
