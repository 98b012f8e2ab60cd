"""From forecasts to whole units on trucks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.running import running_totals
from weekcast.plans.inputs import Inputs
from weekcast.plans.saved_models import saved_model_forecasts
from weekcast.sources import sinks
from weekcast.sources.storage import cut_lineage, job_dir

#: What is loaded together: a product for one depot and week.
LOAD = ("week", "depot_id", "product_id")


def whole_units(forecasts: DataFrame) -> DataFrame:
    """Add ``units``: whole numbers that add up to each load's rounded total.

    Every request gets the whole part of its forecast, of which a negative one
    counts as 0. The units that are missing from the load's total go to the
    largest fractions, one each, and of equal ones to the smaller id.
    """
    wanted = F.greatest("prediction", F.lit(0.0))
    split = forecasts.withColumn("_whole", F.floor(wanted)).withColumn("_less", F.col("_whole") - wanted)
    split = cut_lineage(split.withColumn("_one", F.lit(1)))
    loads = split.groupBy(*LOAD).agg((F.round(F.sum(wanted)).cast("long") - F.sum("_whole")).alias("_missing"))
    placed = running_totals(split, LOAD, "_less", ["_one"], then=["id"]).join(loads, list(LOAD))
    units = F.col("_whole") + F.when(F.col("_one_upto") <= F.col("_missing"), 1).otherwise(0)
    return placed.select(*forecasts.columns, units.cast("long").alias("units"))


def plan_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole units for every request, adding up for each week, depot and product.

    The loading list of each week, with the units of every product by depot and
    route, is written to ``loading_list`` under ``out_dir``.
    """
    inp = Inputs(spark, data_dir)
    out_dir = out_dir or job_dir(spark, "plan_deliveries", data_dir)
    # Features have a missing shop as 0; the plan shows requests as they came.
    forecasts = saved_model_forecasts(inp).select("id", "prediction")
    plan = cut_lineage(whole_units(inp.requests.join(forecasts, "id")))
    listed = plan.where("units > 0").groupBy("week", "depot_id", "route_id", "product_id").agg(F.sum("units").alias("units"))
    sinks.write_partitioned(listed, f"{out_dir}/loading_list", "week")
    return plan.select("id", "week", "depot_id", "channel_id", "route_id", "client_id", "product_id", "prediction", "units")
