"""Reports over the delivery history, requests and depot lookup.

Each job takes the session and the folder holding the input tables and
returns a DataFrame. Aggregations run with map-side partial aggregation;
windows only ever run over already aggregated, per-key-bounded tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.functions.columns import is_labelled, week_start
from weekcast.functions.text import fold_accents
from weekcast.operators.segments import attach_segment, bounded_broadcast, distinct_segments
from weekcast.plans.inputs import Inputs
from weekcast.plans.saved_models import rollup_levels

DELIVERY_COLUMNS = (
    "week",
    "depot_id",
    "channel_id",
    "route_id",
    "client_id",
    "product_id",
    "units_sold",
    "pesos_sold",
    "units_returned",
    "pesos_returned",
    "demand",
    "recorded_at",
)


def list_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct state labels, compared exactly, with the depot rows carrying each."""
    return distinct_segments(Inputs(spark, data_dir).depots)


def demand_rollup_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly labelled demand by state, town and product, with subtotals."""
    inp = Inputs(spark, data_dir)
    rows = attach_segment(inp.deliveries.where(is_labelled()), inp.lookup, with_town=True).withColumnRenamed(
        "segment", "state"
    )
    return rollup_levels(
        rows,
        {"rows": F.count(F.lit(1)), "demand_sum": F.sum(F.col("demand").cast("long"))},
    )


def return_rate_by_product_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and value returned unsold per product and week."""
    d = Inputs(spark, data_dir).deliveries
    agg = d.groupBy("product_id", "week").agg(
        F.sum(F.col("units_sold").cast("long")).alias("units_sold"),
        F.sum(F.col("units_returned").cast("long")).alias("units_returned"),
        F.sum("pesos_returned").alias("pesos_returned"),
    )
    return agg.select(
        "product_id",
        "week",
        "units_sold",
        "units_returned",
        F.when(F.col("units_sold") != 0, F.col("units_returned") / F.col("units_sold")).alias("return_rate"),
        "pesos_returned",
    )


def unit_price_by_product_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average selling price per unit for each product and week."""
    d = Inputs(spark, data_dir).deliveries.where(F.col("pesos_sold").isNotNull() & (F.col("units_sold") > 0))
    agg = d.groupBy("product_id", "week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("units_sold").cast("long")).alias("units"),
        F.sum("pesos_sold").alias("pesos"),
    )
    return agg.withColumn("unit_price", F.col("pesos") / F.col("units"))


def channel_mix_by_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sales channel's share of every depot's labelled demand."""
    d = Inputs(spark, data_dir).deliveries.where(is_labelled())
    agg = d.groupBy("depot_id", "channel_id").agg(F.sum(F.col("demand").cast("long")).alias("demand_sum"))
    total = F.sum("demand_sum").over(Window.partitionBy("depot_id"))
    return agg.select(
        "depot_id",
        "channel_id",
        "demand_sum",
        F.when(total != 0, F.col("demand_sum") / total).alias("share"),
    )


def top_products_by_state(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` products by total labelled demand in each state; ties to the smaller id."""
    inp = Inputs(spark, data_dir)
    agg = inp.labelled.groupBy("segment", "product_id").agg(F.sum(F.col("demand").cast("long")).alias("demand_sum"))
    order = Window.partitionBy("segment").orderBy(F.col("demand_sum").desc(), F.col("product_id").asc())
    ranked = agg.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = bounded_broadcast(inp.products.select("product_id", "product_name").dropDuplicates(["product_id"]))
    return ranked.join(names, "product_id", "left").select(
        "segment", F.col("rank").cast("int"), "product_id", "demand_sum", "product_name"
    )


def week_over_week_depot_demand(
    spark: SparkSession, data_dir: str, first_week: int = 3, last_week: int = 9
) -> DataFrame:
    """Every depot's weekly labelled demand beside the previous week's, silent weeks included."""
    d = Inputs(spark, data_dir).deliveries
    weeks = d.select("depot_id").distinct().select(
        "depot_id", F.explode(F.sequence(F.lit(first_week), F.lit(last_week))).alias("week")
    )
    sums = d.where(is_labelled()).groupBy("depot_id", "week").agg(F.sum(F.col("demand").cast("long")).alias("demand"))
    grid = weeks.join(sums, ["depot_id", "week"], "left").withColumn(
        "demand", F.coalesce("demand", F.lit(0)).cast("long")
    )
    prev = F.lag("demand", 1).over(Window.partitionBy("depot_id").orderBy("week"))
    return grid.select(
        "depot_id", F.col("week").cast("int"), "demand", prev.alias("prev_demand")
    ).withColumn("change", F.col("demand") - F.col("prev_demand"))


def route_client_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depots, shops and products each route serves, its row count and active weeks."""
    d = Inputs(spark, data_dir).deliveries.where(F.col("route_id").isNotNull())
    return d.groupBy("route_id").agg(
        F.count_distinct("depot_id").alias("depots"),
        F.count_distinct("client_id").alias("clients"),
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("week").cast("int").alias("active_weeks"),
    )


def unmatched_depot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery and request rows whose depot is missing from the lookup, per source and depot."""
    inp = Inputs(spark, data_dir)
    known = bounded_broadcast(inp.depots.select("depot_id").where(F.col("depot_id").isNotNull()).distinct())
    deliveries = (
        inp.deliveries.join(known, "depot_id", "left_anti")
        .groupBy("depot_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("demand").cast("long")).alias("demand_sum"))
        .select(F.lit("deliveries").alias("source"), "depot_id", "rows", "demand_sum")
    )
    requests = (
        inp.requests.join(known, "depot_id", "left_anti")
        .groupBy("depot_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("forecast_requests").alias("source"), "depot_id", "rows", F.lit(None).cast("long").alias("demand_sum"))
    )
    return deliveries.unionByName(requests)


def cold_start_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose series has no labelled history in its segment, and why."""
    inp = Inputs(spark, data_dir)
    lab = inp.labelled.where(F.col("client_id").isNotNull())
    series = lab.select("segment", "client_id", "product_id").distinct().withColumn("_has_series", F.lit(True))
    clients = lab.select("segment", "client_id").distinct().withColumn("_has_client", F.lit(True))
    req = attach_segment(inp.requests, inp.lookup)
    out = req.join(series, ["segment", "client_id", "product_id"], "left").where(F.col("_has_series").isNull())
    out = out.join(clients, ["segment", "client_id"], "left")
    return out.select(
        "id",
        "segment",
        "week",
        "client_id",
        "product_id",
        F.when(F.col("_has_client").isNull(), "new_client").otherwise("new_series").alias("reason"),
    )


def series_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks active, totals, weekly mean and zero weeks of every series over the history."""
    inp = Inputs(spark, data_dir)
    weekly = (
        inp.labelled.where(F.col("client_id").isNotNull())
        .groupBy("segment", "client_id", "product_id", "week")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("demand").cast("long")).alias("demand"))
    )
    return (
        weekly.groupBy("segment", "client_id", "product_id")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.count(F.lit(1)).cast("int").alias("active_weeks"),
            F.sum("rows").alias("rows"),
            F.sum("demand").alias("total_demand"),
            F.count(F.when(F.col("demand") == 0, F.lit(1))).cast("int").alias("zero_weeks"),
        )
        .withColumn("mean_weekly_demand", F.col("total_demand") / F.col("active_weeks"))
        .select(
            "segment", "client_id", "product_id", "first_week", "last_week", "active_weeks", "rows",
            "total_demand", "mean_weekly_demand", "zero_weeks",
        )
    )


def series_across_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series whose labelled deliveries fall in two or more segments."""
    inp = Inputs(spark, data_dir)
    per = (
        inp.labelled.where(F.col("client_id").isNotNull())
        .groupBy("client_id", "product_id", "segment")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        per.groupBy("client_id", "product_id")
        .agg(F.array_sort(F.collect_list("segment")).alias("segments"), F.sum("rows").alias("rows"))
        .where(F.size("segments") >= 2)
    )


def demand_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per week whose demand is missing, negative, or not max(sold - returned, 0)."""
    d = Inputs(spark, data_dir).deliveries
    expected = F.greatest(F.col("units_sold") - F.col("units_returned"), F.lit(0))
    reason = (
        F.when(F.col("demand").isNull(), "null")
        .when(F.col("demand") < 0, "negative")
        .when(F.col("demand") != expected, "mismatch")
    )
    return (
        d.select("week", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("week", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def repeated_delivery_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery rows that occur more than once with every column equal."""
    d = Inputs(spark, data_dir).deliveries
    return (
        d.groupBy(*DELIVERY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def late_recorded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week: rows, rows recorded after the week ended, and the largest delay in whole days."""
    d = Inputs(spark, data_dir).deliveries
    week_end = week_start(F.col("week") + F.lit(1))
    late = F.col("recorded_at") >= week_end
    delay = F.timestamp_diff("DAY", week_end, F.col("recorded_at"))
    return d.groupBy("week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.max(F.when(late, delay)).cast("int").alias("max_delay_days"),
    )


def town_state_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Towns whose depots lie in more than one state."""
    depots = Inputs(spark, data_dir).depots.where(F.col("town").isNotNull())
    return (
        depots.groupBy("town")
        .agg(
            F.array_sort(F.collect_set("state")).alias("states"),
            F.count(F.lit(1)).alias("depots"),
        )
        .where(F.size("states") >= 2)
    )


def state_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """State labels that fold to the same letters and digits once accents, case and punctuation go."""
    depots = Inputs(spark, data_dir).depots.where(F.col("state").isNotNull())
    keyed = depots.withColumn(
        "norm_key", F.regexp_replace(F.upper(fold_accents(F.col("state"))), "[^A-Z0-9]", "")
    )
    return (
        keyed.groupBy("norm_key")
        .agg(F.array_sort(F.collect_set("state")).alias("labels"), F.count(F.lit(1)).alias("depots"))
        .where(F.size("labels") >= 2)
    )


def depot_activity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each depot's first and last week, active weeks, and silent weeks in between."""
    d = Inputs(spark, data_dir).deliveries
    weekly = d.select("depot_id", "week").distinct()
    agg = weekly.groupBy("depot_id").agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.count(F.lit(1)).cast("int").alias("active_weeks"),
        F.collect_set("week").alias("_weeks"),
    )
    return agg.select(
        "depot_id",
        "first_week",
        "last_week",
        "active_weeks",
        F.array_sort(F.array_except(F.sequence("first_week", "last_week"), "_weeks")).alias("missing_weeks"),
    )


def approx_distinct_clients_by_route_week(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct shops per route and week, from a fixed-size sketch per group."""
    d = Inputs(spark, data_dir).deliveries.where(F.col("route_id").isNotNull())
    return d.groupBy("route_id", "week").agg(F.approx_count_distinct("client_id", rsd).alias("clients"))


def approx_demand_quantiles_by_product(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of row demand per product."""
    d = Inputs(spark, data_dir).deliveries.where(is_labelled())
    q = F.percentile_approx("demand", [0.5, 0.9, 0.99], accuracy)
    agg = d.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        "product_id",
        "rows",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def duplicate_series_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series requested more than once in the same week, with their request ids."""
    inp = Inputs(spark, data_dir)
    req = attach_segment(inp.requests.where(F.col("client_id").isNotNull()), inp.lookup)
    keys = ["segment", "client_id", "product_id", "week"]
    repeated = req.groupBy(*keys).agg(F.count(F.lit(1)).alias("requests")).where(F.col("requests") >= 2)
    ids = req.join(repeated, keys, "left_semi").groupBy(*keys).agg(F.array_sort(F.collect_list("id")).alias("ids"))
    return repeated.join(ids, keys).select(*keys, "requests", "ids")


def approx_distinct_series_by_segment(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct (client, product) series per segment and week."""
    inp = Inputs(spark, data_dir)
    rows = attach_segment(inp.deliveries.where(F.col("client_id").isNotNull()), inp.lookup)
    return rows.groupBy("segment", "week").agg(
        F.approx_count_distinct(F.struct("client_id", "product_id"), rsd).alias("series")
    )



def silent_clients(spark: SparkSession, data_dir: str, last_week: int = 9, min_silent: int = 2) -> DataFrame:
    """Shops that stopped receiving labelled deliveries at least ``min_silent`` weeks before ``last_week``.

    Their lag features fade to zero while their frequencies still reflect
    past activity, so their forecasts deserve a second look.
    """
    inp = Inputs(spark, data_dir)
    per = (
        inp.labelled.where(F.col("client_id").isNotNull())
        .groupBy("segment", "client_id")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_seen_week"),
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("demand").cast("long")).alias("total_demand"),
        )
    )
    return per.withColumn("silent_weeks", (F.lit(last_week) - F.col("last_seen_week")).cast("int")).where(
        F.col("silent_weeks") >= min_silent
    )
