"""Jobs over the saved tree ensembles: checks, shape, scoring and forecasts."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.functions.columns import units_from_score
from weekcast.operators import features as feat
from weekcast.operators import trees as tr
from weekcast.operators.forecast import fixed_formula_scorer, recursive_forecast
from weekcast.operators.quantiles import exact_quantile
from weekcast.operators.segments import attach_segment, bounded_broadcast
from weekcast.plans.inputs import Inputs
from weekcast.sources import sinks
from weekcast.sources.storage import cut_lineage, job_dir
from weekcast.spec import FEATURES, ForecastSpec


def validate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structural checks of every saved ensemble and which save is current per segment."""
    checks = tr.model_checks(Inputs(spark, data_dir).saved_models)
    return checks.select("segment", "saved_at", "trees", "nodes", "is_current", "valid", "reason")


def tree_size_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes, leaves and depth of every tree in each segment's current usable model."""
    models = tr.current_models(Inputs(spark, data_dir).saved_models).where(F.col("usable"))
    return tr.tree_table(models).select("segment", "tree", "nodes", "leaves", "depth")


def split_gain_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split count and summed split gain per feature of each current usable model."""
    models = tr.current_models(Inputs(spark, data_dir).saved_models).where(F.col("usable"))
    nodes = models.select("segment", F.explode("trees").alias("t")).select(
        "segment",
        F.explode(F.arrays_zip("t.left_children", "t.split_indices", "t.loss_changes")).alias("n"),
    )
    used = (
        nodes.where(F.col("n.left_children") != -1)
        .groupBy("segment", F.col("n.split_indices").alias("pos"))
        .agg(F.count(F.lit(1)).alias("splits"), F.sum(F.col("n.loss_changes").cast("double")).alias("gain"))
    )
    names = models.select("segment", F.posexplode("feature_names").alias("pos", "feature"))
    per = names.join(used, ["segment", "pos"], "left").select(
        "segment",
        "feature",
        F.coalesce("splits", F.lit(0)).cast("long").alias("splits"),
        F.coalesce("gain", F.lit(0.0)).alias("gain"),
    )
    totals = per.groupBy("segment").agg(F.sum("gain").alias("_total"))
    return per.join(totals, "segment").select(
        "segment",
        "feature",
        "splits",
        "gain",
        F.when(F.col("_total") != 0, F.col("gain") / F.col("_total")).alias("share"),
    )


def segments_without_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments with depots but no usable current model, and the requests they leave unforecast."""
    inp = Inputs(spark, data_dir)
    segments = inp.depots.where(F.col("state").isNotNull()).select(F.col("state").alias("segment")).distinct()
    models = tr.current_models(inp.saved_models).select("segment", "usable")
    requests = attach_segment(inp.requests, inp.lookup).groupBy("segment").agg(F.count(F.lit(1)).alias("requests"))
    out = segments.join(models, "segment", "left").where(F.col("usable").isNull() | ~F.col("usable"))
    return out.join(requests, "segment", "left").select(
        "segment",
        F.when(F.col("usable").isNull(), "missing").otherwise("invalid").alias("reason"),
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
    )


def saved_tree_scorer(models: DataFrame, key: str = "id"):
    """A forecast scorer backed by the saved ensembles of each segment.

    The models are prepared on first use and reused by every later call.
    """
    prepared = []

    def score(rows: DataFrame) -> DataFrame:
        if not prepared:
            prepared.append(tr.PreparedTrees(models))
        return tr.score_with_trees(rows, prepared[0], FEATURES, key=key)

    return score


def _horizon(inp: Inputs, spec: ForecastSpec = ForecastSpec()) -> DataFrame:
    """Horizon feature rows, materialised once: the tree walk and the join
    back to the rows both read them, so the feature plan runs only once."""
    table = feat.build_feature_table(inp.deliveries, inp.requests, inp.lookup, spec, keep_series_client=True)
    return cut_lineage(table.where(F.col("role") == "horizon"))


def score_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score week-10 requests with their segment's saved ensemble, one step, no feedback."""
    inp = Inputs(spark, data_dir)
    models = tr.current_models(inp.saved_models)
    rows = _horizon(inp).where(F.col("week") == 10)
    scored = saved_tree_scorer(models)(rows)
    return scored.select("id", "segment", "score", units_from_score("score").alias("prediction"))


def scored_training_rows(inp: Inputs) -> DataFrame:
    """Training rows with ``label`` and the ``score`` of their segment's current saved ensemble."""
    models = tr.current_models(inp.saved_models)
    table = feat.build_feature_table(inp.deliveries, inp.requests, inp.lookup)
    train = cut_lineage(
        table.where(F.col("role") == "train").withColumn("row_key", F.monotonically_increasing_id())
    )
    return saved_tree_scorer(models, key="row_key")(train)


def saved_model_rmsle_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of each current saved ensemble on its segment's training rows, log scale."""
    scored = scored_training_rows(Inputs(spark, data_dir))
    err = F.col("score") - F.col("label")
    return scored.groupBy("segment").agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"))


def saved_model_forecasts(inp: Inputs, spec: ForecastSpec = ForecastSpec()) -> DataFrame:
    """Recursive forecasts of every request whose segment has a usable saved model."""
    models = tr.current_models(inp.saved_models)
    return recursive_forecast(_horizon(inp, spec), saved_tree_scorer(models), spec.horizon_weeks)


RESCORE_COLUMNS = ("id", "segment", "week", "lag_1", "score", "prediction")


def rescore_saved_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast weeks 10 and 11 with the saved ensembles and store forecasts per segment.

    Segments that have requests but no usable model are written to a
    ``missing_models`` table beside the forecasts. A rerun replaces the stored
    forecasts, also those of segments that no longer have requests.
    """
    inp = Inputs(spark, data_dir)
    out_dir = out_dir or job_dir(spark, "rescore_saved_models", data_dir)
    forecasts = saved_model_forecasts(inp).select(*RESCORE_COLUMNS)
    sinks.write_partitioned(forecasts, f"{out_dir}/forecasts", "segment")
    missing = segments_without_model(spark, data_dir).where(F.col("requests") > 0)
    sinks.write_table(missing, f"{out_dir}/missing_models")
    return sinks.read_partitioned(spark, f"{out_dir}/forecasts", forecasts.schema).select(*RESCORE_COLUMNS)


def forecastable_ids(inp: Inputs) -> DataFrame:
    """Ids of the requests whose segment has a usable saved model."""
    segments = tr.current_models(inp.saved_models).where("usable").select("segment")
    return attach_segment(inp.requests, inp.lookup).join(F.broadcast(segments), "segment", "left_semi").select("id")


def export_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one CSV of ``id,demand`` with every stored forecast rounded to one decimal.

    The file is named for the time of the run, and earlier ones stay. Rounding is half away from zero on the shortest decimal form of the
    double; negative forecasts are kept. Fails if an id appears twice, or if a
    request whose segment has a usable model is missing.
    """
    out_dir = out_dir or job_dir(spark, "export_submission", data_dir)
    forecasts = rescore_saved_models(spark, data_dir, f"{out_dir}/rescore")
    export = forecasts.select("id", F.round("prediction", 1).alias("demand"))
    check = export.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("ids")).first()
    if check["n"] != check["ids"]:
        raise ValueError(f"{check['n'] - check['ids']} forecast ids appear more than once")
    missing = forecastable_ids(Inputs(spark, data_dir)).join(export, "id", "left_anti").count()
    if missing:
        raise ValueError(f"{missing} forecastable requests have no forecast")
    path = f"{out_dir}/submission-{datetime.now():%Y%m%dT%H%M%S%f}.csv"
    sinks.write_single_csv(export, path)
    return spark.read.schema("id BIGINT, demand DOUBLE").option("header", True).csv(path)


def forecast_sanity_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and forecast week: request count, totals, negatives, maximum and week-9 demand."""
    inp = Inputs(spark, data_dir)
    fc = saved_model_forecasts(inp)
    agg = fc.groupBy("segment", "week").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("prediction").alias("forecast_sum"),
        F.count(F.when(F.col("prediction") < 0, F.lit(1))).alias("negative"),
        F.max("prediction").alias("max_forecast"),
    )
    actual = (
        inp.labelled.where(F.col("week") == 9)
        .groupBy("segment")
        .agg(F.sum(F.col("demand").cast("long")).alias("week9_demand"))
    )
    return agg.join(actual, "segment", "left").select(
        "segment", "week", "requests", "forecast_sum", "negative", "max_forecast",
        F.coalesce("week9_demand", F.lit(0)).cast("long").alias("week9_demand"),
    )


def rollup_levels(df: DataFrame, measures: dict) -> DataFrame:
    """Totals by (week, state, town, product_id) and each coarser prefix.

    ``level`` 0 is the finest grouping and 3 is week alone. Rows are first
    brought down to the finest level, and one ROLLUP adds those totals up.
    ``measures`` maps output names to counts or sums.
    """
    gid = F.col("_gid")
    level = F.when(gid == 0, 0).when(gid == 1, 1).when(gid == 3, 2).when(gid == 7, 3)
    keys = ["week", "state", "town", "product_id"]
    return (
        df.groupBy(*keys)
        .agg(*[agg.alias(name) for name, agg in measures.items()])
        .rollup(*keys)
        .agg(F.grouping_id().alias("_gid"), *[F.sum(name).alias(name) for name in measures])
        .where(gid != 15)
        .select(level.cast("int").alias("level"), "week", "state", "town", "product_id", *measures)
    )


def forecast_rollup_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast totals for weeks 10 and 11 by state, town and product, with subtotals."""
    inp = Inputs(spark, data_dir)
    fc = saved_model_forecasts(inp).select("depot_id", "week", "product_id", "prediction")
    places = bounded_broadcast(inp.lookup.select("depot_id", "town", F.col("segment").alias("state")))
    rows = fc.join(places, "depot_id", "inner")
    return rollup_levels(rows, {"requests": F.count(F.lit(1)), "forecast_sum": F.sum("prediction")})


def recursive_forecast_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-week recursive forecast with the fixed formula ``0.4 * lag_1 + freq_depot + 0.2``."""
    inp = Inputs(spark, data_dir)
    fc = recursive_forecast(_horizon(inp), fixed_formula_scorer())
    return fc.select("id", "segment", "week", "lag_1", "prediction")


def fixed_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recursion on weeks 8 and 9 with the fixed formula and score it.

    Stand-in requests are the labelled deliveries of weeks 8 and 9 with
    demand withheld; week 8 takes its lag from week-7 actuals, week 9 from
    week-8 forecasts, and frequencies count labelled week-7 deliveries.
    """
    inp = Inputs(spark, data_dir)
    lab = inp.labelled
    week7 = lab.where(F.col("week") == 7)
    stand_in = lab.where(F.col("week").isin(8, 9)).select(
        F.monotonically_increasing_id().alias("id"),
        "segment",
        *[c for c in FEATURES if c in ("product_id", "client_id", "route_id", "depot_id", "week", "channel_id")],
        F.col("client_id").alias("series_client"),
        "demand",
    )
    stand_in = cut_lineage(stand_in)
    rows = stand_in.join(feat.shifted_means(feat.series_week_demand(week7), 1), ["segment", "client_id", "product_id", "week"], "left")
    rows = feat.attach_frequencies(rows, feat.frequency_stats(week7, 7))
    rows = feat.fill_features(rows, set(FEATURES))
    fc = recursive_forecast(rows, fixed_formula_scorer(), weeks=(8, 9))
    err = F.log1p(F.col("prediction")) - F.log1p(F.col("demand").cast("double"))
    return fc.groupBy("segment", "week").agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmsle"))


def depot_forecast_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each depot's forecast total per forecast week beside its mean weekly history.

    ``history_weekly_mean`` is the depot's labelled demand divided by its
    active weeks; ``ratio`` is the forecast total over that mean (NULL when
    the depot has no labelled history or a zero mean). Depots whose ratio
    is far from 1 point at forecasts, or inputs, worth a look.
    """
    inp = Inputs(spark, data_dir)
    fc = saved_model_forecasts(inp).groupBy("depot_id", "week").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("prediction").alias("forecast_sum")
    )
    hist = (
        inp.labelled.groupBy("depot_id")
        .agg(F.sum(F.col("demand").cast("long")).alias("_total"), F.count_distinct("week").alias("_weeks"))
        .select("depot_id", (F.col("_total") / F.col("_weeks")).alias("history_weekly_mean"))
    )
    return fc.join(hist, "depot_id", "left").select(
        "depot_id",
        "week",
        "requests",
        "forecast_sum",
        "history_weekly_mean",
        F.when(F.col("history_weekly_mean") != 0, F.col("forecast_sum") / F.col("history_weekly_mean")).alias("ratio"),
    )


def stock_levels_for_requests(spark: SparkSession, data_dir: str, service: float = 0.9) -> DataFrame:
    """For every request the stock that would have met demand in ``service`` of its segment's past deliveries.

    The margin on the log scale is that quantile of what the segment's training
    rows exceeded their score by.
    """
    inp = Inputs(spark, data_dir)
    misses = scored_training_rows(inp).select("segment", (F.col("label") - F.col("score")).alias("miss"))
    margins = exact_quantile(misses, "segment", "miss", service).withColumnRenamed("quantile", "margin")
    made = saved_model_forecasts(inp).join(F.broadcast(margins), "segment")
    return made.select("id", "segment", "week", "prediction", "margin", F.expm1(F.col("score") + F.col("margin")).alias("stock_level"))


PREVIEW_ORDER = ("id", "week", "depot_id", "channel_id", "route_id", "client_id", "product_id", "demand")


def preview_stages(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """The first ``rows`` rows of history, training rows, requests and forecasts per segment, the same on every run.

    Spark cuts each task's rows down to the first ones before it shuffles them.
    """
    inp = Inputs(spark, data_dir)
    table = cut_lineage(feat.build_feature_table(inp.deliveries, inp.requests, inp.lookup))
    demand = F.round(F.expm1("label")).cast("int")
    stages = {
        "history": attach_segment(inp.deliveries.where(F.col("week") >= ForecastSpec().first_history_week), inp.lookup),
        "training": table.where(F.col("role") == "train").withColumn("demand", demand),
        "horizon": table.where(F.col("role") == "horizon"),
        "forecast": saved_model_forecasts(inp).select(*RESCORE_COLUMNS),
    }
    types = {"id": "long", "week": "int", "channel_id": "int", "demand": "int", "lag_1": "double", "prediction": "double"}
    columns = [*PREVIEW_ORDER, "lag_1", "prediction"]

    def listed(stage: str, df: DataFrame) -> DataFrame:
        own = ((F.col(c) if c in df.columns else F.lit(None)).cast(types.get(c, "long")).alias(c) for c in columns)
        return df.select(F.lit(stage).alias("stage"), "segment", *own)

    everything = reduce(DataFrame.unionByName, (listed(stage, df) for stage, df in stages.items()))
    # The last two only settle the order of rows that are equal in all keys.
    order = Window.partitionBy("stage", "segment").orderBy(*columns)
    first = everything.withColumn("position", F.row_number().over(order)).where(F.col("position") <= rows)
    return first.select("stage", "segment", "position", *columns)


def roll_forward_week_11(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast week 11 again once week 10 is delivered, from its actual demand instead of its forecasts.

    Stored forecasts of week 11 are replaced and those of week 10 stay.
    Segments that have requests for week 11 but no usable model are written to
    ``missing_models`` beside them.
    """
    inp, spec = Inputs(spark, data_dir), ForecastSpec(train_week=10, horizon_weeks=(11,), freq_from_week=9)
    out_dir = out_dir or job_dir(spark, "roll_forward_week_11", data_dir)
    models = tr.current_models(inp.saved_models)
    earlier = saved_model_forecasts(inp).select(*RESCORE_COLUMNS)
    sinks.write_partitioned(earlier, f"{out_dir}/forecasts", "week")
    history = inp.deliveries.unionByName(inp.horizon_deliveries.where(F.col("week") == 10))
    table = feat.build_feature_table(history, inp.requests, inp.lookup, spec)
    rows = cut_lineage(table.where(F.col("role") == "horizon"))
    scored = saved_tree_scorer(models)(rows).withColumn("prediction", units_from_score("score"))
    scored = cut_lineage(scored.select(*RESCORE_COLUMNS))
    sinks.write_partitioned(scored, f"{out_dir}/forecasts", "week", only=[11])
    usable = models.where("usable").select("segment")
    missing = rows.join(usable, "segment", "left_anti").groupBy("segment").agg(F.count(F.lit(1)).alias("requests"))
    sinks.write_table(missing, f"{out_dir}/missing_models")
    before = earlier.where(F.col("week") == 11).select("id", F.col("prediction").alias("earlier_prediction"))
    return scored.join(before, "id", "left").select("id", "segment", "lag_1", "prediction", "earlier_prediction")
