"""Feature jobs: lags, frequencies, the feature table and training-set views.

Each job takes the session and the folder holding the input tables and
returns a DataFrame; jobs that publish a table also write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.functions.columns import fold_index, holdout_flag, is_labelled, log_demand
from weekcast.operators import features as feat
from weekcast.operators.segments import attach_segment
from weekcast.plans.inputs import Inputs
from weekcast.sources import sinks
from weekcast.sources.storage import job_dir
from weekcast.spec import FEATURE_TABLE_COLUMNS, KEY_FEATURES, ForecastSpec

# Columns whose values decide a training row's holdout flag and fold.
ROW_HASH_COLUMNS = ("segment",) + KEY_FEATURES + ("label",)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-week mean demand for every series and week 4 to 9.

    One row per (segment, client, product, week) among labelled deliveries
    with a client, with its row count and the series' mean demand one
    calendar week earlier (NULL after a gap).
    """
    inp = Inputs(spark, data_dir)
    sw = feat.series_week_demand(inp.labelled.where(F.col("client_id").isNotNull()))
    return (
        feat.with_lags(sw, (1,))
        .where(F.col("week").between(4, 9))
        .select("segment", "client_id", "product_id", "week", "rows", "lag_1")
    )


def multi_lag_features(spark: SparkSession, data_dir: str, lags=(1, 2, 3)) -> DataFrame:
    """Mean demand one, two and three calendar weeks earlier, per series and week."""
    inp = Inputs(spark, data_dir)
    sw = feat.series_week_demand(inp.labelled.where(F.col("client_id").isNotNull()))
    return feat.with_lags(sw, lags).select(
        "segment", "client_id", "product_id", "week", *[f"lag_{k}" for k in lags]
    )


def frequency_features(spark: SparkSession, data_dir: str, from_week: int = 9) -> DataFrame:
    """Mean labelled deliveries per active week for each depot, route, client and product."""
    inp = Inputs(spark, data_dir)
    return feat.frequency_stats(inp.labelled, from_week).select(
        "segment", "key_name", "key_value", "labelled_rows", "active_weeks", "freq"
    )


def mean_demand_by_series_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, labelled count and mean labelled demand per series and week."""
    inp = Inputs(spark, data_dir)
    rows = attach_segment(inp.deliveries, inp.lookup)
    lab = is_labelled()
    return rows.groupBy("segment", "client_id", "product_id", "week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lab, F.lit(1))).alias("labelled_rows"),
        F.avg(F.when(lab, F.col("demand"))).alias("mean_demand"),
    )


def feature_table(spark: SparkSession, data_dir: str, spec: ForecastSpec = ForecastSpec()) -> DataFrame:
    """The feature table of one data folder, not yet written anywhere."""
    inp = Inputs(spark, data_dir)
    return feat.build_feature_table(inp.deliveries, inp.requests, inp.lookup, spec)


def build_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build training and horizon rows for all segments and store them.

    The table is written partitioned by segment (replacing earlier segment
    partitions) so rescoring and per-segment training read only their own
    segment; the stored table is returned.
    """
    out_dir = out_dir or job_dir(spark, "feature_table", data_dir)
    sinks.write_partitioned(feature_table(spark, data_dir), out_dir, "segment")
    return sinks.read_partitioned(spark, out_dir, feature_table_schema()).select(*FEATURE_TABLE_COLUMNS)


def feature_table_schema() -> T.StructType:
    """Columns of the stored feature table, with the partition column last."""
    long_keys = {"product_id", "client_id", "route_id", "depot_id"}
    fields = [T.StructField("role", T.StringType()), T.StructField("id", T.LongType())]
    for c in KEY_FEATURES:
        fields.append(T.StructField(c, T.LongType() if c in long_keys else T.IntegerType()))
    for c in ("lag_1", "freq_depot", "freq_route", "freq_client", "freq_product", "label"):
        fields.append(T.StructField(c, T.DoubleType()))
    fields.append(T.StructField("segment", T.StringType()))
    return T.StructType(fields)


def training_rows(inp: Inputs, spec: ForecastSpec = ForecastSpec(), with_lag: bool = False) -> DataFrame:
    """Labelled deliveries of the training week with segment and label.

    With ``with_lag`` the raw (unfilled) previous-week series mean is added.
    """
    lab = inp.labelled.where(F.col("week") >= F.lit(spec.first_history_week))
    rows = lab.where(F.col("week") == F.lit(spec.train_week)).select(
        "segment", *KEY_FEATURES, "demand", log_demand().alias("label")
    )
    if with_lag:
        sw = feat.series_week_demand(lab.where(F.col("week") < F.lit(spec.train_week)))
        rows = rows.join(feat.shifted_means(sw, 1), ["segment", "client_id", "product_id", "week"], "left")
    return rows


def with_holdout_and_fold(rows: DataFrame, fraction: float = 0.01, folds: int = 3) -> DataFrame:
    """Flag about ``fraction`` of rows as holdout and give every row a fold.

    Both come from a hash of the row's values after the zero fill, so they
    survive reruns and repartitioning and identical rows agree.
    """
    filled = [F.coalesce(F.col(c), F.lit(0)) if c in KEY_FEATURES else F.col(c) for c in ROW_HASH_COLUMNS]
    tmp = rows.withColumn("_hash_key", F.struct(*filled))
    return (
        tmp.withColumn("is_holdout", holdout_flag(["_hash_key"], fraction))
        .withColumn("fold", fold_index(["_hash_key"], folds))
        .drop("_hash_key")
    )


def holdout_assignment(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """Per segment: training rows and how many are flagged as monitoring holdout."""
    rows = with_holdout_and_fold(training_rows(Inputs(spark, data_dir)), fraction)
    return rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.count(F.when(F.col("is_holdout"), F.lit(1))).alias("holdout_rows"),
    )


def cv_fold_assignment(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Per segment and fold: the number of training rows assigned to it.

    Every fold gets a row, zero included; counts are conditional sums over
    one aggregate, unpivoted afterwards.
    """
    rows = with_holdout_and_fold(training_rows(Inputs(spark, data_dir)), folds=folds)
    agg = rows.groupBy("segment").agg(
        *[F.count(F.when(F.col("fold") == i, F.lit(1))).alias(f"f{i}") for i in range(folds)]
    )
    pairs = ", ".join(f"{i}, f{i}" for i in range(folds))
    return agg.select("segment", F.expr(f"stack({folds}, {pairs}) as (fold, rows)")).select(
        "segment", F.col("fold").cast("int"), F.col("rows").cast("long")
    )


def training_set_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: training size, label mean and spread, zero share, lag coverage."""
    rows = training_rows(Inputs(spark, data_dir), with_lag=True)
    return rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.avg("label").alias("label_mean"),
        F.stddev_pop("label").alias("label_std"),
        F.avg((F.col("demand") == 0).cast("double")).alias("zero_share"),
        F.avg(F.col("lag_1").isNotNull().cast("double")).alias("lag_share"),
    )


def naive_lag_rmsle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of forecasting last week's series mean (0 if none) on the training week."""
    rows = training_rows(Inputs(spark, data_dir), with_lag=True)
    err = F.log1p(F.coalesce(F.col("lag_1"), F.lit(0.0))) - F.col("label")
    return rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmsle")
    )


def mean_baseline_rmsle(spark: SparkSession, data_dir: str, spec: ForecastSpec = ForecastSpec()) -> DataFrame:
    """Error of predicting the segment's previous-week mean log demand for every training row."""
    inp = Inputs(spark, data_dir)
    prev = (
        inp.labelled.where(F.col("week") == F.lit(spec.train_week - 1))
        .groupBy("segment")
        .agg(F.avg(log_demand()).alias("m"))
    )
    rows = training_rows(inp, spec).join(prev, "segment", "left")
    err = F.col("m") - F.col("label")
    return rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


def segment_profile(spark: SparkSession, data_dir: str, spec: ForecastSpec = ForecastSpec()) -> DataFrame:
    """Size every segment before training, zero where nothing matches."""
    inp = Inputs(spark, data_dir)
    base = inp.depots.where(F.col("state").isNotNull()).groupBy(F.col("state").alias("segment")).agg(
        F.count(F.lit(1)).alias("depots")
    )
    hist = attach_segment(inp.deliveries, inp.lookup).groupBy("segment").agg(
        F.count_distinct("route_id").alias("routes"),
        F.count_distinct("client_id").alias("clients"),
        F.count(F.when(is_labelled() & (F.col("week") == spec.train_week), F.lit(1))).alias("train_rows"),
        F.count(F.lit(1)).alias("history_rows"),
    )
    req = attach_segment(inp.requests, inp.lookup).groupBy("segment").agg(F.count(F.lit(1)).alias("requests"))
    out = base.join(hist, "segment", "left").join(req, "segment", "left")
    return out.select(
        "segment",
        "depots",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("routes", "clients", "train_rows", "history_rows", "requests")],
    )


def training_data(train: DataFrame) -> dict[str, tuple[int, str]]:
    """Per segment the number of training rows, and a text that changes whenever any of them does."""
    row = F.xxhash64(*sorted(train.columns)).cast("decimal(38,0)")
    sums = train.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), F.sum(row).cast("string").alias("hash"))
    return {r["segment"]: (r["n"], f"{r['n']} rows, {r['hash']}") for r in sums.collect()}
