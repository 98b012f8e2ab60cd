"""Lag and activity-frequency features, computed for all segments at once.

Every aggregate is keyed by ``segment`` first, so one pass over the history
gives the same numbers as running each segment on its own. Rows are first
collapsed to one row per series and week (with map-side partial
aggregation), and lags are taken on that small table, so a series with very
many rows in a week never lands whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.columns import is_labelled, log_demand
from weekcast.operators.segments import attach_segment
from weekcast.sources.storage import cut_lineage
from weekcast.spec import FEATURE_TABLE_COLUMNS, FREQUENCY_KEYS, KEY_FEATURES, ForecastSpec

SERIES = ("segment", "client_id", "product_id")


def labelled_deliveries(deliveries: DataFrame, lookup: DataFrame) -> DataFrame:
    """Deliveries with known, non-negative demand and a known segment.

    Exact repeated rows are kept: each occurrence counts.
    """
    return attach_segment(deliveries.where(is_labelled()), lookup)


def series_week_demand(labelled: DataFrame) -> DataFrame:
    """One row per (segment, client, product, week): ``rows`` and ``demand_sum``.

    A NULL client forms its own group here; lag lookups mask it later.
    """
    return labelled.groupBy(*SERIES, "week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("demand").cast("long")).alias("demand_sum"),
    )


def with_lags(series_week: DataFrame, lags=(1,)) -> DataFrame:
    """Add ``lag_k``: the series' mean demand exactly ``k`` calendar weeks earlier.

    A RANGE frame of ``[-k, -k]`` over the week number picks the week ``k``
    back, or nothing when the series was absent then; a row offset would
    wrongly reach across gaps. NULL keys never match, so their lag is NULL.
    """
    w = Window.partitionBy(*SERIES).orderBy("week")
    out = series_week
    null_key = F.col("client_id").isNull() | F.col("product_id").isNull()
    for k in lags:
        frame = w.rangeBetween(-k, -k)
        mean = F.sum("demand_sum").over(frame) / F.sum("rows").over(frame)
        out = out.withColumn(f"lag_{k}", F.when(null_key, F.lit(None)).otherwise(mean.cast("double")))
    return out


def shifted_means(series_week: DataFrame, k: int) -> DataFrame:
    """Series means moved ``k`` weeks forward, keyed by the week they feed.

    Joining rows of week ``w`` to this on the series and week gives the mean
    of week ``w - k``; NULL keys never match in an equi-join.
    """
    return series_week.where(F.col("client_id").isNotNull() & F.col("product_id").isNotNull()).select(
        *SERIES,
        (F.col("week") + F.lit(k)).alias("week"),
        (F.col("demand_sum") / F.col("rows")).cast("double").alias(f"lag_{k}"),
    )


def frequency_stats(labelled: DataFrame, from_week: int, keys=FREQUENCY_KEYS) -> DataFrame:
    """Mean labelled rows per active week, per segment and key value.

    One scan unpivots the four keys. Rows are counted per key and week first,
    so both steps are plain sums that combine before their shuffles.
    """
    stack = "stack({n}, {pairs}) as (key_name, key_value)".format(
        n=len(keys),
        pairs=", ".join(f"'{k}', {k}" for k, _ in keys),
    )
    return (
        labelled.where(F.col("week") >= F.lit(from_week))
        .select("segment", "week", F.expr(stack))
        .where(F.col("key_value").isNotNull())
        .groupBy("segment", "key_name", "key_value", "week")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("segment", "key_name", "key_value")
        .agg(F.sum("rows").alias("labelled_rows"), F.count("week").cast("int").alias("active_weeks"))
        .withColumn("freq", F.col("labelled_rows") / F.col("active_weeks"))
    )


def attach_frequencies(rows: DataFrame, stats: DataFrame, keys=FREQUENCY_KEYS) -> DataFrame:
    """Left-join each key's frequency onto rows; keeps the row count.

    Each statistic is unique per (segment, key value), so the joins cannot
    multiply rows; adaptive execution broadcasts the small ones (depots,
    products) and shuffles the large ones (clients).
    """
    out = rows
    for key, name in keys:
        side = stats.where(F.col("key_name") == F.lit(key)).select(
            "segment", F.col("key_value").alias(key), F.col("freq").alias(name)
        )
        out = out.join(side, ["segment", key], "left")
    return out


def fill_features(df: DataFrame, feature_cols) -> DataFrame:
    """Zero and unknown are the same to the model: NULL features become 0."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c) if c in feature_cols else F.col(c)
            for c in df.columns
        ]
    )


def build_feature_table(
    deliveries: DataFrame,
    requests: DataFrame,
    lookup: DataFrame,
    spec: ForecastSpec = ForecastSpec(),
    keep_series_client: bool = False,
) -> DataFrame:
    """Model-ready rows for every segment in one pass.

    ``role = 'train'``: labelled deliveries of the training week, with
    ``label = ln(1 + demand)``. ``role = 'horizon'``: every request with a
    known segment, unlabelled. Lags come from actual demand only, so the
    second horizon week has no lag until a forecast is fed back.

    With ``keep_series_client`` the client before the zero fill is kept as
    ``series_client``, so forecast feedback never matches a missing client.
    """
    first_week = spec.first_history_week
    labelled = labelled_deliveries(deliveries.where(F.col("week") >= F.lit(first_week)), lookup)

    train = labelled.where(F.col("week") == F.lit(spec.train_week)).select(
        F.lit("train").alias("role"),
        F.lit(None).cast("long").alias("id"),
        "segment",
        *KEY_FEATURES,
        log_demand().alias("label"),
        F.col("client_id").alias("series_client"),
    )
    rows = train.unionByName(request_rows(requests, lookup, spec))
    return add_history_features(rows, history_features(labelled, spec), spec, keep_series_client)


def request_rows(requests: DataFrame, lookup: DataFrame, spec: ForecastSpec = ForecastSpec()) -> DataFrame:
    """Requests of the forecast weeks with a known segment, in the columns of the feature table's keys."""
    return attach_segment(requests.where(F.col("week").isin(list(spec.horizon_weeks))), lookup).select(
        F.lit("horizon").alias("role"),
        F.col("id").cast("long"),
        "segment",
        *KEY_FEATURES,
        F.lit(None).cast("double").alias("label"),
        F.col("client_id").alias("series_client"),
    )


@dataclass(frozen=True)
class HistoryFeatures:
    """What rows take from the history: series means by lag, and activity frequencies."""

    lags: dict[int, DataFrame]
    frequencies: DataFrame


def history_features(labelled: DataFrame, spec: ForecastSpec = ForecastSpec(), store_lags: bool = False) -> HistoryFeatures:
    """Aggregate the history once, to be joined to any number of rows.

    One scan computes the statistics of all four frequency keys, and they are
    written once, so their joins do not rescan the history. ``store_lags``
    writes the series means too, for callers that join them again and again.
    """
    series_week = series_week_demand(labelled)
    lags = {k: shifted_means(series_week, k) for k in spec.lags}
    if store_lags:
        lags = {k: cut_lineage(means) for k, means in lags.items()}
    return HistoryFeatures(lags, cut_lineage(frequency_stats(labelled, spec.freq_from_week)))


def add_history_features(
    rows: DataFrame, history: HistoryFeatures, spec: ForecastSpec = ForecastSpec(), keep_series_client: bool = False
) -> DataFrame:
    """Join lags and frequencies to rows with keys, and fill what is missing with 0."""
    for means in history.lags.values():
        rows = rows.join(means, [*SERIES, "week"], "left")
    rows = attach_frequencies(rows, history.frequencies)
    lag_cols = [f"lag_{k}" for k in spec.lags]
    freq_cols = [name for _, name in FREQUENCY_KEYS]
    extra = [c for c in lag_cols if c != "lag_1"] + (["series_client"] if keep_series_client else [])
    out = rows.select(*FEATURE_TABLE_COLUMNS, *extra)
    return fill_features(out, {*KEY_FEATURES, *lag_cols, *freq_cols})
