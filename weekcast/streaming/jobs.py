"""Structured Streaming jobs over arriving deliveries and requests.

Every job keeps its progress in a checkpoint folder, so it can be stopped
and restarted at any point: file sinks commit each micro-batch exactly
once, and keyed tables are updated through :class:`SnapshotTable`, whose
versions are replay-safe.

The functions take a streaming DataFrame (with the same columns as the
batch table) and return the started queries; :func:`run_to_end` drives
them until the available input is consumed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from weekcast.functions.columns import as_utc_instant, is_labelled, week_start
from weekcast.operators.segments import attach_segment
from weekcast.sources.ingest import validate_deliveries
from weekcast.sources.storage import cut_lineage
from weekcast.spec import WEEK_DAYS
from weekcast.streaming.snapshots import SnapshotTable


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger; raise on failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# ---------------------------------------------------------------- ingest


def start_delivery_ingest(
    stream: DataFrame,
    lookup: DataFrame,
    history_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Validate arriving deliveries; append good rows to the week-partitioned
    history and bad rows to the quarantine, each through an exactly-once file sink."""
    trigger = trigger or {"availableNow": True}
    good, bad = validate_deliveries(stream, lookup)
    q_good = (
        good.writeStream.format("parquet")
        .option("path", history_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/history")
        .partitionBy("week")
        .trigger(**trigger)
        .start()
    )
    q_bad = (
        bad.writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(**trigger)
        .start()
    )
    return [q_good, q_bad]


# ---------------------------------------------------------------- weekly depot totals

DEPOT_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("depot_id", T.LongType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("labelled_rows", T.LongType()),
        T.StructField("demand_sum", T.LongType()),
    ]
)


def start_depot_totals(
    stream: DataFrame, table: SnapshotTable, checkpoint_dir: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Running totals per depot and week, kept in state and upserted into ``table``.

    Late rows update their own week; nothing is dropped for lateness.
    """
    trigger = trigger or {"availableNow": True}
    totals = stream.groupBy("depot_id", "week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_labelled(), F.lit(1))).alias("labelled_rows"),
        F.coalesce(F.sum(F.when(is_labelled(), F.col("demand").cast("long"))), F.lit(0)).alias("demand_sum"),
    )
    q = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: table.upsert(df, batch_id))
        .trigger(**trigger)
        .start()
    )
    return [q]


# ---------------------------------------------------------------- week close

WEEK_CLOSE_SCHEMA = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("on_time_rows", T.LongType()),
        T.StructField("on_time_demand", T.LongType()),
    ]
)


def start_week_close(
    stream: DataFrame,
    lookup: DataFrame,
    closed_dir: str,
    late_dir: str,
    checkpoint_dir: str,
    lateness_days: int = 7,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Publish each segment's on-time weekly totals once the week closes.

    A row is on time when recorded before its week's end plus
    ``lateness_days``; its event time is its recorded time, but never
    earlier than its week's start. Every week's on-time rows then fall in
    the sliding window that starts with that week, and the window is
    emitted once the watermark (the latest recorded time seen) passes the
    close; late rows move the watermark too. Late rows are appended to
    ``late_dir`` instead.
    """
    trigger = trigger or {"availableNow": True}
    rows = attach_segment(stream, lookup)
    close = week_start(F.col("week") + F.lit(1) + F.lit(lateness_days // WEEK_DAYS)) if lateness_days % WEEK_DAYS == 0 else None
    if close is None:
        raise ValueError("lateness_days must be a whole number of weeks")
    tagged = rows.withColumn("_close", close).withColumn(
        "event_ts", as_utc_instant(F.greatest(F.col("recorded_at"), week_start("week")))
    )
    late = tagged.where(F.col("recorded_at") >= F.col("_close")).drop("_close", "event_ts")
    # Every row goes through the watermark, so late rows move it forward too. A
    # late row's event time lies past its week's window, so it only ever lands
    # in windows that the filter after the aggregation discards.
    watermarked = tagged.withWatermark("event_ts", "0 seconds")
    span = f"{WEEK_DAYS * (1 + lateness_days // WEEK_DAYS)} days"
    windows = (
        watermarked.groupBy("segment", "week", F.window("event_ts", span, f"{WEEK_DAYS} days", startTime="4 days"))
        .agg(
            F.count(F.when(is_labelled(), F.lit(1))).alias("on_time_rows"),
            F.coalesce(F.sum(F.when(is_labelled(), F.col("demand").cast("long"))), F.lit(0)).alias("on_time_demand"),
        )
        .where(F.col("window.start") == as_utc_instant(week_start("week")))
        .select("segment", "week", "on_time_rows", "on_time_demand")
    )
    q_closed = (
        windows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", closed_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/closed")
        .trigger(**trigger)
        .start()
    )
    q_late = (
        late.writeStream.format("parquet")
        .option("path", late_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/late")
        .trigger(**trigger)
        .start()
    )
    return [q_closed, q_late]


# ---------------------------------------------------------------- lag refresh

LAG_SCHEMA = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("lag_1", T.DoubleType()),
    ]
)

SERIES_WEEK_KEYS = ("segment", "client_id", "product_id", "week")
_WEEK_SUMS = "segment string, client_id long, product_id long, own long, sold long, batch long, week int"


def start_lag_refresh(
    stream: DataFrame, lookup: DataFrame, lags_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Keep per-series weekly row counts and the previous-week lag current as rows arrive.

    Each micro-batch stores its own sums by series and week under
    ``checkpoint_dir``, partitioned by week. It then adds up what all batches
    have stored for the weeks it touches and the ones beside them, so its cost
    does not follow the length of the history, and no state is held in memory.
    Changed rows go to ``lags_dir``; :func:`newest_rows` reads them. A batch that
    is run again replaces what it had written.
    """
    trigger = trigger or {"availableNow": True}
    known = F.col("client_id").isNotNull() & F.col("product_id").isNotNull()
    arriving = attach_segment(stream.where(is_labelled() & known), lookup).select(*SERIES_WEEK_KEYS, "demand")
    sums_dir = f"{checkpoint_dir}/week_sums"

    def refresh(batch: DataFrame, number: int) -> None:
        spark, own_dir = batch.sparkSession, f"{sums_dir}/batch={number}"
        sums = batch.groupBy(*SERIES_WEEK_KEYS).agg(F.count(F.lit(1)).alias("own"), F.sum(F.col("demand").cast("long")).alias("sold"))
        sums.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("week").parquet(own_dir)
        stored = spark.read.schema(_WEEK_SUMS).parquet(sums_dir)
        touched = {r["week"] for r in stored.where(F.col("batch") == number).select("week").distinct().collect()}
        changed = sorted(touched | {week + 1 for week in touched})
        needed = stored.where(F.col("week").isin(sorted({*changed, *(week - 1 for week in changed)})))
        _lags(needed, changed, number).write.mode("overwrite").parquet(f"{lags_dir}/batch={number}")

    q = (
        arriving.writeStream.option("checkpointLocation", f"{checkpoint_dir}/progress")
        .foreachBatch(refresh)
        .trigger(**trigger)
        .start()
    )
    return [q]


def _lags(sums: DataFrame, weeks: list[int], batch: int) -> DataFrame:
    """Rows and lag of the series that ``batch`` has changed in these weeks.

    Sums count twice in one aggregation: for their own week, and for the lag of
    the week after.
    """
    no = F.lit(0).cast("long")
    own = F.struct(F.col("week").alias("week"), F.col("own").alias("own"), no.alias("before"), no.alias("sold_before"))
    after = F.struct((F.col("week") + 1).alias("week"), no.alias("own"), F.col("own").alias("before"), F.col("sold").alias("sold_before"))
    fed = sums.select("segment", "client_id", "product_id", "batch", F.inline(F.array(own, after))).where(F.col("week").isin(weeks))
    totals = fed.groupBy(*SERIES_WEEK_KEYS).agg(*(F.sum(c).alias(c) for c in ("own", "before", "sold_before")), F.max("batch").alias("last"))
    lag = F.try_divide(F.col("sold_before"), F.col("before")).cast("double")
    return totals.where((F.col("own") > 0) & (F.col("last") == batch)).select(*SERIES_WEEK_KEYS, F.col("own").alias("rows"), lag.alias("lag_1"))


def newest_rows(spark: SparkSession, path: str, keys, schema: T.StructType) -> DataFrame:
    """The last row written for each key, of a folder with one ``batch=`` partition per micro-batch."""
    changes = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())])).parquet(path)
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("newest"))
    return newest.select(*keys, "newest.*").select(*schema.fieldNames())


# ---------------------------------------------------------------- request scoring

def start_request_scoring(
    stream: DataFrame,
    features_of: Callable[[DataFrame], DataFrame],
    scorer,
    arrived: SnapshotTable,
    forecasts: SnapshotTable,
    checkpoint_dir: str,
    first_week: int = 10,
    next_week: int = 11,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Score requests as they arrive, revising next-week forecasts as first-week ones accumulate.

    ``features_of`` gives the feature rows (with ``series_client``) of the
    requests in a batch, so nothing about them has to be known before they
    arrive; ``scorer`` adds ``score``. Each micro-batch records the
    arrived requests, scores its first-week requests, then rescores every
    arrived next-week request of each touched series with the mean
    first-week forecast of that series as its lag (0 when there is none).
    """
    trigger = trigger or {"availableNow": True}
    series = ["segment", "series_client", "product_id"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        new_rows = features_of(batch.dropDuplicates(["id"])).persist()
        arrived.upsert(new_rows, batch_id)
        all_rows = arrived.current()
        columns = forecasts.schema.fieldNames()
        # Both weeks' rows are read more than once, so they are stored rather than worked out each time.
        first = scorer(new_rows.where(F.col("week") == first_week)).withColumn("prediction", F.expm1("score"))
        first = cut_lineage(first.select(*columns))
        previous = forecasts.base_for(batch_id)
        first_all = previous.where(F.col("week") == first_week).unionByName(first)
        touched = new_rows.where(F.col("series_client").isNotNull()).select(*series).distinct()
        fed = (
            first_all.where(F.col("series_client").isNotNull())
            .groupBy(*series)
            .agg(F.avg("prediction").alias("_fed"))
        )
        waiting = all_rows.where(F.col("week") == next_week)
        revised = waiting.join(touched, series, "left_semi").unionByName(
            new_rows.where(F.col("week") == next_week)
        ).dropDuplicates(["id"])
        nxt = (
            revised.drop("lag_1")
            .join(fed, series, "left")
            .withColumn("lag_1", F.coalesce("_fed", F.lit(0.0)))
            .drop("_fed")
        )
        second = scorer(cut_lineage(nxt)).withColumn("prediction", F.expm1("score"))
        forecasts.upsert(first.unionByName(second.select(*columns)), batch_id)
        new_rows.unpersist()

    q = (
        stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(apply)
        .trigger(**trigger)
        .start()
    )
    return [q]
