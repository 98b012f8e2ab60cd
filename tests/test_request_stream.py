"""Streamed request scoring reads stored rows. All rows are made up for the test."""

from pyspark.sql import functions as F

from weekcast.streaming import jobs
from weekcast.streaming.snapshots import SnapshotTable


def test_next_week_is_scored_from_stored_rows(spark, tmp_path):
    columns = "id long, segment string, week int, series_client long, product_id long, lag_1 double"
    rows = spark.createDataFrame([(1, "S", 10, 7, 5, 1.0), (2, "S", 11, 7, 5, 0.0), (3, "S", 11, 8, 5, 0.0)], columns)
    rows.coalesce(1).write.parquet(str(tmp_path / "landing"))
    plans = []

    def scorer(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df.withColumn("score", F.log1p(F.col("lag_1") + 1))

    scored = rows.schema.add("score", "double").add("prediction", "double")
    arrived = SnapshotTable(spark, str(tmp_path / "arrived"), ["id"], spark.createDataFrame([], columns).schema)
    forecasts = SnapshotTable(spark, str(tmp_path / "forecasts"), ["id"], scored)
    stream = spark.readStream.schema(columns).parquet(str(tmp_path / "landing"))
    jobs.run_to_end(jobs.start_request_scoring(stream, lambda df: df, scorer, arrived, forecasts, str(tmp_path / "c")))
    found = {r["id"]: round(r["prediction"], 6) for r in forecasts.current().collect()}
    assert found == {1: 2.0, 2: 3.0, 3: 1.0}
    # The join that feeds the first week's forecasts back is not run again by everything the scorer does.
    assert len(plans) == 2 and "Join" not in plans[1]
