"""Streamed lags: late rows, and nothing of the history held in memory. All rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from weekcast.sources.tables import DELIVERIES
from weekcast.streaming import jobs


def delivery(week, client, demand):
    return (week, 1, 1, 1, client, 5, demand, 1.0, 0, 0.0, demand, dt.datetime(2026, 2, 1))


def test_lags_follow_late_rows_without_state(spark, tmp_path):
    landing, lags = str(tmp_path / "landing"), str(tmp_path / "lags")
    lookup = spark.createDataFrame([(1, "S")], "depot_id long, segment string")
    progress = []
    # The last batch has a late row of week 4, which changes the lag of week 5 only.
    for rows in ([delivery(4, 7, 2), delivery(5, 7, 3)], [delivery(6, 7, 8), delivery(6, 8, 1)], [delivery(4, 7, 6)]):
        spark.createDataFrame(rows, DELIVERIES).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(DELIVERIES).parquet(landing)
        (query,) = jobs.start_lag_refresh(stream, lookup, lags, str(tmp_path / "checkpoint"))
        jobs.run_to_end([query])
        progress.append(query.lastProgress)
    found = jobs.newest_rows(spark, lags, jobs.SERIES_WEEK_KEYS, jobs.LAG_SCHEMA).drop("segment", "product_id")
    assert sorted(map(tuple, found.collect()), key=str) == [(7, 4, 2, None), (7, 5, 1, 4.0), (7, 6, 1, 3.0), (8, 6, 1, None)]
    last = spark.read.parquet(lags).where(F.col("batch") == 2)
    assert sorted(r["week"] for r in last.collect()) == [4, 5]
    assert [list(p["stateOperators"]) for p in progress] == [[], [], []]
