"""Reruns on changed input give what a first run on that input would give. All rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from weekcast.plans import features, ingest, saved_models
from weekcast.sources import sinks
from weekcast.sources.tables import DELIVERIES, DEPOT_TOWNS, FORECAST_REQUESTS
from weekcast.spec import BoostingParams

SMALL = BoostingParams(trees=2, max_depth=2, subsample=1.0, feature_subsample=1.0)
STATES = {1: "A, B.", 2: "É", 3: "only requests"}


def write_folder(spark, path, states=(1, 2), weeks=(8, 9), extra=0):
    rng = {d: random.Random(d) for d in states}
    at = dt.datetime(2026, 2, 10)
    rows = [
        (week, depot, 1, 10, client, 5, 3, 3.0, 0, 0.0, rng[depot].randint(0, 9), at)
        for depot in states
        for client in range(40 + extra * (depot == 1))
        for week in weeks
    ]
    requests = [(100 * d + 10 * w + c, w, d, 1, 10, c, 5) for d in (*states, 3) for w in (10, 11) for c in range(3)]
    tables = {
        "deliveries": (rows, DELIVERIES),
        "forecast_requests": (requests, FORECAST_REQUESTS),
        "depot_towns": ([(d, f"town {d}", s) for d, s in STATES.items()], DEPOT_TOWNS),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.mode("overwrite").parquet(f"{path}/{name}.parquet")
    return str(path)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_features_and_history_forget_what_the_input_no_longer_has(spark, tmp_path):
    out = str(tmp_path / "out")
    before, after = write_folder(spark, tmp_path / "a"), write_folder(spark, tmp_path / "b", states=(2,), weeks=(9,))
    for job in (features.build_feature_table, ingest.ingest_deliveries):
        job(spark, before, f"{out}/{job.__name__}").count()
        again = rows(job(spark, after, f"{out}/{job.__name__}"))
        assert again == rows(job(spark, after, f"{out}/{job.__name__}-clean"))


def test_chosen_partitions_are_replaced_or_emptied(spark, tmp_path):
    path = str(tmp_path / "t")
    table = spark.createDataFrame([("a/b", 1), ("É", 2), ("c", 3)], "s string, x int")
    sinks.write_partitioned(table, path, "s")
    sinks.write_partitioned(table.where("s = 'c'").withColumn("x", F.lit(9)), path, "s", only=["c", "a/b"])
    read = sinks.read_partitioned(spark, path, table.schema).select("s", "x")
    assert rows(read) == [("c", 9), ("É", 2)]


def test_export_names_missing_forecasts(spark, sf001, tmp_path, monkeypatch):
    real = saved_models.rescore_saved_models

    def one_short(*args):
        forecasts = real(*args)
        return forecasts.where(F.col("id") != forecasts.agg(F.min("id")).first()[0])

    monkeypatch.setattr(saved_models, "rescore_saved_models", one_short)
    with pytest.raises(ValueError, match="^1 forecastable requests have no forecast"):
        saved_models.export_submission(spark, sf001, str(tmp_path / "export"))
