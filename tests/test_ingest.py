"""Batch ingest against SQL statements, on the regular and the odd tables."""

import os

import pytest

from tests.conftest import assert_same_rows, duck
from weekcast.plans import ingest as I
from weekcast.plans.sql import reference_sql


@pytest.mark.parametrize("name", ["ingest_deliveries", "ingest_forecast_requests", "ingest_depot_lookup"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_sql(spark, tmp_path, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(I, name)(spark, data_dir, str(tmp_path / name))
    assert_same_rows(df, duck(data_dir), reference_sql(name))


def test_ingest_rerun_gives_same_rows(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    first = I.ingest_deliveries(spark, data_dir, str(tmp_path / "h")).count()
    second = I.ingest_deliveries(spark, data_dir, str(tmp_path / "h")).count()
    assert first == second
    quarantined = spark.read.parquet(str(tmp_path / "h" / "quarantine"))
    reasons = {r[0] for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"null_client", "null_route", "null_demand", "negative_demand", "week_out_of_range"}
    assert quarantined.count() + first == spark.read.parquet(f"{data_dir}/deliveries.parquet").count()


def test_request_and_depot_quarantine_reasons(spark):
    """Made-up requests and depots with every kind of fault."""
    from weekcast.operators.segments import segment_lookup
    from weekcast.sources.ingest import validate_depots, validate_requests
    from weekcast.sources.tables import DEPOT_TOWNS, FORECAST_REQUESTS

    depots = spark.createDataFrame(
        [(1, "T1", "NORTE"), (2, "T2", None), (3, "T3", "SUR"), (3, "T3b", "SUR"), (4, "T4", "LOMAS, D.F.")], DEPOT_TOWNS
    )
    good_d, bad_d = validate_depots(depots)
    assert sorted(r["depot_id"] for r in good_d.collect()) == [1, 4]
    assert sorted((r["depot_id"], r["reason"]) for r in bad_d.collect()) == [
        (2, "null_field"), (3, "duplicate_depot"), (3, "duplicate_depot")
    ]
    requests = spark.createDataFrame(
        [
            (10, 10, 1, 1, 1, None, 5),
            (11, 11, 9, 1, 1, 7, 5),
            (12, 12, 1, 1, 1, 7, 5),
            (13, 10, 1, 1, 1, 7, 5),
            (13, 11, 1, 1, 1, 8, 5),
            (None, 10, 1, 1, 1, 7, 5),
        ],
        FORECAST_REQUESTS,
    )
    good, bad = validate_requests(requests, segment_lookup(good_d))
    rows = {r["id"]: (r["segment"], r["forecastable"]) for r in good.collect()}
    assert rows == {10: ("NORTE", True), 11: (None, False)}
    assert sorted((r["id"] or -1, r["reason"]) for r in bad.collect()) == [
        (-1, "null_id"), (12, "week_not_forecast"), (13, "duplicate_id"), (13, "duplicate_id")
    ]
