"""Report jobs against their SQL statements, run by DuckDB on the same tables."""

import pytest

from tests.conftest import assert_same_rows, duck
from weekcast.plans import reports as R
from weekcast.plans.sql import reference_sql

JOBS = [
    "list_segments",
    "demand_rollup_dashboard",
    "return_rate_by_product_week",
    "unit_price_by_product_week",
    "channel_mix_by_depot",
    "top_products_by_state",
    "week_over_week_depot_demand",
    "route_client_coverage",
    "unmatched_depot_rows",
    "cold_start_requests",
    "series_activity_stats",
    "series_across_segments",
    "demand_consistency_check",
    "repeated_delivery_rows",
    "late_recorded_rows",
    "town_state_ambiguity",
    "depot_activity_gaps",
    "duplicate_series_requests",
    "silent_clients",
]


@pytest.mark.parametrize("name", JOBS)
def test_report_matches_sql(spark, sf01, name):
    df = getattr(R, name)(spark, sf01)
    assert_same_rows(df, duck(sf01), reference_sql(name))


@pytest.fixture(scope="module")
def odd_dir():
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("name", ["repeated_delivery_rows", "demand_consistency_check", "cold_start_requests",
                                  "unmatched_depot_rows", "series_activity_stats"])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(R, name)(spark, odd_dir)
    assert_same_rows(df, duck(odd_dir), reference_sql(name))


def test_state_label_variants_by_brute_force(spark, sf01):
    """norm_key: NFKD, drop combining marks, upper-case, keep A-Z and 0-9."""
    import re
    import unicodedata

    import duckdb

    labels = duckdb.sql(f"SELECT state FROM '{sf01}/depot_towns.parquet'").fetchall()
    groups = {}
    for (label,) in labels:
        key = "".join(c for c in unicodedata.normalize("NFKD", label) if not unicodedata.combining(c))
        key = re.sub("[^A-Z0-9]", "", key.upper())
        groups.setdefault(key, []).append(label)
    want = {k: (sorted(set(v)), len(v)) for k, v in groups.items() if len(set(v)) >= 2}
    got = {r["norm_key"]: (list(r["labels"]), r["depots"]) for r in R.state_label_variants(spark, sf01).collect()}
    assert got == want
