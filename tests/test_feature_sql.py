"""Feature jobs against their SQL statements, run by DuckDB on the same tables."""

import pytest

from tests.conftest import assert_same_rows, duck
from weekcast.plans import features as P
from weekcast.plans.sql import reference_sql

JOBS = [
    "lag_features",
    "multi_lag_features",
    "frequency_features",
    "mean_demand_by_series_week",
    "training_set_summary",
    "naive_lag_rmsle",
    "mean_baseline_rmsle",
    "segment_profile",
    "build_feature_table",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, sf01, name):
    df = getattr(P, name)(spark, sf01)
    assert_same_rows(df, duck(sf01), reference_sql(name))


def test_saved_tree_scores_match_recursive_walk(spark, sf01):
    from weekcast.plans import saved_models as S

    df = S.score_saved_trees(spark, sf01)
    assert_same_rows(df, duck(sf01), reference_sql("score_saved_trees"))
