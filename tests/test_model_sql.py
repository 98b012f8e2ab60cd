"""Saved-model and forecast jobs against their SQL statements, run by DuckDB."""

import pytest

from tests.conftest import assert_same_rows, duck
from weekcast.plans import saved_models as S
from weekcast.plans.sql import reference_sql

JOBS = {
    "recursive_forecast": S.recursive_forecast_fixed,
    "fixed_model_backtest": S.fixed_model_backtest,
    "segments_without_model": S.segments_without_model,
    "split_gain_share": S.split_gain_share,
    "tree_size_by_segment": S.tree_size_by_segment,
    "validate_saved_models": S.validate_saved_models,
    "rescore_saved_models": S.rescore_saved_models,
    "export_submission": S.export_submission,
    "forecast_sanity_by_segment": S.forecast_sanity_by_segment,
    "forecast_rollup_dashboard": S.forecast_rollup_dashboard,
    "depot_forecast_vs_history": S.depot_forecast_vs_history,
}


def test_saved_model_rmsle_matches_sql(spark, sf01):
    assert_same_rows(S.saved_model_rmsle_by_segment(spark, sf01), duck(sf01), reference_sql("saved_model_rmsle_by_segment"))
