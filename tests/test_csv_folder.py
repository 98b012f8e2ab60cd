"""Jobs read a folder of CSV exports like one of Parquet tables."""

import pytest

from tests.conftest import rows_of_spark
from weekcast.plans import features


def test_features_from_csv_equal_those_from_parquet(spark, sf001, tmp_path):
    for name in ("deliveries", "forecast_requests", "depot_towns"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.option("header", True).csv(f"{tmp_path}/{name}.csv")
    from_csv = features.build_feature_table(spark, str(tmp_path), str(tmp_path / "a"))
    from_parquet = features.build_feature_table(spark, sf001, str(tmp_path / "b"))
    assert rows_of_spark(from_csv) == rows_of_spark(from_parquet)


def test_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        features.lag_features(spark, str(tmp_path)).count()
