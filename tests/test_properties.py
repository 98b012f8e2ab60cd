"""Properties of the feature pass: one pass equals per-segment runs, partitioning changes nothing."""

from pyspark.sql import functions as F

from tests.conftest import rows_of_spark
from weekcast.operators.features import build_feature_table
from weekcast.operators.segments import segment_lookup
from weekcast.plans.features import with_holdout_and_fold
from weekcast.sources import tables


def inputs(spark, data_dir):
    return (
        tables.deliveries(spark, data_dir),
        tables.forecast_requests(spark, data_dir),
        segment_lookup(tables.depot_towns(spark, data_dir)),
    )


def test_one_pass_equals_separate_segment_runs(spark, sf001):
    deliveries, requests, lookup = inputs(spark, sf001)
    together = build_feature_table(deliveries, requests, lookup)
    for seg in ("ISLAS MENORES", "sur dc", "SÚR, D.C."):
        alone = build_feature_table(deliveries, requests, lookup.where(F.col("segment") == seg))
        assert rows_of_spark(alone) == rows_of_spark(together.where(F.col("segment") == seg))


def test_repartitioning_changes_no_feature_or_split(spark, sf001):
    deliveries, requests, lookup = inputs(spark, sf001)
    base = with_holdout_and_fold(build_feature_table(deliveries, requests, lookup).where("role = 'train'"))
    shuffled = with_holdout_and_fold(
        build_feature_table(deliveries.repartition(7, "client_id"), requests.repartition(3), lookup).where(
            "role = 'train'"
        )
    )
    assert rows_of_spark(base) == rows_of_spark(shuffled)


def test_feature_joins_keep_the_row_count(spark, sf001):
    deliveries, requests, lookup = inputs(spark, sf001)
    table = build_feature_table(deliveries, requests, lookup)
    placed_requests = requests.join(lookup, "depot_id").count()
    train_rows = deliveries.where("demand >= 0 AND week = 9").join(lookup, "depot_id").count()
    assert table.where("role = 'horizon'").count() == placed_requests
    assert table.where("role = 'train'").count() == train_rows
    assert table.where("role = 'horizon'").select("id").distinct().count() == placed_requests
