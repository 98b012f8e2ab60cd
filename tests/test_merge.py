"""Late deliveries are merged without a shuffle of the stored history. All rows are made up."""

from pyspark.sql import functions as F

from tests.test_reruns import write_folder
from weekcast.plans.inputs import Inputs
from weekcast.sources import sinks
from weekcast.sources.ingest import validate_deliveries
from weekcast.streaming import merge


def test_only_late_rows_are_shuffled(spark, tmp_path, monkeypatch):
    inp = Inputs(spark, write_folder(spark, tmp_path / "in", weeks=(7, 8, 9)))
    history = f"{tmp_path}/history"
    good, _ = validate_deliveries(inp.deliveries, inp.lookup)
    sinks.write_partitioned(good, history, "week")
    late, before = inp.deliveries.where(F.col("week") == 8), good.count()
    plans, real = [], sinks.write_partitioned

    def noted(df, path, partition_col, only=None, gather=True):
        if partition_col == "week":
            assert not gather
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        real(df, path, partition_col, only=only, gather=gather)

    monkeypatch.setattr(sinks, "write_partitioned", noted)
    folders = (f"{tmp_path}/{name}" for name in ("quarantine", "features", "work"))
    merge.merge_late_deliveries(spark, late, inp.lookup, inp.requests, history, *folders, "late")
    assert [plan.count("RebalancePartitions") for plan in plans] == [1, 0]
    assert "Union" in plans[0].split("RebalancePartitions")[0]
    merged = spark.read.parquet(history)
    assert merged.count() == before + good.where("week = 8").count()
