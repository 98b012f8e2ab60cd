"""Physical plans: filters and columns reach the scan, no Python or Cartesian product in hot paths."""

from pyspark.sql import functions as F

from weekcast.operators import trees as tr
from weekcast.plans import features as P
from weekcast.plans.inputs import Inputs
from weekcast.spec import FEATURES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def scan_blocks(text: str, table: str) -> list[str]:
    blocks = text.split("\n\n")
    return [b for b in blocks if b.lstrip().startswith("(") and "Scan parquet" in b and table in b]


def test_feature_table_plan(spark, sf001):
    df = P.feature_table(spark, sf001)
    plan = plan_of(df)
    assert not any(n in plan for n in PYTHON_NODES)
    assert not any(n in plan for n in PAIR_NODES)
    assert "BroadcastHashJoin" in plan
    scans = scan_blocks(formatted(df), "deliveries.parquet")
    assert scans
    for block in scans:
        schema = [line for line in block.splitlines() if line.startswith("ReadSchema")][0]
        assert "pesos_sold" not in schema and "recorded_at" not in schema
        pushed = [line for line in block.splitlines() if line.startswith("PushedFilters")][0]
        assert "GreaterThanOrEqual(demand,0)" in pushed and "week" in pushed


def test_lag_plan_has_no_python_and_prunes_columns(spark, sf001):
    plan = plan_of(P.lag_features(spark, sf001))
    assert not any(n in plan for n in PYTHON_NODES + PAIR_NODES)
    for line in plan.splitlines():
        if "deliveries.parquet" in line:
            assert "units_sold" not in line


def test_tree_walk_is_relational(spark, sf001):
    inp = Inputs(spark, sf001)
    rows = P.feature_table(spark, sf001).where((F.col("role") == "horizon") & (F.col("week") == 10))
    scored = tr.score_with_trees(rows, tr.current_models(inp.saved_models), FEATURES)
    plan = plan_of(scored)
    assert not any(n in plan for n in PYTHON_NODES + PAIR_NODES)
    assert plan.count("BroadcastHashJoin") >= 3


def test_no_window_runs_as_a_single_partition(spark, sf001):
    from weekcast.plans import reports as R

    for df in (
        P.lag_features(spark, sf001),
        P.multi_lag_features(spark, sf001),
        R.week_over_week_depot_demand(spark, sf001),
        R.top_products_by_state(spark, sf001),
        R.channel_mix_by_depot(spark, sf001),
    ):
        plan = plan_of(df)
        assert "Window" in plan
        assert "SinglePartition" not in plan
