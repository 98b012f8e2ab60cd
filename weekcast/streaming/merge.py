"""Merging late-recorded deliveries into stored history and features.

Stored state is the week-partitioned clean history, the quarantine of
rows that failed validation, and the feature table partitioned by segment.
A merge validates the late rows, rewrites only the week partitions they
land in, and rebuilds features only for the segments they touch; every
other partition is left as it was. Each write replaces whole partitions,
so a merge interrupted half way can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.features import build_feature_table
from weekcast.operators.segments import attach_segment
from weekcast.sources import sinks
from weekcast.sources.ingest import history_schema, validate_deliveries
from weekcast.sources.storage import exists
from weekcast.sources.tables import DELIVERIES
from weekcast.spec import ForecastSpec


def stored_deliveries(spark: SparkSession, history_dir: str, quarantine_dir: str) -> DataFrame:
    """Every stored delivery row, clean or quarantined, in the raw columns.

    Features count labelled rows even when they fail other checks (for
    example a missing route), so they are rebuilt from both tables. The
    quarantine holds one sub-folder per load.
    """
    cols = DELIVERIES.fieldNames()
    out = sinks.read_partitioned(spark, history_dir, history_schema()).select(*cols)
    if exists(spark, quarantine_dir):
        quarantined = spark.read.option("recursiveFileLookup", "true").parquet(quarantine_dir)
        out = out.unionByName(quarantined.select(*cols))
    return out


def _mark(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


def merge_late_deliveries(
    spark: SparkSession,
    late: DataFrame,
    lookup: DataFrame,
    requests: DataFrame,
    history_dir: str,
    quarantine_dir: str,
    features_dir: str,
    work_dir: str,
    merge_id: str,
    spec: ForecastSpec = ForecastSpec(),
) -> list[str]:
    """Merge ``late`` rows into the stored tables; returns the segments whose features were rebuilt.

    The merge is staged: the affected week partitions (old rows plus late
    rows) are first written under ``work_dir`` and marked complete, then
    copied over the history partitions, then marked done. Running the same
    ``merge_id`` again after a stop at any point finishes the merge without
    adding a row twice.
    """
    staging = f"{work_dir}/{merge_id}/weeks"
    staged = f"{work_dir}/{merge_id}/_STAGED"
    done = f"{work_dir}/{merge_id}/_DONE"
    good, bad = validate_deliveries(late, lookup)
    if not exists(spark, done):
        if not exists(spark, staged):
            weeks = [r[0] for r in good.select("week").distinct().collect()]
            existing = sinks.read_partitioned(spark, history_dir, history_schema()).where(F.col("week").isin(weeks))
            # Stored rows lie by week already, so only the late ones are shuffled.
            merged = existing.unionByName(good.select(*existing.columns).hint("rebalance", "week"))
            sinks.write_partitioned(merged, staging, "week", gather=False)
            bad.write.mode("overwrite").parquet(f"{quarantine_dir}/load={merge_id}")
            _mark(spark, staged)
        rows = sinks.read_partitioned(spark, staging, history_schema())
        weeks = [r[0] for r in rows.select("week").distinct().collect()]
        sinks.write_partitioned(rows, history_dir, "week", only=weeks, gather=False)
        _mark(spark, done)

    segments = sorted(
        r[0] for r in attach_segment(late.select("depot_id").distinct(), lookup).select("segment").distinct().collect()
    )
    if segments:
        all_rows = stored_deliveries(spark, history_dir, quarantine_dir)
        table = build_feature_table(all_rows, requests, lookup.where(F.col("segment").isin(segments)), spec)
        sinks.write_partitioned(table, features_dir, "segment", only=segments)
    return segments
