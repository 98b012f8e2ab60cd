"""Batch loads: validate raw tables, quarantine bad rows, publish clean tables.

Every write replaces what an earlier run of the same job wrote (the
history by week partition), so a rerun or a retry after a failure yields
the same tables, with no row lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.plans.inputs import Inputs
from weekcast.sources import ingest, sinks, tables
from weekcast.sources.storage import job_dir
from weekcast.sources.text_tables import BAD_RECORD, read_csv_records


def ingest_depot_lookup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the depot lookup as the segment dimension; quarantine unusable rows."""
    out_dir = out_dir or job_dir(spark, "ingest_depot_lookup", data_dir)
    good, bad = ingest.validate_depots(tables.depot_towns(spark, data_dir))
    sinks.write_table(good, f"{out_dir}/depots")
    sinks.write_table(bad, f"{out_dir}/quarantine")
    return spark.read.schema(tables.DEPOT_TOWNS).parquet(f"{out_dir}/depots")


def ingest_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the delivery history and write clean rows partitioned by week.

    Bad rows go to ``quarantine`` with the first failing reason. Good rows
    keep every column, plus ``segment`` (NULL for an unknown depot) and
    ``is_late``. Week partitions are replaced, not appended, so reruns are
    exact.
    """
    out_dir = out_dir or job_dir(spark, "ingest_deliveries", data_dir)
    inp = Inputs(spark, data_dir)
    good, bad = ingest.validate_deliveries(inp.deliveries, inp.lookup)
    sinks.write_partitioned(good, f"{out_dir}/history", "week")
    sinks.write_table(bad, f"{out_dir}/quarantine")
    return read_history(spark, f"{out_dir}/history")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored, week-partitioned history with its declared column order."""
    schema = ingest.history_schema()
    return sinks.read_partitioned(spark, path, schema).select(*schema.fieldNames())


def ingest_forecast_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate requests, attach the segment, mark which can be forecast.

    Writes ``requests``, ``quarantine`` and ``unknown_depot`` (good
    requests whose depot is not in the lookup).
    """
    out_dir = out_dir or job_dir(spark, "ingest_forecast_requests", data_dir)
    inp = Inputs(spark, data_dir)
    good, bad = ingest.validate_requests(inp.requests, inp.lookup)
    sinks.write_table(good, f"{out_dir}/requests")
    sinks.write_table(bad, f"{out_dir}/quarantine")
    stored = spark.read.parquet(f"{out_dir}/requests")
    sinks.write_table(stored.where(~F.col("forecastable")), f"{out_dir}/unknown_depot")
    return stored


#: Tables that arrive as CSV files, and what their rows are called in the overview of an import.
CSV_SOURCES = {"deliveries": "history", "forecast_requests": "requests", "depot_towns": "depots"}


def import_csv_files(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load the CSV files of history, requests and depot lookup into typed tables; return all their rows.

    ``csv_dir`` holds a file or folder ``<table>.csv`` for each. The typed tables
    replace earlier ones under ``out_dir``, which every other job can then take
    as its data folder. Records that do not fit the declared types go to
    ``quarantine/<table>`` with their text. Columns that a table lacks are NULL
    in the returned rows.
    """
    parts = []
    for name, source in CSV_SOURCES.items():
        records = read_csv_records(spark, f"{csv_dir}/{name}.csv", name)
        sinks.write_table(records.where(F.col(BAD_RECORD).isNull()).drop(BAD_RECORD), tables.table_path(out_dir, name))
        sinks.write_table(records.where(F.col(BAD_RECORD).isNotNull()), f"{out_dir}/quarantine/{name}")
        parts.append(tables.read_table(spark, out_dir, name).withColumn("source", F.lit(source)))
    history, requests, depots = parts
    everything = requests.unionByName(history, allowMissingColumns=True).unionByName(depots, allowMissingColumns=True)
    columns = ["source", "id", *tables.DELIVERIES.names, "town", "state"]
    return everything.select(columns)
