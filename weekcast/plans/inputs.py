"""Shared entry to the input tables of one data folder."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from weekcast.operators.features import labelled_deliveries
from weekcast.operators.segments import segment_lookup
from weekcast.sources import tables
from weekcast.sources.storage import cut_lineage, exists
from weekcast.sources.text_tables import read_csv_table


@dataclass
class Inputs:
    """Lazily read tables of one data folder, each scanned with its schema.

    A table is ``<name>.parquet`` or, where there is none, ``<name>.csv``: a
    file or folder of comma-separated text with a header line.
    """

    spark: SparkSession
    data_dir: str

    def _facts(self, name: str) -> DataFrame:
        csv = f"{self.data_dir}/{name}.csv"
        if not exists(self.spark, tables.table_path(self.data_dir, name)) and exists(self.spark, csv):
            return read_csv_table(self.spark, csv, name)
        return tables.read_table(self.spark, self.data_dir, name)

    @cached_property
    def deliveries(self) -> DataFrame:
        return self._facts("deliveries")

    @cached_property
    def horizon_deliveries(self) -> DataFrame:
        """What was delivered in the forecast weeks, once it is known."""
        return self._facts("horizon_deliveries")

    @cached_property
    def requests(self) -> DataFrame:
        return self._facts("forecast_requests")

    @cached_property
    def depots(self) -> DataFrame:
        return self._facts("depot_towns")

    @cached_property
    def products(self) -> DataFrame:
        return tables.products(self.spark, self.data_dir)

    @cached_property
    def saved_models(self) -> DataFrame:
        return tables.saved_models(self.spark, self.data_dir)

    @cached_property
    def lookup(self) -> DataFrame:
        """The depot-to-segment dimension, materialised once per job."""
        return cut_lineage(segment_lookup(self.depots))

    @cached_property
    def labelled(self) -> DataFrame:
        """Labelled deliveries with a known segment."""
        return labelled_deliveries(self.deliveries, self.lookup)
