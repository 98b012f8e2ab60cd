"""Writers for the tables jobs publish.

A partitioned write either replaces the whole table, or only a stated part of
its partitions. Both clear partitions that get no new rows, so a rerun on
changed input leaves the same table as a first run would.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.sources.storage import exists


def write_partitioned(df: DataFrame, path: str, partition_col: str, only: list[str] | None = None, gather: bool = True) -> None:
    """Write Parquet partitioned by ``partition_col``, replacing the table.

    With ``only``, these partition values are replaced and all others are left
    alone; ``df`` must not hold others. Rows are gathered by partition before
    writing, and adaptive execution splits the large ones, so the number of
    files follows the data and not the number of tasks. Rows read from a table
    with the same partitions lie together already and need no ``gather``.
    """
    gathered = df.hint("rebalance", partition_col) if gather else df
    writer = gathered.write.mode("overwrite").partitionBy(partition_col)
    if only is None or not exists(df.sparkSession, path):
        writer.option("partitionOverwriteMode", "static").parquet(path)
        return
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)
    _clear(df, path, partition_col, only)


def _clear(df: DataFrame, path: str, partition_col: str, values: list[str]) -> None:
    """Empty those of the stored partitions that ``df`` has no rows for."""
    spark = df.sparkSession
    written = {r[0] for r in df.select(partition_col).distinct().collect()}
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    nothing = df.drop(partition_col).where(F.lit(False))
    for value in values:
        folder = f"{path}/{partition_col}={escape(str(value))}"
        if value not in written and exists(spark, folder):
            nothing.write.mode("overwrite").parquet(folder)


def write_table(df: DataFrame, path: str) -> None:
    """Write Parquet, replacing the whole table."""
    df.write.mode("overwrite").parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a partitioned table; with a schema, partition values keep their declared type."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write one comma-separated UTF-8 file with a header at ``path``, which must not exist yet.

    Only the final, narrow projection is gathered into one task; everything
    before it runs at full parallelism. The part file is written to a
    staging folder next to ``path`` and then moved into place.
    """
    spark = df.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    staging = f"{path}._staging-{uuid.uuid4().hex}"
    (
        df.repartition(1)
        .write.option("header", True)
        .option("encoding", "UTF-8")
        .csv(staging)
    )
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    fs = Path(staging).getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(Path(staging)) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    target = Path(path)
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not move the export into {path}")
    fs.delete(Path(staging), True)
