"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import gc
import time
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from weekcast.sources.storage import shared_root

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table of its own in the shared folder and read it back.

    Later steps start from the files, so a lost executor costs only the tasks
    it was running, and joins see the table's true size.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/weekcast/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` has written, once nothing reads them any more."""
    for table in tables:
        jvm, context = table.sparkSession.sparkContext._jvm, table.sparkSession.sparkContext._jsc
        path = jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(context.hadoopConfiguration()).delete(path, True)


def release_shuffles(df: DataFrame) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It deletes them when their plans are collected as garbage in the driver,
    which can take until long after a job's disks are full. The JVM can drop a
    plan only after Python has let go of it, hence the second turn.
    """
    for _ in range(2):
        gc.collect()
        df.sparkSession.sparkContext._jvm.System.gc()
        time.sleep(0.3)
