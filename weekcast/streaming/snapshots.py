"""A keyed table updated in place by streaming micro-batches.

Each micro-batch writes only its own updated rows as a delta named after
the batch, then records a commit marker. Reading the table merges the
latest compacted base with the committed deltas after it, keeping, for
every key, the row of the newest batch. Every ``compact_every`` batches the
merged table is written as a new base, so reads stay short while writes
stay proportional to the batch, not to the table.

A batch replayed after a failure rewrites the same delta (and the same
compaction) from the same inputs, and a batch only ever reads versions
committed by earlier batches, so the table never counts a row twice and
never loses one. Deltas already folded into a base are kept, so any batch
can still be replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = "_version"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class SnapshotTable:
    """Keyed Parquet table under ``root``, kept as a base plus per-batch deltas."""

    def __init__(self, spark: SparkSession, root: str, keys, schema: T.StructType, compact_every: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every

    # -- layout -------------------------------------------------------------

    def _delta(self, batch: int) -> str:
        return f"{self.root}/deltas/{batch:012d}"

    def _base(self, batch: int) -> str:
        return f"{self.root}/bases/{batch:012d}"

    def _markers(self, kind: str) -> list[int]:
        fs, p = _fs(self.spark, f"{self.root}/_{kind}")
        if not fs.exists(p):
            return []
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(p) if s.getPath().getName().isdigit())

    def _mark(self, kind: str, batch: int) -> None:
        fs, p = _fs(self.spark, f"{self.root}/_{kind}/{batch:012d}")
        fs.create(p, True).close()

    def committed(self) -> list[int]:
        """Batches whose delta is complete."""
        return self._markers("commits")

    # -- reads --------------------------------------------------------------

    def _as_of(self, before: int | None, base_before: int | None = None) -> DataFrame:
        """The table as committed by batches ``< before`` (all batches when None),
        starting from a base compacted before ``base_before`` (default: ``before``)."""
        limit = float("inf") if before is None else before
        base_limit = limit if base_before is None else base_before
        bases = [b for b in self._markers("compactions") if b < base_limit]
        base_batch = bases[-1] if bases else -1
        deltas = [b for b in self.committed() if base_batch < b < limit]
        cols = self.schema.fieldNames()
        parts = []
        if base_batch >= 0:
            parts.append(self.spark.read.schema(self.schema).parquet(self._base(base_batch)).withColumn(_VERSION, F.lit(base_batch).cast("long")))
        if deltas:
            delta_schema = T.StructType(list(self.schema.fields) + [T.StructField(_VERSION, T.LongType())])
            parts.append(self.spark.read.schema(delta_schema).parquet(*[self._delta(b) for b in deltas]))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        if not deltas:
            return rows.select(*cols)
        newest = Window.partitionBy(*self.keys).orderBy(F.col(_VERSION).desc())
        return rows.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).select(*cols)

    def current(self) -> DataFrame:
        """The table with every committed batch applied."""
        return self._as_of(None)

    def base_for(self, batch_id: int) -> DataFrame:
        """The table as left by the batches before ``batch_id``."""
        return self._as_of(batch_id)

    # -- writes -------------------------------------------------------------

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Record ``updates`` (one row per key) as batch ``batch_id``'s delta."""
        delta = updates.select(*self.schema.fieldNames()).withColumn(_VERSION, F.lit(batch_id).cast("long"))
        delta.write.mode("overwrite").parquet(self._delta(batch_id))
        self._mark("commits", batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self._compact(batch_id)

    def _compact(self, batch_id: int) -> None:
        merged = self._as_of(batch_id + 1, base_before=batch_id)
        merged.write.mode("overwrite").parquet(self._base(batch_id))
        self._mark("compactions", batch_id)
