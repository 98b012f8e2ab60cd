"""Exact quantiles of groups of any size."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.sources.storage import cut_lineage

#: Ranges that a group's values are counted in, and distinct values that one task may sort.
RANGES, FEW = 1024, 100_000


def exact_quantile(rows: DataFrame, key: str, value: str, share: float) -> DataFrame:
    """``(key, quantile)``: each group's smallest value that at least ``share`` of its values do not exceed.

    Values are counted in ranges, and only the range that holds the quantile is
    looked at again, until few distinct values are left. So no task ever holds a
    whole group. NULL values are ignored.
    """
    if not 0 < share <= 1:
        raise ValueError("share must lie in (0, 1]")
    counted = rows.where(F.col(value).isNotNull()).groupBy(key, F.col(value).alias("v")).agg(F.count("*").alias("n"))
    counted = cut_lineage(counted)
    rank = F.ceil(F.sum("n").cast("decimal(20,0)") * F.lit(Decimal(str(share)))).cast("long")
    left = counted.join(counted.groupBy(key).agg(rank.alias("rank")), key)
    while True:
        bounds = left.groupBy(key).agg(F.min("v").alias("low"), F.max("v").alias("high"), F.count("*").alias("size"))
        if (bounds.agg(F.max("size")).first()[0] or 0) <= FEW:
            break
        place = F.floor((F.col("v") - F.col("low")) / (F.col("high") - F.col("low")) * RANGES)
        placed = left.join(bounds, key).withColumn("range", F.when(F.col("high") > F.col("low"), place).otherwise(0))
        ranges = _holding_rank(placed.groupBy(key, "range").agg(F.sum("n").alias("n"), F.first("rank").alias("rank")), key, "range")
        chosen = ranges.select(key, "range", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"))
        left = cut_lineage(placed.select(key, "v", "n", "range").join(chosen, [key, "range"]).drop("range"))
    return _holding_rank(left, key, "v").select(key, F.col("v").alias("quantile"))


def _holding_rank(counts: DataFrame, key: str, order: str) -> DataFrame:
    """Each group's row in which the running count reaches the rank."""
    upto = F.sum("n").over(Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    return counts.withColumn("upto", upto).where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank")))
