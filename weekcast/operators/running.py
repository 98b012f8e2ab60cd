"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that each group's values are cut into.
RANGES = 1024


def running_totals(rows: DataFrame, keys, value: str, amounts, then=()) -> DataFrame:
    """Add ``<amount>_upto``: the sum of each amount over the group's rows up to this one, ordered by ``value`` and ``then``.

    Values are cut into ranges. The totals of earlier ranges are added to the
    running total within the row's own range, so that no task has to sort a whole
    group. ``rows`` is read twice and should be stored.
    """
    keys, own = list(keys), [*keys, "_range"]
    span = rows.groupBy(*keys).agg(F.min(value).alias("_low"), F.max(value).alias("_high"))
    place = F.floor((F.col(value) - F.col("_low")) / (F.col("_high") - F.col("_low")) * RANGES)
    placed = rows.join(span, keys).withColumn("_range", F.when(F.col("_high") > F.col("_low"), place).otherwise(0))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(*own).agg(*(F.sum(a).alias(a) for a in amounts))
    before = ranges.select(*own, *(F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"_{a}") for a in amounts))
    within = Window.partitionBy(*own).orderBy(value, *then).rowsBetween(Window.unboundedPreceding, 0)
    totals = ((F.sum(a).over(within) + F.col(f"_{a}")).alias(f"{a}_upto") for a in amounts)
    return placed.join(before, own).select(*rows.columns, *totals)
