"""Validation and quarantine of the raw input tables.

Each validator splits a table into good rows and quarantined rows with the
first failing reason. The same validators serve batch loads and the
streaming ingest, so both publish exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.functions.columns import week_start
from weekcast.operators.segments import attach_segment
from weekcast.sources.tables import DELIVERIES

# Delivery check names, in the order their reasons are reported.
DELIVERY_REASONS = ("null_client", "null_route", "null_demand", "negative_demand", "week_out_of_range")


def delivery_checks():
    """(reason, failed) pairs for a delivery row, in reporting order."""
    conditions = (
        F.col("client_id").isNull(),
        F.col("route_id").isNull(),
        F.col("demand").isNull(),
        F.col("demand") < 0,
        ~F.col("week").between(1, 52) | F.col("week").isNull(),
    )
    return tuple(zip(DELIVERY_REASONS, conditions))


def first_reason(checks) -> Column:
    """The name of the first check that holds, or NULL when none does."""
    expr = None
    for name, failed in checks:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def is_late(week: str = "week", recorded_at: str = "recorded_at") -> Column:
    """Recorded at or after the start of the following week."""
    return F.col(recorded_at) >= week_start(F.col(week) + F.lit(1))


def validate_deliveries(deliveries: DataFrame, lookup: DataFrame):
    """(good, bad): good rows with ``segment`` (NULL for unknown depots) and ``is_late``;
    bad rows with ``reason``. Exact repeats are kept as separate rows."""
    tagged = deliveries.withColumn("reason", first_reason(delivery_checks()))
    good = (
        attach_segment(tagged.where(F.col("reason").isNull()).drop("reason"), lookup, keep_unknown=True)
        .withColumn("is_late", is_late())
    )
    bad = tagged.where(F.col("reason").isNotNull())
    return good.select(*deliveries.columns, "segment", "is_late"), bad


def validate_depots(depots: DataFrame):
    """(good, bad) for the depot lookup.

    A row with a NULL field, or a depot id that occurs more than once, is
    bad; every row of such an id is quarantined. Labels are kept exactly as
    stored.
    """
    counts = depots.groupBy("depot_id").agg(F.count(F.lit(1)).alias("_n"))
    tagged = depots.join(counts, "depot_id", "left").withColumn(
        "reason",
        first_reason(
            (
                ("null_field", F.col("depot_id").isNull() | F.col("town").isNull() | F.col("state").isNull()),
                ("duplicate_depot", F.col("_n") > 1),
            )
        ),
    )
    good = tagged.where(F.col("reason").isNull()).select("depot_id", "town", "state")
    bad = tagged.where(F.col("reason").isNotNull()).select("depot_id", "town", "state", "reason")
    return good, bad


def validate_requests(requests: DataFrame, lookup: DataFrame):
    """(good, bad) for forecast requests.

    A request is bad when its id is NULL or repeated (all rows of a repeated
    id go to quarantine) or its week is not 10 or 11. A NULL client is fine.
    Good rows get ``segment`` and ``forecastable`` (segment known).
    """
    counts = requests.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    tagged = requests.join(counts, "id", "left").withColumn(
        "reason",
        first_reason(
            (
                ("null_id", F.col("id").isNull()),
                ("duplicate_id", F.col("_n") > 1),
                ("week_not_forecast", ~F.col("week").isin(10, 11) | F.col("week").isNull()),
            )
        ),
    )
    good = attach_segment(tagged.where(F.col("reason").isNull()).drop("reason", "_n"), lookup, keep_unknown=True)
    good = good.select(*requests.columns, "segment", F.col("segment").isNotNull().alias("forecastable"))
    bad = tagged.where(F.col("reason").isNotNull()).select(*requests.columns, "reason")
    return good, bad


def history_schema() -> T.StructType:
    """Columns of the clean history: the delivery columns plus ``segment`` and ``is_late``."""
    fields = list(DELIVERIES.fields) + [
        T.StructField("segment", T.StringType()),
        T.StructField("is_late", T.BooleanType()),
    ]
    return T.StructType(fields)
