"""The segment dimension: which state each depot belongs to.

Segments are state labels compared exactly as stored. Rows whose depot is not
in the lookup have no segment; joins here drop them unless asked not to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup that is shipped whole to every task. The depot lookup is a
# dimension of a few hundred rows; anything beyond this is joined by shuffle.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only after counting that it is small enough.

    The count is one cheap job over a dimension table; above the bound the
    join falls back to whatever strategy Spark picks from its statistics.
    """
    if dim.count() <= max_rows:
        return F.broadcast(dim)
    return dim


def segment_lookup(depots: DataFrame) -> DataFrame:
    """``depot_id -> (town, segment)`` for depots that can be placed.

    A depot with a missing field, or listed more than once, cannot be placed
    unambiguously and is left out, so joins against this never multiply rows.
    """
    repeated = depots.groupBy("depot_id").count().where(F.col("count") > 1).select("depot_id")
    return (
        depots.where(F.col("depot_id").isNotNull() & F.col("state").isNotNull() & F.col("town").isNotNull())
        .join(repeated, "depot_id", "left_anti")
        .select("depot_id", "town", F.col("state").alias("segment"))
    )


def attach_segment(
    facts: DataFrame,
    lookup: DataFrame,
    keep_unknown: bool = False,
    with_town: bool = False,
) -> DataFrame:
    """Add ``segment`` (and optionally ``town``) by depot.

    With ``keep_unknown`` the join is a left join and unknown depots get a
    NULL segment; otherwise it is an inner join and they are dropped.
    """
    cols = ["depot_id", "segment"] + (["town"] if with_town else [])
    dim = bounded_broadcast(lookup.select(*cols))
    return facts.join(dim, "depot_id", "left" if keep_unknown else "inner")


def distinct_segments(depots: DataFrame) -> DataFrame:
    """One row per state label with the number of depot rows carrying it."""
    return (
        depots.where(F.col("state").isNotNull())
        .groupBy(F.col("state").alias("segment"))
        .agg(F.count(F.lit(1)).alias("depots"))
    )
