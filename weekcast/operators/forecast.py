"""Multi-week forecasting by feeding each week's forecast into the next.

The first horizon week takes its lag from actual demand. Every later week's
lag is the mean forecast of the same series (segment, client, product) in
the week before, or 0 when that series was not forecast; a request without a
client never matches. Frequencies stay as computed from the history.

A scorer is any function that takes rows with the eleven features and adds
``score`` on the ``ln(1 + demand)`` scale: a fixed formula, saved tree
ensembles, or trained MLlib models.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.columns import units_from_score
from weekcast.sources.storage import cut_lineage

Scorer = Callable[[DataFrame], DataFrame]

SERIES = ("segment", "series_client", "product_id")


def fixed_formula_scorer(lag_weight: float = 0.4, offset: float = 0.2) -> Scorer:
    """A known model: ``units = lag_weight * lag_1 + freq_depot + offset``."""

    def score(rows: DataFrame) -> DataFrame:
        units = F.lit(lag_weight) * F.col("lag_1") + F.col("freq_depot") + F.lit(offset)
        return rows.withColumn("score", F.log1p(units))

    return score


def feedback_lags(scored: DataFrame) -> DataFrame:
    """Mean forecast in units per series, ready to become the next week's lag."""
    return (
        scored.where(F.col("series_client").isNotNull())
        .groupBy(*SERIES)
        .agg(F.avg("prediction").alias("_fed_lag"))
    )


def recursive_forecast(
    horizon: DataFrame,
    scorer: Scorer,
    weeks=(10, 11),
    materialize: bool = True,
) -> DataFrame:
    """Forecast ``weeks`` in order; returns every scored horizon row.

    ``horizon`` holds filled feature rows with ``id``, ``segment``, ``week``
    and ``series_client`` (the client before the zero fill). Each step is
    materialised in the shared checkpoint folder when ``materialize`` is
    set, so the next step and the output read it instead of recomputing it.
    """
    steps = []
    previous = None
    for week in weeks:
        rows = horizon.where(F.col("week") == F.lit(week))
        if previous is not None:
            rows = (
                rows.drop("lag_1")
                .join(feedback_lags(previous), list(SERIES), "left")
                .withColumn("lag_1", F.coalesce(F.col("_fed_lag"), F.lit(0.0)))
                .drop("_fed_lag")
            )
        scored = scorer(rows).withColumn("prediction", units_from_score("score"))
        if materialize:
            scored = cut_lineage(scored)
        steps.append(scored)
        previous = scored
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out
