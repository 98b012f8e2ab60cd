"""Names, calendar and defaults shared by every job.

Weeks are plain integers. The calendar ties them to dates: week 3 starts on
Monday 2026-01-05 and every week lasts seven days, so week ``w`` starts
``7 * (w - 3)`` days after that Monday.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Calendar anchor: the week number whose first day is known, and that day.
ANCHOR_WEEK = 3
ANCHOR_START = dt.datetime(2026, 1, 5, 0, 0, 0)
WEEK_DAYS = 7

# Series identity: a shop buying a product.
SERIES_KEYS = ("client_id", "product_id")

# Key columns that are model inputs, in model order.
KEY_FEATURES = ("product_id", "client_id", "route_id", "depot_id", "week", "channel_id")

# Frequency features: the key each one counts, and the feature name.
FREQUENCY_KEYS = (
    ("depot_id", "freq_depot"),
    ("route_id", "freq_route"),
    ("client_id", "freq_client"),
    ("product_id", "freq_product"),
)

# The eleven model inputs in their fixed order.
FEATURES = KEY_FEATURES + ("lag_1",) + tuple(name for _, name in FREQUENCY_KEYS)

# Output columns of the feature table.
FEATURE_TABLE_COLUMNS = ("role", "id", "segment") + FEATURES + ("label",)


@dataclass(frozen=True)
class ForecastSpec:
    """Which weeks play which part in one forecasting run.

    ``train_week`` is the labelled week the model learns from; lags look back
    from it, and frequencies count labelled rows from ``freq_from_week`` on.
    ``horizon_weeks`` are forecast in order, each feeding the next.
    """

    train_week: int = 9
    horizon_weeks: tuple[int, ...] = (10, 11)
    freq_from_week: int = 9
    lags: tuple[int, ...] = (1,)

    @property
    def first_history_week(self) -> int:
        return self.train_week - max(self.lags)


@dataclass(frozen=True)
class BoostingParams:
    """Gradient-boosted tree settings, in the learner-neutral form.

    ``learning_rate`` is the shrinkage applied to each tree's fit to the
    residual. MLlib fits each tree to twice the residual under squared loss,
    so the MLlib step size is half of it.
    """

    trees: int = 10
    max_depth: int = 10
    learning_rate: float = 0.1
    subsample: float = 0.85
    feature_subsample: float = 0.7
    min_rows_per_leaf: int = 1
    max_bins: int = 32
    seed: int = 1440
    folds: int = 3
    holdout_fraction: float = 0.01
    extra: dict = field(default_factory=dict)

    @property
    def mllib_step_size(self) -> float:
        return self.learning_rate / 2.0
