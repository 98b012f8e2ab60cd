"""Weekly demand forecasting on Spark.

Enriches delivery history with a depot-to-state lookup, builds calendar-lag
and activity-frequency features per state, trains or loads boosted-tree
models per state, forecasts several weeks ahead by feeding each week's
forecast into the next, and reports on the data along the way.
"""

__all__ = ["spec"]
