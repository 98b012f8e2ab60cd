"""Column expressions built from Spark's own functions.

Everything here stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekcast.spec import ANCHOR_START, ANCHOR_WEEK, WEEK_DAYS

# Number of buckets a row hash is reduced to before it becomes a fraction.
_HASH_BUCKETS = 1 << 30


def is_labelled(demand: str = "demand") -> Column:
    """A delivery whose demand is known and not negative."""
    d = F.col(demand)
    return d.isNotNull() & (d >= 0)


def log_demand(demand: str = "demand") -> Column:
    """The training label, ``ln(1 + demand)``."""
    return F.log1p(F.col(demand).cast("double"))


def units_from_score(score: str = "score") -> Column:
    """Invert the label transform: ``exp(score) - 1``, unclipped."""
    return F.expm1(F.col(score))


def week_start(week: Column | str) -> Column:
    """First instant (no time zone) of a week number."""
    w = F.col(week) if isinstance(week, str) else week
    return F.timestamp_add("DAY", (w - F.lit(ANCHOR_WEEK)) * F.lit(WEEK_DAYS), anchor_start())


def anchor_start() -> Column:
    """The anchor week's first instant as a wall-clock timestamp, whatever the session time zone."""
    return F.lit(ANCHOR_START.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def as_utc_instant(wall_clock: Column) -> Column:
    """Read a wall-clock timestamp as UTC, independent of the session time zone.

    Event-time windows need instants; casting would apply the session zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, wall_clock))


def row_fraction(cols: list[str] | tuple[str, ...], salt: str) -> Column:
    """A number in [0, 1) that depends only on the row's own values.

    Identical rows get identical values, and neither partitioning nor reruns
    change it, unlike ``rand``. ``salt`` separates independent draws.
    """
    h = F.xxhash64(F.lit(salt), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(_HASH_BUCKETS)).cast("double") / F.lit(float(_HASH_BUCKETS))


def holdout_flag(cols, fraction: float = 0.01, salt: str = "holdout") -> Column:
    """True for about ``fraction`` of rows, chosen by a hash of the row."""
    return row_fraction(cols, salt) < F.lit(fraction)


def fold_index(cols, folds: int = 3, salt: str = "fold") -> Column:
    """Fold number in ``0 .. folds-1``, each with probability ``1/folds``."""
    return F.floor(row_fraction(cols, salt) * F.lit(folds)).cast("int")
