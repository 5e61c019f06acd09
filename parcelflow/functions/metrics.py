"""Derived delivery measures and the shared rounding rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelflow.schemas import DISTANCE_BUCKETS, FAR_BUCKET, LATE_THRESHOLD_MINUTES

def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(c: str | Column) -> Column:
    """Round half-up to two places, returned as double.

    Rounding goes through a decimal so that values such as 1.005 round the
    same way in every engine (a binary double would round it down).
    """
    return F.round(_col(c).cast("decimal(28,8)"), 2).cast("double")


def pct(numerator: str | Column, denominator: str | Column) -> Column:
    """``r2(100 * numerator / denominator)``, NULL when the denominator is 0."""
    den = _col(denominator)
    return r2(F.lit(100.0) * _col(numerator) / F.when(den != 0, den))


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds since 1970 of a ``timestamp_ntz``, floored (never rounded)."""
    epoch = F.lit("1970-01-01 00:00:00").try_cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, _col(c))
    return F.floor(micros / F.lit(1_000_000))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Minutes from ``start`` to ``end``, each time floored to the second first."""
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(60.0)


def is_late(delay_minutes: str | Column, threshold: int = LATE_THRESHOLD_MINUTES) -> Column:
    """True when the delay is strictly over the threshold; a NULL delay is not late."""
    return F.coalesce(_col(delay_minutes) > F.lit(threshold), F.lit(False))


def distance_bucket(distance_km: str | Column) -> Column:
    """Bucket label of a distance; NULL distances fall in the far bucket."""
    d = _col(distance_km)
    expr = None
    for label, upper in DISTANCE_BUCKETS:
        expr = F.when(d < upper, label) if expr is None else expr.when(d < upper, label)
    return expr.otherwise(FAR_BUCKET)


def iso_week_year(day: str | Column) -> Column:
    """ISO week-numbering year of a date (the year of that week's Thursday)."""
    d = _col(day)
    thursday = F.date_add(d, F.lit(4) - (F.weekday(d) + F.lit(1)))
    return F.year(thursday)


def calendar_parts(scheduled_pickup: str | Column) -> dict[str, Column]:
    """Hour, day and ISO week of the scheduled pickup time."""
    t = _col(scheduled_pickup)
    return {
        "delivery_hour": F.hour(t).cast("int"),
        "delivery_day": F.to_date(t),
        "delivery_week": F.weekofyear(t).cast("int"),
    }
