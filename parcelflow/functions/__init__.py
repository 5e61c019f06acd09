"""Column expressions: text parsing, rounding and derived delivery measures.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins,
so it stays inside whole-stage code generation.
"""

from parcelflow.functions.parsing import (
    first_by_nulls_last_key,
    normalize_status,
    parse_capacity,
    parse_distance,
    parse_int_truncated,
    parse_iso_date,
    parse_iso_timestamp,
    parse_number,
)
from parcelflow.functions.metrics import (
    calendar_parts,
    distance_bucket,
    epoch_seconds,
    is_late,
    iso_week_year,
    minutes_between,
    pct,
    r2,
)

__all__ = [
    "calendar_parts",
    "distance_bucket",
    "epoch_seconds",
    "first_by_nulls_last_key",
    "is_late",
    "iso_week_year",
    "minutes_between",
    "normalize_status",
    "parse_capacity",
    "parse_distance",
    "parse_int_truncated",
    "parse_iso_date",
    "parse_iso_timestamp",
    "parse_number",
    "pct",
    "r2",
]
