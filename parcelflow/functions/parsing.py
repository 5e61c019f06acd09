"""Typing of the raw feed text.

Feeds send every record field as text. These expressions turn that text into
typed values and give NULL for anything that does not parse, never an error,
so one bad record cannot stop a batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time: date, 'T' or a space, hh:mm:ss, an optional fraction,
# then an optional 'Z' or +hh:mm / -hh:mm offset.
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
)
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
# Plain decimal number text, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# Characters taken as surrounding white space around numbers.
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c: str | Column) -> Column:
    """ISO-8601 text -> ``timestamp_ntz`` in UTC.

    Text without a zone is taken as UTC; an offset is applied so the result
    is the UTC wall-clock time. Impossible dates and any other shape give
    NULL. The result does not depend on the session time zone.
    """
    s = _col(c)
    # Once the anchored pattern matches, every part sits at a fixed place:
    # date in 1-10, time in 12-19, then an optional fraction and zone.
    rest = F.substring(s, 20, 64)
    has_offset = (F.length(rest) >= 6) & F.substring(rest, -6, 1).isin("+", "-")
    zone = F.when(rest.endswith("Z"), F.lit("Z")).when(has_offset, F.substring(rest, -6, 6)).otherwise(F.lit(""))
    frac = F.substring(rest, 1, F.length(rest) - F.length(zone))
    # Microsecond precision: a longer fraction is cut, never rounded up.
    text = F.concat(F.substring(s, 1, 10), F.lit(" "), F.substring(s, 12, 8), F.substring(frac, 1, 7))
    ntz = F.when(s.rlike(ISO_TIMESTAMP_PATTERN), text).try_cast("timestamp_ntz")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_seconds = F.when(F.length(zone) == 6, sign * (
        F.substring(zone, 2, 2).try_cast("int") * 3600 + F.substring(zone, 5, 2).try_cast("int") * 60
    )).otherwise(F.lit(0))
    return F.timestamp_add("SECOND", -offset_seconds, ntz)


def parse_iso_date(c: str | Column) -> Column:
    """``YYYY-MM-DD`` text -> date; any other text or an impossible date -> NULL."""
    s = _col(c)
    return F.when(s.rlike(ISO_DATE_PATTERN), s).try_cast("date")


def parse_number(c: str | Column) -> Column:
    """Decimal number text (surrounding white space ignored) -> double, else NULL."""
    s = F.btrim(_col(c), F.lit(WHITE_SPACE))
    return F.when(s.rlike(NUMBER_PATTERN), s).try_cast("double")


def parse_int_truncated(c: str | Column) -> Column:
    """Number text -> int truncated toward zero (``"2.7"`` gives 2), else NULL."""
    return parse_number(c).try_cast("int")


def parse_distance(c: str | Column) -> Column:
    """Distance text in km -> double; negative values are kept as sent."""
    return parse_number(c)


def parse_capacity(c: str | Column) -> Column:
    """Capacity text -> whole kilograms as bigint; ``'1,000'`` and ``''`` give NULL."""
    return parse_number(c).try_cast("bigint")


def normalize_status(c: str | Column) -> Column:
    """Upper-case after stripping leading and trailing spaces (tabs are kept)."""
    return F.upper(F.trim(_col(c)))


def first_by_nulls_last_key(cols: list[str | Column]) -> Column:
    """A struct whose ordering is "by these columns ascending, nulls last".

    ``min`` of this struct over a group picks the first row in that order,
    which lets a keyed dedupe run as a hash aggregate with map-side partial
    aggregation instead of a window sort — safe even for very hot keys.
    """
    fields = []
    for i, c in enumerate(cols):
        col = _col(c)
        fields.append(col.isNull().alias(f"n{i}"))
        fields.append(col.alias(f"v{i}"))
    return F.struct(*fields)
