"""Joins whose strategy depends on a checked size."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side, in rows, that is shipped to every executor. Key tables of
# a date and two short ids stay well under 100 MB at this bound.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Largest small side in bytes of text; long names count as well as many rows.
DEFAULT_BROADCAST_BYTES = 256 << 20

# Proven upper bounds on rows and bytes, declared by the code that built a frame.
_BOUNDS: "weakref.WeakKeyDictionary[DataFrame, tuple[int, int]]" = weakref.WeakKeyDictionary()


def declare_row_bound(df: DataFrame, rows: int, text_bytes: int = 0) -> DataFrame:
    """Record that ``df`` never holds more than ``rows`` rows and ``text_bytes`` bytes of text
    (e.g. a filtered or deduplicated projection of a table whose size was counted)."""
    _BOUNDS[df] = (int(rows), int(text_bytes))
    return df


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bound_from: DataFrame | None = None
) -> DataFrame:
    """Return ``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The size comes from a bound declared on ``df`` (or on ``bound_from``, the
    frame it was projected from); without one, one cheap job counts the small
    side. Beyond the bound the frame is returned unmarked, so Spark plans a
    shuffle join and adaptive execution can still split skewed partitions.
    """
    rows, text_bytes = _BOUNDS.get(bound_from if bound_from is not None else df) or (df.limit(max_rows + 1).count(), 0)
    return F.broadcast(df) if rows <= max_rows and text_bytes <= DEFAULT_BROADCAST_BYTES else df
