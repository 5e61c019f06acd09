"""Keyed deduplication with a repeatable survivor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.parsing import first_by_nulls_last_key


def keep_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Keep one row per key: the first by ``order_by`` ascending, nulls last.

    Rows tied on every ordering column are told apart by the remaining columns,
    so the survivor never depends on input order. Runs as one aggregate on the
    keys: Spark combines rows map-side before the shuffle, so a key holding a
    large share of all rows costs one partial row per input partition rather
    than one huge task. The ordering holds every column once and is all that is
    shuffled; the survivor is read back from it.
    """
    others = [c for c in df.columns if c not in keys]
    named = {c for c in order_by if isinstance(c, str)}
    order = [*order_by, *[c for c in others if c not in named]]
    place = {c: i for i, c in enumerate(order) if isinstance(c, str)}
    out = df.groupBy(*keys).agg(F.min(first_by_nulls_last_key(order)).alias("w"))
    return out.select(*keys, *[F.col(f"w.v{place[c]}").alias(c) for c in others]).select(*df.columns)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
) -> DataFrame:
    """Keep, per key, the row with the greatest ``version_col``.

    This is the closed form of loading versions in ascending order with an
    upsert where every matched key takes all values of the newer version.
    ``version_col`` must be unique per key (one row per key and version).
    """
    others = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*others), F.col(version_col)).alias("w")
    out = df.groupBy(*keys).agg(winner)
    return out.select(*keys, *[F.col(f"w.{c}").alias(c) for c in others]).select(*df.columns)
