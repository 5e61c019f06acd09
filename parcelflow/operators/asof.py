"""Values as they stood at a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.operators.joins import broadcast_if_small


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str, values: Sequence[str]) -> DataFrame:
    """``rows`` with the ``values`` of the latest version of their ``key`` on or before ``at``.

    ``versions`` has at most one row for each key and ``valid_from``. A value that is
    null in that version stays null; a row without a version, key or time gets nulls.

    Only distinct pairs of key and time are matched with versions, so a key with
    very many rows costs as much as one with a row for each time.
    """
    asked = rows.filter(F.col(key).isNotNull() & F.col(at).isNotNull()).select(F.col(key).alias("_key"), F.col(at).alias("_at")).distinct()
    known = versions.select(F.col(key).alias("_key"), F.col(valid_from).alias("_at"), F.struct(*values).alias("_seen"))
    both = known.withColumn("_asks", F.lit(0)).unionByName(asked.withColumn("_asks", F.lit(1)), allowMissingColumns=True)
    so_far = Window.partitionBy("_key").orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_seen", F.last("_seen", ignorenulls=True).over(so_far)).filter("_asks = 1").select("_key", "_at", "_seen")
    joined = rows.join(broadcast_if_small(found), (rows[key] == found["_key"]) & (rows[at] == found["_at"]), "left")
    return joined.select(*[rows[c] for c in rows.columns], *[F.col(f"_seen.{v}").alias(v) for v in values])
