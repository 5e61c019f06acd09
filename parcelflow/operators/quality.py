"""Generic data tests: each returns the violating rows, so an empty result passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.operators.joins import broadcast_if_small


def not_null_violations(df: DataFrame, column: str, key: str) -> DataFrame:
    """(row_key, n_records) for rows whose ``column`` is NULL.

    ``row_key`` is the row's key, NULL when the key itself is the tested column.
    """
    rows = df.filter(F.col(column).isNull())
    row_key = F.lit(None).cast("string") if column == key else F.col(key)
    return rows.groupBy(row_key.alias("row_key")).agg(F.count(F.lit(1)).alias("n_records"))


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """(unique_field, n_records) per non-null value held by more than one row."""
    counted = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("unique_field"))
    return counted.agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1)


def accepted_values_violations(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """(value_field, n_records) per distinct non-null value outside ``values``."""
    bad = df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
    return bad.groupBy(F.col(column).alias("value_field")).agg(F.count(F.lit(1)).alias("n_records"))


def relationship_violations(
    child: DataFrame, column: str, child_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """(child_key, from_field, n_records) for child rows whose non-null reference has no parent."""
    parents = parent.select(F.col(parent_key).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    # Dimension parents are small: broadcast them (checked) so a hot child key
    # such as the pool driver is never gathered into one anti-join partition.
    parents = broadcast_if_small(parents, bound_from=parent)
    refs = child.filter(F.col(column).isNotNull()).select(
        F.col(child_key).alias("child_key"), F.col(column).alias("from_field")
    )
    orphans = refs.join(parents, refs["from_field"] == parents["_parent_key"], "left_anti")
    return orphans.groupBy("child_key", "from_field").agg(F.count(F.lit(1)).alias("n_records"))
