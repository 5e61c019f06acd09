"""The warehouse's 34 data tests and the report that runs them.

Generic tests are named ``<test>_<model>_<column>``: 13 not-null, 10 unique,
one accepted-values and six relationship tests. Four business rules check
distances, attempts, the late flag and the daily late rate.

A test's ``failures`` counts what it returns: violating rows for not-null,
relationship and business-rule tests, repeated values for unique tests and
distinct rejected values for the accepted-values test.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators.quality import (
    accepted_values_violations,
    not_null_violations,
    relationship_violations,
    unique_violations,
)
from parcelflow.plans.models import StarSchema
from parcelflow.schemas import ACCEPTED_STATUSES, LATE_THRESHOLD_MINUTES

# (model, tested column, model key) of the not-null tests.
NOT_NULL_TESTS = [
    ("stg_deliveries", "delivery_id", "delivery_id"),
    ("stg_deliveries", "delivery_status", "delivery_id"),
    ("stg_delivery_events", "event_id", "event_id"),
    ("stg_delivery_events", "delivery_id", "event_id"),
    ("stg_drivers", "driver_id", "driver_id"),
    ("stg_vehicles", "vehicle_id", "vehicle_id"),
    ("stg_locations", "location_id", "location_id"),
    ("fact_delivery", "delivery_id", "delivery_id"),
    ("fact_delivery_event", "event_id", "event_id"),
    ("fact_delivery_event", "delivery_id", "event_id"),
    ("dim_driver", "driver_id", "driver_id"),
    ("dim_vehicle", "vehicle_id", "vehicle_id"),
    ("dim_location", "location_id", "location_id"),
]

# (model, key column) of the uniqueness tests.
UNIQUE_TESTS = [
    ("stg_deliveries", "delivery_id"),
    ("stg_delivery_events", "event_id"),
    ("stg_drivers", "driver_id"),
    ("stg_vehicles", "vehicle_id"),
    ("stg_locations", "location_id"),
    ("fact_delivery", "delivery_id"),
    ("fact_delivery_event", "event_id"),
    ("dim_driver", "driver_id"),
    ("dim_vehicle", "vehicle_id"),
    ("dim_location", "location_id"),
]

# (child model, column, child key, parent model, parent key) of the relationship tests.
RELATIONSHIP_TESTS = [
    ("fact_delivery", "driver_id", "delivery_id", "dim_driver", "driver_id"),
    ("fact_delivery", "vehicle_id", "delivery_id", "dim_vehicle", "vehicle_id"),
    ("fact_delivery", "pickup_location_id", "delivery_id", "dim_location", "location_id"),
    ("fact_delivery", "delivery_location_id", "delivery_id", "dim_location", "location_id"),
    ("stg_delivery_events", "delivery_id", "event_id", "stg_deliveries", "delivery_id"),
    ("fact_delivery_event", "delivery_id", "event_id", "fact_delivery", "delivery_id"),
]

ACCEPTED_STATUS_TEST = "accepted_values_stg_deliveries_delivery_status"
BUSINESS_RULES = [
    "fact_delivery_non_negative_distance",
    "fact_delivery_valid_attempts",
    "fact_delivery_late_flag_consistency",
    "mart_late_rate_valid",
]


# ---------------------------------------------------------------- business rules


def check_non_negative_distance(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("distance_km") < 0).select("delivery_id", "distance_km")


def check_valid_attempts(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("delivery_attempts") < 1).select("delivery_id", "delivery_attempts")


def check_late_flag(fact: DataFrame, threshold: int = LATE_THRESHOLD_MINUTES) -> DataFrame:
    """Delivered rows whose flag disagrees with the delay; NULL on either side passes."""
    bad = F.col("actual_delivery_time").isNotNull() & (
        F.col("is_late") != (F.col("delay_minutes") > F.lit(threshold))
    )
    return fact.filter(bad).select("delivery_id", "delay_minutes", "is_late")


def check_late_rate_range(daily_metrics: DataFrame) -> DataFrame:
    rate = F.col("late_delivery_rate_pct")
    return daily_metrics.filter((rate < 0) | (rate > 100)).select("delivery_day", "late_delivery_rate_pct")


# ---------------------------------------------------------------- generic tests


def check_not_null_keys(models: dict[str, DataFrame]) -> DataFrame:
    parts = [
        not_null_violations(models[m], col, key).select(
            F.lit(f"not_null_{m}_{col}").alias("test_name"), "row_key", "n_records"
        )
        for m, col, key in NOT_NULL_TESTS
    ]
    return reduce(DataFrame.unionByName, parts)


def check_unique_keys(models: dict[str, DataFrame]) -> DataFrame:
    parts = [
        unique_violations(models[m], col).select(
            F.lit(f"unique_{m}_{col}").alias("test_name"), "unique_field", "n_records"
        )
        for m, col in UNIQUE_TESTS
    ]
    return reduce(DataFrame.unionByName, parts)


def check_accepted_status(stg_deliveries: DataFrame) -> DataFrame:
    return accepted_values_violations(stg_deliveries, "delivery_status", ACCEPTED_STATUSES)


def check_relationships(models: dict[str, DataFrame]) -> DataFrame:
    parts = [
        relationship_violations(models[c], col, ckey, models[p], pkey).select(
            F.lit(f"relationships_{c}_{col}").alias("test_name"), "child_key", "from_field", "n_records"
        )
        for c, col, ckey, p, pkey in RELATIONSHIP_TESTS
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- the report


def _tests() -> list[tuple[str, str, str, F.Column, F.Column]]:
    """(test, what it counts, model, rows it looks at, value of those rows) of all 34 tests.

    It counts ``rows``, ``distinct`` values, ``repeated`` values, or rows that are
    ``orphans`` because the parent model lacks their value.
    """
    none = F.lit(None)
    late_flag = F.col("actual_delivery_time").isNotNull() & (F.col("is_late") != (F.col("delay_minutes") > LATE_THRESHOLD_MINUTES))
    rate = F.col("late_delivery_rate_pct")
    status = F.col("delivery_status")
    rules = [
        ("fact_delivery", F.col("distance_km") < 0),
        ("fact_delivery", F.col("delivery_attempts") < 1),
        ("fact_delivery", late_flag),
        ("logistics_daily_metrics", (rate < 0) | (rate > 100)),
    ]
    return [
        *((f"not_null_{m}_{c}", "rows", m, F.col(c).isNull(), none) for m, c, _ in NOT_NULL_TESTS),
        *((f"unique_{m}_{c}", "repeated", m, F.col(c).isNotNull(), F.col(c)) for m, c in UNIQUE_TESTS),
        (ACCEPTED_STATUS_TEST, "distinct", "stg_deliveries", ~status.isin(*ACCEPTED_STATUSES), status),
        *((f"relationships_{m}_{c}", "orphans", m, F.col(c).isNotNull(), F.col(c)) for m, c, *_ in RELATIONSHIP_TESTS),
        *((name, "rows", m, bad, none) for name, (m, bad) in zip(BUSINESS_RULES, rules)),
    ]


def data_quality_suite(models: dict[str, DataFrame]) -> DataFrame:
    """One row per data test with its failure count and warn/error flags.

    Each model is read once. Its rows give the values that its tests look at, and
    the values that other models refer to; one aggregate per test and value,
    combined before the shuffle, then answers all tests.
    """
    tests = _tests()
    parents = {f"relationships_{m}_{c}": (parent, key) for m, c, _, parent, key in RELATIONSHIP_TESTS}
    looked_at: dict[str, list[F.Column]] = {}

    def look(model: str, test: int, rows: F.Column, value: F.Column, is_parent: bool) -> None:
        entry = F.struct(F.lit(test).alias("test"), value.cast("string").alias("value"), F.lit(is_parent).alias("is_parent"))
        looked_at.setdefault(model, []).append(F.when(rows, entry))

    for i, (name, _, model, rows, value) in enumerate(tests):
        look(model, i, rows, value, False)
        if name in parents:
            parent, key = parents[name]
            look(parent, i, F.col(key).isNotNull(), F.col(key), True)
    values = reduce(DataFrame.unionByName, [models[m].select(F.inline(F.array_compact(F.array(*e)))) for m, e in looked_at.items()])

    counted = values.groupBy("test", "value").agg(F.count_if(~F.col("is_parent")).alias("n"), F.max("is_parent").alias("known"))
    names = counted.sparkSession.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(i).alias("test"), F.lit(name).alias("test_name"), F.lit(counts).alias("counts")) for i, (name, counts, *_) in enumerate(tests)
    ))))
    n = F.col("n")
    failures = (
        F.when(F.col("counts") == "repeated", (n > 1).cast("bigint"))
        .when(F.col("counts") == "distinct", F.lit(1).cast("bigint"))
        .when((F.col("counts") == "orphans") & F.col("known"), F.lit(0).cast("bigint"))
        .otherwise(n)
    )
    totals = counted.join(F.broadcast(names), "test").groupBy("test").agg(F.sum(failures).alias("failures"))
    report = names.join(F.broadcast(totals), "test", "left").select("test_name", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))
    failed = F.col("failures") > 0
    return report.select("test_name", "failures", failed.alias("should_warn"), failed.alias("should_error"))


class DataTestError(RuntimeError):
    """At least one data test of a published report failed."""


def require_passing(report: DataFrame) -> None:
    """Fail when any test of an already written report has failures."""
    failed = [r["test_name"] for r in report.filter("should_error").orderBy("test_name").collect()]
    if failed:
        raise DataTestError(f"{len(failed)} data tests failed: {', '.join(failed)}")


# ---------------------------------------------------------------- jobs over a feed folder


def data_quality_suite_job(spark: SparkSession, root: str) -> DataFrame:
    return data_quality_suite(StarSchema.from_feeds(spark, root).models())


def check_not_null_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return check_not_null_keys(StarSchema.from_feeds(spark, root).models())


def check_unique_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return check_unique_keys(StarSchema.from_feeds(spark, root).models())


def check_accepted_status_job(spark: SparkSession, root: str) -> DataFrame:
    return check_accepted_status(StarSchema.from_feeds(spark, root).stg_deliveries)


def check_relationships_job(spark: SparkSession, root: str) -> DataFrame:
    return check_relationships(StarSchema.from_feeds(spark, root).models())


def check_non_negative_distance_job(spark: SparkSession, root: str) -> DataFrame:
    return check_non_negative_distance(StarSchema.from_feeds(spark, root).fact_delivery)


def check_valid_attempts_job(spark: SparkSession, root: str) -> DataFrame:
    return check_valid_attempts(StarSchema.from_feeds(spark, root).fact_delivery)


def check_late_flag_job(spark: SparkSession, root: str) -> DataFrame:
    return check_late_flag(StarSchema.from_feeds(spark, root).fact_delivery)


def check_late_rate_range_job(spark: SparkSession, root: str) -> DataFrame:
    return check_late_rate_range(StarSchema.from_feeds(spark, root).logistics_daily_metrics)
