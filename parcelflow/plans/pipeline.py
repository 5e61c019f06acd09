"""The daily batch as one entry point, and the multi-day run built on it.

For one batch date, :func:`run_batch` validates the day's feeds, transforms
them, writes the processed partitions, upserts the five staging tables,
rebuilds every model and runs the data-quality suite. Each step only replaces
what it owns (a date's partition folder, or a table's whole version), so a
rerun of any date, or a resume after a stop part-way through one, ends with
the same tables as an uninterrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.plans import models as md
from parcelflow.plans import transform as tr
from parcelflow.plans.quality import data_quality_suite
from parcelflow.schemas import STAGING_TABLES
from parcelflow.sources.feeds import read_feeds
from parcelflow.sources.tables import Warehouse, new_run_folder

# Processed dataset -> (staging table, key column, feed table it comes from).
DATASETS = {
    "deliveries": ("stg_deliveries", "delivery_id", "delivery_feed"),
    "delivery_events": ("stg_delivery_events", "event_id", "event_feed"),
    "drivers": ("stg_drivers", "driver_id", "driver_feed"),
    "vehicles": ("stg_vehicles", "vehicle_id", "vehicle_feed"),
    "locations": ("stg_locations", "location_id", "location_feed"),
}

STEPS = ("validate", "transform", "stage", "models", "quality")

# Models built from the staging tables, each from tables built before it.
MODEL_BUILDERS: list[tuple[str, Callable[[dict[str, DataFrame]], DataFrame]]] = [
    ("dim_driver", lambda t: md.dim_driver(t["stg_drivers"])),
    ("dim_vehicle", lambda t: md.dim_vehicle(t["stg_vehicles"])),
    ("dim_location", lambda t: md.dim_location(t["stg_locations"])),
    ("dim_date", lambda t: md.dim_date(t["stg_deliveries"])),
    ("fact_delivery", lambda t: md.fact_delivery(t["stg_deliveries"], t["dim_driver"], t["dim_vehicle"], t["dim_location"])),
    ("fact_delivery_event", lambda t: md.fact_delivery_event(t["stg_delivery_events"], t["fact_delivery"])),
    ("logistics_daily_metrics", lambda t: md.logistics_daily_metrics(t["fact_delivery"])),
    ("delivery_delay_summary", lambda t: md.delivery_delay_summary(t["fact_delivery"], t["dim_location"])),
]

# Dates that a run over many dates validates and transforms ahead of their turn.
AHEAD = 2

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("batch_date", T.DateType()),
        T.StructField("raw_deliveries", T.LongType()),
        T.StructField("raw_events", T.LongType()),
        T.StructField("processed_deliveries", T.LongType()),
        T.StructField("processed_events", T.LongType()),
        T.StructField("staged_deliveries", T.LongType()),
        T.StructField("failed_checks", T.LongType()),
    ]
)


class BatchValidationError(RuntimeError):
    """The batch lacks input, so the date must not be transformed; ``raw_counts`` has the rows of each feed."""

    def __init__(self, message: str, raw_counts: dict[str, int] | None = None):
        super().__init__(message)
        self.raw_counts = {table: 0 for _, _, table in DATASETS.values()} | (raw_counts or {})


# The feeds of all dates, or a function that gives one date's feeds and the rows of each.
Feeds = dict[str, DataFrame] | Callable[[date], tuple[dict[str, DataFrame], dict[str, int]]]


class StopRequested(RuntimeError):
    """Raised by a stop hook to end a run part-way (used to rehearse restarts)."""


def in_parallel(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark jobs from a few threads; the scheduler interleaves them."""
    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(len(tasks), 5)) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}


# Models grouped into waves; every model of a wave needs only earlier waves.
MODEL_WAVES = [
    ["dim_driver", "dim_vehicle", "dim_location", "dim_date"],
    ["fact_delivery"],
    ["fact_delivery_event", "logistics_daily_metrics", "delivery_delay_summary"],
]


def build_models(wh: Warehouse) -> dict[str, DataFrame]:
    """Rebuild all thirteen models from the staging tables, in dependency order.

    The five staging copies are the staging tables themselves; the other eight
    are replaced in full, each read back as a table by the models after it.
    Models of one wave are independent and are written concurrently.
    """
    builders = dict(MODEL_BUILDERS)
    tables = {name: wh.table(name) for name in STAGING_TABLES}
    for wave in MODEL_WAVES:
        frames = {name: builders[name](tables) for name in wave}
        in_parallel({name: (lambda n=name: wh.replace(n, frames[n])) for name in wave})
        for name in wave:
            tables[name] = wh.table(name)
    return tables


class LoadError(RuntimeError):
    """Some datasets could not be loaded; ``outcomes`` has the rows or the error of each."""

    def __init__(self, outcomes: dict[str, int | Exception]):
        self.outcomes = outcomes
        failed = {name: str(o) for name, o in outcomes.items() if isinstance(o, Exception)}
        super().__init__(f"datasets not loaded: {failed}")


def load_each(load: Callable[[str], int], datasets: Sequence[str]) -> dict[str, int]:
    """Rows loaded per dataset. All are tried and reported before a failure of any ends the run."""

    def attempt(name: str) -> int | Exception:
        try:
            return load(name)
        except Exception as error:
            return error

    outcomes = in_parallel({name: (lambda n=name: attempt(n)) for name in datasets})
    for name, outcome in outcomes.items():
        if isinstance(outcome, Exception):
            log.error("%s: FAILED, %s", name, outcome)
        else:
            log.info("%s: SUCCESS, %d rows", name, outcome)
    if any(isinstance(o, Exception) for o in outcomes.values()):
        raise LoadError(outcomes)
    return outcomes


def _day(feeds: dict[str, DataFrame], batch_date) -> dict[str, DataFrame]:
    return {n: df.filter(F.col("batch_date") == F.lit(batch_date).cast("date")) for n, df in feeds.items()}


def prepare_batch(
    spark: SparkSession,
    feeds: Feeds,
    batch_date,
    wh: Warehouse,
    datasets: Sequence[str] | None = None,
    stop_after: Callable[[str], None] | None = None,
) -> dict[str, int]:
    """Validate one date's feeds and write its processed batches; returns the raw rows of each feed.

    An empty feed stops the date before transform. Other dates and the staging
    tables play no part, so dates may be prepared ahead of their turn.
    """
    chosen = list(datasets or DATASETS)
    hook = stop_after or (lambda step: None)
    if callable(feeds):
        day, raw_counts = feeds(batch_date)
    else:
        day = _day(feeds, batch_date)
        tagged = [day[name].select(F.lit(name).alias("t")) for name in feeds]
        raw_counts = {name: 0 for name in feeds}
        raw_counts.update({r["t"]: r["count"] for r in reduce(DataFrame.unionByName, tagged).groupBy("t").count().collect()})
    empty = [DATASETS[d][2] for d in chosen if raw_counts[DATASETS[d][2]] == 0]
    if empty:
        raise BatchValidationError(f"batch {batch_date}: empty feeds {empty}", raw_counts)
    hook("validate")

    snapshot_rows = sum(raw_counts[n] for n in ("driver_feed", "vehicle_feed", "location_feed"))
    processed = tr.transform_deliveries(
        day["delivery_feed"], day["driver_feed"], day["vehicle_feed"], day["location_feed"],
        snapshot_rows=snapshot_rows,
    )
    snapshots = {
        "drivers": tr.snapshot_drivers(day["driver_feed"]),
        "vehicles": tr.snapshot_vehicles(day["vehicle_feed"]),
        "locations": tr.snapshot_locations(day["location_feed"]),
    }

    def write_deliveries_then_events() -> None:
        if "deliveries" in chosen:
            wh.write_batch("deliveries", batch_date, processed)
        if "delivery_events" in chosen:
            delivered = wh.read_batch("deliveries", batch_date, STAGING_TABLES["stg_deliveries"][0])
            delivered = delivered.withColumn("batch_date", F.lit(batch_date).cast("date"))
            wh.write_batch("delivery_events", batch_date, tr.transform_events(day["event_feed"], delivered))

    writes = {name: (lambda n=name: wh.write_batch(n, batch_date, snapshots[n])) for name in snapshots if name in chosen}
    in_parallel({"deliveries": write_deliveries_then_events} | writes)
    for name in chosen:
        raw, kept = raw_counts[DATASETS[name][2]], wh.row_counts[wh.batch_table(name, batch_date)]
        log.info("%s %s: %d raw, %d processed, %d dropped", batch_date, name, raw, kept, raw - kept)
    hook("transform")
    return raw_counts


def staged_deliveries(wh: Warehouse) -> int:
    """Rows of the staging deliveries as they are now."""
    known = wh.row_counts.get("stg_deliveries")
    if known is None:
        known = wh.table("stg_deliveries").count() if wh.exists("stg_deliveries") else 0
    return int(known)


def publish_batch(
    batch_date,
    raw_counts: dict[str, int],
    wh: Warehouse,
    datasets: Sequence[str] | None = None,
    stop_after: Callable[[str], None] | None = None,
) -> tuple[dict, dict[str, DataFrame]]:
    """Load one prepared date into staging and rebuild the models.

    Returns the date's summary, still without its data tests, and the models.
    """
    hook = stop_after or (lambda step: None)
    wh.ensure_staging_tables()

    def load(name: str) -> int:
        table, key, _ = DATASETS[name]
        source = wh.read_batch(name, batch_date, STAGING_TABLES[table][0])
        return wh.upsert(table, source, [key])

    loaded = load_each(load, list(datasets or DATASETS))
    hook("stage")

    tables = build_models(wh)
    hook("models")

    return {
        "batch_date": _as_date(batch_date),
        "raw_deliveries": int(raw_counts["delivery_feed"]),
        "raw_events": int(raw_counts["event_feed"]),
        "processed_deliveries": int(loaded.get("deliveries", 0)),
        "processed_events": int(loaded.get("delivery_events", 0)),
        "staged_deliveries": staged_deliveries(wh),
    }, tables


def report_quality(tables: dict[str, DataFrame], wh: Warehouse, stop_after: Callable[[str], None] | None = None) -> int:
    """Write the report of all data tests over ``tables``; returns how many failed.

    ``tables`` stay as they were when read, also while later versions are published.
    """
    seen = wh.replace("data_quality_report", data_quality_suite(tables),
                      observe={"failed": F.count_if(F.col("failures") > 0)})
    if stop_after:
        stop_after("quality")
    return int(seen["failed"])


def run_batch(
    spark: SparkSession,
    feeds: Feeds,
    batch_date,
    wh: Warehouse,
    datasets: Sequence[str] | None = None,
    stop_after: Callable[[str], None] | None = None,
) -> dict:
    """Run the whole daily batch for one date and return its summary row.

    ``datasets`` limits extraction and loading to a subset of the five
    datasets. ``stop_after(step)`` is called after each step and may raise to
    end the run there. Validation failure stops the date before transform;
    a failing data test does not stop it (the report is still written).
    """
    raw_counts = prepare_batch(spark, feeds, batch_date, wh, datasets, stop_after)
    summary, tables = publish_batch(batch_date, raw_counts, wh, datasets, stop_after)
    return summary | {"failed_checks": report_quality(tables, wh, stop_after)}


def _as_date(value) -> date:
    return value if isinstance(value, date) else date.fromisoformat(str(value))


def batch_dates(feeds: dict[str, DataFrame]) -> list:
    """Every batch date of any feed, ascending (one row per day)."""
    dates = reduce(DataFrame.unionByName, [df.select("batch_date") for df in feeds.values()])
    return [r[0] for r in dates.filter("batch_date is not null").distinct().orderBy("batch_date").collect()]


def run_daily_batches(
    spark: SparkSession,
    feeds: Feeds,
    wh: Warehouse,
    dates: Iterable,
    stop_after: Callable[[object, str], None] | None = None,
) -> list[dict]:
    """Run :func:`run_batch` for each date in turn and collect the summaries.

    Dates are loaded strictly in order. While one date is loaded, the next ones are
    already validated and transformed, and the models before it are tested.
    A date that fails validation changes no table and does not stop later dates;
    its summary has nothing processed and no checks.
    """
    dates, out = list(dates), []
    hooks = [(lambda step, d=d: stop_after(d, step)) if stop_after else None for d in dates]
    with ThreadPoolExecutor(AHEAD) as preparing, ThreadPoolExecutor(1) as testing:
        prepared, tested = [], None

        def prepare_next() -> None:
            if len(prepared) < len(dates):
                i = len(prepared)
                prepared.append(preparing.submit(prepare_batch, spark, feeds, dates[i], wh, None, hooks[i]))

        for _ in range(AHEAD):
            prepare_next()
        for i, d in enumerate(dates):
            try:
                raw = prepared[i].result()
            except BatchValidationError as error:
                log.warning("%s", error)
                raw = error.raw_counts
                out.append({
                    "batch_date": d, "raw_deliveries": raw["delivery_feed"], "raw_events": raw["event_feed"], "processed_deliveries": 0,
                    "processed_events": 0, "staged_deliveries": staged_deliveries(wh), "failed_checks": None,
                })
                prepare_next()
                continue
            prepare_next()
            summary, tables = publish_batch(d, raw, wh, None, hooks[i])
            out.append(summary)
            if tested:
                tested[0]["failed_checks"] = tested[1].result()
            tested = summary, testing.submit(report_quality, tables, wh, hooks[i])
        if tested:
            tested[0]["failed_checks"] = tested[1].result()
    return out


# ---------------------------------------------------------------- jobs over a feed folder


def run_daily_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Every batch date of the feeds, run in order into a fresh warehouse folder."""
    feeds = read_feeds(spark, root)
    wh = Warehouse(spark, new_run_folder(spark, "daily-batch"))
    rows = run_daily_batches(spark, feeds, wh, batch_dates(feeds))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def restart_after_stop_job(spark: SparkSession, root: str, stop_date_index: int | None = None,
                           stop_step: str = "transform") -> DataFrame:
    """Stop once after ``stop_step`` of one date, resume from that date, return staging.

    The default stop falls after the transform of the middle date: processed
    partitions are written but staging has not seen them yet.
    """
    feeds = read_feeds(spark, root)
    wh = Warehouse(spark, new_run_folder(spark, "restart"))
    dates = batch_dates(feeds)
    stop_at = dates[len(dates) // 2 if stop_date_index is None else stop_date_index]
    stopped = {"done": False}

    def stop_once(d, step):
        if not stopped["done"] and d == stop_at and step == stop_step:
            stopped["done"] = True
            raise StopRequested(f"stopped after {step} of {d}")

    try:
        run_daily_batches(spark, feeds, wh, dates, stop_after=stop_once)
    except StopRequested:
        run_daily_batches(spark, feeds, wh, [d for d in dates if d >= stop_at])
    return wh.table("stg_deliveries").select(
        "delivery_id", "delivery_status", "delivery_attempts", "delay_minutes", "is_late", "delivery_day"
    )


def stage_all_batches(wh: Warehouse, staged: md.StarSchema) -> Warehouse:
    """Publish the five staging tables as loaded from every batch at once (written concurrently).

    The processed deliveries are written first: staging, the events and later readers
    of ``staged`` take them from there, and the raw feed is cleaned only once.
    """
    staged.processed_deliveries = staged.checkpointed("processed_deliveries")
    frames = {name: getattr(staged, name) for name in STAGING_TABLES}
    in_parallel({name: (lambda n=name: wh.replace(n, frames[n])) for name in frames})
    return wh


def build_star_schema_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage every batch at once, rebuild the thirteen models and list them with row counts."""
    feeds = read_feeds(spark, root)
    wh = Warehouse(spark, new_run_folder(spark, "star-schema"))
    tables = build_models(stage_all_batches(wh, md.StarSchema(feeds)))
    order = list(STAGING_TABLES) + [n for n, _ in MODEL_BUILDERS]
    parts = [tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(i).alias("build_order"), F.lit(n).alias("model"), "row_count") for i, n in enumerate(order, 1)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_quality_suite_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """The quality report over freshly materialised models (the production path)."""
    feeds = read_feeds(spark, root)
    wh = Warehouse(spark, new_run_folder(spark, "quality"))
    return data_quality_suite(build_models(stage_all_batches(wh, md.StarSchema(feeds))))
