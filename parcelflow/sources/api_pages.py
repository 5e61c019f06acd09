"""Paged REST feed responses: page validation, item concatenation and landing.

Input is the log of HTTP responses, one row per response:
(request_id, hub, entity, request_date, page, page_size, status_code,
fetched_at, body). A 200 body is ``{items[], page, page_size, total_items,
total_pages}``. Everything is grouped by (hub, entity); only per-page and
per-entity aggregates move, except the final envelope, which holds one
entity's items for one hub and day by definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.sources.landing import allow_repeated_json_keys, envelope_body, json_text, parse_keeping_numbers
from parcelflow.sources.landing_folder import LandingFolder

# Attempts a page gets before the fetch gives up.
MAX_ATTEMPTS = 3

REASONS = ["bad_page", "retries_exhausted", "page_count_changed", "missing_page"]


def _winning_pages(responses: DataFrame) -> DataFrame:
    """Per (hub, entity, page): the latest 200 response and the failures before the first 200."""
    ok = F.col("status_code") == 200
    first_ok = F.min(F.when(ok, F.col("fetched_at"))).over(Window.partitionBy("hub", "entity", "page"))
    marked = responses.withColumn("_first_ok", first_ok)
    return marked.groupBy("hub", "entity", "page").agg(
        F.max_by(F.when(ok, F.col("body")), F.when(ok, F.col("fetched_at"))).alias("body"),
        F.count_if(ok).alias("n_ok"),
        F.count_if(~ok & (F.col("_first_ok").isNull() | (F.col("fetched_at") < F.col("_first_ok")))).alias("n_failed_before"),
    )


def page_status(responses: DataFrame) -> DataFrame:
    """One row per (hub, entity) with status, first failing reason, page count and items."""
    allow_cols = responses.select("hub", "entity", "request_date", "page", "status_code", "fetched_at", "body")
    pages = _winning_pages(allow_cols)
    doc = F.try_parse_json("body")
    pages = pages.withColumn("_v", doc).select(
        "hub", "entity", "page", "n_ok", "n_failed_before",
        (F.col("n_ok") > 0).alias("has_ok"),
        (
            (F.col("n_ok") > 0)
            & (
                F.col("_v").isNull()
                | ~F.coalesce(F.schema_of_variant(F.try_variant_get("_v", "$.items", "variant")).startswith("ARRAY"), F.lit(False))
                | F.try_variant_get("_v", "$.total_pages", "int").isNull()
            )
        ).alias("bad"),
        F.try_variant_get("_v", "$.total_pages", "int").alias("total_pages"),
        F.size(F.try_variant_get("_v", "$.items", "array<variant>")).alias("n_items"),
    )
    first = pages.filter(F.col("page") == 1).select(
        "hub", "entity", F.when(~F.col("bad") & F.col("has_ok"), F.col("total_pages")).alias("pages")
    )
    joined = pages.join(first, ["hub", "entity"], "left")
    in_range = (F.col("page") >= 1) & (F.col("page") <= F.col("pages"))
    per_entity = joined.groupBy("hub", "entity").agg(
        F.first("pages", ignorenulls=True).alias("pages"),
        F.count_if(F.col("bad")).alias("n_bad"),
        F.count_if(F.col("n_failed_before") >= MAX_ATTEMPTS).alias("n_exhausted"),
        F.count_if(F.col("has_ok") & ~F.col("bad") & (F.col("page") > 1) & (F.col("total_pages") != F.col("pages"))).alias("n_changed"),
        F.count_if(in_range & F.col("has_ok")).alias("n_ok_pages"),
        F.coalesce(F.sum(F.when(in_range & F.col("has_ok"), F.col("n_items"))), F.lit(0)).alias("n_items"),
    )
    dates = allow_cols.groupBy("hub", "entity").agg(
        F.coalesce(F.min("request_date"), F.to_date(F.min("fetched_at"))).alias("extraction_date")
    )
    reason = (
        F.when(F.col("n_bad") > 0, "bad_page")
        .when(F.col("n_exhausted") > 0, "retries_exhausted")
        .when(F.col("n_changed") > 0, "page_count_changed")
        .when(F.col("pages").isNull() | (F.col("n_ok_pages") < F.col("pages")), "missing_page")
    )
    out = per_entity.join(dates, ["hub", "entity"])
    return out.select(
        "hub", "entity", "extraction_date",
        F.when(reason.isNull(), "SUCCESS").otherwise("FAILED").alias("status"),
        reason.alias("reason"),
        F.col("pages").cast("int").alias("pages"),
        F.when(reason.isNull(), F.col("n_items")).cast("bigint").alias("records"),
    )


def build_envelopes(responses: DataFrame, status: DataFrame, ingested_at: F.Column | None = None) -> DataFrame:
    """Envelopes (extraction_date, entity, hub, body) for every successful (hub, entity).

    Items keep page order and, within a page, the order sent. Item JSON is
    copied as text, so values are landed exactly as the feed sent them.
    """
    good = status.filter(F.col("status") == "SUCCESS").select("hub", "entity", "extraction_date", "pages")
    pages = _winning_pages(responses.select("hub", "entity", "page", "status_code", "fetched_at", "body"))
    pages = pages.join(good, ["hub", "entity"]).filter((F.col("page") >= 1) & (F.col("page") <= F.col("pages")))
    items_text = json_text(F.try_variant_get(parse_keeping_numbers("body"), "$.items", "variant"))
    # The items array without its brackets; empty pages contribute nothing.
    inner = F.regexp_replace(items_text, r"^\[|\]$", "")
    per_page = pages.select("hub", "entity", "extraction_date", "page", inner.alias("inner"),
                            F.size(F.try_variant_get(F.try_parse_json("body"), "$.items", "array<variant>")).alias("n"))
    grouped = per_page.groupBy("hub", "entity", "extraction_date").agg(
        F.array_sort(F.collect_list(F.struct("page", "inner", "n"))).alias("parts"),
    )
    records = F.concat_ws(",", F.transform(F.filter("parts", lambda p: p["n"] > 0), lambda p: p["inner"]))
    count = F.aggregate("parts", F.lit(0).cast("bigint"), lambda acc, p: acc + p["n"])
    day = F.date_format("extraction_date", "yyyy-MM-dd")
    return grouped.select(day.alias("extraction_date"), "entity", "hub", envelope_body(F.col("entity"), day, count, records, ingested_at).alias("body"))


class IngestError(RuntimeError):
    """At least one entity of the paged feed failed."""


def require_success(status: DataFrame) -> None:
    failed = status.filter(F.col("status") != "SUCCESS").count()
    if failed:
        raise IngestError(f"{failed} entities of the paged feed failed")


def ingest(responses: DataFrame, landing: LandingFolder) -> DataFrame:
    """Land the envelopes of every entity that can be read, replacing earlier ones; returns the report of all.

    Call :func:`require_success` on the report to end a run that lacks an entity.
    """
    status = page_status(responses)
    landing.land(build_envelopes(responses, status))
    return status


def ingest_api_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Per (hub, entity) outcome of reading the paged feed; successful ones are landed in a fresh folder."""
    from parcelflow.sources.tables import new_run_folder

    allow_repeated_json_keys(spark)
    responses = spark.read.parquet(f"{root.rstrip('/')}/api_responses.parquet")
    return ingest(responses, LandingFolder(spark, new_run_folder(spark, "landing")))
