"""Fetch activity details and locations from the form service, once per key, and store the responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    expr,
    monotonically_increasing_id,
    octet_length,
    when,
)

from fieldwright.functions.payloads import location_cost_center
from fieldwright.functions.times import parse_created_on, timestamp_ntz_lit
from fieldwright.operators.feed import (
    drop_loaded_activities,
    explode_entries,
    first_listings,
    parse_list_responses,
)
from fieldwright.operators.forms import (
    join_payloads,
    extract_slots,
    parse_first_payloads,
    get_first_payloads,
    parse_activities,
)
from fieldwright.operators.keyed import last_per_key, anti_join
from fieldwright.operators.narrowing import prune_by_keys
from fieldwright.scratch import materialize, scratch_scope
from fieldwright.sources.changes import append_rows, replace_rows, upsert_rows
from fieldwright.sources.responses import ResponseSource
from fieldwright.sources.store import Store
from fieldwright.tables import LIST_RESPONSES, PAYLOADS, TIME, Table

FAILED_LISTS = Table(
    "failed_list_responses", LIST_RESPONSES.key, LIST_RESPONSES.columns
)

COST_CENTERS = Table(
    "cost_centers",
    key=("location_guid",),
    columns={
        "location_guid": "string",
        "activities": "bigint",
        "status": "string",
        "cost_center": "string",
    },
)

CURRENT_ACTIVITIES = Table(
    "current_activities",
    key=("guid",),
    columns={
        "guid": "string",
        "fetch_id": "bigint",
        "fetched_at": TIME,
        "form_guid": "string",
        "area": "string",
        "service_type": "string",
        "payload": "string",
    },
)


def extract_list_entries(responses: DataFrame, target: Store) -> DataFrame:
    """Return the entries of list responses, quarantining failed responses with their window and body."""
    failed_body = expr("if(entries IS NULL, body, NULL)")
    parsed = materialize(
        parse_list_responses(responses).withColumn("body", failed_body)
    )
    target.commit([upsert_rows(FAILED_LISTS, parsed.filter(col("entries").isNull()))])
    return explode_entries(parsed)


def fetch_missing_details(
    guids: DataFrame, source: ResponseSource, stored_payloads: DataFrame
) -> DataFrame:
    """Fetch details once for each of the distinct guids missing from `stored_payloads`.

    Requests are non-deterministic, so the responses are materialized before anything reads them.
    """
    fetched_guids = prune_by_keys(stored_payloads.select("guid"), guids)
    return materialize(source.activity_details(anti_join(guids, fetched_guids)))


def build_payload_rows(
    responses: DataFrame, landing: Store, now: datetime
) -> DataFrame:
    """Convert successful responses to payload rows, with non-consecutive ids above the stored maximum."""
    max_id = landing.highest_id("fetch_id", PAYLOADS)
    return responses.filter("found").withColumns(
        {
            "fetch_id": monotonically_increasing_id() + (max_id + 1),
            "fetched_at": timestamp_ntz_lit(now),
        }
    )


def fetch_unloaded_activities(
    feed: DataFrame,
    documents: DataFrame,
    source: ResponseSource,
    landing: Store,
    now: datetime,
) -> DataFrame:
    """Fetch and store details of listed activities missing from the ERP, and summarize each response.

    Requests with status `failed` are not stored, so the next run retries them.
    """
    unloaded = materialize(
        drop_loaded_activities(first_listings(feed, "consecutive"), documents)
    )
    guids = unloaded.select("guid")
    responses = fetch_missing_details(guids, source, landing.read_or_empty(PAYLOADS))
    landing.commit([append_rows(PAYLOADS, build_payload_rows(responses, landing, now))])

    failures = responses.filter(col("error").isNotNull()).select("guid", "error")
    requested = unloaded.join(failures, "guid", "left")
    status = (
        when(col("error").isNotNull(), "failed")
        .when(col("fetch_id").isNull(), "not_found")
        .when(col("readable"), "ok")
        .otherwise("unreadable")
    )
    stored_payloads = get_first_payloads(prune_by_keys(landing.read(PAYLOADS), guids))
    return parse_activities(join_payloads(requested, stored_payloads)).select(
        "guid",
        "seq",
        "consecutive",
        status.alias("status"),
        octet_length("payload").alias("payload_bytes"),
        "form_guid",
        array_size("answers").alias("slot_count"),
        parse_created_on("created_on_text").alias("created_on"),
    )


def refresh_cost_centers(
    payloads: DataFrame, source: ResponseSource, target: Store
) -> None:
    """Fetch each location referenced by the forms once, and store its cost center."""
    with scratch_scope(target.spark):
        locations = materialize(
            parse_first_payloads(payloads)
            .filter(col("location_guid").isNotNull())
            .groupBy("location_guid")
            .agg(count("*").alias("activities"))
        )
        responses = source.locations(locations.select("location_guid"))
        lookup_results = responses.filter("found OR error IS NOT NULL").select(
            "location_guid",
            col("error").isNull().alias("answered"),
            location_cost_center("payload").alias("cost_center"),
        )
        status = (
            when(col("answered").isNull(), "unknown")
            .when(~col("answered"), "failed")
            .when(col("cost_center").isNull(), "unreadable")
            .otherwise("ok")
        )
        cost_centers = locations.join(
            lookup_results, "location_guid", "left"
        ).withColumn("status", status)
        target.commit([replace_rows(COST_CENTERS, cost_centers)])


def merge_current_activities(fetches: DataFrame, target: Store) -> None:
    """Upsert the latest parseable version of each activity from a batch of fetches.

    Only a higher `fetch_id` replaces a stored version, so batches can be replayed or arrive out of order.
    """
    parsed = parse_activities(fetches).filter("answers IS NOT NULL")
    versions = CURRENT_ACTIVITIES.conform(
        extract_slots(parsed, {"area": 2, "service_type": 4})
    )
    with scratch_scope(target.spark):
        stored_ids = target.read(CURRENT_ACTIVITIES).selectExpr(
            "guid", "fetch_id AS stored_id"
        )
        newer_versions = (
            last_per_key(versions, ["guid"], "fetch_id")
            .join(prune_by_keys(stored_ids, fetches.select("guid")), "guid", "left")
            .filter("stored_id IS NULL OR stored_id < fetch_id")
        )
        target.commit([upsert_rows(CURRENT_ACTIVITIES, newer_versions)])
