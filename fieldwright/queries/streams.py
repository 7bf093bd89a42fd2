"""Replay stored history through the streaming jobs, stopping and resuming between batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldwright.functions.times import to_epoch_seconds
from fieldwright.operators.keyed import semi_join
from fieldwright.plans.staging import STAGING
from fieldwright.queries.sync import get_synced_items
from fieldwright.queries.trial import PROCESSING_TIME
from fieldwright.sources.store import Store
from fieldwright.streaming import feed, payloads, staging, stamps, usage, waits
from fieldwright.streaming.runner import ReplaySource, replay
from fieldwright.streaming.sync import start_sync
from fieldwright.tables import DOCUMENTS, FEED, LIST_RESPONSES, PAYLOADS, Table


def sync_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming sync over the feed, and return the final state of all items."""
    listings = _feed(spark, data_dir, "consecutive")
    start_job = partial(start_sync, clock=lambda: PROCESSING_TIME)
    return get_synced_items(replay(start_job, data_dir, listings))


def stage_activities_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage activities from tumbling-window list responses, and return the staging table."""
    responses = _get_table_history(spark, data_dir, LIST_RESPONSES)
    return replay(staging.start_staging, data_dir, responses).read(STAGING)


def stream_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window of the staging poller, flagged if all of its responses failed."""
    responses = _get_table_history(spark, data_dir, LIST_RESPONSES)
    return replay(staging.start_window_coverage, data_dir, responses).read(
        staging.WINDOW_COVERAGE
    )


def stream_first_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, emitting each activity's first listing exactly once."""
    listings = _feed(spark, data_dir, "consecutive", "created_on")
    return replay(feed.start_first_listings, data_dir, listings).read(
        feed.FIRST_LISTINGS
    )


def stream_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the activities in each sliding poll window, and those visible to a poll at its end."""
    listings = _feed(spark, data_dir, "created_on", "visible_at")
    return replay(feed.start_window_counts, data_dir, listings).read(feed.WINDOW_COUNTS)


def stream_late_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each activity as late, on time or unknown relative to the lookback window."""
    listings = _feed(spark, data_dir, "created_on", "visible_at")
    target = replay(feed.start_late_split, data_dir, listings)
    return target.read(feed.LATE_ACTIVITIES).union(
        target.read(feed.NON_LATE_ACTIVITIES)
    )


def stream_listing_fetch_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each listed activity to its first on-time fetch, or flag it as overdue."""
    listings = _feed(spark, data_dir)
    fetches = _get_table_history(spark, data_dir, PAYLOADS, *feed.FETCH_TIMES.columns)
    return replay(feed.start_fetch_matching, data_dir, listings, fetches).read(
        feed.FETCH_MATCHES
    )


def stream_site_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the forms filled in at each site into visits."""
    listings = _feed(spark, data_dir, "location_guid", "created_on")
    return replay(feed.start_site_visits, data_dir, listings).read(feed.SITE_VISITS)


def stream_pending_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify usage reports as ready, retried, pending or expired by parent arrival time."""
    listings = _feed(spark, data_dir, "consecutive")
    return (
        replay(waits.start_report_waits, data_dir, listings)
        .read(waits.REPORT_WAITS)
        .drop("seq")
    )


def stream_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each child of a reported document, with the report that stamped it and when."""
    listings = _feed(spark, data_dir)
    documents = get_document_history(spark, data_dir)
    target = replay(stamps.start_delivery_stamps, data_dir, listings, documents)
    parents = target.read(stamps.STAMPING_REPORTS).select("source_document_id")
    children = semi_join(target.read(stamps.CHILD_STAMPS), parents)
    return children.drop("created_on", "activity_guid")


def stream_current_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the used quantities from the latest report for each folio."""
    listings = _feed(spark, data_dir)
    return replay(usage.start_current_usage, data_dir, listings).read(
        usage.CURRENT_USAGE
    )


def stream_emergency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per emergency requisition, escalating on a cost centre's third in a day."""
    target = replay(
        payloads.start_emergency_alerts, data_dir, _get_payload_history(spark, data_dir)
    )
    return target.read(payloads.EMERGENCY_ALERTS).drop("fetch_id")


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent product names in incoming forms, in one pass with bounded state."""
    target = replay(
        payloads.start_frequent_products,
        data_dir,
        _get_payload_history(spark, data_dir),
    )
    return target.read(payloads.FREQUENT_PRODUCTS)


def get_document_history(spark: SparkSession, data_dir: str) -> ReplaySource:
    """Return a replay source of the ERP documents, ordered by creation time."""
    columns = ("document_id", "source_document_id", "created_on", "activity_guid")
    documents = Store(spark, data_dir).read(DOCUMENTS).select(*columns)
    return ReplaySource(documents, to_epoch_seconds("created_on"))


def _get_table_history(
    spark: SparkSession, data_dir: str, table: Table, *columns: str
) -> ReplaySource:
    """Return a replay source of a table, or the given columns of it, ordered by its key."""
    (key,) = table.key
    return ReplaySource(
        Store(spark, data_dir).read(table).select(*(columns or table.columns)), key
    )


def _get_payload_history(spark: SparkSession, data_dir: str) -> ReplaySource:
    """Return a payload replay source, repartitioned because parsing runs one task per file."""
    return ReplaySource(
        Store(spark, data_dir).read(PAYLOADS).repartition("fetch_id"), "fetch_id"
    )


def _feed(spark: SparkSession, data_dir: str, *columns: str) -> ReplaySource:
    return _get_table_history(
        spark, data_dir, FEED, "seq", "guid", "polled_at", *columns
    )
