"""Streaming job that tracks how long usage reports wait for their requisition."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from fieldwright.operators import usage
from fieldwright.operators.feed import drop_loaded_activities
from fieldwright.operators.forms import (
    join_payloads,
    validate_locations,
    validate_payloads,
    get_first_payloads,
)
from fieldwright.operators.keyed import first_per_key, lookup, union_by_name
from fieldwright.operators.narrowing import KeyFilter
from fieldwright.scratch import materialize
from fieldwright.settings import LOOKBACK, REQUISITION, USAGE
from fieldwright.sources.changes import Change, append_rows, delete_rows, replace_rows
from fieldwright.sources.store import Store
from fieldwright.streaming.dedup import dedup_stream, get_emitted_guids_table
from fieldwright.streaming.runner import StreamJob
from fieldwright.tables import DOCUMENTS, FORMS, LOCATIONS, PAYLOADS, TIME, Table

_REPORT_COLUMNS = {
    "guid": "string",
    "seq": "bigint",
    "parent_folio": "string",
    "arrived_at": TIME,
}
_WAIT_COLUMNS = _REPORT_COLUMNS | {"status": "string", "matched_at": TIME}
# `arrived_at` is immutable. Including it in the key lets a batch skip old deletes as well.
_WAIT_KEY = ("guid", "arrived_at")
REPORT_WAITS = Table(
    "report_waits", key=_WAIT_KEY, looked_up_by=_WAIT_KEY, columns=_WAIT_COLUMNS
)
EXPIRED_REPORTS = Table("expired_reports", key=("guid",), columns=_WAIT_COLUMNS)

REQUISITION_ARRIVALS = Table(
    "requisition_arrivals",
    key=("parent_seq",),
    looked_up_by=("parent_folio",),
    columns={
        "parent_folio": "string",
        "parent_seq": "bigint",
        "parent_arrived_at": TIME,
    },
)

FEED_CLOCK = Table("feed_clock", key=(), columns={"last_polled_at": TIME})


def start_report_waits(
    feed: DataFrame, job: StreamJob, lookback: timedelta = LOOKBACK
) -> StreamingQuery:
    """Track each report as ready, retried, pending or expired, based on when its parent arrives.

    Uses event time (the feed's latest poll), so a replay gives the same result as a live run.
    """
    listings_df = feed.selectExpr(
        "guid", "seq", "polled_at AS arrived_at", "consecutive"
    )
    process_batch = partial(_process_wait_batch, lookback=lookback)
    polls = feed.select("polled_at")
    emitted_table = get_emitted_guids_table(REPORT_WAITS)
    return dedup_stream(
        listings_df, job, emitted_table, process_batch, time="arrived_at", polls=polls
    )


def _process_wait_batch(
    firsts: DataFrame, target: Store, polls: DataFrame, lookback: timedelta
) -> list[Change]:
    timestamp_dfs = [
        firsts.select("arrived_at"),
        polls,
        target.read(FEED_CLOCK).toDF("before"),
    ]
    clock_df = union_by_name(timestamp_dfs).selectExpr(
        "min(arrived_at)",
        "max(before)",
        "max(greatest(polled_at, before)) AS last_polled_at",
    )
    first_arrival, previous_poll, now = clock_df.first()
    if now is None:
        return []

    valid_df = _get_valid_activities(firsts, target)
    new_arrivals_df = valid_df.filter(col("kind") == REQUISITION).selectExpr(
        "consecutive AS parent_folio",
        "seq AS parent_seq",
        "arrived_at AS parent_arrived_at",
    )
    # The previous batch already expired every pending report older than its lookback window.
    start = first_arrival or now
    recent_df = target.read_from(
        REPORT_WAITS, "arrived_at", min(start, previous_poll or start) - lookback
    )
    retry_df = usage.get_reports_to_retry(recent_df, start, lookback)
    reports_df = (
        valid_df.filter(col("kind") == USAGE)
        .select(*_REPORT_COLUMNS)
        .union(retry_df.select(*_REPORT_COLUMNS))
    )

    folio_filter = KeyFilter(reports_df.select("parent_folio"))
    documents_df = target.read_matching(DOCUMENTS, "folio", folio_filter)
    prior_arrivals_df = target.read_matching(
        REQUISITION_ARRIVALS, "parent_folio", folio_filter
    )
    waits_df = materialize(
        _compute_wait_statuses(
            reports_df,
            documents_df,
            prior_arrivals_df.union(new_arrivals_df),
            now,
            lookback,
        )
    )
    return [
        replace_rows(FEED_CLOCK, clock_df),
        append_rows(REQUISITION_ARRIVALS, new_arrivals_df),
        delete_rows(REPORT_WAITS, retry_df),
        append_rows(REPORT_WAITS, waits_df),
        delete_rows(EXPIRED_REPORTS, retry_df),
        append_rows(EXPIRED_REPORTS, waits_df.filter("status = 'expired'")),
    ]


def _get_valid_activities(listings_df: DataFrame, target: Store) -> DataFrame:
    guid_filter = KeyFilter(listings_df.select("guid"))
    documents_df = target.read_matching(DOCUMENTS, "activity_guid", guid_filter)
    new_listings_df = drop_loaded_activities(listings_df, documents_df)
    payloads_df = get_first_payloads(
        target.read_matching(PAYLOADS, "guid", guid_filter)
    )
    activities_df = materialize(
        validate_payloads(
            join_payloads(new_listings_df, payloads_df), target.read(FORMS)
        ).select(*_REPORT_COLUMNS, "kind", "consecutive", "location_guid", "reason")
    )
    location_filter = guid_filter.leading_to(activities_df.select("location_guid"))
    validated_df = validate_locations(
        activities_df, target.read_matching(LOCATIONS, "location_guid", location_filter)
    )
    return materialize(validated_df.filter("status = 'valid'"))


def _compute_wait_statuses(
    reports_df: DataFrame,
    documents_df: DataFrame,
    requisitions_df: DataFrame,
    now: datetime,
    lookback: timedelta,
) -> DataFrame:
    parents_df = first_per_key(requisitions_df, ["parent_folio"], "parent_seq")
    is_ready = col("document_id").isNotNull() | (col("parent_seq") < col("seq"))
    is_retried = usage.is_parent_within_lookback(lookback)
    status = when(is_ready, "ready").when(is_retried, "retried")
    matched_at = when(is_ready, col("arrived_at")).when(
        is_retried, col("parent_arrived_at")
    )
    return lookup(
        usage.lookup_parent(reports_df, documents_df), parents_df, ["parent_folio"]
    ).select(
        *_REPORT_COLUMNS,
        status.otherwise(usage.pending_or_expired_status(now, lookback)).alias(
            "status"
        ),
        matched_at.alias("matched_at"),
    )
