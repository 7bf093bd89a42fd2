"""Recover from an outage by querying the service for a past range and loading what is missing."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftleft

from fieldwright.functions.times import EPOCH, HOUR, to_epoch_seconds, in_range
from fieldwright.operators.feed import (
    explode_entries,
    first_listings,
    parse_list_responses,
)
from fieldwright.operators.keyed import anti_join
from fieldwright.operators.narrowing import KeyFilter
from fieldwright.operators.ordered import assign_ids
from fieldwright.plans.staging import append_new_rows
from fieldwright.plans.sync import SyncRun
from fieldwright.scratch import materialize, scratch_scope
from fieldwright.sources.changes import Change, Target, append_rows, delete_rows
from fieldwright.sources.polling import PollSchedule, read_list_responses
from fieldwright.sources.responses import LiveResponses, ResponseSource
from fieldwright.sources.service import FormService, ServiceError
from fieldwright.sources.store import Store
from fieldwright.tables import POSITION_BITS, TIME, Table

# The first list entry of each activity seen by a backfill.
BACKFILLED = Table(
    "backfilled_activities",
    key=("guid",),
    columns={"guid": "string", "window_from": TIME, "consecutive": "string"},
)

# Windows with a failed response on their most recent backfill attempt.
FAILED_WINDOWS = Table(
    "failed_windows",
    key=("window_from", "window_to"),
    columns={"window_from": TIME, "window_to": TIME},
)


def backfill(
    service: FormService,
    target: Store,
    start: datetime,
    end: datetime,
    now: datetime,
    request_length: timedelta = HOUR,
    zone: str = "UTC",
    source: ResponseSource | None = None,
    erp: Target | None = None,
    **options: Any,
) -> None:
    """Sync the activities listed in [`start`, `end`) into `erp`, which defaults to `target`.

    The range is requested in windows of `request_length`, which does not affect results. Details
    are fetched, from `source` if given, only for activities missing from the ERP and the ledger.
    A failed list request is recorded in `FAILED_WINDOWS` and the run continues, but a failed detail
    or site request aborts the run before any change is made. `options` are fields of `SyncRun`.

    Arrival order is derived from the time in the service's `zone`, on the same scale as the live
    poller, so a backfilled report never overwrites a later one applied by the live sync.
    """
    source = source or LiveResponses(service)
    erp = erp or target
    schedule = PollSchedule(
        EPOCH, period=request_length, lookback=request_length, zone=zone
    )
    range_filter = in_range("window_from", start, end)
    with scratch_scope(target.spark):
        responses_df = materialize(
            parse_list_responses(
                read_list_responses(target.spark, service, schedule).filter(
                    range_filter
                )
            )
        )
        feed = _build_feed(responses_df, start, schedule.second_of(start))
        options["payloads"] = partial(_fetch_payloads, source.activity_details)
        options["locations"] = partial(_fetch_payloads, source.locations)
        changes = SyncRun.over(target, erp, now, feed=feed, **options).changes()

        failed_df = FAILED_WINDOWS.conform(
            responses_df.filter("entries IS NULL")
        ).distinct()
        previously_failed_df = materialize(
            erp.read(FAILED_WINDOWS).filter(range_filter)
        )
        bookkeeping_changes: list[Change] = [
            append_new_rows(
                erp, BACKFILLED, first_listings(feed, "window_from", "consecutive")
            ),
            append_rows(FAILED_WINDOWS, anti_join(failed_df, previously_failed_df)),
            delete_rows(FAILED_WINDOWS, anti_join(previously_failed_df, failed_df)),
        ]
        if changes or not all(change.rows.isEmpty() for change in bookkeeping_changes):
            erp.commit([*changes, *bookkeeping_changes])


def _build_feed(
    responses_df: DataFrame, start: datetime, start_second: int
) -> DataFrame:
    entries_df = explode_entries(responses_df, "page").filter(col("guid").isNotNull())
    ranked_df = assign_ids(
        entries_df, ["window_from", "response_id", "page", "position"], "rank"
    )
    poll_second = (
        to_epoch_seconds("window_from")
        + start_second
        - int((start - EPOCH).total_seconds())
    )
    seq = shiftleft(poll_second, POSITION_BITS) + col("rank")
    return ranked_df.withColumns({"seq": seq, "polled_at": col("window_to")})


def _fetch_payloads(
    request_each: Callable[[DataFrame], DataFrame], keys: KeyFilter
) -> DataFrame:
    responses_df = materialize(request_each(keys.keys))
    if failed_row := responses_df.filter(col("error").isNotNull()).first():
        raise ServiceError(f"the call for {failed_row[0]} {failed_row.error}")
    return responses_df.filter("found").selectExpr(
        keys.column, "payload", "0L AS fetch_id"
    )
