"""Poll the form service and land its list responses, activity details and locations as input tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta
from threading import Event
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, posexplode, shiftleft, struct
from pyspark.sql.streaming import StreamingQuery

from fieldwright.functions.columns import coalesce_zero
from fieldwright.functions.times import parse_created_on, timestamp_ntz_lit
from fieldwright.operators.feed import (
    get_boundary_polls,
    explode_entries,
    get_listing_spans,
    parse_list_responses,
)
from fieldwright.operators.forms import get_first_payloads, parse_activities
from fieldwright.operators.keyed import semi_join, lookup, union_by_name, anti_join
from fieldwright.operators.narrowing import KeyFilter
from fieldwright.plans.fetching import build_payload_rows
from fieldwright.scratch import materialize
from fieldwright.session import register_pickle_by_value
from fieldwright.settings import LOOKBACK
from fieldwright.sources.changes import Change, Target, append_rows, replace_rows
from fieldwright.sources.polling import PollSchedule, stream_list_responses
from fieldwright.sources.responses import LiveResponses, ResponseSource
from fieldwright.sources.service import FAILURES_DDL, FormService
from fieldwright.sources.store import Store
from fieldwright.streaming.runner import (
    BatchStopped,
    Clock,
    QueryGroup,
    StreamJob,
    redirect_changes,
)
from fieldwright.streaming.staging import stage_listed_activities
from fieldwright.streaming.stamps import select_child_documents
from fieldwright.streaming.sync import (
    SyncBatch,
    partition_lookup_tables,
    stamp_late_children,
)
from fieldwright.tables import (
    DOCUMENTS,
    FEED,
    LIST_RESPONSES,
    LOCATIONS,
    PAYLOADS,
    POSITION_BITS,
    RESPONSE_CODEC,
    TIME,
    Table,
)

logger = logging.getLogger(__name__)

# One row per failed attempt. Login and list calls set `polled_at`; others set `subject` to the requested guid.
FAILED_ATTEMPTS = Table(
    "failed_attempts",
    key=(),
    looked_up_by=("noted_at",),
    columns={
        "noted_at": TIME,
        "polled_at": TIME,
        "subject": "string",
        "attempt": "int",
        "endpoint": "string",
        "http_status": "int",
        "body": "string",
    },
)

# The pages of the poll that halted polling. Empty while polling is running.
POLLING_HALT = Table(
    "polling_halt",
    key=(),
    columns={**LIST_RESPONSES.columns, "page": "int", "reason": "string"},
)
INCOMPLETE_LIST_REASON = "a page is no complete list"

# A landed response id packs the poll id into the high bits and the page number into this many low bits.
_PAGE_BITS = 20
_OPTIONAL_COLUMN_DEFAULTS = {
    "page": "0",
    "error": "string(NULL)",
    "failures": f"CAST(NULL AS {FAILURES_DDL})",
}


def start_landing(
    lists: DataFrame,
    job: StreamJob,
    source: ResponseSource,
    clock: Clock = datetime.now,
) -> StreamingQuery:
    """Land a stream of list responses, with the details and location of every new activity.

    Response ids must be positive and increase with each poll; a poll's pages share its id and are
    numbered by `page`. An activity's details land only once, no matter when it is listed again.

    Polling halts at the first poll with a page that is not a complete list, but the job keeps
    running. If a request fails permanently, the job fails. In both cases earlier polls have landed,
    and no later poll lands until that poll is redelivered, as `start_service_polling` does on restart.

    The target can serve as the input folder of every other job. In its feed, `created_on` and
    `location_guid` come from an activity's first payload, and `visible_at` is the time of the first
    poll that listed it, an upper bound on when it reached the service.
    """
    return _start(lists, job, source, clock, lambda poll_batch: [])


def start_live_sync(
    lists: DataFrame,
    job: StreamJob,
    source: ResponseSource,
    lookback: timedelta = LOOKBACK,
    erp: Target | None = None,
    clock: Clock = datetime.now,
    deliveries: DataFrame | None = None,
    **options: Any,
) -> QueryGroup:
    """Land each batch of polls as `start_landing` does, and sync it as `start_sync` does.

    Empty polls still advance the time used to expire reports. The `deliveries` stream has its own
    checkpoint, so it is fully consumed even while polling is halted.
    """

    def sync_polls(poll_batch: _PollBatch) -> Sequence[Change]:
        partition_lookup_tables(poll_batch.target, erp)
        # Child documents are processed in separate micro-batches.
        children = (
            None
            if deliveries is None
            else select_child_documents(DOCUMENTS.empty(lists.sparkSession))
        )
        sync_batch = SyncBatch.over(
            poll_batch.target,
            erp or poll_batch.target,
            poll_batch.now,
            feed=poll_batch.news,
            polls=poll_batch.times,
            guids=poll_batch.unseen,
            payloads=lambda guids: poll_batch.payloads,
            locations=poll_batch.locations,
            children=children,
            lookback=lookback,
            **options,
        )
        return redirect_changes(sync_batch.changes(), erp)

    def stamp_children(children: DataFrame, target: Store) -> Sequence[Change]:
        partition_lookup_tables(target, erp)
        return redirect_changes(
            stamp_late_children(children, erp or target, lookback), erp
        )

    queries = [_start(lists, job, source, clock, sync_polls)]
    if deliveries is not None:
        queries.append(
            job.beside("deliveries").start(
                select_child_documents(deliveries), stamp_children
            )
        )
    return QueryGroup(queries)


def start_live_staging(
    lists: DataFrame,
    job: StreamJob,
    source: ResponseSource,
    database: Target | None = None,
    clock: Clock = datetime.now,
) -> StreamingQuery:
    """Land each batch of polls as `start_landing` does, and stage it as `start_staging` does."""

    def stage_polls(poll_batch: _PollBatch) -> Sequence[Change]:
        read_matching = (database or poll_batch.target).read_matching
        changes, _ = stage_listed_activities(
            poll_batch.entries, poll_batch.payloads_of, read_matching
        )
        return redirect_changes(changes, database)

    return _start(lists, job, source, clock, stage_polls)


def start_service_polling(
    spark: SparkSession,
    service: FormService,
    schedule: PollSchedule,
    job: StreamJob,
    start: Callable[..., StreamingQuery | QueryGroup] = start_landing,
    source: ResponseSource | None = None,
    **options: Any,
) -> StreamingQuery | QueryGroup:
    """Poll the service, resuming after the last landed poll, and stream the responses into `start`."""
    lists = stream_list_responses(
        spark, service, schedule, after=get_last_landed_poll_id(job.open_target(spark))
    )
    return start(
        lists, job, source or LiveResponses(service, schedule.connections), **options
    )


def get_last_landed_poll_id(target: Store) -> int:
    return target.highest_id("response_id", LIST_RESPONSES) >> _PAGE_BITS


def skip_halted_poll(target: Store) -> None:
    """Skip the poll that halted polling, if any, so that the next run resumes after it.

    Its raw pages land without feed entries. The next poll overlaps nearly all of its window.
    """
    pages = target.read(POLLING_HALT)
    if not pages.isEmpty():
        target.commit(
            [_append_list_responses(pages), replace_rows(POLLING_HALT, pages.limit(0))]
        )


def _start(
    lists: DataFrame,
    job: StreamJob,
    source: ResponseSource,
    clock: Clock,
    get_extra_changes: Callable[[_PollBatch], Sequence[Change]],
) -> StreamingQuery:
    halt_event = Event()

    def land_batch(responses: DataFrame, target: Store) -> list[Change]:
        pages = responses.filter(col("response_id") > get_last_landed_poll_id(target))
        min_window_time = F.min(least("window_from", "window_to"))
        first_poll_id, since = pages.agg(F.min("response_id"), min_window_time).first()
        stored_halt = (
            target.has_written(POLLING_HALT)
            and target.read(POLLING_HALT).drop("body").first()
        )
        if first_poll_id is None or (
            stored_halt and first_poll_id > stored_halt.response_id
        ):
            return []
        poll_batch = _PollBatch(pages, since, source, target, clock())
        changes = [*poll_batch.changes(), *get_extra_changes(poll_batch)]
        if stored_halt or poll_batch.halt:
            changes.append(replace_rows(POLLING_HALT, poll_batch.halted_pages))
        if poll_batch.halt is None:
            return changes
        message = f"{poll_batch.halt.reason} in the poll of {poll_batch.halt.window_to}"
        if poll_batch.halt.reason != INCOMPLETE_LIST_REASON:
            raise BatchStopped(message, changes)
        logger.warning("Polling halts: %s", message)
        halt_event.set()
        return changes

    default_exprs = [
        f"{sql} AS {c}"
        for c, sql in _OPTIONAL_COLUMN_DEFAULTS.items()
        if c not in lists.columns
    ]
    lists_with_defaults = lists.selectExpr("*", *default_exprs)
    return job.start(
        lists_with_defaults,
        land_batch,
        paused=halt_event,
        is_paced=True,
        compression=RESPONSE_CODEC,
    )


class _PollBatch:
    """Fetches the details and locations for a batch of list responses whose windows start at `since`.

    `entries` holds the entries of the polls before any `halt`, and `times` holds the first and last
    of those polls. `unseen` filters for the activities missing from recently landed polls; `news`,
    `payloads` and `locations` hold their listings, payloads and locations.
    """

    def __init__(
        self,
        pages: DataFrame,
        since: datetime,
        source: ResponseSource,
        target: Store,
        now: datetime,
    ) -> None:
        self.target, self.now = target, now
        self.halt: Row | None = None
        self.halted_pages = POLLING_HALT.empty(target.spark)
        self._pages = self._tried = pages
        self.entries = _assign_entry_positions(pages)
        reason = expr(
            f"if(error IS NULL, '{INCOMPLETE_LIST_REASON}', 'a list call ' || error)"
        )
        self._stop_before(
            self.entries.filter("status = 'failed'").withColumn("reason", reason)
        )

        # Nearly all entries are repeats from the last lookback window, which is in the newest partitions.
        recent_activities = materialize(
            _summarize_listed_activities(target.read_from(FEED, "polled_at", since))
        )
        spans = self._spans(recent_activities)
        self.unseen = unseen_filter = KeyFilter(
            spans.filter("is_recent IS NULL").select("guid")
        )

        landed_rows = _read_landed_rows(target, PAYLOADS, unseen_filter)
        keys_to_fetch = anti_join(unseen_filter.keys, landed_rows.select("guid"))
        self._details = materialize(
            source.activity_details(keys_to_fetch), compression=RESPONSE_CODEC
        )
        self._fetches = PAYLOADS.conform(build_payload_rows(self._details, target, now))
        self.payloads = landed_rows.union(self._fetches)

        created_on = parse_created_on("created_on_text").alias("created_on")
        parsed = parse_activities(self.payloads)
        forms = get_first_payloads(
            parsed.select("guid", "fetch_id", "location_guid", created_on)
        )
        forms = materialize(forms.drop("fetch_id"))
        location_filter = unseen_filter.leading_to(forms.select("location_guid"))
        landed_rows = _read_landed_rows(target, LOCATIONS, location_filter)
        keys_to_fetch = anti_join(
            location_filter.keys, landed_rows.select("location_guid")
        )
        self._sites = materialize(source.locations(keys_to_fetch))
        self.locations = landed_rows.union(
            LOCATIONS.conform(self._sites.filter("found"))
        )

        has_error = col("error").isNotNull()
        location_failures = semi_join(
            forms, self._sites.filter(has_error).select("location_guid")
        )
        failed_guids = (
            self._details.filter(has_error)
            .select("guid")
            .union(location_failures.select("guid"))
        )
        reason = lit("a detail or location call failed")
        if not failed_guids.isEmpty():
            self._stop_before(
                semi_join(self.entries, failed_guids).withColumn("reason", reason)
            )
            spans = self._spans(recent_activities)

        self.times = get_boundary_polls(spans)
        listings = self.entries.filter("status = 'entry'").selectExpr(
            f"shiftleft(response_id, {POSITION_BITS}) + position AS seq",
            "window_to AS polled_at",
            "guid",
            "consecutive",
        )
        self.news = lookup(
            listings.dropna(subset="guid"), recent_activities, ["guid"], "left_anti"
        )
        older_listings = _read_landed_rows(target, FEED, unseen_filter)
        first_seen = spans.selectExpr("guid", "first_poll AS visible_at")
        summaries = _summarize_listed_activities(
            union_by_name([recent_activities, older_listings, first_seen, forms])
        )
        self._feed = lookup(listings, summaries.hint("shuffle_hash"), ["guid"])

    def payloads_of(self, guids: KeyFilter) -> DataFrame:
        return _read_landed_rows(self.target, PAYLOADS, guids).union(self._fetches)

    def changes(self) -> list[Change]:
        """Return the changes that land the polls and record any failed request attempts."""
        calls = [
            self._tried.selectExpr("window_to AS polled_at", "failures"),
            self._details.selectExpr("guid AS subject", "failures"),
            self._sites.selectExpr("location_guid AS subject", "failures"),
        ]
        attempts = union_by_name(calls).select(
            "*", posexplode("failures").alias("at", "failure")
        )
        attempts = attempts.selectExpr(
            "polled_at", "subject", "at + 1 AS attempt", "failure.*"
        )
        return [
            _append_list_responses(self._pages),
            append_rows(FEED, self._feed),
            append_rows(PAYLOADS, self._fetches),
            append_rows(LOCATIONS, self._sites.filter("found")),
            append_rows(
                FAILED_ATTEMPTS,
                attempts.withColumn("noted_at", timestamp_ntz_lit(self.now)),
            ),
        ]

    def _spans(self, recent_activities: DataFrame) -> DataFrame:
        """Aggregate the entries to one row per guid, for steps that do not need individual listings."""
        spans = get_listing_spans(
            self.entries.selectExpr("guid", "window_to AS polled_at")
        )
        recent_flags = recent_activities.selectExpr("guid", "true AS is_recent")
        return materialize(spans.join(recent_flags, "guid", "left"))

    def _stop_before(self, failed_entries: DataFrame) -> None:
        """Exclude all pages of the first poll with a failed entry, and all later polls."""
        (first_failure,) = failed_entries.agg(
            F.min(struct("response_id", "window_to", "reason"))
        ).first()
        if first_failure is None:
            return
        poll_id, self.halt = col("response_id"), first_failure
        failed_poll_pages = self._pages.filter(poll_id == first_failure.response_id)
        self.halted_pages = failed_poll_pages.withColumn(
            "reason", lit(first_failure.reason)
        )
        self._tried = self._pages.filter(poll_id <= first_failure.response_id)
        self._pages = self._pages.filter(poll_id < first_failure.response_id)
        self.entries = self.entries.filter(poll_id < first_failure.response_id)


def _append_list_responses(pages: DataFrame) -> Change:
    page_id = shiftleft("response_id", _PAGE_BITS) + col("page")
    return append_rows(LIST_RESPONSES, pages.withColumn("response_id", page_id))


def _read_landed_rows(target: Store, table: Table, key_filter: KeyFilter) -> DataFrame:
    """Read the landed rows matching `key_filter`, discarding nearly all others before any shuffle."""
    if key_filter.is_short:
        return target.read_matching(table, key_filter.column, key_filter)
    return materialize(key_filter.select(key_filter.sift(target.read_or_empty(table))))


def _assign_entry_positions(pages: DataFrame) -> DataFrame:
    """Explode pages into entries, numbering `position` continuously across the pages of each poll.

    Each task numbers the entries within its own runs of consecutive pages. Only the per-run totals
    are shuffled, to compute the starting offset of each run that continues a poll.
    """
    sized_pages = parse_list_responses(pages).selectExpr(
        *("response_id", "window_from", "window_to", "error", "entries"),
        "coalesce(page, -1) AS page",
        "coalesce(array_size(entries), 0) AS size",
    )
    register_pickle_by_value()
    with_offsets = sized_pages.mapInArrow(
        _add_run_offsets, f"{sized_pages.schema.toDDL()}, run bigint, before bigint"
    )
    entries = explode_entries(with_offsets, "error", "run", "before")
    entries = entries.withColumn("position", col("before") + col("position")).drop(
        "before"
    )
    entries = materialize(entries, compression=RESPONSE_CODEC)

    run_key = ["response_id", "run"]
    run_totals = entries.groupBy(*run_key).agg(F.max("position").alias("total"))
    offset = F.sum("total").over(
        Window.partitionBy("response_id").orderBy("run")
    ) - col("total")
    run_offsets = materialize(
        run_totals.select(*run_key, offset.alias("before")).filter("before > 0")
    )
    position = coalesce_zero("before") + col("position")
    return (
        lookup(entries, run_offsets, run_key)
        .withColumn("position", position)
        .drop("run", "before")
    )


def _add_run_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add `run` (the first page of each page's run) and `before` (the run's entry count before the page)."""
    for batch in batches:
        poll_ids, page_numbers, sizes = (
            batch[name].to_numpy() for name in ("response_id", "page", "size")
        )
        is_run_start = np.ones(len(batch), bool)
        is_run_start[1:] = (np.diff(poll_ids) != 0) | (np.diff(page_numbers) != 1)
        run_start_idx = np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
        offsets = np.cumsum(sizes, dtype=np.int64) - sizes
        batch = batch.append_column(
            "run", pa.array(page_numbers[run_start_idx], pa.int64())
        )
        yield batch.append_column("before", pa.array(offsets - offsets[run_start_idx]))


def _summarize_listed_activities(listings: DataFrame) -> DataFrame:
    """Return one row per activity with its location, creation time and first listing time."""
    summary_columns = ("location_guid", "created_on", "visible_at")
    return listings.groupBy("guid").agg(
        *(F.min(column).alias(column) for column in summary_columns)
    )
