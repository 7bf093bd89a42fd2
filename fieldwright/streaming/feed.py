"""Streaming views of the feed: first listings, poll windows, late uploads, fetches and visits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery

from fieldwright.functions.times import (
    MILLISECOND,
    format_duration,
    interval_lit,
    timestamp_ntz_lit,
    whole_units_between,
)
from fieldwright.operators.feed import classify_lateness
from fieldwright.operators.keyed import add_to_totals, lookup
from fieldwright.operators.narrowing import KeyFilter
from fieldwright.operators.windows import merge_sessions
from fieldwright.settings import LOOKBACK, POLL_PERIOD
from fieldwright.sources.changes import Change, append_rows, delete_rows, upsert_rows
from fieldwright.sources.store import Store
from fieldwright.streaming.dedup import dedup_stream, get_emitted_guids_table
from fieldwright.streaming.runner import StreamJob
from fieldwright.tables import TIME, Table

VISIT_GAP = timedelta(minutes=30)

FIRST_LISTINGS = Table(
    "first_listings",
    key=("guid",),
    columns={
        "guid": "string",
        "seq": "bigint",
        "polled_at": TIME,
        "consecutive": "string",
        "created_on": TIME,
    },
)

WINDOW_COUNTS = Table(
    "poll_window_counts",
    key=("window_start", "window_end"),
    looked_up_by=("window_end",),
    columns={
        "window_start": TIME,
        "window_end": TIME,
        "activities": "bigint",
        "visible": "bigint",
    },
)

_LATENESS_COLUMNS = {
    "guid": "string",
    "first_tick": TIME,
    "status": "string",
    "late_by_ms": "bigint",
}
LATE_ACTIVITIES = Table("late_activities", key=("guid",), columns=_LATENESS_COLUMNS)
NON_LATE_ACTIVITIES = Table(
    "activities_not_late", key=("guid",), columns=_LATENESS_COLUMNS
)

FETCH_TIMES = Table(
    "fetch_times",
    key=("fetch_id",),
    looked_up_by=("guid",),
    columns={"guid": "string", "fetch_id": "bigint", "fetched_at": TIME},
)

FETCH_MATCHES = Table(
    "fetch_matches",
    key=("guid",),
    columns={
        "guid": "string",
        "listed_at": TIME,
        "fetches": "bigint",
        "fetch_id": "bigint",
        "delay_ms": "bigint",
        "overdue": "boolean",
    },
)

SITE_VISITS = Table(
    "site_visits",
    key=("location_guid", "visit_start"),
    columns={
        "location_guid": "string",
        "visit_start": TIME,
        "visit_end": TIME,
        "activities": "bigint",
    },
)


def start_first_listings(feed: DataFrame, job: StreamJob) -> StreamingQuery:
    """Append each activity's first listing once, dropping duplicates from overlapping polls."""
    return dedup_stream(
        _select_listings(feed, "consecutive", "created_on"), job, FIRST_LISTINGS
    )


def start_window_counts(
    feed: DataFrame,
    job: StreamJob,
    period: timedelta = POLL_PERIOD,
    lookback: timedelta = LOOKBACK,
) -> StreamingQuery:
    """Count the activities created in each poll window, and those uploaded by its end.

    Counts are stored in the target, so an activity updates its windows however late it is listed.
    """

    def count_batch(batch_df: DataFrame, target: Store) -> list[Change]:
        min_created_on = batch_df.agg(F.min("created_on")).first()[0]
        if min_created_on is None:
            return []
        window = F.window(
            "created_on", format_duration(lookback), format_duration(period)
        )
        counts_df = (
            batch_df.select(window.alias("poll"), "visible_at")
            .selectExpr(
                "poll.start AS window_start", "poll.end AS window_end", "visible_at"
            )
            .groupBy(*WINDOW_COUNTS.key)
            .agg(
                count("*").alias("activities"),
                count_if(col("visible_at") <= col("window_end")).alias("visible"),
            )
        )
        existing_df = target.read_from(WINDOW_COUNTS, "window_end", min_created_on)
        totals_df = add_to_totals(counts_df, existing_df, WINDOW_COUNTS.key)
        return [upsert_rows(WINDOW_COUNTS, totals_df)]

    listings_df = _select_listings(feed, "created_on", "visible_at")
    return dedup_stream(
        listings_df, job, get_emitted_guids_table(WINDOW_COUNTS), count_batch
    )


def start_late_split(
    feed: DataFrame,
    job: StreamJob,
    period: timedelta = POLL_PERIOD,
    lookback: timedelta = LOOKBACK,
) -> StreamingQuery:
    """Route activities uploaded too late for any poll's lookback to a separate table."""

    def split_batch(batch_df: DataFrame, _: Store) -> list[Change]:
        classified_df = classify_lateness(batch_df, period, lookback)
        return [
            append_rows(LATE_ACTIVITIES, classified_df.filter("status = 'late'")),
            append_rows(NON_LATE_ACTIVITIES, classified_df.filter("status != 'late'")),
        ]

    listings_df = _select_listings(feed, "created_on", "visible_at")
    return dedup_stream(
        listings_df, job, get_emitted_guids_table(LATE_ACTIVITIES), split_batch
    )


def start_fetch_matching(
    feed: DataFrame, payloads: DataFrame, job: StreamJob, lookback: timedelta = LOOKBACK
) -> StreamingQuery:
    """Match first listings with the fetches that follow within the lookback.

    Either stream may run ahead of the other by any amount: a listing is overdue until a matching
    fetch arrives, and is re-evaluated whenever its guid is fetched.
    """

    def match_batch(
        batch_df: DataFrame, target: Store, new_fetches: DataFrame
    ) -> list[Change]:
        guid_filter = KeyFilter(
            batch_df.select("guid").union(new_fetches.select("guid"))
        )
        existing_fetches_df, existing_matches_df = (
            guid_filter.select(target.read_matching(table, "guid", guid_filter))
            for table in (FETCH_TIMES, FETCH_MATCHES)
        )
        fetches_df = existing_fetches_df.union(new_fetches)
        listings_df = existing_matches_df.select("guid", "listed_at").union(
            batch_df.drop("seq")
        )
        listed_at = col("listed_at")
        on_time_df = (
            lookup(fetches_df, listings_df, ["guid"], "inner")
            .filter(
                col("fetched_at").between(listed_at, listed_at + interval_lit(lookback))
            )
            .groupBy("guid")
            .agg(
                count("*").alias("count"),
                F.min(struct("fetched_at", "fetch_id")).alias("first"),
            )
        )
        matches_df = listings_df.join(on_time_df, "guid", "left").withColumns(
            {
                "fetches": coalesce("count", lit(0)),
                "fetch_id": col("first.fetch_id"),
                "delay_ms": whole_units_between(
                    listed_at, "first.fetched_at", MILLISECOND
                ),
                "overdue": col("count").isNull(),
            }
        )
        return [
            append_rows(FETCH_TIMES, new_fetches),
            upsert_rows(FETCH_MATCHES, matches_df),
        ]

    emitted_table = get_emitted_guids_table(FETCH_MATCHES)
    fetch_stream = FETCH_TIMES.conform(payloads)
    return dedup_stream(
        _select_listings(feed),
        job,
        emitted_table,
        match_batch,
        new_fetches=fetch_stream,
    )


def start_site_visits(
    feed: DataFrame, job: StreamJob, gap: timedelta = VISIT_GAP
) -> StreamingQuery:
    """Sessionize each site's activities into visits, split by inactivity longer than `gap`.

    A late activity extends or merges the adjacent stored visits; other visits are unchanged.
    """

    def merge_batch(batch_df: DataFrame, target: Store) -> list[Change]:
        new_visits_df = batch_df.dropna(
            subset=["location_guid", "created_on"]
        ).selectExpr(
            "location_guid",
            "created_on AS visit_start",
            "created_on AS visit_end",
            "1L AS activities",
        )
        bounds_df = new_visits_df.groupBy("location_guid").agg(
            (F.min("visit_start") - interval_lit(gap)).alias("reach_start"),
            (F.max("visit_end") + interval_lit(gap)).alias("reach_end"),
        )
        min_visit_start = new_visits_df.agg(F.min("visit_start")).first()[0]
        if min_visit_start is None:
            return []
        site_filter = KeyFilter(new_visits_df.select("location_guid"))
        existing_df = target.read_matching(SITE_VISITS, "location_guid", site_filter)
        existing_df = existing_df.filter(
            col("visit_end") >= timestamp_ntz_lit(min_visit_start - gap)
        )
        overlapping_df = SITE_VISITS.conform(
            lookup(existing_df, bounds_df, ["location_guid"], "inner").filter(
                "visit_end >= reach_start AND visit_start <= reach_end"
            )
        )
        merged_df = merge_sessions(
            overlapping_df.union(new_visits_df), *SITE_VISITS.columns, gap
        )
        return [
            delete_rows(SITE_VISITS, overlapping_df),
            append_rows(SITE_VISITS, merged_df),
        ]

    listings_df = _select_listings(feed, "location_guid", "created_on")
    return dedup_stream(
        listings_df, job, get_emitted_guids_table(SITE_VISITS), merge_batch
    )


def _select_listings(feed: DataFrame, *columns: str) -> DataFrame:
    return feed.select("guid", "seq", "polled_at", *columns)
