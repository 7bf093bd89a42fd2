"""Streaming jobs on the staging poller's list responses, which cover contiguous time windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    struct,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery

from fieldwright.operators.feed import (
    explode_entries,
    get_listed_guids,
    parse_list_responses,
)
from fieldwright.operators.forms import join_payloads, get_first_payloads
from fieldwright.operators.keyed import add_to_totals, semi_join, lookup, anti_join
from fieldwright.operators.narrowing import KeyFilter, Lookup
from fieldwright.operators.staging import validate_for_staging
from fieldwright.plans.staging import (
    STAGING,
    STAGING_QUARANTINE,
    split_valid_and_rejected,
)
from fieldwright.scratch import materialize
from fieldwright.sources.changes import Change, Target, append_rows, upsert_rows
from fieldwright.sources.store import Store
from fieldwright.streaming.dedup import dedup_stream, get_emitted_guids_table
from fieldwright.streaming.intake import IntakeBatch, start_intake
from fieldwright.streaming.runner import StreamJob, redirect_changes
from fieldwright.tables import TIME, Table

FAILED_POLLS = Table(
    "failed_polls",
    key=("response_id",),
    columns={"response_id": "bigint", "window_from": TIME, "window_to": TIME},
)

WINDOW_COVERAGE = Table(
    "window_coverage",
    key=("window_from", "window_to"),
    columns={
        "window_from": TIME,
        "window_to": TIME,
        "responses": "bigint",
        "failed": "bigint",
        "activities": "bigint",
        "needs_repoll": "boolean",
    },
)


def start_staging(
    responses: DataFrame, job: StreamJob, database: Target | None = None
) -> StreamingQuery:
    """Stage the activities from a stream of list responses into `database` or the job's target."""

    def stage_batch(batch: IntakeBatch) -> list[Change]:
        changes, staged = stage_listed_activities(
            batch.rows, batch.payloads_of, batch.recorded
        )
        return [
            *redirect_changes(changes, database),
            *batch.keep_early_payloads(staged),
        ]

    entries = explode_entries(parse_list_responses(responses))
    guid_column_by_table = dict.fromkeys([STAGING, STAGING_QUARANTINE], "guid")
    return start_intake(entries, job, guid_column_by_table, stage_batch, database)


def stage_listed_activities(
    entries: DataFrame,
    get_payloads: Lookup,
    read_matching: Callable[[Table, str, KeyFilter], DataFrame],
) -> tuple[list[Change], DataFrame]:
    """Return the changes that stage each listed activity once, and the activities being staged.

    An activity is staged only from the window it was created in (start inclusive, end exclusive).
    Failed polls are recorded for retry, and missing or invalid payloads are quarantined.
    `read_matching(table, column, keys)` returns the stored rows whose column matches one of the keys.
    """
    listed_filter = KeyFilter(entries.select("guid"))
    staged_guids, quarantined_guids = (
        read_matching(table, "guid", listed_filter).select("guid")
        for table in (STAGING, STAGING_QUARANTINE)
    )
    unstaged_guids = materialize(anti_join(get_listed_guids(entries), staged_guids))
    unstaged_filter = listed_filter.leading_to(unstaged_guids)
    payloads = get_first_payloads(unstaged_filter.sift(get_payloads(unstaged_filter)))
    validated = validate_for_staging(join_payloads(unstaged_guids, payloads))
    valid, rejected = split_valid_and_rejected(validated, lit(True))
    # Duplicate entries compress so well that, without the hint, Spark would broadcast `entries`.
    creation_times = valid.select("guid", "created_on").hint("shuffle_hash")
    in_window_entries = lookup(entries, creation_times, ["guid"], "inner").filter(
        "created_on >= window_from AND created_on < window_to"
    )
    changes = [
        append_rows(STAGING, semi_join(valid, in_window_entries.select("guid"))),
        append_rows(STAGING_QUARANTINE, anti_join(rejected, quarantined_guids)),
        upsert_rows(FAILED_POLLS, entries.filter("status = 'failed'")),
    ]
    return changes, in_window_entries


def start_window_coverage(responses: DataFrame, job: StreamJob) -> StreamingQuery:
    """Count responses and distinct activities per window, flagging windows with only failed responses."""
    window_key = WINDOW_COVERAGE.key

    def update_coverage(events: DataFrame, target: Store) -> list[Change]:
        min_window_from = events.agg(F.min("window_from")).first()[0]
        if min_window_from is None:
            return []
        batch_counts = events.groupBy(*window_key).agg(
            count("response_id").alias("responses"),
            count_if("failed").alias("failed"),
            count("listed").alias("activities"),
        )
        stored_counts = target.read_from(
            WINDOW_COVERAGE, "window_from", min_window_from
        )
        totals = add_to_totals(batch_counts, stored_counts, window_key)
        coverage = totals.withColumn("needs_repoll", col("failed") == col("responses"))
        return [upsert_rows(WINDOW_COVERAGE, coverage)]

    # Emit one event per response and one per listed guid, each deduplicated within its window.
    events = (
        parse_list_responses(responses)
        .withColumn("failed", col("entries").isNull())
        .selectExpr(
            "*",
            "explode(array_append(coalesce(entries.GUID, array()), NULL)) AS listed",
        )
        .withColumn("response_id", expr("if(listed IS NULL, response_id, NULL)"))
        .select(*window_key, "listed", "response_id", "failed")
        .withColumn(
            "guid",
            to_json(struct(concat_ws("/", *window_key), "listed", "response_id")),
        )
    )
    emitted_table = get_emitted_guids_table(WINDOW_COVERAGE)
    return dedup_stream(
        events, job, emitted_table, update_coverage, order="failed", time="window_to"
    )
