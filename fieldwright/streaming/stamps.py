"""Stamp delivery documents with usage report guids when both arrive as streams."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc, greatest, when
from pyspark.sql.streaming import StreamingQuery

from fieldwright.functions.times import interval_lit
from fieldwright.operators.feed import drop_loaded_activities
from fieldwright.operators.forms import get_valid_reports
from fieldwright.operators.keyed import lookup
from fieldwright.operators.narrowing import KeyFilter
from fieldwright.operators.ordered import with_running_aggregates
from fieldwright.operators.usage import lookup_parent
from fieldwright.scratch import materialize
from fieldwright.settings import LOOKBACK
from fieldwright.sources.changes import (
    Change,
    Target,
    append_rows,
    update_rows,
    upsert_rows,
)
from fieldwright.sources.store import Store
from fieldwright.streaming.dedup import dedup_stream, get_emitted_guids_table
from fieldwright.streaming.runner import StreamJob
from fieldwright.tables import DOCUMENTS, FORMS, PAYLOADS, TIME, Table

_PARENT_ID_COLUMN = "source_document_id"

# `ready_at` is the report's arrival time, or its parent's if the report had to wait for the parent.
STAMPING_REPORTS = Table(
    "stamping_reports",
    key=(_PARENT_ID_COLUMN, "seq"),
    columns={
        _PARENT_ID_COLUMN: "bigint",
        "guid": "string",
        "seq": "bigint",
        "polled_at": TIME,
        "ready_at": TIME,
    },
)

# `activity_guid` is the child's original value, before any stamping.
_CHILD_COLUMNS = {
    "document_id": "bigint",
    _PARENT_ID_COLUMN: "bigint",
    "created_on": TIME,
    "activity_guid": "string",
}
CHILD_STAMPS = Table(
    "child_stamps",
    key=(_PARENT_ID_COLUMN, "document_id"),
    columns=_CHILD_COLUMNS | {"report_guid": "string", "stamped_at": TIME},
)


def start_delivery_stamps(
    feed: DataFrame,
    documents: DataFrame,
    job: StreamJob,
    lookback: timedelta = LOOKBACK,
) -> StreamingQuery:
    """Stamp child documents as they and the reports on their parents arrive.

    Whenever either stream affects a parent, its stamps are recomputed from all data received so
    far, so the result does not depend on how the two streams interleave.
    """
    listings = feed.select("guid", "seq", "polled_at")
    emitted_table = get_emitted_guids_table(CHILD_STAMPS)
    stamp_batch = partial(_process_stamp_batch, lookback=lookback)
    return dedup_stream(
        listings,
        job,
        emitted_table,
        stamp_batch,
        children=select_child_documents(documents),
    )


def select_child_documents(documents: DataFrame) -> DataFrame:
    """Return the documents that have a parent, with the columns needed for stamping."""
    return documents.filter(col(_PARENT_ID_COLUMN).isNotNull()).select(*_CHILD_COLUMNS)


def recompute_stamps(
    new_reports: DataFrame, new_children: DataFrame, target: Target, lookback: timedelta
) -> tuple[list[Change], DataFrame]:
    """Recompute the child stamps of every parent that has a new report or a new child.

    Returns the changes, and the `guid` and effective time (`moment`) of each report on those
    parents. `moment` is null if the report has not taken effect.
    """
    parent_filter = KeyFilter(
        new_reports.select(_PARENT_ID_COLUMN).union(
            new_children.select(_PARENT_ID_COLUMN)
        )
    )
    stored_reports, stored_children = (
        parent_filter.select(
            target.read_matching(table, _PARENT_ID_COLUMN, parent_filter)
        )
        for table in (STAMPING_REPORTS, CHILD_STAMPS)
    )
    children = materialize(
        stored_children.select(*_CHILD_COLUMNS).union(new_children).distinct()
    )
    report_times = materialize(
        _compute_report_effective_times(
            stored_reports.union(new_reports), children, lookback
        )
    )
    stamps = materialize(
        _assign_latest_stamps(children, report_times.filter("moment IS NOT NULL"))
    )

    resolved_guids = stamps.selectExpr(
        "document_id", "coalesce(report_guid, activity_guid) AS stamp"
    )
    updated_documents = (
        target.read_matching(DOCUMENTS, _PARENT_ID_COLUMN, parent_filter)
        .join(resolved_guids, "document_id")
        .filter("NOT (activity_guid <=> stamp)")
        .withColumn("activity_guid", col("stamp"))
    )
    changes = [
        append_rows(STAMPING_REPORTS, new_reports),
        upsert_rows(CHILD_STAMPS, stamps),
        update_rows(DOCUMENTS, updated_documents, ["activity_guid"]),
    ]
    return changes, report_times.select("guid", "moment")


def _process_stamp_batch(
    listings: DataFrame, target: Store, children: DataFrame, lookback: timedelta
) -> list[Change]:
    changes, _ = recompute_stamps(
        _select_stamping_reports(listings, target), children, target, lookback
    )
    return changes


def _select_stamping_reports(listings: DataFrame, target: Store) -> DataFrame:
    """Return the new, valid usage reports in `listings` that have lines and a parent document."""
    guid_filter = KeyFilter(listings.select("guid"))
    loaded_documents = target.read_matching(
        DOCUMENTS, "activity_guid", guid_filter, all_versions=True
    )
    payloads = target.read_matching(PAYLOADS, "guid", guid_filter)
    valid_reports = get_valid_reports(
        drop_loaded_activities(listings, loaded_documents), payloads, target.read(FORMS)
    )
    reports = materialize(valid_reports.filter("size(lines) > 0").drop("lines"))

    folio_filter = guid_filter.leading_to(reports.select("parent_folio"))
    with_parent = lookup_parent(
        reports, target.read_matching(DOCUMENTS, "folio", folio_filter)
    )
    ready_reports = with_parent.withColumns(
        {_PARENT_ID_COLUMN: col("document_id"), "ready_at": col("polled_at")}
    )
    return materialize(STAMPING_REPORTS.conform(ready_reports).dropna())


def _compute_report_effective_times(
    reports: DataFrame, children: DataFrame, lookback: timedelta
) -> DataFrame:
    """Compute each report's effective time (`moment`): when it is ready and its parent has a child.

    The time is null unless the first child was created no later than `lookback` after `polled_at`.
    """
    first_child_times = children.groupBy(_PARENT_ID_COLUMN).agg(
        F.min("created_on").alias("first_child_at")
    )
    within_lookback = col("first_child_at") <= col("polled_at") + interval_lit(lookback)
    effective_at = when(within_lookback, greatest("ready_at", "first_child_at")).alias(
        "moment"
    )
    return lookup(reports, first_child_times, [_PARENT_ID_COLUMN]).select(
        _PARENT_ID_COLUMN, "guid", "seq", effective_at
    )


def _assign_latest_stamps(
    children: DataFrame, effective_reports: DataFrame
) -> DataFrame:
    """Assign each child the latest report (by `seq`) that took effect at or after its creation.

    In descending time order, the reports preceding a child are exactly those that apply to it.
    """
    timeline = children.withColumn("moment", col("created_on")).unionByName(
        effective_reports.selectExpr(
            _PARENT_ID_COLUMN, "moment", "seq", "struct(seq, guid, moment) AS act"
        ),
        allowMissingColumns=True,
    )
    newest_first = [desc("moment"), asc_nulls_first("document_id"), col("seq")]
    return (
        with_running_aggregates(
            timeline, [_PARENT_ID_COLUMN], newest_first, maxima={"last": "act"}
        )
        .filter("document_id IS NOT NULL")
        .selectExpr(
            *_CHILD_COLUMNS, "last.guid AS report_guid", "last.moment AS stamped_at"
        )
    )
