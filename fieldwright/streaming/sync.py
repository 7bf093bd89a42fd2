"""Streaming sync job, in which a usage report can stay pending until its parent and a delivery arrive."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, greatest, when
from pyspark.sql.streaming import StreamingQuery

from fieldwright.operators import usage
from fieldwright.operators.feed import get_boundary_polls, get_listing_spans
from fieldwright.operators.forms import explode_lines
from fieldwright.operators.keyed import lookup
from fieldwright.operators.narrowing import KeyFilter, Lookup
from fieldwright.plans.sync import LEDGER, REPORT_COLUMNS, UNMATCHED_REPORTS, SyncRun
from fieldwright.scratch import materialize
from fieldwright.session import shared_property
from fieldwright.settings import LOOKBACK, USAGE
from fieldwright.sources.changes import (
    Change,
    Target,
    delete_rows,
    replace_rows,
    update_rows,
)
from fieldwright.sources.store import Store
from fieldwright.streaming.intake import IntakeBatch, start_intake
from fieldwright.streaming.runner import Clock, StreamJob, redirect_changes
from fieldwright.streaming.stamps import (
    STAMPING_REPORTS,
    select_child_documents,
    recompute_stamps,
)
from fieldwright.tables import DOCUMENTS, ERP_TABLES, LOCATIONS, TIME, Table

# Ledger reason for an applied report that is waiting for a child document or has timed out.
NO_DELIVERY = "no_delivery"

# Single row with the arrival time of the oldest pending report, or null if none is pending.
OLDEST_PENDING = Table("oldest_pending_report", key=(), columns={"arrived_at": TIME})


@dataclass
class SyncBatch(SyncRun):
    """One micro-batch of the streaming sync.

    All decisions depend on the arrival order and timestamps in the feed, so the result is
    independent of batch boundaries.

    `children` holds the child documents that arrived in this batch. If it is None, reports stamp
    the children that exist in the ERP when they are applied. `polls` holds the `polled_at` of at
    least the batch's first and last poll, for feeds that omit polls with no new listings. `guids`
    is a superset of the feed's GUIDs, for callers that have already collected them.
    """

    lookback: timedelta = LOOKBACK
    children: DataFrame | None = None
    polls: DataFrame | None = None
    guids: KeyFilter | None = None

    def changes(self) -> list[Change]:
        changes = super().changes()
        if changes or self.children is None or self.children.isEmpty():
            return changes
        return stamp_late_children(self.children, self.erp, self.lookback)

    @property
    def listed(self) -> KeyFilter:
        return self.guids or super().listed

    @shared_property
    def poll_times(self) -> tuple[datetime | None, datetime | None]:
        """The timestamps of the batch's first and last poll."""
        polls = self.feed if self.polls is None else self.polls
        return tuple(polls.agg(F.min("polled_at"), F.max("polled_at")).first())

    @shared_property
    def waiting(self) -> DataFrame:
        """Unmatched reports from earlier batches that are still eligible for retry."""
        lines = from_json("lines_json", self.activities.schema["lines"].dataType)
        unmatched_df = self._recently_held().withColumn("lines", lines)
        return materialize(
            usage.get_reports_to_retry(unmatched_df, self.poll_times[0], self.lookback)
        )

    def _recently_held(self) -> DataFrame:
        """Read a superset of the retryable reports, skipping long-expired ones in a `Store`."""
        has_watermark = isinstance(self.erp, Store) and self.erp.has_written(
            OLDEST_PENDING
        )
        if not has_watermark:
            return self.erp.read(UNMATCHED_REPORTS)
        (oldest_pending_at,) = self.erp.read(OLDEST_PENDING).first()
        since = min(
            oldest_pending_at or datetime.max, self.poll_times[0] - self.lookback
        )
        return self.erp.read_from(UNMATCHED_REPORTS, "arrived_at", since)

    def is_idle(self) -> bool:
        return self.poll_times[0] is None or (
            super().is_idle() and self.waiting.isEmpty()
        )

    def product_names(self) -> DataFrame:
        return (
            super()
            .product_names()
            .union(explode_lines(self.waiting).select("product_name"))
        )

    @shared_property
    def reports(self) -> DataFrame:
        """New and retried reports: applied if the parent arrived in time, else pending or expired."""
        incoming_df = self.valid(USAGE).select(*REPORT_COLUMNS, "status")
        retry_df = self.waiting.select(*REPORT_COLUMNS, "status")
        new_parents_df = self.requisitions.selectExpr(
            "document_id", "seq AS parent_seq", "arrived_at AS parent_arrived_at"
        )
        joined_df = lookup(
            self.find_parents(incoming_df.union(retry_df)),
            new_parents_df,
            ["document_id"],
        )
        # `parent_seq` is null unless the parent arrived in this batch. A stored parent counts as
        # on time for every report except those that expired before it arrived.
        is_on_time = (col("parent_seq") < col("seq")) | usage.is_parent_within_lookback(
            self.lookback
        )
        status = (
            when(is_on_time, "applied")
            .when(
                col("parent_seq").isNotNull() | (col("status") == "expired"), "expired"
            )
            .when(col("document_id").isNotNull(), "applied")
            .otherwise(
                usage.pending_or_expired_status(self.poll_times[1], self.lookback)
            )
        )
        parent_id = expr("if(status = 'applied', document_id, NULL)")
        return materialize(
            joined_df.withColumn("status", status).withColumn("document_id", parent_id)
        )

    def used_quantities(self, reports: DataFrame) -> DataFrame:
        """Return the reported quantities of products registered by the time the report took effect."""
        sequenced_df = reports.withColumn(
            "effective_seq", greatest("seq", "parent_seq")
        )
        report_columns = ("document_id", "effective_seq")
        quantities_df = usage.get_reported_quantities(
            sequenced_df, *report_columns, matching=self.matching
        )
        products_by_name = self.products.groupBy(
            self.matching("product_name").alias("product_name")
        )
        registrations_df = products_by_name.agg(F.min("seq").alias("known_from"))
        return lookup(
            quantities_df, registrations_df, ["product_name"], "inner"
        ).filter("known_from IS NULL OR known_from <= effective_seq")

    def bookkeeping_changes(self) -> list[Change]:
        stale_tables = () if self.waiting.isEmpty() else (LEDGER, UNMATCHED_REPORTS)
        changes = [delete_rows(table, self.waiting) for table in stale_tables]
        if isinstance(self.erp, Store):
            pending_df = self.reports.filter("status = 'pending'")
            oldest_pending_df = pending_df.selectExpr("min(arrived_at) AS arrived_at")
            changes.append(replace_rows(OLDEST_PENDING, oldest_pending_df))
        return [*changes, *super().bookkeeping_changes()]

    def stamp_changes(self) -> list[Change]:
        if self.children is None:
            return super().stamp_changes()
        new_reports_df = self.applied_reports.filter("size(lines) > 0").selectExpr(
            "document_id AS source_document_id",
            "guid",
            "seq",
            "arrived_at AS polled_at",
            "greatest(arrived_at, if(parent_seq > seq, parent_arrived_at, NULL)) AS ready_at",
        )
        return stamp_late_children(
            self.children, self.erp, self.lookback, new_reports_df, self.outcomes
        )


def stamp_late_children(
    children_df: DataFrame,
    erp: Target,
    lookback: timedelta,
    new_reports_df: DataFrame | None = None,
    new_outcomes_df: DataFrame | None = None,
) -> list[Change]:
    """Stamp child documents as they arrive, and flag reports without one in the ledger."""
    if new_reports_df is None:
        new_reports_df = STAMPING_REPORTS.empty(children_df.sparkSession)
    changes, stamp_times_df = recompute_stamps(
        new_reports_df, children_df, erp, lookback
    )
    ledger_df = erp.read_matching(
        LEDGER, "guid", KeyFilter(stamp_times_df.select("guid"))
    )
    reason = when(col("moment").isNull(), NO_DELIVERY)
    updates_df = (
        (ledger_df if new_outcomes_df is None else ledger_df.union(new_outcomes_df))
        .join(stamp_times_df, "guid")
        .filter((col("status") == "applied") & ~reason.eqNullSafe(col("reason")))
    )
    return [
        *changes,
        update_rows(LEDGER, updates_df.withColumn("reason", reason), ["reason"]),
    ]


def partition_lookup_tables(target: Store, erp: Target | None) -> None:
    """Partition the input tables so that each batch can look up its keys without a full scan."""
    target.take_in([LOCATIONS, *ERP_TABLES] if erp is None else [LOCATIONS])


def start_sync(
    feed: DataFrame,
    job: StreamJob,
    lookback: timedelta = LOOKBACK,
    erp: Target | None = None,
    clock: Clock = datetime.now,
    deliveries: DataFrame | None = None,
    **options: Any,
) -> StreamingQuery:
    """Sync a stream of feed rows to the ERP tables in `erp`, which defaults to the job's target.

    Batches must arrive in `seq` order. A report whose requisition has not arrived stays pending for
    `lookback` and then expires. `options` are additional `SyncRun` fields.

    `deliveries` is a stream of ERP documents as they are booked, including historical ones. If
    given, a report also waits up to `lookback` from its arrival for its requisition to have a child.
    It stamps the children that exist at that time, regardless of how the two streams interleave.
    """

    def process_batch(
        batch: IntakeBatch, children: DataFrame | None = None
    ) -> list[Change]:
        partition_lookup_tables(batch.target, erp)
        spans_df = materialize(
            get_listing_spans(batch.rows).join(batch.repeats, "guid", "left")
        )
        run = SyncBatch.over(
            batch.target,
            erp or batch.target,
            clock(),
            feed=batch.unrepeated,
            polls=get_boundary_polls(spans_df),
            guids=KeyFilter(spans_df.filter("is_repeat IS NULL").select("guid")),
            payloads=batch.payloads_of,
            locations=_sites(batch.target),
            recorded=batch.recorded,
            children=children,
            lookback=lookback,
            **options,
        )
        return [
            *redirect_changes(run.changes(), erp),
            *batch.keep_early_payloads(spans_df),
        ]

    listings_df = feed.select("seq", "polled_at", "guid", "consecutive")
    guid_columns = {LEDGER: "guid", DOCUMENTS: "activity_guid"}
    extra_streams = (
        {} if deliveries is None else {"children": select_child_documents(deliveries)}
    )
    return start_intake(
        listings_df, job, guid_columns, process_batch, erp, **extra_streams
    )


def _sites(target: Store) -> DataFrame | Lookup:
    """Return the locations as a keyed lookup if the target has partitioned them, else in full."""
    if target.has_written(LOCATIONS):
        return partial(target.read_matching, LOCATIONS, "location_guid")
    return target.read(LOCATIONS)
