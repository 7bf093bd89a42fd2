"""Load requisitions incrementally, with each scheduled run covering one time range of the feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fieldwright.functions.times import in_range, timestamp_ntz_lit, week_of
from fieldwright.operators.feed import get_listed_guids, get_week_ranges
from fieldwright.operators.keyed import union_by_name
from fieldwright.operators.narrowing import KeyFilter, prune_by_keys
from fieldwright.plans.sync import SyncRun
from fieldwright.scratch import materialize, scratch_scope
from fieldwright.session import shared_property
from fieldwright.settings import REQUISITION
from fieldwright.sources.changes import append_rows
from fieldwright.sources.store import Store
from fieldwright.tables import DOCUMENTS, FEED, PRODUCTS, TIME, Table

RUN_LOG = Table(
    "sync_runs",
    key=("range_start", "range_end"),
    columns={
        "range_start": TIME,
        "range_end": TIME,
        "listed": "bigint",
        "already_loaded": "bigint",
        "documents_added": "bigint",
        "items_added": "bigint",
        "products_added": "bigint",
        "last_document_id": "bigint",
        "last_product_id": "bigint",
    },
)


class _RangeRun(SyncRun):
    """A sync run that materializes its guids once and reuses them for all lookups and the run log."""

    @shared_property
    def listed(self) -> KeyFilter:
        return KeyFilter(materialize(get_listed_guids(self.feed)))


def load_range(
    spark: SparkSession,
    input_dir: str,
    target_dir: str,
    start: datetime,
    end: datetime,
    now: datetime,
    feed: DataFrame | None = None,
) -> Store:
    """Load the requisitions polled in [`start`, `end`), and log what the run added.

    Replaying a logged range is a no-op, unless it has since received late-arriving feed rows. Pass
    a `feed` containing at least the range's rows to avoid full scans of the feed table.
    """
    target = Store(spark, target_dir, base=input_dir)
    bounds = {
        "range_start": timestamp_ntz_lit(start),
        "range_end": timestamp_ntz_lit(end),
    }
    if feed is None:
        feed = target.read(FEED)
    feed = feed.filter(in_range("polled_at", start, end))
    with scratch_scope(spark):
        run = _RangeRun.over(target, target, now, feed=feed, kinds=[REQUISITION])
        changes = run.changes()
        if changes or not _is_range_logged(target, start, end):
            target.commit(
                [
                    *changes,
                    append_rows(RUN_LOG, _summarize_run(run).withColumns(bounds)),
                ]
            )
    return target


def catch_up_weekly(
    spark: SparkSession, input_dir: str, target_dir: str, now: datetime
) -> Store:
    """Backfill the whole feed with one run per Monday-to-Sunday week, oldest first."""
    with scratch_scope(spark):
        feed_with_week = _copy_with_week_column(
            Store(spark, target_dir, base=input_dir).read(FEED)
        )
        for start, end in get_week_ranges(
            Store(spark, input_dir).read(FEED), "polled_at"
        ):
            feed = feed_with_week.filter(col("week") == start.date())
            load_range(spark, input_dir, target_dir, start, end, now, feed)
    return Store(spark, target_dir, base=input_dir)


def _copy_with_week_column(feed: DataFrame) -> DataFrame:
    """Materialize the listings with an added `week` date column.

    Spark pushes date predicates down to Parquet, but not TIMESTAMP_NTZ predicates. To the extent
    that the feed is stored in arrival order, filtering on `week` skips the other weeks' data.
    """
    listings = feed.select("seq", "polled_at", "guid", "consecutive")
    return materialize(listings.withColumn("week", week_of("polled_at")))


def _is_range_logged(target: Store, start: datetime, end: datetime) -> bool:
    same_start = target.read(RUN_LOG).filter(
        col("range_start") == timestamp_ntz_lit(start)
    )
    return not same_start.filter(col("range_end") == timestamp_ntz_lit(end)).isEmpty()


def _summarize_run(run: SyncRun) -> DataFrame:
    documents = run.erp.read(DOCUMENTS)
    listed_guids = run.listed.keys
    loaded_guids = prune_by_keys(
        documents.selectExpr("activity_guid AS guid"), listed_guids
    ).distinct()
    metric_inputs = [
        listed_guids.join(loaded_guids.withColumn("loaded", lit(True)), "guid", "left"),
        run.requisitions.selectExpr("document_id", "size(lines) AS new_lines"),
        run.new_products.selectExpr("product_id", "true AS is_new_product"),
        documents.select("document_id"),
        run.erp.read(PRODUCTS).select("product_id"),
    ]
    return union_by_name(metric_inputs).selectExpr(
        "count(guid) AS listed",
        "count(loaded) AS already_loaded",
        "count(new_lines) AS documents_added",
        "coalesce(sum(new_lines), 0) AS items_added",
        "count(is_new_product) AS products_added",
        "max(document_id) AS last_document_id",
        "max(product_id) AS last_product_id",
    )
