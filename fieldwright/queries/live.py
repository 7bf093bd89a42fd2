"""Run the jobs that call the service against its recorded responses and failures.

The streaming jobs process the recorded period as a backlog, stopping once and resuming from their
checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, octet_length, struct, when
from pyspark.sql.streaming import StreamingQuery

from fieldwright.operators.forms import get_first_payloads, lookup_cost_center
from fieldwright.operators.keyed import lookup
from fieldwright.plans.backfill import BACKFILLED, backfill
from fieldwright.plans.staging import STAGING
from fieldwright.plans.sync import LEDGER
from fieldwright.queries.streams import get_document_history
from fieldwright.queries.trial import PROCESSING_TIME, create_scratch_target
from fieldwright.scratch import materialize
from fieldwright.settings import POLL_PERIOD
from fieldwright.sources.changes import replace_rows
from fieldwright.sources.polling import PollSchedule
from fieldwright.sources.recording import (
    ReplayedResponses,
    build_poll_replay_client,
    build_window_replay_client,
)
from fieldwright.sources.responses import RecordedResponses
from fieldwright.sources.service import DETAIL, LOCATION
from fieldwright.sources.store import Store
from fieldwright.streaming import landing
from fieldwright.streaming.runner import ReplaySource, QueryGroup, replay
from fieldwright.streaming.stamps import CHILD_STAMPS
from fieldwright.tables import (
    DOCUMENT_EXT,
    DOCUMENTS,
    FEED,
    ITEMS,
    LANDED_TABLES,
    LOCATIONS,
    PAYLOADS,
    POLL_RESPONSES,
    POSITION_BITS,
)

OUTAGE = (datetime(2019, 9, 5), datetime(2019, 9, 26))
_NUM_BATCHES = 3


def poll_live_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest lists, details and locations, and return each feed entry with its failure counts.

    Polling stops before the first poll whose list cannot be fetched in full.
    """
    target = _replay_polls(spark, data_dir, landing.start_landing)
    payloads = target.read(PAYLOADS).withColumn(
        "payload_bytes", octet_length("payload")
    )
    payload_sizes = get_first_payloads(
        payloads.select("guid", "fetch_id", "payload_bytes")
    )

    failed_attempts = target.read(landing.FAILED_ATTEMPTS)
    endpoint = col("endpoint")
    failure_keys = {
        "poll_failures": ("polled_at", col("polled_at")),
        "detail_failures": ("guid", when(endpoint == DETAIL, col("subject"))),
        "location_failures": (
            "location_guid",
            when(endpoint == LOCATION, col("subject")),
        ),
    }

    def with_failure_count(df: DataFrame, name: str) -> DataFrame:
        key, key_expr = failure_keys[name]
        counts = failed_attempts.groupBy(key_expr.alias(key)).agg(
            count_distinct("attempt").alias(name)
        )
        return lookup(df, materialize(counts), [key])

    # Each activity appears in about 20 polls, so enrich distinct activities and join back once.
    feed = target.read(FEED).withColumn("activity", struct("guid", "location_guid"))
    activities = feed.select("guid", "location_guid").distinct()
    activities = lookup_cost_center(
        lookup(activities, payload_sizes, ["guid"]), target.read(LOCATIONS)
    )
    activities = with_failure_count(
        with_failure_count(activities, "detail_failures"), "location_failures"
    )
    enriched = activities.withColumn("activity", struct("guid", "location_guid"))
    listings = with_failure_count(feed.drop("guid", "location_guid"), "poll_failures")
    entries = lookup(listings, enriched.hint("shuffle_hash"), ["activity"])
    return entries.fillna(0, list(failure_keys)).selectExpr(
        "polled_at",
        f"int(pmod(seq, {1 << POSITION_BITS})) AS position",
        *("guid", "consecutive", "payload_bytes", "location_guid", "cost_center"),
        *failure_keys,
    )


def stage_live_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage activities from sliding-window polls, catching late uploads tumbling windows miss."""
    return _replay_polls(spark, data_dir, landing.start_live_staging).read(STAGING)


def sync_live_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll, load, apply usage and stamp deliveries in one streaming job, and return all documents.

    Deliveries are replayed in creation order, so a report may stamp one created minutes after it.
    """
    deliveries = get_document_history(spark, data_dir)
    erp = _replay_polls(spark, data_dir, landing.start_live_sync, deliveries=deliveries)
    documents = (
        erp.read(DOCUMENTS)
        .join(erp.read(DOCUMENT_EXT), "document_id", "left")
        .join(
            erp.read(CHILD_STAMPS).select("document_id", "stamped_at"),
            "document_id",
            "left",
        )
        .select(
            "document_id",
            "folio",
            "contact_id",
            "cost_center",
            "activity_guid",
            "stamped_at",
        )
    )
    return _with_item_totals(documents, erp)


def backfill_from_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing activities for a three-week outage, and return the outcome per guid."""
    recording = Store(spark, data_dir)
    erp = create_scratch_target(spark, data_dir)
    client = build_window_replay_client(recording)
    source = RecordedResponses(recording)
    backfill(client, erp, *OUTAGE, PROCESSING_TIME, source=source)
    outcomes = erp.read(LEDGER).select("guid", "status", "reason", "document_id")
    return _with_item_totals(erp.read(BACKFILLED).join(outcomes, "guid"), erp)


def _with_item_totals(df: DataFrame, erp: Store) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("quantity", "qty_used"))
    totals = (
        erp.read(ITEMS).groupBy("document_id").agg(count("*").alias("item_rows"), *sums)
    )
    return lookup(df, totals, ["document_id"]).fillna({"item_rows": 0})


def _replay_polls(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable,
    **extra_sources: ReplaySource,
) -> Store:
    """Run a live job on the ERP in `data_dir` with empty landing tables, and return its target."""
    recording = Store(spark, data_dir)
    inputs = create_scratch_target(spark, data_dir)
    inputs.commit([replace_rows(table, table.empty(spark)) for table in LANDED_TABLES])
    client = build_poll_replay_client(recording)

    poll_bounds = (
        recording.read(POLL_RESPONSES)
        .agg(F.min("polled_at"), F.max("polled_at"))
        .first()
    )
    first_poll, last_poll = (bound or PROCESSING_TIME for bound in poll_bounds)
    polls_per_batch = (last_poll - first_poll) // POLL_PERIOD // _NUM_BATCHES + 1
    full_schedule = PollSchedule(
        first_poll - POLL_PERIOD, last_poll, polls_per_batch=polls_per_batch
    )
    restart_at = min(
        full_schedule.start + (_NUM_BATCHES - 1) * polls_per_batch * POLL_PERIOD,
        last_poll,
    )
    schedules = iter([replace(full_schedule, end=restart_at), full_schedule])
    source = ReplayedResponses(client, full_schedule.connections, recording=recording)

    def start_run(*args: DataFrame) -> StreamingQuery | QueryGroup:
        *streams, job = args
        options = dict(
            zip(extra_sources, streams), source=source, clock=lambda: PROCESSING_TIME
        )
        return landing.start_service_polling(
            spark, client, next(schedules), job, start_job, **options
        )

    return replay(
        start_run, inputs.folder, *extra_sources.values(), batches=2, spark=spark
    )
