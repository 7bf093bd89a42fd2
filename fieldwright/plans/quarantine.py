"""Quarantine invalid activities, and reprocess them after they have been refetched."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from fieldwright.operators.feed import get_listed_guids
from fieldwright.operators.forms import join_payloads, validate_payloads_and_locations
from fieldwright.operators.keyed import semi_join, last_per_key, anti_join
from fieldwright.operators.narrowing import prune_by_keys
from fieldwright.plans.fetching import build_payload_rows
from fieldwright.plans.sync import QUARANTINE, SyncRun
from fieldwright.scratch import materialize, scratch_scope
from fieldwright.sources.activities import get_validated_activities
from fieldwright.sources.changes import append_rows, replace_rows, upsert_rows
from fieldwright.sources.responses import ResponseSource
from fieldwright.sources.store import Store
from fieldwright.tables import FEED, FORMS, LOCATIONS, PAYLOADS, Table

# Previously rejected activities, with the valid payload that the next sync should use.
RELEASED = Table(
    "released_activities",
    key=("guid",),
    columns={"guid": "string", "fetch_id": "bigint", "payload": "string"},
)


def validate_feed(target: Store) -> DataFrame:
    """Validate every listed activity without loading any, and quarantine the rejected ones.

    Returns each guid's `kind`, `status` and `reason`.
    """
    validated = get_validated_activities(target, get_listed_guids(target.read(FEED)))
    results = materialize(
        validated.selectExpr(
            "guid",
            "kind",
            "status",
            "reason",
            "if(status = 'rejected', payload, NULL) AS payload",
        )
    )
    rejected = results.filter("status = 'rejected'")
    quarantined_guids = target.read(QUARANTINE).select("guid")
    target.commit([append_rows(QUARANTINE, anti_join(rejected, quarantined_guids))])
    return results.drop("payload")


def refetch_quarantine(target: Store, source: ResponseSource, now: datetime) -> None:
    """Refetch every quarantined activity from the service, and append the returned payloads."""
    with scratch_scope(target.spark):
        responses = materialize(
            source.activity_details(target.read(QUARANTINE).select("guid"))
        )
        target.commit(
            [append_rows(PAYLOADS, build_payload_rows(responses, target, now))]
        )


def recheck_quarantine(target: Store) -> DataFrame:
    """Revalidate quarantined activities using their latest payload, and release those now valid.

    Only activities that are still rejected stay quarantined. Returns each activity's new result.
    """
    quarantined = target.read(QUARANTINE).selectExpr("guid", "reason AS first_reason")
    fetches = prune_by_keys(
        target.read(PAYLOADS).drop("fetched_at"), quarantined.select("guid")
    )
    latest = last_per_key(fetches, ["guid"], "fetch_id", count("*").alias("fetches"))
    forms = target.read(FORMS)
    locations = target.read(LOCATIONS)
    results = materialize(
        validate_payloads_and_locations(
            join_payloads(quarantined, latest), forms, locations
        ).selectExpr(
            "guid",
            "first_reason",
            "coalesce(fetches, 0) AS fetches",
            "fetch_id",
            "if(status = 'valid', 'released', status) AS status",
            "reason",
            "payload",
        )
    )
    target.commit(
        [
            upsert_rows(RELEASED, results.filter("status = 'released'")),
            replace_rows(QUARANTINE, results.filter("status = 'rejected'")),
        ]
    )
    return results.drop("payload")


def sync_released(
    spark: SparkSession, input_dir: str, target_dir: str, now: datetime
) -> Store:
    """Sync the released activities using their valid payloads, and clear the `RELEASED` table."""
    target = Store(spark, target_dir, base=input_dir)
    released = target.read(RELEASED)
    with scratch_scope(spark):
        feed = semi_join(target.read(FEED), released.select("guid"))
        run = SyncRun.over(
            target, target, now, feed=feed, payloads=released, revisit=["rejected"]
        )
        if changes := run.changes():
            target.commit([*changes, replace_rows(RELEASED, RELEASED.empty(spark))])
    return target
