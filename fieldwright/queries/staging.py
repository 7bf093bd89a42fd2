"""Queries that run the staging jobs and the service event report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fieldwright.operators.forms import get_first_payloads
from fieldwright.operators.staging import build_staging_rows
from fieldwright.plans.event_report import write_event_report
from fieldwright.plans.staging import (
    STAGING,
    STAGING_QUARANTINE,
    clear_staging,
    export_sorted,
    quarantine_invalid_payloads,
    stage_window,
)
from fieldwright.queries.trial import REPORTING_WEEK, new_scratch_target_path
from fieldwright.sources.store import Store
from fieldwright.tables import PAYLOADS, SERVICE_EVENTS

RELOAD_WINDOW = (datetime(2019, 9, 9), datetime(2019, 10, 1))
REPORTED_DELIVERY = datetime(2019, 9, 3, 16, 35, 31)
# Column positions of the folio, site, event type and minutes spent.
REPORTED_COLUMNS = (3, 5, 7, 9)


def stage_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the reporting week's activities for all forms, and return the staging table."""
    return stage_window(
        spark, data_dir, new_scratch_target_path(spark), *REPORTING_WEEK
    ).read(STAGING)


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine activities that cannot be staged, and return each with its rejection reason."""
    target = quarantine_invalid_payloads(
        spark, data_dir, new_scratch_target_path(spark)
    )
    return target.read(STAGING_QUARANTINE).drop("payload")


def reload_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the reporting week, truncate the table, and reload it for another window."""
    target_dir = new_scratch_target_path(spark)
    clear_staging(stage_window(spark, data_dir, target_dir, *REPORTING_WEEK))
    staged = stage_window(spark, data_dir, target_dir, *RELOAD_WINDOW).read(STAGING)
    return staged.select(
        "guid", "fecha", "hora", "area", "technician", "maintenance_type", "priority"
    )


def export_sorted_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stageable activities in global sort order, and return each with its position."""
    staged = build_staging_rows(
        get_first_payloads(Store(spark, data_dir).read(PAYLOADS))
    )
    exported = export_sorted(staged, new_scratch_target_path(spark))
    return exported.select("guid", "position", "fecha", "hora", "technician")


def service_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the service events for one delivery timestamp as text lines, and return them."""
    events = Store(spark, data_dir).read(SERVICE_EVENTS)
    return write_event_report(
        events, REPORTED_DELIVERY, REPORTED_COLUMNS, new_scratch_target_path(spark)
    )
