"""Load, truncate and export the staging table, which stores each form as flattened string columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fieldwright.operators.feed import is_created_between
from fieldwright.operators.forms import get_first_payloads
from fieldwright.operators.keyed import anti_join
from fieldwright.operators.narrowing import KeyFilter
from fieldwright.operators.staging import (
    STAGING_COLUMNS,
    validate_for_staging,
    sort_staging,
)
from fieldwright.scratch import materialize, scratch_scope
from fieldwright.sources.changes import Change, Target, append_rows, replace_rows
from fieldwright.sources.store import Store
from fieldwright.tables import PAYLOADS, Table

STAGING = Table(
    "staging", key=("guid",), columns=dict.fromkeys(STAGING_COLUMNS, "string")
)

STAGING_QUARANTINE = Table(
    "staging_quarantine",
    key=("guid",),
    columns={
        "guid": "string",
        "fetch_id": "bigint",
        "reason": "string",
        "payload": "string",
    },
)


def stage_window(
    spark: SparkSession, input_dir: str, target_dir: str, start: datetime, end: datetime
) -> Store:
    """Stage one time window of activities from `input_dir` into `target_dir`."""
    target = Store(spark, target_dir, base=input_dir)
    stage_into(target.read(PAYLOADS), target, start, end)
    return target


def stage_into(
    payloads: DataFrame, target: Target, start: datetime, end: datetime
) -> None:
    """Stage new activities created from `start` to `end`, and quarantine invalid payloads."""
    with scratch_scope(payloads.sparkSession):
        validated = validate_for_staging(get_first_payloads(payloads))
        valid, rejected = split_valid_and_rejected(
            validated, is_created_between(start, end)
        )
        target.commit(
            [
                append_new_rows(target, STAGING, valid),
                append_new_rows(target, STAGING_QUARANTINE, rejected),
            ]
        )


def quarantine_invalid_payloads(
    spark: SparkSession, input_dir: str, target_dir: str
) -> Store:
    """Quarantine the activities that fail staging validation, without staging any rows."""
    target = Store(spark, target_dir, base=input_dir)
    with scratch_scope(spark):
        validated = validate_for_staging(get_first_payloads(target.read(PAYLOADS)))
        _, rejected = split_valid_and_rejected(validated, lit(False))
        target.commit([append_new_rows(target, STAGING_QUARANTINE, rejected)])
    return target


def clear_staging(target: Target) -> None:
    """Truncate the staging table. It stays readable and keeps its schema."""
    target.commit([replace_rows(STAGING, target.read(STAGING).limit(0))])


def export_sorted(staging: DataFrame, folder: str) -> DataFrame:
    """Write staged rows to a new folder, sorted by `position` across files in filename order."""
    sorted_rows = sort_staging(staging)
    sorted_rows.write.parquet(folder)
    return staging.sparkSession.read.schema(sorted_rows.schema).parquet(folder)


def split_valid_and_rejected(
    validated: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows matching `condition` and all rejected rows, scanning the payloads once."""
    is_rejected = col("reason").isNotNull()
    rejected_payload = when(is_rejected, col("payload")).alias("payload")
    filtered = validated.filter(is_rejected | condition)
    rows = materialize(
        filtered.select(
            *STAGING_COLUMNS, "created_on", "fetch_id", "reason", rejected_payload
        )
    )
    return rows.filter(~is_rejected), rows.filter(is_rejected)


def append_new_rows(target: Target, table: Table, rows: DataFrame) -> Change:
    """Return a change that appends the rows whose guid is not yet in the table."""
    existing = target.read_matching(table, "guid", KeyFilter(rows.select("guid")))
    return append_rows(table, anti_join(rows, existing.select("guid")))
