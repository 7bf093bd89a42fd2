"""Flatten any form into the sixteen string columns of the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fieldwright.functions.times import parse_created_on, time_suffix
from fieldwright.operators.forms import extract_slots, parse_activities
from fieldwright.operators.ordered import assign_ids

# Maps each staging column to its answer slot. The time of day (slot 1) is required but not stored,
# and the photos (slot 6) are skipped.
STAGING_SLOTS = {
    "fecha": 0,
    "area": 2,
    "technician": 3,
    "maintenance_type": 4,
    "priority": 5,
    **{f"slot_{slot}": slot for slot in range(7, 16)},
}
_REQUIRED_SLOTS = STAGING_SLOTS | {"time_of_day": 1}

STAGING_COLUMNS = (
    "guid",
    "fecha",
    "hora",
    *(name for name in STAGING_SLOTS if name != "fecha"),
)

_REJECTION_REASON_SQL = f"""
    CASE
        WHEN NOT readable THEN 'malformed_json'
        WHEN payload_guid IS NULL OR created_on_text IS NULL OR NOT has_answers THEN 'missing_field'
        WHEN {" OR ".join(f"{name} IS NULL" for name in _REQUIRED_SLOTS)} THEN 'missing_slot'
        WHEN created_on IS NULL THEN 'bad_timestamp'
    END
"""


def validate_for_staging(payloads: DataFrame) -> DataFrame:
    """Add the staging columns, `created_on` and a rejection `reason` that is null when valid."""
    time_cols = {
        "created_on": parse_created_on("created_on_text"),
        "hora": time_suffix("created_on_text"),
    }
    parsed_df = extract_slots(parse_activities(payloads), _REQUIRED_SLOTS)
    return parsed_df.withColumns(time_cols).withColumn(
        "reason", expr(_REJECTION_REASON_SQL)
    )


def build_staging_rows(payloads: DataFrame) -> DataFrame:
    """Build staging rows from the payloads that pass validation."""
    return (
        validate_for_staging(payloads)
        .filter(col("reason").isNull())
        .select(*STAGING_COLUMNS)
    )


def sort_staging(staging: DataFrame) -> DataFrame:
    """Sort rows by date, time and guid, all compared as strings, and add their `position`."""
    return assign_ids(staging, ["fecha", "hora", "guid"], "position", keep_sorted=True)
