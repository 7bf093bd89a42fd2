"""Parse, route and validate raw payloads into activities and product lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, posexplode

from fieldwright.functions.columns import with_pushdown_barrier
from fieldwright.functions.json_text import value_text
from fieldwright.functions.payloads import (
    location_cost_center,
    parse_payload,
    product_lines,
    get_slot_texts,
    get_slot_value,
)
from fieldwright.operators.keyed import first_per_key, lookup
from fieldwright.settings import USAGE

# Indices of the answers that the sync reads. Slot 3 has a different meaning in usage reports.
REQUISITION_SLOTS = {"technician": 3, "service_type": 4, "ticket": 5, "comments": 8}
USAGE_SLOTS = {"parent_folio": 3}

# Only fields that the sync reads are validated. The first matching rule sets the rejection reason.
_PAYLOAD_REASON_SQL = """
    CASE
        WHEN NOT readable THEN 'malformed_json'
        WHEN form_guid IS NULL THEN 'missing_field'
        WHEN kind IS NULL THEN NULL
        WHEN NOT has_answers OR if(kind = 'requisition', location_guid, payload_guid) IS NULL
            THEN 'missing_field'
        WHEN get(answers, items_slot).Value IS NULL OR (kind = 'usage' AND parent_folio IS NULL)
            OR (kind = 'requisition' AND (technician IS NULL OR service_type IS NULL
                                          OR ticket IS NULL OR comments IS NULL))
            THEN 'missing_slot'
        WHEN lines IS NULL
            OR exists(lines, line -> line.product_name IS NULL OR line.quantity_text IS NULL
                                     OR (kind = 'requisition' AND line.unit IS NULL))
            THEN 'bad_lines'
        WHEN exists(lines, line -> line.quantity IS NULL) THEN 'bad_quantity'
    END
"""
_LOCATION_REASON_SQL = (
    "if(kind = 'requisition' AND cost_center IS NULL, 'missing_location', NULL)"
)
_STATUS_SQL = """
    CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN kind IS NULL THEN 'ignored' ELSE 'valid' END
"""


def get_first_payloads(payloads: DataFrame) -> DataFrame:
    """Return the earliest fetched payload per guid. The sync ignores later edits to a form."""
    return first_per_key(payloads, ["guid"], "fetch_id")


def join_payloads(listings: DataFrame, payloads: DataFrame) -> DataFrame:
    """Left join listings to their payloads. Both inputs must have one row per guid."""
    # Use a sort-merge join: both sides are sorted by guid, and payloads should never be broadcast.
    return listings.join(payloads.hint("merge"), "guid", "left")


def parse_activities(payloads: DataFrame) -> DataFrame:
    """Parse `payload` into columns, which are all null unless it is `readable` as a JSON object."""
    parsed = payloads.select(
        "*", with_pushdown_barrier(parse_payload("payload")).alias("_activity")
    )
    flattened = parsed.selectExpr(
        "*", "_activity IS NOT NULL AS readable", "_activity.*"
    )
    return flattened.drop("_activity")


def parse_first_payloads(payloads: DataFrame) -> DataFrame:
    """Parse the earliest fetched payload for each guid."""
    return parse_activities(get_first_payloads(payloads))


def extract_slots(activities: DataFrame, layout: Mapping[str, int]) -> DataFrame:
    """Extract answers into string columns. `layout` maps column names to slot indices."""
    slot_texts = with_pushdown_barrier(
        get_slot_texts("answers", list(layout.values()))
    ).alias("_texts")
    slot_exprs = (f"_texts[{index}] AS `{name}`" for index, name in enumerate(layout))
    return (
        activities.select("*", slot_texts).selectExpr("*", *slot_exprs).drop("_texts")
    )


def route_forms(activities: DataFrame, forms: DataFrame) -> DataFrame:
    """Join each activity to the form catalog and parse `lines` from the form's `items_slot`.

    `kind` is null for forms missing from the catalog.
    """
    routed = lookup(activities, forms, ["form_guid"])
    with_raw_lines = routed.withColumn(
        "_lines", get_slot_value("answers", "items_slot")
    )
    return with_raw_lines.select(
        "*", with_pushdown_barrier(product_lines("_lines")).alias("lines")
    ).drop("_lines")


def lookup_cost_center(activities: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each activity's `cost_center`, which is null if its location is unknown or malformed."""
    cost_center = location_cost_center("payload").alias("cost_center")
    cost_centers = locations.select("location_guid", cost_center)
    return lookup(activities, cost_centers, ["location_guid"])


def validate_payloads(payloads: DataFrame, forms: DataFrame) -> DataFrame:
    """Parse and route one payload per activity, adding sync fields and any rejection `reason`."""
    routed = route_forms(parse_activities(payloads), forms)
    with_slots = extract_slots(routed, REQUISITION_SLOTS | USAGE_SLOTS)
    return with_slots.withColumn("reason", expr(_PAYLOAD_REASON_SQL))


def validate_locations(
    validated_payloads: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add `cost_center` and `status` (valid, ignored or rejected) to `validate_payloads` output."""
    return (
        lookup_cost_center(validated_payloads, locations)
        .withColumn("reason", coalesce("reason", expr(_LOCATION_REASON_SQL)))
        .withColumn("status", expr(_STATUS_SQL))
    )


def validate_payloads_and_locations(
    payloads: DataFrame, forms: DataFrame, locations: DataFrame
) -> DataFrame:
    """Validate one payload per activity, along with its location."""
    return validate_locations(validate_payloads(payloads, forms), locations)


def validate_listings(
    listings: DataFrame, payloads: DataFrame, forms: DataFrame, locations: DataFrame
) -> DataFrame:
    """Validate listings, one per guid, using their earliest payloads."""
    return validate_payloads_and_locations(
        join_payloads(listings, get_first_payloads(payloads)), forms, locations
    )


def get_valid_reports(
    listings: DataFrame, payloads: DataFrame, forms: DataFrame
) -> DataFrame:
    """Return the listings that are valid usage reports, with their `parent_folio` and `lines`."""
    validated_payloads = validate_payloads(
        join_payloads(listings, get_first_payloads(payloads)), forms
    )
    is_valid_report = (col("kind") == USAGE) & col("reason").isNull()
    return validated_payloads.filter(is_valid_report).select(
        *listings.columns, "parent_folio", "lines"
    )


def explode_lines(activities: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per product line, with `columns` and a 1-based `line_number`."""
    exploded = activities.select(*columns, posexplode("lines").alias("index", "line"))
    return exploded.selectExpr(*columns, "index + 1 AS line_number", "line.*")


def explode_answers(activities: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per answer, with `columns`, `slot`, the `api_id` label and raw `value`."""
    answers = activities.select(*columns, posexplode("answers").alias("slot", "answer"))
    api_id = value_text("answer.apiId").alias("api_id")
    return answers.select(*columns, "slot", api_id, col("answer.Value").alias("value"))
