"""Data quality reports for the ERP sync: rejections, header mismatches and mistyped folios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, struct

from fieldwright.functions.payloads import flag_emergency
from fieldwright.functions.text import normalize_folio
from fieldwright.operators.feed import first_listings, get_listed_guids
from fieldwright.operators.forms import explode_lines
from fieldwright.operators.keyed import first_per_key, semi_join, lookup
from fieldwright.operators.requisitions import lookup_contact
from fieldwright.sources.activities import (
    get_validated_activities,
    get_matched_reports,
    get_valid_requisitions,
)
from fieldwright.sources.erp import get_extended_requisitions, requisitions
from fieldwright.sources.store import Store
from fieldwright.tables import CONTACTS, FEED, ITEMS

REJECTION_REASONS = (
    "malformed_json",
    "missing_field",
    "missing_slot",
    "bad_lines",
    "bad_quantity",
    "missing_location",
)
_HEADER_FIELDS = (
    "folio",
    "contact_id",
    "comments",
    "cost_center",
    "is_emergency",
    "ticket",
)


def form_rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form's rejection rate and counts by reason, to identify forms that need fixing.

    Activities whose payload does not identify a form are counted under a null `form_guid`.
    """
    store = Store(spark, data_dir)
    return (
        get_validated_activities(store, get_listed_guids(store.read(FEED)))
        .groupBy("form_guid", "kind")
        .agg(
            count("*").alias("activities"),
            (count("reason") / count("*")).alias("rejected_share"),
            *(
                count_if(col("reason") == reason).alias(reason)
                for reason in REJECTION_REASONS
            ),
        )
    )


def header_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored requisition header fields that differ from the values recomputed from the form."""
    store = Store(spark, data_dir)
    stored_headers = get_extended_requisitions(store).withColumnRenamed(
        "activity_guid", "guid"
    )
    listings = first_listings(store.read(FEED), "consecutive").join(
        get_listed_guids(stored_headers), "guid"
    )
    expected_headers = (
        lookup_contact(get_valid_requisitions(store, listings), store.read(CONTACTS))
        .withColumnRenamed("consecutive", "folio")
        .withColumn("is_emergency", flag_emergency("service_type"))
        .select("guid", struct(*_HEADER_FIELDS).alias("form"))
    )
    stack_args = ", ".join(
        f"'{name}', string({name}), string(form.{name})" for name in _HEADER_FIELDS
    )
    return (
        lookup(stored_headers, expected_headers, ["guid"], "inner")
        .selectExpr(
            "document_id",
            "guid AS activity_guid",
            f"stack({len(_HEADER_FIELDS)}, {stack_args}) AS (field, stored_value, form_value)",
        )
        .filter("NOT (stored_value <=> form_value)")
    )


def suggest_report_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a parent requisition for orphan usage reports by joining on the normalized folio.

    Normalization strips spaces, a leading letter and leading zeros. To help verify the match,
    `requested_products` counts how many of the report's `products` are on that requisition.
    """
    store = Store(spark, data_dir)
    folios = requisitions(store).select("document_id", "folio")
    normalized_folios = folios.withColumn("number", normalize_folio("folio"))
    candidates = first_per_key(normalized_folios, ["number"], "document_id")
    orphans = (
        get_matched_reports(store)
        .filter("document_id IS NULL")
        .select(
            "guid",
            "parent_folio",
            "lines",
            normalize_folio("parent_folio").alias("number"),
        )
    )
    suggestions = lookup(orphans, candidates, ["number"], "inner")
    requested_products = store.read(ITEMS).selectExpr(
        "document_id", "description AS product_name"
    )
    overlap_counts = (
        semi_join(explode_lines(suggestions, "guid", "document_id"), requested_products)
        .groupBy("guid")
        .agg(count_distinct("product_name").alias("requested_products"))
    )
    return suggestions.join(overlap_counts, "guid", "left").selectExpr(
        "guid",
        "parent_folio",
        "document_id",
        "folio",
        "bigint(size(array_distinct(lines.product_name))) AS products",
        "zeroifnull(requested_products) AS requested_products",
    )
