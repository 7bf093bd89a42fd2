"""Apply usage reports, which record how much of a requisition's materials was actually used.

A report references its parent document by folio. Each report fully replaces the previous one, so
the latest report per parent is selected first, and only then its last line per product.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when

from fieldwright.functions.columns import coalesce_zero
from fieldwright.functions.text import KeyNormalizer, exact_name
from fieldwright.functions.times import interval_lit, timestamp_ntz_lit
from fieldwright.operators.forms import explode_lines
from fieldwright.operators.keyed import semi_join, last_per_key, lookup, lookup_by_name


def lookup_parent(
    reports: DataFrame, documents: DataFrame, matching: KeyNormalizer = exact_name
) -> DataFrame:
    """Add each report's parent: the lowest `document_id`, of any type, with a matching folio.

    `candidates` counts the documents with that folio. Orphans get 0 and a null `document_id`.
    """
    parents_df = documents.groupBy(matching("folio").alias("parent_folio")).agg(
        F.min("document_id").alias("document_id"), count("*").alias("candidates")
    )
    return lookup_by_name(reports, parents_df, "parent_folio", matching).fillna(
        {"candidates": 0}
    )


def mark_current(reports: DataFrame) -> DataFrame:
    """Add a `status` of orphan, current or superseded to reports after the parent lookup."""
    latest_df = reports.groupBy("document_id").agg(F.max("seq").alias("_latest"))
    status = (
        when(col("document_id").isNull(), "orphan")
        .when(col("seq") == col("_latest"), "current")
        .otherwise("superseded")
    )
    return (
        lookup(reports, latest_df, ["document_id"])
        .withColumn("status", status)
        .drop("_latest")
    )


def get_latest_reports(reports: DataFrame, applied_reports: DataFrame) -> DataFrame:
    """Return each parent's latest report, unless a previous run already applied a later one."""
    applied_seqs_df = applied_reports.select("document_id", "seq")
    candidates_df = reports.unionByName(applied_seqs_df, allowMissingColumns=True)
    return last_per_key(candidates_df, ["document_id"], "seq").filter(
        col("guid").isNotNull()
    )


def get_reported_quantities(
    reports: DataFrame, *key_cols: str, matching: KeyNormalizer = exact_name
) -> DataFrame:
    """Return the last line's `quantity` per report and product. `key_cols` identify a report.

    The returned `product_name` is normalized with `matching`.
    """
    return (
        explode_lines(reports, *key_cols)
        .groupBy(*key_cols, matching("product_name").alias("product_name"))
        .agg(max_by("quantity", "line_number").alias("quantity"))
    )


def filter_catalog_lines(
    lines: DataFrame, products: DataFrame, matching: KeyNormalizer = exact_name
) -> DataFrame:
    """Drop lines whose product is not in the catalog, since reports never create products."""
    return semi_join(
        lines, products.select(matching("product_name").alias("product_name"))
    )


def apply_used_quantities(
    items: DataFrame,
    quantities: DataFrame,
    report_key: str,
    matching: KeyNormalizer = exact_name,
) -> DataFrame:
    """Set each item's `quantity` and `qty_used` to the reported quantity, or 0 if there is none."""
    usage_df = quantities.selectExpr(
        report_key, "product_name AS description", "quantity AS _used"
    )
    return (
        lookup_by_name(items, usage_df, "description", matching, [report_key])
        .withColumns(
            {"quantity": coalesce_zero("_used"), "qty_used": coalesce_zero("_used")}
        )
        .drop("_used")
    )


def tag_child_documents(documents: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each parent's direct children with its report's guid. Expects one report per parent."""
    report_guids_df = reports.selectExpr(
        "document_id AS source_document_id", "guid AS activity_guid"
    )
    return lookup(
        documents.drop("activity_guid"),
        report_guids_df,
        ["source_document_id"],
        "inner",
    )


def get_reports_to_retry(
    held_reports: DataFrame, earliest_arrival: datetime, lookback: timedelta
) -> DataFrame:
    """Return the held reports to retry in a batch that starts at `earliest_arrival`.

    These are the pending reports and, in case the poller's clock moved backwards, expired reports
    whose parent could still arrive within the lookback.
    """
    within_lookback = col("arrived_at") >= timestamp_ntz_lit(
        earliest_arrival - lookback
    )
    status = col("status")
    return held_reports.filter(
        (status == "pending") | ((status == "expired") & within_lookback)
    )


def is_parent_within_lookback(lookback: timedelta) -> Column:
    """Check whether a late-arriving parent was listed before its report expired."""
    return col("parent_arrived_at") <= col("arrived_at") + interval_lit(lookback)


def pending_or_expired_status(clock: datetime, lookback: timedelta) -> Column:
    """Return the status of a report without a parent: pending within the lookback, then expired."""
    is_expired = col("arrived_at") < timestamp_ntz_lit(clock - lookback)
    return when(is_expired, "expired").otherwise("pending")
