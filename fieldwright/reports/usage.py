"""Previews of how usage reports not yet loaded into the ERP would affect its documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwright.operators import usage
from fieldwright.operators.forms import explode_lines
from fieldwright.operators.keyed import lookup
from fieldwright.sources.activities import get_matched_reports
from fieldwright.sources.store import Store
from fieldwright.tables import ITEMS, PRODUCTS


def match_usage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usage report's parent document and status: current, superseded or orphan."""
    return usage.mark_current(get_matched_reports(Store(spark, data_dir))).selectExpr(
        "guid",
        "seq",
        "parent_folio",
        "size(lines) AS line_count",
        "candidates",
        "document_id",
        "status",
    )


def unapplied_usage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage lines that will not be applied to the ERP, each with its first matching cause."""
    store = Store(spark, data_dir)
    reports = get_matched_reports(store)
    lines = explode_lines(usage.mark_current(reports), "guid", "document_id", "status")
    last_lines = (
        explode_lines(reports, "guid")
        .groupBy("guid", "product_name")
        .agg(F.max("line_number").alias("last_line"))
    )
    catalog = (
        store.read(PRODUCTS).selectExpr("product_name", "true AS in_catalog").distinct()
    )
    requested_products = (
        store.read(ITEMS)
        .selectExpr("document_id", "description AS product_name", "true AS requested")
        .distinct()
    )
    lines = lookup(lines, last_lines, ["guid", "product_name"])
    lines = lookup(lines, catalog, ["product_name"])
    lines = lookup(lines, requested_products, ["document_id", "product_name"])
    cause_expr = """
        CASE
            WHEN status != 'current' THEN status
            WHEN in_catalog IS NULL THEN 'not_in_catalog'
            WHEN line_number < last_line THEN 'overwritten'
            WHEN requested IS NULL THEN 'not_requested'
        END AS cause
    """
    return lines.selectExpr(
        "guid", "line_number", "document_id", "product_name", "quantity", cause_expr
    ).filter("cause IS NOT NULL")
