"""Queries that run the repair jobs on the ERP tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwright.plans import repairs
from fieldwright.queries.trial import create_scratch_target
from fieldwright.tables import ITEMS


def duplicate_requisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requisitions loaded more than once, and return the removed documents."""
    return repairs.remove_surplus_requisitions(create_scratch_target(spark, data_dir))


def repair_missing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete partially loaded requisitions from their forms, and return the inserted items."""
    return repairs.insert_missing_items(create_scratch_target(spark, data_dir)).select(
        *ITEMS.key,
        *("description", "quantity", "qty_requested", "pay_type", "catalog_product_id"),
        *("cost_price", "must_be_delivered", "tax_type_id", "tax_perc", "product_id"),
        *("discount_perc", "unit_price", "total"),
    )


def reprice_zero_cost_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the cost of lines loaded before their product had a price, and return them."""
    return repairs.reprice_items(create_scratch_target(spark, data_dir)).selectExpr(
        *ITEMS.key,
        "catalog_product_id",
        "old_cost_price",
        "cost_price",
        "CAST(quantity * cost_price AS DECIMAL(38, 8)) AS added_cost",
    )


def merge_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge products that differ only in case or whitespace, and return the removed duplicates."""
    return repairs.merge_products(create_scratch_target(spark, data_dir))
