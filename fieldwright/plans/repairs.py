"""Repair jobs for the ERP tables: duplicate documents, missing lines, missing costs, duplicate products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct, when

from fieldwright.functions.text import clean_name
from fieldwright.operators.feed import get_listed_guids
from fieldwright.operators.forms import explode_lines
from fieldwright.operators.keyed import semi_join, lookup
from fieldwright.operators.requisitions import build_items, build_products
from fieldwright.scratch import materialize
from fieldwright.sources.activities import get_valid_requisitions
from fieldwright.sources.changes import append_rows, delete_rows, update_rows
from fieldwright.sources.erp import requisition_items, requisitions
from fieldwright.sources.store import Store
from fieldwright.tables import DOCUMENT_TABLES, DOCUMENTS, FEED, ITEMS, PRODUCTS, Table


def get_removed_rows_table(table: Table) -> Table:
    """Return the archive table for rows deleted from a document table."""
    return Table(f"removed_{table.name}", table.key, table.columns)


def remove_surplus_requisitions(target: Store) -> DataFrame:
    """Deduplicate requisitions by activity guid, keeping the lowest document id.

    References to a duplicate are updated to the kept document, and the deleted rows are archived.
    Returns the duplicate documents, and whether their lines match those of the kept document.
    """
    documents = requisitions(target).select("document_id", "activity_guid")
    kept_ids = documents.groupBy("activity_guid").agg(
        F.min("document_id").alias("kept_document_id")
    )
    duplicates = materialize(
        lookup(documents, kept_ids, ["activity_guid"], "inner").filter(
            "document_id != kept_document_id"
        )
    )
    comparison = _compare_lines(duplicates, target.read(ITEMS))

    id_mapping = duplicates.selectExpr(
        "document_id AS source_document_id", "kept_document_id"
    )
    relinked = lookup(
        target.read(DOCUMENTS), id_mapping, ["source_document_id"], "inner"
    ).withColumn("source_document_id", col("kept_document_id"))
    changes = [update_rows(DOCUMENTS, relinked, ["source_document_id"])]
    for table in DOCUMENT_TABLES:
        rows = materialize(
            lookup(target.read(table), duplicates, ["document_id"], "left_semi")
        )
        changes += [
            append_rows(get_removed_rows_table(table), rows),
            delete_rows(table, rows),
        ]
    target.commit(changes)
    return comparison


def _compare_lines(duplicates: DataFrame, items: DataFrame) -> DataFrame:
    """Add `item_rows` and `same_lines`, joining on line number to avoid collecting whole documents."""
    content = struct("description", "qty_requested")
    lines = items.select("document_id", "line_number", content.alias("content"))
    kept_lines = semi_join(
        lines.toDF("kept_document_id", "line_number", "kept_content"),
        duplicates.select("kept_document_id"),
    )
    duplicate_lines = lookup(lines, duplicates, ["document_id"], "inner")
    match_counts = (
        lookup(duplicate_lines, kept_lines, ["kept_document_id", "line_number"])
        .groupBy("document_id")
        .agg(
            count("*").alias("item_rows"),
            count_if(col("content") == col("kept_content")).alias("equal_rows"),
        )
    )
    kept_counts = kept_lines.groupBy("kept_document_id").agg(
        count("*").alias("kept_rows")
    )
    return (
        lookup(
            duplicates.join(match_counts, "document_id", "left"),
            kept_counts,
            ["kept_document_id"],
        )
        .fillna(0, ["item_rows", "equal_rows", "kept_rows"])
        .selectExpr(
            "document_id",
            "activity_guid",
            "kept_document_id",
            "item_rows",
            "item_rows = equal_rows AND item_rows = kept_rows AS same_lines",
        )
    )


def insert_missing_items(target: Store) -> DataFrame:
    """Insert the form lines missing from each requisition document, and return the inserted items.

    Existing items are never modified. Unknown products are added to the catalog as in the sync.
    """
    documents = requisitions(target).selectExpr("document_id", "activity_guid AS guid")
    guids = get_listed_guids(target.read(FEED)).join(
        get_listed_guids(documents), "guid"
    )
    forms = get_valid_requisitions(target, guids).select(
        "guid", "has_pay_type", "lines"
    )
    expected_lines = explode_lines(
        lookup(documents, forms, ["guid"], "inner"), "document_id", "has_pay_type"
    )
    missing_lines = materialize(
        expected_lines.join(target.read(ITEMS), list(ITEMS.key), "left_anti")
    )
    if missing_lines.isEmpty():
        return ITEMS.empty(target.spark)

    catalog = target.read(PRODUCTS)
    max_id = target.highest_id("product_id", PRODUCTS)
    new_products = build_products(missing_lines, catalog, ITEMS.key, max_id)
    new_items = build_items(
        missing_lines, catalog.union(PRODUCTS.conform(new_products))
    )
    target.commit([append_rows(PRODUCTS, new_products), append_rows(ITEMS, new_items)])
    return target.read(ITEMS).join(missing_lines, list(ITEMS.key), "left_semi")


def reprice_items(target: Store) -> DataFrame:
    """Backfill null or zero requisition item costs with the product's current list price.

    Returns the repriced items as stored after the update, with their `old_cost_price`.
    """
    prices = (
        target.read(PRODUCTS)
        .filter("price_list > 0")
        .selectExpr("product_id AS catalog_product_id", "price_list AS cost_price")
    )
    unpriced = (
        requisition_items(target)
        .filter("cost_price IS NULL OR cost_price = 0")
        .withColumnRenamed("cost_price", "old_cost_price")
    )
    repriced = materialize(lookup(unpriced, prices, ["catalog_product_id"], "inner"))
    if not repriced.isEmpty():
        target.commit([update_rows(ITEMS, repriced, ["cost_price"])])
    return target.read(ITEMS).join(
        repriced.select(*ITEMS.key, "old_cost_price"), list(ITEMS.key)
    )


def merge_products(target: Store) -> DataFrame:
    """Merge products whose names differ only in case or whitespace into the one with the lowest id.

    The surviving product gets the group's first non-null price, and items are remapped to it.
    Returns the removed duplicates.
    """
    normalized = target.read(PRODUCTS).withColumn(
        "clean_name", clean_name("product_name")
    )
    priced_id = when(col("price_list").isNotNull(), col("product_id"))
    duplicate_groups = (
        normalized.groupBy("clean_name")
        .agg(
            count("*").alias("members"),
            F.min("product_id").alias("survivor_id"),
            min_by("price_list", priced_id).alias("survivor_price"),
        )
        .filter("members > 1")
    )
    members = materialize(lookup(normalized, duplicate_groups, ["clean_name"], "inner"))
    duplicates = members.filter("product_id != survivor_id")
    survivors = members.filter("product_id = survivor_id").withColumn(
        "price_list", col("survivor_price")
    )
    id_mapping = duplicates.selectExpr(
        "product_id AS catalog_product_id", "survivor_id"
    )
    affected_items = lookup(
        target.read(ITEMS), id_mapping, ["catalog_product_id"], "inner"
    )
    remapped_items = affected_items.withColumn("catalog_product_id", col("survivor_id"))
    target.commit(
        [
            delete_rows(PRODUCTS, duplicates),
            update_rows(PRODUCTS, survivors, ["price_list"]),
            update_rows(ITEMS, remapped_items, ["catalog_product_id"]),
        ]
    )
    item_counts = affected_items.groupBy(
        col("catalog_product_id").alias("product_id")
    ).agg(count("*").alias("items_moved"))
    return (
        duplicates.select("product_id", "clean_name", "survivor_id", "survivor_price")
        .join(item_counts, "product_id", "left")
        .fillna({"items_moved": 0})
    )
