"""Build ERP rows from valid requisition forms."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when

from fieldwright.functions.columns import coalesce_zero
from fieldwright.functions.payloads import flag_emergency
from fieldwright.functions.text import KeyNormalizer, exact_name
from fieldwright.functions.times import timestamp_ntz_lit
from fieldwright.operators.keyed import lookup_by_name, anti_join
from fieldwright.operators.ordered import assign_ids
from fieldwright.settings import ERP_CODES, ErpCodes
from fieldwright.tables import (
    DOCUMENT_EXT,
    DOCUMENT_FISCAL,
    DOCUMENTS,
    ITEMS,
    PRODUCTS,
    Table,
)


def lookup_contact(
    requisitions: DataFrame, contacts: DataFrame, matching: KeyNormalizer = exact_name
) -> DataFrame:
    """Add the lowest `contact_id` matching the technician's name, or 0 if there is no match."""
    contact_ids_df = contacts.groupBy(matching("contact_name").alias("technician")).agg(
        F.min("contact_id").alias("contact_id")
    )
    return lookup_by_name(requisitions, contact_ids_df, "technician", matching).fillna(
        {"contact_id": 0}
    )


def find_new_products(
    lines: DataFrame,
    products: DataFrame,
    order_by: Sequence[str],
    matching: KeyNormalizer = exact_name,
) -> DataFrame:
    """Return the `order_by` columns, unit and name from the first line of each uncataloged product."""
    name_key = matching("product_name").alias("name")
    first_line = F.min(struct(*order_by, "unit", "product_name")).alias("first")
    return anti_join(
        lines.groupBy(name_key).agg(first_line), products.select(name_key)
    ).select("first.*")


def build_products(
    lines: DataFrame,
    products: DataFrame,
    order_by: Sequence[str],
    start_after: int,
    codes: ErpCodes = ERP_CODES,
    matching: KeyNormalizer = exact_name,
) -> DataFrame:
    """Build unpriced catalog rows for new products, with ids in order of first occurrence.

    Each row keeps the `order_by` columns of the product's first line.
    """
    new_products_df = find_new_products(lines, products, order_by, matching)
    numbered_df = assign_ids(new_products_df, order_by, "product_id", start_after)
    default_cols = {"unit_sale": col("unit"), "price_list": lit(None)}
    return numbered_df.withColumns(
        _get_constant_columns(PRODUCTS, codes) | default_cols
    )


def lookup_product(
    lines: DataFrame, products: DataFrame, matching: KeyNormalizer = exact_name
) -> DataFrame:
    """Add the lowest `catalog_product_id` that has the line's name, and that `price_list`."""
    catalog_df = products.groupBy(matching("product_name").alias("product_name")).agg(
        F.min("product_id").alias("catalog_product_id"),
        min_by("price_list", "product_id").alias("price_list"),
    )
    return lookup_by_name(lines, catalog_df, "product_name", matching)


def build_documents(
    requisitions: DataFrame,
    contacts: DataFrame,
    now: datetime,
    codes: ErpCodes = ERP_CODES,
    matching: KeyNormalizer = exact_name,
) -> DataFrame:
    """Build one document header per requisition, dated at the processing time."""
    return _build_table_rows(
        DOCUMENTS,
        lookup_contact(requisitions, contacts, matching),
        codes,
        folio=col("consecutive"),
        activity_guid=col("guid"),
        date_document=timestamp_ntz_lit(now),
        created_on=timestamp_ntz_lit(now),
        source_document_id=lit(None),
    )


def build_document_ext(requisitions: DataFrame) -> DataFrame:
    """Build one row per requisition with its cost centre, emergency flag and ticket."""
    flagged_df = requisitions.withColumn("is_emergency", flag_emergency("service_type"))
    return DOCUMENT_EXT.conform(flagged_df)


def build_document_fiscal(
    requisitions: DataFrame, codes: ErpCodes = ERP_CODES
) -> DataFrame:
    return _build_table_rows(DOCUMENT_FISCAL, requisitions, codes)


def build_items(
    lines: DataFrame,
    products: DataFrame,
    codes: ErpCodes = ERP_CODES,
    matching: KeyNormalizer = exact_name,
) -> DataFrame:
    """Build one item per line at list price. `products` must contain every line's product name."""
    return _build_table_rows(
        ITEMS,
        lookup_product(lines, products, matching),
        codes,
        description=col("product_name"),
        qty_requested=col("quantity"),
        qty_used=lit(None),
        pay_type=when(col("has_pay_type"), col("unit")),
        cost_price=coalesce_zero("price_list"),
    )


def _build_table_rows(
    table: Table, df: DataFrame, codes: ErpCodes, **columns: Column
) -> DataFrame:
    return table.conform(df.withColumns(_get_constant_columns(table, codes) | columns))


def _get_constant_columns(table: Table, codes: ErpCodes) -> dict[str, Column]:
    return {name: lit(value) for name, value in codes[table.name].items()}
