"""Base views over the ERP tables, shared by reports, models and repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fieldwright.operators.keyed import lookup
from fieldwright.sources.store import Store
from fieldwright.tables import DOCUMENT_EXT, DOCUMENTS, ITEMS, REQUISITION_TYPE

# Placeholder that reports use to group requisitions with no cost centre.
NO_COST_CENTER = "(none)"


def requisitions(erp: Store) -> DataFrame:
    """Return all requisition headers."""
    return erp.read(DOCUMENTS).filter(col("document_type_id") == REQUISITION_TYPE)


def get_extended_requisitions(erp: Store) -> DataFrame:
    """Return requisition headers with cost centre, urgency and ticket (null if no extension row)."""
    return requisitions(erp).join(erp.read(DOCUMENT_EXT), "document_id", "left")


def requisition_items(erp: Store, *columns: str) -> DataFrame:
    """Return all requisition items, joined with the given header or extension columns."""
    needs_extension = any(column in DOCUMENT_EXT.columns for column in columns)
    headers = get_extended_requisitions(erp) if needs_extension else requisitions(erp)
    lookup_df = headers.select("document_id", *columns)
    return lookup(erp.read(ITEMS), lookup_df, ["document_id"], "inner")
