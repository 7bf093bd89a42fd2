"""Build the version history (SCD Type 2) of items overwritten by successive usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from fieldwright.operators import usage
from fieldwright.operators.keyed import lookup
from fieldwright.operators.ordered import with_running_aggregates
from fieldwright.scratch import scratch_scope
from fieldwright.sources.activities import get_matched_reports
from fieldwright.sources.changes import replace_rows
from fieldwright.sources.store import Store
from fieldwright.tables import DECIMAL, ITEMS, PRODUCTS, TIME, Table

ITEM_HISTORY = Table(
    "item_history",
    key=("document_id", "line_number", "version"),
    columns={
        "document_id": "bigint",
        "line_number": "int",
        "version": "int",
        "report_guid": "string",
        "quantity": DECIMAL,
        "qty_used": DECIMAL,
        "valid_from": TIME,
        "valid_to": TIME,
    },
)


def write_item_history(target: Store) -> None:
    """Write each reported item's versions: 0 as currently stored, then one per report in arrival order."""
    with scratch_scope(target.spark):
        reports = get_matched_reports(target).withColumnRenamed("guid", "report_guid")
        quantities = usage.get_reported_quantities(reports, "report_guid")
        items = target.read(ITEMS).withColumn("stored", struct("quantity", "qty_used"))
        history = usage.apply_used_quantities(
            lookup(items, _build_document_versions(reports), ["document_id"], "inner"),
            usage.filter_catalog_lines(quantities, target.read(PRODUCTS)),
            "report_guid",
        )
        baseline_overrides = {
            name: expr(f"if(version = 0, stored.{name}, {name})")
            for name in ("quantity", "qty_used")
        }
        target.commit(
            [replace_rows(ITEM_HISTORY, history.withColumns(baseline_overrides))]
        )


def _build_document_versions(reports: DataFrame) -> DataFrame:
    """Build validity intervals: each report starts a new version of its parent and ends the previous one."""
    report_events = reports.select(
        "document_id", "seq", "report_guid", "polled_at"
    ).dropna()
    numbered = with_running_aggregates(
        report_events, ["document_id"], ["seq"], sums={"earlier": lit(1)}
    )
    bounds = numbered.selectExpr(
        "document_id",
        """stack(2, earlier + 1, report_guid, polled_at, NULL, earlier, NULL, NULL, polled_at)
           AS (version, report_guid, valid_from, valid_to)""",
    )
    return bounds.groupBy("document_id", "version").agg(
        *(F.max(name).alias(name) for name in ("report_guid", "valid_from", "valid_to"))
    )
