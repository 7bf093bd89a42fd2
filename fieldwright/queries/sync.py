"""Queries that run the batch sync or its individual steps and read back the tables written."""

from __future__ import annotations

import json
from contextlib import suppress
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, max_by, when

from fieldwright import files
from fieldwright.functions.text import collated_name
from fieldwright.operators.keyed import lookup, union_by_name
from fieldwright.plans.compaction import compact_target
from fieldwright.plans.history import ITEM_HISTORY, write_item_history
from fieldwright.plans.increments import RUN_LOG, catch_up_weekly
from fieldwright.plans.quarantine import (
    recheck_quarantine,
    sync_released,
    validate_feed,
)
from fieldwright.plans.repairs import remove_surplus_requisitions, reprice_items
from fieldwright.plans.sync import (
    LEDGER,
    SyncRun,
    onboard_form,
    run_sync,
    run_sync_with_settings,
    sync_into,
)
from fieldwright.queries.trial import (
    PROCESSING_TIME,
    new_scratch_target_path,
    create_scratch_target,
)
from fieldwright.scratch import materialize, scratch_path, scratch_scope
from fieldwright.settings import ERP_CODES, REQUISITION, USAGE, Form
from fieldwright.sources.changes import Change, Target, replace_rows
from fieldwright.sources.database_target import DatabaseTarget
from fieldwright.sources.embedded import (
    copy_tables,
    embedded_database,
    names_fit_an_index,
)
from fieldwright.sources.parts import Part
from fieldwright.sources.store import Store
from fieldwright.tables import (
    DOCUMENT_EXT,
    DOCUMENT_FISCAL,
    DOCUMENTS,
    ERP_TABLES,
    ITEMS,
    PRODUCTS,
)

MINIMAL_FORM_CATALOG = (
    Form("frm-req-01", REQUISITION, 17),
    Form("frm-use-01", USAGE, 6),
)
ONBOARDED_FORM = Form("frm-req-10", REQUISITION, 17, has_pay_type=True)

# Write previews to a separate table, or the real run would skip those activities.
LEDGER_PREVIEW = replace(LEDGER, name="sync_ledger_preview")

_QUANTITY_COLUMNS = ("qty_requested", "quantity", "qty_used")
_LINE_COLUMNS = (
    "description",
    "quantity",
    "pay_type",
    "catalog_product_id",
    "cost_price",
)


def sync_requisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new requisition forms, and return the inserted lines with their prices."""
    erp = run_sync(
        spark,
        data_dir,
        new_scratch_target_path(spark),
        PROCESSING_TIME,
        kinds=[REQUISITION],
    )
    header_columns = (
        "activity_guid",
        "folio",
        "contact_id",
        "cost_center",
        "is_emergency",
    )
    return _get_added_lines(erp).select(*ITEMS.key, *header_columns, *_LINE_COLUMNS)


def reconcile_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the usage reports to the existing documents, and return all items afterwards."""
    erp = run_sync(
        spark, data_dir, new_scratch_target_path(spark), PROCESSING_TIME, kinds=[USAGE]
    )
    return _get_items_with_ledger(erp).select(
        *ITEMS.key, "description", *_QUANTITY_COLUMNS, "report_guid"
    )


def sync_all_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load requisitions and apply usage reports in one run, and return all items afterwards."""
    return get_synced_items(
        run_sync(spark, data_dir, new_scratch_target_path(spark), PROCESSING_TIME)
    )


def sync_collated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync using a collation that ignores case and trailing spaces, and return all items."""
    erp = run_sync(
        spark,
        data_dir,
        new_scratch_target_path(spark),
        PROCESSING_TIME,
        matching=collated_name,
    )
    contacts = erp.read(DOCUMENTS).select("document_id", "contact_id")
    product_names = erp.read(PRODUCTS).selectExpr(
        "product_id AS catalog_product_id", "product_name"
    )
    items = lookup(_get_items_with_ledger(erp), contacts, ["document_id"])
    return lookup(items, product_names, ["catalog_product_id"]).select(
        *ITEMS.key,
        *(
            "contact_id",
            "description",
            "catalog_product_id",
            "product_name",
            "cost_price",
        ),
        *_QUANTITY_COLUMNS,
        "is_new",
    )


def sync_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sync from a settings file with only two forms, and return the affected items."""
    settings_file = f"{scratch_path(spark, 'settings')}/sync.json"
    forms = [asdict(form) for form in MINIMAL_FORM_CATALOG]
    settings = {
        "input": data_dir,
        "target": new_scratch_target_path(spark),
        "forms": forms,
    }
    files.publish_text(spark, settings_file, json.dumps(settings))
    erp = run_sync_with_settings(spark, settings_file, PROCESSING_TIME)
    return _get_affected_items(erp).select(
        *ITEMS.key, "description", "pay_type", *_QUANTITY_COLUMNS, "is_new"
    )


class _SimulatedCrash(Exception):
    """Raised to simulate a failure partway through a run."""


class _CrashingStore(Store):
    """A target that fails after the headers are written and before the items are."""

    def write_part(self, change: Change, number: int) -> Part:
        if change.table not in (DOCUMENTS, DOCUMENT_EXT):
            raise _SimulatedCrash(change.table.name)
        return super().write_part(change, number)


def sync_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash a sync between table writes, rerun it, and count the stored rows per document."""
    target_dir = new_scratch_target_path(spark)
    with suppress(_SimulatedCrash):
        crashing_store = _CrashingStore(spark, target_dir, base=data_dir)
        sync_into(crashing_store, crashing_store, PROCESSING_TIME)
    if Store(spark, target_dir).version:
        raise RuntimeError("the stopped run is visible to readers")
    erp = run_sync(spark, data_dir, target_dir, PROCESSING_TIME)

    dependent_dfs = [
        erp.read(DOCUMENT_EXT).selectExpr("document_id", "true AS ext_rows"),
        erp.read(DOCUMENT_FISCAL).selectExpr("document_id", "true AS fiscal_rows"),
        erp.read(ITEMS).selectExpr("document_id", "true AS item_rows", "qty_used"),
    ]
    count_columns = ["ext_rows", "fiscal_rows", "item_rows"]
    totals = (
        union_by_name(dependent_dfs)
        .groupBy("document_id")
        .agg(
            *(count(name).alias(name) for name in count_columns),
            F.sum("qty_used").alias("qty_used"),
        )
    )
    headers = erp.read(DOCUMENTS).select("document_id", "folio", "activity_guid")
    return headers.join(totals, "document_id", "left").fillna(0, count_columns)


def sync_weekly_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load requisitions from the feed in weekly increments, and return the run log."""
    run_log = catch_up_weekly(
        spark, data_dir, new_scratch_target_path(spark), PROCESSING_TIME
    ).read(RUN_LOG)
    return run_log.selectExpr(
        "date(range_start) AS week_start", "* EXCEPT (range_start, range_end)"
    )


def sync_into_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sync against a copy of the ERP in an SQL database, and return the affected items.

    The database generates the ids, so new documents are identified by their form's guid.
    """
    inputs = Store(spark, data_dir)
    with embedded_database(spark) as database:
        copy_tables(
            inputs,
            database,
            ERP_TABLES,
            index_text=names_fit_an_index(inputs, ERP_TABLES),
        )
        erp = DatabaseTarget(database)
        sync_into(inputs, erp, PROCESSING_TIME)

        guids = erp.read(DOCUMENTS).select("document_id", "activity_guid")
        product_names = erp.read(PRODUCTS).selectExpr(
            "product_id AS catalog_product_id", "product_name"
        )
        items = lookup(_get_affected_items(erp), guids, ["document_id"])
        return materialize(
            lookup(items, product_names, ["catalog_product_id"]).selectExpr(
                "if(is_new, activity_guid, string(document_id)) AS document_ref",
                "line_number",
                "document_id",
                "description",
                "product_name",
                "cost_price",
                *_QUANTITY_COLUMNS,
            )
        )


def onboard_form_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a form to the catalog after a requisition load, and return the backfilled lines."""
    target_dir = new_scratch_target_path(spark)
    initial_load = run_sync(
        spark, data_dir, target_dir, PROCESSING_TIME, kinds=[REQUISITION]
    )
    erp = onboard_form(spark, data_dir, target_dir, ONBOARDED_FORM, PROCESSING_TIME)
    lines = _get_added_lines(erp, after_version=initial_load.version)
    return lines.select(*ITEMS.key, "activity_guid", "folio", *_LINE_COLUMNS)


def validate_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each listed activity by its form, and quarantine invalid ones with a reason."""
    return validate_feed(create_scratch_target(spark, data_dir))


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid activities, then revalidate each using its latest payload."""
    target = create_scratch_target(spark, data_dir)
    validate_feed(target)
    return recheck_quarantine(target)


def sync_released_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a sync, load rejected activities fixed by a later fetch, and return their outcomes."""
    target_dir = new_scratch_target_path(spark)
    recheck_results = recheck_quarantine(
        run_sync(spark, data_dir, target_dir, PROCESSING_TIME)
    )
    released = recheck_results.filter("status = 'released'").select(
        "guid", "first_reason"
    )
    ledger = sync_released(spark, data_dir, target_dir, PROCESSING_TIME).read(LEDGER)
    return released.join(ledger.select("guid", "kind", "status", "document_id"), "guid")


def requisition_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the header, extension and fiscal rows of new requisitions, and return them."""
    erp = create_scratch_target(spark, data_dir)
    erp.commit(
        SyncRun.over(erp, erp, PROCESSING_TIME, kinds=[REQUISITION]).header_changes()
    )
    return (
        erp.read_appended(DOCUMENTS)
        .join(erp.read_appended(DOCUMENT_EXT), "document_id")
        .join(erp.read_appended(DOCUMENT_FISCAL), "document_id")
        .select(
            *("document_id", "activity_guid", "folio", "contact_id", "comments"),
            *("cost_center", "is_emergency", "ticket", "date_document", "created_on"),
            *ERP_CODES[DOCUMENTS.name],
            *ERP_CODES[DOCUMENT_FISCAL.name],
        )
    )


def register_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only the unknown products of new requisitions, and return the full catalog."""
    erp = create_scratch_target(spark, data_dir)
    erp.commit(
        SyncRun.over(erp, erp, PROCESSING_TIME, kinds=[REQUISITION]).product_changes()
    )
    new_products = erp.read_appended(PRODUCTS).selectExpr(
        "product_id", "true AS is_new"
    )
    return (
        erp.read(PRODUCTS)
        .join(new_products, "product_id", "left")
        .fillna({"is_new": False})
    )


def stamp_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the report guids to child documents, and return each child's old and new guid."""
    erp = create_scratch_target(spark, data_dir)
    previous_guids = erp.read(DOCUMENTS).selectExpr(
        "document_id", "activity_guid AS previous_guid"
    )
    erp.commit(SyncRun.over(erp, erp, PROCESSING_TIME, kinds=[USAGE]).stamp_changes())
    children = erp.read(DOCUMENTS).filter("source_document_id IS NOT NULL")
    return children.join(previous_guids, "document_id").selectExpr(
        "document_id",
        "source_document_id",
        "previous_guid",
        "activity_guid",
        "NOT (activity_guid <=> previous_guid) AS stamped",
    )


def sync_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the sync and return one outcome per listed activity, leaving the ERP unchanged."""
    erp = create_scratch_target(spark, data_dir)
    erp.commit(
        [replace_rows(LEDGER_PREVIEW, SyncRun.over(erp, erp, PROCESSING_TIME).outcomes)]
    )
    return erp.read(LEDGER_PREVIEW).drop("kind", "line_count")


def item_quantity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of the items that reports overwrite, with its validity interval."""
    target = create_scratch_target(spark, data_dir)
    write_item_history(target)
    return target.read(ITEM_HISTORY)


def compact_sync_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a target after weekly loads and two repairs, and return its items."""
    target_dir = new_scratch_target_path(spark)
    erp = catch_up_weekly(spark, data_dir, target_dir, PROCESSING_TIME)
    with scratch_scope(spark):
        reprice_items(erp)
        remove_surplus_requisitions(erp)
    erp = compact_target(spark, target_dir)

    product_names = erp.read(PRODUCTS).selectExpr(
        "product_id AS catalog_product_id", "product_name"
    )
    items = lookup(erp.read(ITEMS), product_names, ["catalog_product_id"])
    header_columns = {
        DOCUMENTS: "folio",
        DOCUMENT_EXT: "cost_center",
        DOCUMENT_FISCAL: "annex_version",
    }
    for table, column in header_columns.items():
        items = lookup(
            items, erp.read(table).select("document_id", column), ["document_id"]
        )
    line_columns = ("description", "quantity", "cost_price", "catalog_product_id")
    return items.select(
        *ITEMS.key, *line_columns, *header_columns.values(), "product_name"
    )


def summarize_documents(erp: Target, existing_documents: DataFrame) -> DataFrame:
    """Return existing and newly synced documents with extension and fiscal fields and item totals.

    `linked_items` counts the items whose description exactly matches their catalog product's name.
    """
    new_documents = erp.read(LEDGER).filter(
        f"status = 'applied' AND kind = '{REQUISITION}'"
    )
    document_refs = new_documents.selectExpr(
        "guid AS document_ref", "document_id"
    ).union(existing_documents.selectExpr("string(document_id)", "document_id"))
    product_names = erp.read(PRODUCTS).selectExpr(
        "product_id AS catalog_product_id", "product_name"
    )
    totals = (
        lookup(erp.read(ITEMS), product_names, ["catalog_product_id"])
        .groupBy("document_id")
        .agg(
            count("*").alias("item_rows"),
            count_if(col("product_name") == col("description")).alias("linked_items"),
            F.sum("qty_used").alias("qty_used"),
        )
    )
    documents = erp.read(DOCUMENTS).join(document_refs, "document_id")
    for dependent_df in (erp.read(DOCUMENT_EXT), erp.read(DOCUMENT_FISCAL), totals):
        documents = documents.join(dependent_df, "document_id", "left")
    return documents.fillna(0, ["item_rows", "linked_items"]).select(
        *(
            "document_ref",
            "document_id",
            "folio",
            "activity_guid",
            "cost_center",
            "annex_version",
        ),
        *("item_rows", "linked_items", "qty_used"),
    )


def get_synced_items(erp: Store) -> DataFrame:
    """Return all items with their folio and a flag for those the sync inserted."""
    folios = erp.read(DOCUMENTS).select("document_id", "folio")
    return lookup(_get_items_with_ledger(erp), folios, ["document_id"]).select(
        *ITEMS.key,
        *("folio", "description", "catalog_product_id", "cost_price"),
        *_QUANTITY_COLUMNS,
        "is_new",
    )


def _get_items_with_ledger(erp: Target) -> DataFrame:
    """Return all items with their document's `is_new` flag and latest report from the ledger."""
    report_seq = when(col("kind") == USAGE, col("seq"))
    documents = (
        erp.read(LEDGER)
        .filter("status = 'applied'")
        .groupBy("document_id")
        .agg(
            bool_or(col("kind") == REQUISITION).alias("is_new"),
            max_by("guid", report_seq).alias("report_guid"),
        )
    )
    return lookup(erp.read(ITEMS), documents, ["document_id"]).fillna({"is_new": False})


def _get_affected_items(erp: Target) -> DataFrame:
    return _get_items_with_ledger(erp).filter("is_new OR report_guid IS NOT NULL")


def _get_added_lines(erp: Store, after_version: int = 0) -> DataFrame:
    documents, extensions, items = (
        erp.read_appended(table, after_version)
        for table in (DOCUMENTS, DOCUMENT_EXT, ITEMS)
    )
    headers = documents.select("document_id", "activity_guid", "folio", "contact_id")
    return lookup(
        items, headers.join(extensions, "document_id"), ["document_id"], "inner"
    )
