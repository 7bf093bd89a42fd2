"""Sync job: load new requisition forms into the ERP, then update documents from usage reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from itertools import chain
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size, to_json

from fieldwright import files
from fieldwright.functions.text import KeyNormalizer, exact_name
from fieldwright.operators import usage
from fieldwright.operators import requisitions as build
from fieldwright.operators.feed import first_listings
from fieldwright.operators.forms import (
    REQUISITION_SLOTS,
    USAGE_SLOTS,
    join_payloads,
    validate_locations,
    validate_payloads,
    explode_lines,
    get_first_payloads,
)
from fieldwright.operators.keyed import lookup
from fieldwright.operators.narrowing import KeyFilter, Lookup
from fieldwright.operators.ordered import assign_ids
from fieldwright.scratch import materialize, scratch_scope
from fieldwright.session import run_concurrently, shared_property
from fieldwright.settings import (
    ERP_CODES,
    NAME_NORMALIZERS,
    REQUISITION,
    USAGE,
    ErpCodes,
    Form,
    SyncSettings,
    form_catalog,
)
from fieldwright.sources.changes import (
    Change,
    Target,
    append_rows,
    delete_rows,
    update_rows,
)
from fieldwright.sources.store import Store
from fieldwright.tables import (
    CONTACTS,
    DOCUMENT_EXT,
    DOCUMENT_FISCAL,
    DOCUMENT_TABLES,
    DOCUMENTS,
    FEED,
    FORMS,
    ITEMS,
    LOCATIONS,
    PAYLOADS,
    PRODUCTS,
    RESPONSE_CODEC,
    TIME,
    Table,
)

# Processing status of each listed activity: registered, ignored, rejected or applied. A report
# without a parent is orphan (in batch runs), or pending or expired (in streaming runs).
LEDGER = Table(
    "sync_ledger",
    key=("guid",),
    looked_up_by=("guid", "document_id"),
    columns={
        "guid": "string",
        "seq": "bigint",
        "listings": "bigint",
        "status": "string",
        "reason": "string",
        "document_id": "bigint",
        "kind": "string",
        "line_count": "int",
    },
)

QUARANTINE = Table(
    "sync_quarantine",
    key=("guid",),
    columns={"guid": "string", "reason": "string", "payload": "string"},
)

# Usage reports without a parent document, with the data needed to apply them later.
UNMATCHED_REPORTS = Table(
    "unmatched_reports",
    key=("guid",),
    looked_up_by=("guid", "arrived_at"),
    columns={
        "guid": "string",
        "seq": "bigint",
        "listings": "bigint",
        "arrived_at": TIME,
        "parent_folio": "string",
        "status": "string",
        "lines_json": "string",
    },
)

BOOKKEEPING_TABLES = (LEDGER, QUARANTINE, UNMATCHED_REPORTS)
REPORT_COLUMNS = ("guid", "seq", "listings", "arrived_at", "parent_folio", "lines")
_CONTENT_COLUMNS = (
    *("payload", "reason", "kind", "has_pay_type", "location_guid", "lines"),
    *REQUISITION_SLOTS,
    *USAGE_SLOTS,
)


@dataclass
class SyncRun:
    """A single sync run that computes the ERP changes for a batch of feed rows.

    The result is equivalent to processing activities sequentially in arrival order, except that a
    report can also match a parent listed after it. Activities in the ledger are skipped unless
    their status is in `revisit`. Forms whose kind is not in `kinds` are left for another run. Names
    and folios are normalized with `matching` for comparison; guids always match exactly, and stored
    text keeps its original spelling.

    `payloads` and `locations` may be callables that fetch only the required keys. `recorded`
    overrides the ERP's default lookup of the listed guids.
    """

    feed: DataFrame
    payloads: DataFrame | Lookup
    locations: DataFrame | Lookup
    forms: DataFrame
    erp: Target
    now: datetime
    kinds: Sequence[str] = (REQUISITION, USAGE)
    revisit: Sequence[str] = ()
    codes: ErpCodes = field(default_factory=lambda: ERP_CODES)
    matching: KeyNormalizer = exact_name
    recorded: Callable[[Table, str, KeyFilter], DataFrame] | None = None

    @classmethod
    def over(cls, inputs: Store, erp: Target, now: datetime, **options: Any) -> Self:
        """Create a run from the form service tables in `inputs`, unless overridden in `options`."""
        tables = {
            "feed": FEED,
            "payloads": PAYLOADS,
            "locations": LOCATIONS,
            "forms": FORMS,
        }
        input_dfs = {
            name: inputs.read(table)
            for name, table in tables.items()
            if name not in options
        }
        return cls(erp=erp, now=now, **input_dfs, **options)

    def changes(self) -> list[Change]:
        """Return all changes to commit, or an empty list if there is nothing to process."""
        if self.is_idle():
            return []
        steps = [self.bookkeeping_changes]
        if REQUISITION in self.kinds:
            steps += [self.header_changes, self.product_changes, self.item_changes]
        if USAGE in self.kinds:
            steps += [self.quantity_changes, self.stamp_changes]
        return list(chain.from_iterable(run_concurrently(self.spark, steps)))

    def is_idle(self) -> bool:
        return self.activities.isEmpty()

    @property
    def spark(self) -> SparkSession:
        return self.feed.sparkSession

    @shared_property
    def listed(self) -> KeyFilter:
        return KeyFilter(self.feed.select("guid"))

    def stored(self, table: Table, names: DataFrame) -> DataFrame:
        """Read the ERP table rows that match `names` on its column. May return a superset."""
        key_filter = self.listed.leading_to(names, self.matching)
        return self.erp.read_matching(table, *names.columns, key_filter)

    @shared_property
    def registered(self) -> DataFrame:
        """Each guid with `registered_as`, the first document that has it or had it before being retagged."""
        read_matching = self.recorded or partial(
            self.erp.read_matching, all_versions=True
        )
        documents = read_matching(DOCUMENTS, "activity_guid", self.listed)
        return documents.groupBy(col("activity_guid").alias("guid")).agg(
            F.min("document_id").alias("registered_as")
        )

    @shared_property
    def listings(self) -> DataFrame:
        """The first listing of each activity that is not in the ledger or has a status in `revisit`."""
        ledger_rows = (self.recorded or self.erp.read_matching)(
            LEDGER, "guid", self.listed
        )
        processed = ledger_rows.filter(~col("status").isin(*self.revisit))
        return (
            first_listings(self.feed, "polled_at", "consecutive")
            .join(processed.select("guid"), "guid", "left_anti")
            .join(self.registered, "guid", "left")
            .withColumnRenamed("polled_at", "arrived_at")
        )

    @shared_property
    def activities(self) -> DataFrame:
        """The activities this run processes, each parsed and validated once."""
        validated = (
            validate_payloads(self._with_payloads(self.listings), self.forms)
            .filter(col("kind").isNull() | col("kind").isin(*self.kinds))
            .select(*self.listings.columns, *_CONTENT_COLUMNS)
        )
        locations = (
            self.locations if REQUISITION in self.kinds else LOCATIONS.empty(self.spark)
        )
        if callable(locations) or self.listed.pays_off_on(locations):
            # Keep payloads only for rejected activities and for requisitions, which can still be rejected.
            retained_payload = expr(
                f"if(reason IS NOT NULL OR kind = '{REQUISITION}', payload, NULL)"
            )
            validated = materialize(
                validated.withColumn("payload", retained_payload),
                compression=RESPONSE_CODEC,
            )
            valid_requisitions = validated.filter(
                f"kind = '{REQUISITION}' AND reason IS NULL"
            )
            locations = self._only(
                locations, valid_requisitions.select("location_guid")
            )
        outcome_columns = {
            "status": expr("if(registered_as IS NULL, status, 'registered')"),
            "reason": expr("if(registered_as IS NULL, reason, NULL)"),
            "payload": expr("if(status = 'rejected', payload, NULL)"),
        }
        return materialize(
            validate_locations(validated, locations).withColumns(outcome_columns)
        )

    def _with_payloads(self, listings: DataFrame) -> DataFrame:
        """Join each listing to its first payload, dropping registered ones' payloads before the shuffle."""
        if callable(self.payloads) or self.listed.pays_off_on(self.payloads):
            listings = materialize(listings)
            key_filter = self.listed.leading_to(
                listings.filter("registered_as IS NULL").select("guid")
            )
            payloads = (
                self.payloads(key_filter) if callable(self.payloads) else self.payloads
            )
            return join_payloads(
                listings, get_first_payloads(key_filter.sift(payloads))
            )
        unregistered = lookup(self.payloads, self.registered, ["guid"], "left_anti")
        return join_payloads(listings, get_first_payloads(unregistered))

    def _only(self, rows: DataFrame | Lookup, keys: DataFrame) -> DataFrame:
        key_filter = self.listed.leading_to(keys)
        return key_filter.select(rows(key_filter) if callable(rows) else rows)

    def valid(self, kind: str) -> DataFrame:
        return self.activities.filter(f"status = 'valid' AND kind = '{kind}'")

    @shared_property
    def requisitions(self) -> DataFrame:
        """The valid requisitions, with document ids assigned in arrival order.

        Child rows can outlive their header, so ids start after the maximum across all document tables.
        """
        max_id = self.erp.highest_id("document_id", *DOCUMENT_TABLES)
        return assign_ids(self.valid(REQUISITION), ["seq"], "document_id", max_id)

    @shared_property
    def stored_products(self) -> DataFrame:
        """The stored catalog, pruned to the products referenced by this run's forms."""
        referenced_products = self.stored(PRODUCTS, self.product_names())
        return (
            materialize(referenced_products)
            if self.listed.is_short
            else referenced_products
        )

    def product_names(self) -> DataFrame:
        return explode_lines(self.activities).select("product_name")

    @shared_property
    def new_products(self) -> DataFrame:
        """The catalog rows to insert, each with the `seq` of the first requisition that references it."""
        max_id = self.erp.highest_id("product_id", PRODUCTS)
        lines = explode_lines(self.valid(REQUISITION), "seq")
        order_by = ["seq", "line_number"]
        catalog = self.stored_products
        return build.build_products(
            lines, catalog, order_by, max_id, self.codes, self.matching
        )

    @shared_property
    def products(self) -> DataFrame:
        """The union of stored and new products. `seq` is null for stored products."""
        if REQUISITION not in self.kinds:
            return self.stored_products
        return self.stored_products.unionByName(
            self.new_products, allowMissingColumns=True
        )

    @shared_property
    def new_items(self) -> DataFrame:
        lines = explode_lines(self.requisitions, "document_id", "has_pay_type")
        return build.build_items(lines, self.products, self.codes, self.matching)

    def header_changes(self) -> list[Change]:
        """Return the changes that append each requisition's header, extension and fiscal rows."""
        technicians = self.valid(REQUISITION).selectExpr("technician AS contact_name")
        contacts = self.stored(CONTACTS, technicians)
        requisitions = self.requisitions
        headers = build.build_documents(
            requisitions, contacts, self.now, self.codes, self.matching
        )
        return [
            append_rows(DOCUMENTS, headers),
            append_rows(DOCUMENT_EXT, build.build_document_ext(requisitions)),
            append_rows(
                DOCUMENT_FISCAL, build.build_document_fiscal(requisitions, self.codes)
            ),
        ]

    def product_changes(self) -> list[Change]:
        return [append_rows(PRODUCTS, self.new_products)]

    def item_changes(self) -> list[Change]:
        return [append_rows(ITEMS, self.new_items)]

    def find_parents(self, reports: DataFrame) -> DataFrame:
        """Look up each report's parent among the stored documents and those created by this run."""
        stored_documents = self.stored(
            DOCUMENTS, reports.selectExpr("parent_folio AS folio")
        )
        folios = stored_documents.select("folio", "document_id")
        if REQUISITION in self.kinds:
            folios = folios.union(
                self.requisitions.select("consecutive", "document_id")
            )
        return usage.lookup_parent(reports, folios, self.matching)

    @shared_property
    def reports(self) -> DataFrame:
        """The valid usage reports with their `status` and, if applied, their `document_id`."""
        matched = self.find_parents(self.valid(USAGE).select(*REPORT_COLUMNS))
        status = expr("if(document_id IS NULL, 'orphan', 'applied')")
        return materialize(matched.withColumn("status", status))

    @shared_property
    def applied_reports(self) -> DataFrame:
        return self.reports.filter("status = 'applied'")

    @shared_property
    def parents(self) -> KeyFilter:
        return self.listed.leading_to(self.applied_reports.select("document_id"))

    @shared_property
    def reports_applied_before(self) -> DataFrame:
        ledger_rows = self.erp.read_matching(LEDGER, "document_id", self.parents)
        applied = ledger_rows.filter(f"status = 'applied' AND kind = '{USAGE}'")
        return applied.select("document_id", "seq", "line_count")

    def used_quantities(self, reports: DataFrame) -> DataFrame:
        """Return the reported quantities of catalog products. Expects one report per document."""
        quantities = usage.get_reported_quantities(
            reports, "document_id", matching=self.matching
        )
        return usage.filter_catalog_lines(quantities, self.products, self.matching)

    def quantity_changes(self) -> list[Change]:
        """Return the changes that update item quantities from each document's latest report."""
        items = self.erp.read_matching(ITEMS, "document_id", self.parents)
        if REQUISITION in self.kinds:
            items = items.union(self.new_items)
        latest_reports = usage.get_latest_reports(
            self.applied_reports, self.reports_applied_before
        )
        reported_items = lookup(items, latest_reports, ["document_id"], "left_semi")
        quantities = self.used_quantities(latest_reports)
        updated_items = usage.apply_used_quantities(
            reported_items, quantities, "document_id", self.matching
        )
        return [update_rows(ITEMS, updated_items, ["quantity", "qty_used"])]

    def stamp_changes(self) -> list[Change]:
        """Return the changes that tag child documents with their parent's latest non-empty report guid."""
        latest_reports = usage.get_latest_reports(
            self.applied_reports.filter("size(lines) > 0").select(
                "document_id", "seq", "guid"
            ),
            self.reports_applied_before.filter("line_count > 0"),
        )
        children = self.erp.read_matching(DOCUMENTS, "source_document_id", self.parents)
        return [
            update_rows(
                DOCUMENTS,
                usage.tag_child_documents(children, latest_reports),
                ["activity_guid"],
            )
        ]

    @shared_property
    def outcomes(self) -> DataFrame:
        """The ledger rows of this run, one per activity."""
        skipped = self.activities.filter("status != 'valid'").withColumns(
            {"document_id": col("registered_as"), "line_count": lit(None)}
        )
        outcomes = LEDGER.conform(skipped)
        common_columns = {"line_count": size("lines"), "reason": lit(None)}
        if REQUISITION in self.kinds:
            requisition_rows = self.requisitions.withColumns(
                common_columns | {"status": lit("applied")}
            )
            outcomes = outcomes.union(LEDGER.conform(requisition_rows))
        if USAGE in self.kinds:
            report_rows = self.reports.withColumns(
                common_columns | {"kind": lit(USAGE)}
            )
            outcomes = outcomes.union(LEDGER.conform(report_rows))
        return outcomes

    def bookkeeping_changes(self) -> list[Change]:
        """Return the changes to the ledger, quarantine and unmatched reports tables."""
        changes = []
        if self.revisit:
            changes += [
                delete_rows(table, self.activities) for table in BOOKKEEPING_TABLES
            ]
        changes.append(append_rows(LEDGER, self.outcomes))
        changes.append(
            append_rows(QUARANTINE, self.activities.filter("status = 'rejected'"))
        )
        if USAGE in self.kinds:
            unmatched = self.reports.filter("status != 'applied'")
            serialized = unmatched.withColumn("lines_json", to_json("lines"))
            changes.append(append_rows(UNMATCHED_REPORTS, serialized))
        return changes


def sync_into(inputs: Store, erp: Target, now: datetime, **options: Any) -> None:
    """Run the sync against any target in one commit. `options` are fields of `SyncRun`."""
    with scratch_scope(inputs.spark):
        if changes := SyncRun.over(inputs, erp, now, **options).changes():
            erp.commit(changes)


def run_sync(
    spark: SparkSession, input_dir: str, target_dir: str, now: datetime, **options: Any
) -> Store:
    """Sync the feed in `input_dir` into `target_dir`, timestamping new documents with `now`."""
    target = Store(spark, target_dir, base=input_dir)
    sync_into(target, target, now, **options)
    return target


def run_sync_with_settings(
    spark: SparkSession, settings_file: str, now: datetime
) -> Store:
    """Run the sync with the folders, forms, ERP codes and matching rule from a JSON settings file."""
    settings = SyncSettings.from_json(files.read_text(spark, settings_file))
    forms = form_catalog(spark, settings.forms)
    options = {
        "forms": forms,
        "codes": settings.codes,
        "matching": NAME_NORMALIZERS[settings.matching],
    }
    return run_sync(spark, settings.input, settings.target, now, **options)


def onboard_form(
    spark: SparkSession, input_dir: str, target_dir: str, form: Form, now: datetime
) -> Store:
    """Add a form to the stored catalog if missing, and backfill activities that earlier runs ignored."""
    target = Store(spark, target_dir, base=input_dir)
    new_form = form_catalog(spark, [form]).join(
        target.read(FORMS), "form_guid", "left_anti"
    )
    target.commit([append_rows(FORMS, new_form)])
    sync_into(target, target, now, kinds=[form.kind], revisit=["ignored"])
    return target
