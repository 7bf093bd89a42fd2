"""Schemas of the source tables supplied by the form service and the ERP.

Tables owned by a single job are declared next to that job. All times are local wall-clock times.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

DECIMAL = "decimal(18,4)"
TIME = "timestamp_ntz"
# Overlapping polls produce duplicate data that lies further apart than Snappy's 64 KB window.
RESPONSE_CODEC = "zstd"

# Values of erp_documents.document_type_id.
REQUISITION_TYPE = 40
DELIVERY_TYPE = 41


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, key columns for updates and deletes, and SQL column types.

    Reading a missing table raises an error if it is externally `supplied`, and returns no rows if
    a job creates it. Data files are laid out for lookups on the `looked_up_by` columns, which
    default to the first key column. `compression` defaults to Spark's codec. Tables with `is_log`
    set are never used for lookups, so their large changes are not rewritten.
    """

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str]
    supplied: bool = False
    looked_up_by: tuple[str, ...] = ()
    compression: str | None = None
    is_log: bool = False

    @property
    def lookup_columns(self) -> tuple[str, ...]:
        return self.looked_up_by or self.key[:1]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    def conform(
        self, rows: DataFrame, columns: Iterable[str] | None = None
    ) -> DataFrame:
        """Select the table's columns, or the given subset, cast to their declared types."""
        return rows.selectExpr(
            *(
                f"CAST(`{c}` AS {self.columns[c]}) AS `{c}`"
                for c in columns or self.columns
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {sql_type}) AS `{name}`"
            for name, sql_type in self.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


# In a landed feed, `seq` is the poll ID followed by this many bits for the position in its list.
POSITION_BITS = 31

# One row per entry in each sliding-window poll response; `seq` is the arrival order.
FEED = Table(
    "activity_feed",
    key=("seq",),
    supplied=True,
    looked_up_by=("guid", "polled_at"),
    compression=RESPONSE_CODEC,
    columns={
        "seq": "bigint",
        "polled_at": TIME,
        "guid": "string",
        "consecutive": "string",
        "location_guid": "string",
        "created_on": TIME,
        "visible_at": TIME,
    },
)

# One row per activity detail request, with the raw response.
PAYLOADS = Table(
    "activity_payloads",
    key=("fetch_id",),
    supplied=True,
    looked_up_by=("guid",),
    compression=RESPONSE_CODEC,
    columns={
        "fetch_id": "bigint",
        "guid": "string",
        "fetched_at": TIME,
        "payload": "string",
    },
)

# One row per request to list the activities in a time window, with the raw response.
LIST_RESPONSES = Table(
    "list_responses",
    key=("response_id",),
    supplied=True,
    compression=RESPONSE_CODEC,
    is_log=True,
    columns={
        "response_id": "bigint",
        "window_from": TIME,
        "window_to": TIME,
        "body": "string",
    },
)

# A recording of the live service: one row per response page of each sliding-window poll.
POLL_RESPONSES = Table(
    "poll_responses",
    key=("response_id",),
    supplied=True,
    columns={"response_id": "bigint", "polled_at": TIME, "body": "string"},
)

# One row per failed request in that recording. A poll's `login` or `list` call is identified by
# its `polled_at`, and a `detail` or `location` call by the GUID in `subject`.
SERVICE_FAULTS = Table(
    "service_faults",
    key=("fault_id",),
    supplied=True,
    columns={
        "fault_id": "bigint",
        "endpoint": "string",
        "polled_at": TIME,
        "subject": "string",
        "http_status": "int",
        "body": "string",
    },
)

LOCATIONS = Table(
    "location_payloads",
    key=("location_guid",),
    supplied=True,
    columns={"location_guid": "string", "payload": "string"},
)

FORMS = Table(
    "form_catalog",
    key=("form_guid",),
    supplied=True,
    columns={
        "form_guid": "string",
        "kind": "string",
        "items_slot": "int",
        "has_pay_type": "boolean",
    },
)

DOCUMENTS = Table(
    "erp_documents",
    key=("document_id",),
    supplied=True,
    looked_up_by=("document_id", "activity_guid", "folio", "source_document_id"),
    columns={
        "document_id": "bigint",
        "module_id": "int",
        "document_type_id": "int",
        "doc_recipient_id": "int",
        "owned_business_entity_id": "int",
        "business_entity_id": "int",
        "depot_id": "int",
        "folio": "string",
        "date_document": TIME,
        "language_id": "int",
        "currency_id": "int",
        "rate": DECIMAL,
        "sub_total": DECIMAL,
        "total": DECIMAL,
        "total_tax": DECIMAL,
        "created_on": TIME,
        "created_by": "int",
        "activity_guid": "string",
        "contact_id": "bigint",
        "comments": "string",
        "source_document_id": "bigint",
    },
)

DOCUMENT_EXT = Table(
    "erp_document_ext",
    key=("document_id",),
    supplied=True,
    columns={
        "document_id": "bigint",
        "cost_center": "string",
        "is_emergency": "int",
        "ticket": "string",
    },
)

DOCUMENT_FISCAL = Table(
    "erp_document_fiscal",
    key=("document_id",),
    supplied=True,
    columns={
        "document_id": "bigint",
        "financial_operation_id": "int",
        "annex_version": "string",
    },
)

ITEMS = Table(
    "erp_document_items",
    key=("document_id", "line_number"),
    supplied=True,
    columns={
        "document_id": "bigint",
        "line_number": "int",
        "must_be_delivered": "int",
        "quantity": DECIMAL,
        "qty_requested": DECIMAL,
        "product_id": "bigint",
        "description": "string",
        "pay_type": "string",
        "discount_perc": DECIMAL,
        "tax_type_id": "int",
        "tax_perc": DECIMAL,
        "unit_price": DECIMAL,
        "total": DECIMAL,
        "cost_price": DECIMAL,
        "catalog_product_id": "bigint",
        "qty_used": DECIMAL,
    },
)

PRODUCTS = Table(
    "erp_products",
    key=("product_id",),
    supplied=True,
    looked_up_by=("product_name",),
    columns={
        "product_id": "bigint",
        "product_name": "string",
        "unit": "string",
        "unit_sale": "string",
        "available_for_sale": "int",
        "new_product": "int",
        "can_sale_negative": "int",
        "product_type_id": "int",
        "price_list": DECIMAL,
    },
)

# This view may contain duplicate rows, so it has no key.
CONTACTS = Table(
    "erp_contacts",
    key=(),
    supplied=True,
    looked_up_by=("contact_name",),
    columns={"contact_id": "bigint", "contact_name": "string"},
)

# The downstream report reads this view by column position.
SERVICE_EVENTS = Table(
    "service_events",
    key=(),
    supplied=True,
    columns={
        "event_id": "bigint",
        "document_id": "bigint",
        "folio": "string",
        "contact_id": "bigint",
        "site_name": "string",
        "cost_center": "string",
        "event_kind": "string",
        "remarks": "string",
        "minutes_spent": "int",
        "date_doc_delivery": TIME,
    },
)

DOCUMENT_TABLES = (DOCUMENTS, DOCUMENT_EXT, DOCUMENT_FISCAL, ITEMS)
ERP_TABLES = (*DOCUMENT_TABLES, PRODUCTS, CONTACTS)
LANDED_TABLES = (LIST_RESPONSES, FEED, PAYLOADS, LOCATIONS)
