"""Builders for small input datasets. All names and payloads are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fieldwright import tables
from fieldwright.tables import (
    DECIMAL,
    DOCUMENTS,
    FEED,
    FORMS,
    ITEMS,
    LOCATIONS,
    PAYLOADS,
    PRODUCTS,
    TIME,
    Table,
)

INPUT_TABLES = [value for value in vars(tables).values() if isinstance(value, Table)]
START_TIME = datetime(2019, 9, 5, 12)
NOW = datetime(2019, 10, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    DECIMAL: pa.decimal128(18, 4),
    TIME: pa.timestamp("us"),
}


def at(minute):
    return START_TIME + timedelta(minutes=minute)


def create_df(spark, ddl, rows):
    """A DataFrame of tuples, for columns written like 'id bigint, name string'."""
    schema = pa.schema(
        [(c.split()[0], _ARROW_TYPES[c.split()[1]]) for c in ddl.split(", ")]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table, ddl)


def write_table(table, rows, path):
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in table.columns.items()]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def line(name, quantity="1", unit="pieza"):
    return {"Value": [{"Value": cell} for cell in (name, "", "", quantity, unit)]}


def form(form_guid, slots, size=18, **fields):
    """Build an activity payload in the service's format. Unset slots default to empty strings."""
    return {
        "GUID": "any",
        "FormGUID": form_guid,
        "LocationGUID": "site",
        "CreatedOn": START_TIME.isoformat(),
        "Values": [{"apiId": f"q{n}", "Value": slots.get(n, "")} for n in range(size)],
        **fields,
    }


def requisition(*lines, technician="Ana", service_type="Rutina", **fields):
    return form(
        "frm-req-01", {3: technician, 4: service_type, 17: list(lines)}, **fields
    )


def make_usage_report(folio, *lines, **fields):
    return form("frm-use-01", {3: folio, 6: list(lines)}, size=16, **fields)


class InputDataset:
    """In-memory rows for all input tables, seeded with two forms and one site."""

    def __init__(self):
        self.rows = {table: [] for table in INPUT_TABLES}
        self.add_form("frm-req-01", "requisition", 17, True)
        self.add_form("frm-use-01", "usage", 6, False)
        self.add_site("site", "CC-1")

    @classmethod
    def load(cls, folder):
        dataset = cls()
        for table in INPUT_TABLES:
            dataset.rows[table] = pq.read_table(
                f"{folder}/{table.name}.parquet"
            ).to_pylist()
        return dataset

    def save(self, folder):
        for table, rows in self.rows.items():
            write_table(table, rows, f"{folder}/{table.name}.parquet")
        return str(folder)

    def add(self, table, **values):
        self.rows[table].append(dict.fromkeys(table.columns) | values)
        return self

    def add_form(self, *values):
        return self.add(FORMS, **dict(zip(FORMS.columns, values)))

    def add_site(self, location_guid, cost_center):
        payload = json.dumps({"Values": [{"Value": cost_center}]})
        return self.add(LOCATIONS, location_guid=location_guid, payload=payload)

    def add_product(self, name, price=None):
        product_id = len(self.rows[PRODUCTS]) + 1
        return self.add(
            PRODUCTS, product_id=product_id, product_name=name, price_list=price
        )

    def add_document(self, document_id, folio=None, items=(), **values):
        header = {
            "document_type_id": 40,
            "created_on": START_TIME,
            "folio": folio,
        } | values
        for line_number, (name, quantity) in enumerate(items, start=1):
            quantities = dict.fromkeys(["quantity", "qty_requested"], Decimal(quantity))
            key = {"document_id": document_id, "line_number": line_number}
            self.add(ITEMS, **key, description=name, **quantities)
        return self.add(DOCUMENTS, document_id=document_id, **header)

    def add_listing(self, guid, minute=0, folio=None, **values):
        seq = len(self.rows[FEED]) + 1
        return self.add(
            FEED, seq=seq, polled_at=at(minute), guid=guid, consecutive=folio, **values
        )

    def add_fetch(self, guid, payload, minute=0):
        text = json.dumps(payload) if isinstance(payload, dict) else payload
        fetch_id = len(self.rows[PAYLOADS]) + 1
        return self.add(
            PAYLOADS, fetch_id=fetch_id, guid=guid, fetched_at=at(minute), payload=text
        )

    def submit(self, guid, payload, minute=0, folio=None):
        """Add one feed listing and one fetched payload for an activity."""
        return self.add_listing(guid, minute, folio).add_fetch(guid, payload, minute)
