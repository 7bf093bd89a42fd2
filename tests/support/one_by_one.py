"""Sequential, pure-Python reference implementation of the sync, used to verify the Spark jobs."""

import copy
import json
import re
from contextlib import suppress
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import groupby
from operator import eq, itemgetter

from fieldwright import tables

LOOKBACK = timedelta(minutes=10)


def _get_nth_value(entries, index):
    entry = (
        entries[index] if isinstance(entries, list) and index < len(entries) else None
    )
    return entry.get("Value") if isinstance(entry, dict) else None


def _parse_json_object(text):
    try:
        parsed = json.loads(text or "")
    except ValueError:
        return {}
    return parsed if isinstance(parsed, dict) else {}


def _parse_quantity(text):
    if text and re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]{1,4})? *", text):
        return Decimal(text) if abs(Decimal(text)) < 10**14 else None
    return None


class ReferenceSync:
    def __init__(self, dataset, forms=None, equality_fn=eq):
        self.same = equality_fn
        rows = copy.deepcopy({table.name: rows for table, rows in dataset.rows.items()})
        self.feed = sorted(rows[tables.FEED.name], key=lambda row: row["seq"])
        fetches = sorted(rows[tables.PAYLOADS.name], key=lambda row: -row["fetch_id"])
        self.payloads = {row["guid"]: row["payload"] for row in fetches}
        self.sites = {
            row["location_guid"]: row["payload"] for row in rows[tables.LOCATIONS.name]
        }
        self.forms = {row["form_guid"]: row for row in forms or rows[tables.FORMS.name]}
        self.documents = sorted(
            rows[tables.DOCUMENTS.name], key=lambda row: row["document_id"]
        )
        self.products = sorted(
            rows[tables.PRODUCTS.name], key=lambda row: row["product_id"]
        )
        self.contacts = rows[tables.CONTACTS.name]
        folios = {row["document_id"]: row["folio"] for row in self.documents}
        self.items = [
            item
            | {
                "folio": folios.get(item["document_id"]),
                "is_new": False,
                "touched": False,
            }
            for item in rows[tables.ITEMS.name]
        ]
        ids = (
            row["document_id"]
            for table in tables.DOCUMENT_TABLES
            for row in rows[table.name]
        )
        self.last_document_id = max(ids, default=0)
        self.done = {row["activity_guid"] for row in self.documents} | {None}

    def load_requisitions(self, feed=None):
        for activity in self._new_activities(feed or self.feed, ["requisition"]):
            self._load(activity)
        return self

    def run_batch(self):
        self.load_requisitions()
        for activity in self._new_activities(self.feed, ["usage"]):
            self._apply(activity)
        return self

    def run_stream(self):
        pending_reports = []
        for activity in self._new_activities(self.feed, ["requisition", "usage"]):
            if activity["kind"] == "usage":
                if not self._apply(activity):
                    pending_reports.append(activity)
                continue
            self._load(activity)
            for report in [
                r for r in pending_reports if r["subject"] == activity["consecutive"]
            ]:
                pending_reports.remove(report)
                if activity["polled_at"] <= report["polled_at"] + LOOKBACK:
                    self._apply(report | {"parent_at": activity["polled_at"]})
        return self

    def _new_activities(self, feed, kinds):
        for listing in feed:
            activity = listing["guid"] not in self.done and self._read(listing["guid"])
            if activity and activity["kind"] in kinds:
                self.done.add(listing["guid"])
                yield listing | activity

    def _read(self, guid):
        """Parse an activity's payload, returning None if it is missing or invalid."""
        body = _parse_json_object(self.payloads.get(guid))
        form = self.forms.get(body.get("FormGUID"))
        answers = body.get("Values")
        rows = form and _get_nth_value(answers, form["items_slot"])
        if not isinstance(rows, list):
            return None
        cells = [_get_nth_value(rows, index) for index in range(len(rows))]
        lines = [
            (
                _get_nth_value(c, 0),
                _parse_quantity(_get_nth_value(c, 3)),
                _get_nth_value(c, 4),
            )
            for c in cells
        ]
        required = [
            _get_nth_value(answers, 3),
            *(cell for line in lines for cell in line[:2]),
        ]
        if form["kind"] == "usage":
            required.append(body.get("GUID"))
        else:
            site = _parse_json_object(self.sites.get(body.get("LocationGUID")))
            required += [
                _get_nth_value(site.get("Values"), 0),
                *(line[2] for line in lines),
            ]
            required += [_get_nth_value(answers, slot) for slot in (4, 5, 8)]
        return (
            None
            if None in required
            else form | {"subject": required[0], "lines": lines}
        )

    def _product(self, name):
        return next(
            (row for row in self.products if self.same(row["product_name"], name)), None
        )

    def _load(self, activity):
        self.last_document_id += 1
        matching_contacts = [
            c
            for c in self.contacts
            if self.same(c["contact_name"], activity["subject"])
        ]
        header = {
            "document_id": self.last_document_id,
            "folio": activity["consecutive"],
            "activity_guid": activity["guid"],
            "source_document_id": None,
            "contact_id": min(
                (contact["contact_id"] for contact in matching_contacts), default=0
            ),
        }
        self.documents.append(header)
        for line_number, (name, quantity, unit) in enumerate(
            activity["lines"], start=1
        ):
            if self._product(name) is None:
                next_id = self.products[-1]["product_id"] + 1 if self.products else 1
                self.products.append(
                    {"product_id": next_id, "product_name": name, "unit": unit}
                )
            product = self._product(name)
            item = {
                "line_number": line_number,
                "description": name,
                "quantity": quantity,
                "qty_requested": quantity,
                "qty_used": None,
                "pay_type": unit if activity["has_pay_type"] else None,
                "catalog_product_id": product["product_id"],
                "cost_price": product.get("price_list") or 0,
            }
            self.items.append(header | item | {"is_new": True, "touched": True})

    def _apply(self, activity):
        """Apply a usage report and return whether its parent document was found."""
        folio = activity["subject"]
        parent_ids = [
            d["document_id"] for d in self.documents if self.same(d["folio"], folio)
        ]
        if not parent_ids:
            return False
        items = [item for item in self.items if item["document_id"] == parent_ids[0]]
        for item in items:
            item.update(quantity=0, qty_used=0, touched=True)
        for name, quantity, _ in activity["lines"]:
            for item in items:
                if self.same(item["description"], name) and self._product(name):
                    item.update(quantity=quantity, qty_used=quantity)
        if activity["lines"]:
            children = [
                d for d in self.documents if d["source_document_id"] == parent_ids[0]
            ]
            self._stamp(activity, children)
        return True

    def _stamp(self, report, children):
        for child in children:
            child["activity_guid"] = report["guid"]


class ReferenceLiveSync(ReferenceSync):
    """Replays the recorded polls, stopping at the first malformed one.

    Child documents are only visible from their `created_on` time onward.
    """

    def __init__(self, dataset):
        super().__init__(dataset)
        self.feed = []
        sort_key = itemgetter("polled_at", "response_id")
        pages = sorted(dataset.rows[tables.POLL_RESPONSES], key=sort_key)
        with suppress(ValueError):
            for _, poll_pages in groupby(pages, itemgetter("polled_at")):
                self.feed += [
                    page
                    | {
                        "guid": entry.get("GUID"),
                        "consecutive": entry.get("Consecutive"),
                    }
                    for page in poll_pages
                    for entry in json.loads(page["body"])
                ]

    def _stamp(self, report, children):
        earliest_child_at = min(
            (child["created_on"] for child in children), default=datetime.max
        )
        stamped_at = max(
            report["polled_at"],
            report.get("parent_at", datetime.min),
            earliest_child_at,
        )
        for child in children:
            if child["created_on"] <= stamped_at <= report["polled_at"] + LOOKBACK:
                child.update(activity_guid=report["guid"], stamped_at=stamped_at)
