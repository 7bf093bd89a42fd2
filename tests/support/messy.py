"""Generator for a small random dataset covering edge cases and data quality issues.

Values are drawn from small pools, so keys collide and timestamps fall exactly on boundaries. Some
timestamps are out of order. All text, including the malformed payloads, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import batched, groupby
from operator import itemgetter

from fieldwright import tables
from tests.support.world import InputDataset, at, form, line, requisition

PRODUCT_NAMES = [
    *["Válvula 1/2"] * 8,
    *["Tubo", "Cable", "Grasa", "O'Ring ñ", "Sello 🔧"] * 3,
    *["tubo", "Tubo ", " Tubo", "Tubos", "Cable  fino", "cable fino", "Válvula 1/2"],
    *["", " ", 'Codo "A\\B"\n', "Gras", "Grsaa", "Cbl", "[]"],
]
VALID_QUANTITIES = ["1", "2", "0", "-1", "+3", " 0.75 ", "007", "99999999999999.9999"]
INVALID_QUANTITIES = [
    "1,5",
    "1/2",
    "NaN",
    "",
    "1e3",
    "1.",
    ".5",
    "0.00001",
    "1\n",
    "٣",
    "9" * 15,
    None,
]
FOLIO_PREFIXES = [""] * 9 + ["F0", " "]
TECHNICIANS = ["Ana", "Ana", "ANA ", "Beto", "Íñigo", "Nadie"]
SITES = (
    ["site"] * 12
    + ["north", "south", "blank"] * 3
    + ["cut", "bare", "nowhere", "", None]
)
COST_CENTERS = ["CC-1"] * 4 + ["CC-2", "cc-2", "", "*", "(none)", None]
MALFORMED_PAYLOADS = [
    None,
    "",
    "[]",
    "null",
    "<html>busy</html>",
    '{"Fault":"closed"}',
    '[{"GUID":"g1"}',
]
NUM_ACTIVITIES = 260


def generate_messy_dataset(seed):
    rng = random.Random(seed)
    dataset = InputDataset()
    dataset.add_form("frm-req-02", "requisition", 12, False)
    dataset.add_form("frm-use-02", "usage", 6, False)
    dataset.add_site("north", "CC-2").add_site("south", "CC-1").add_site("blank", "")
    dataset.add(
        tables.LOCATIONS, location_guid="cut", payload='{"Values":[{"Value":"CC-9"}'
    )
    dataset.add(tables.LOCATIONS, location_guid="bare", payload='{"Values":[]}')
    _add_catalogs(dataset, rng)
    _add_documents(dataset, rng)
    # Many documents share this GUID, so it represents a valid form that was loaded repeatedly.
    lines = [line("Tubo"), line("Nuevo"), line("Otro", unit="m"), line("Nuevo")]
    dataset.submit("g7", requisition(*lines))
    _add_activities(dataset, rng)
    for rows in dataset.rows.values():
        rng.shuffle(rows)
    _add_recorded_polls(dataset, rng)
    return dataset


def _add_recorded_polls(dataset, rng):
    """Add the feed as paginated service responses, with failed calls and one truncated page."""
    feed = sorted(dataset.rows[tables.FEED], key=itemgetter("polled_at", "seq"))
    pages = [
        (
            poll_time,
            json.dumps(
                [{"GUID": r["guid"], "Consecutive": r["consecutive"]} for r in page]
            ),
        )
        for poll_time, listings in groupby(feed, itemgetter("polled_at"))
        for page in batched(listings, 3)
    ]
    pages[-20] = (pages[-20][0], pages[-20][1][:-1])
    for response_id, (polled_at, body) in zip(
        rng.sample(range(9999), len(pages)), pages
    ):
        dataset.add(
            tables.POLL_RESPONSES,
            response_id=response_id,
            polled_at=polled_at,
            body=body,
        )
    failed_calls = [
        ("login", pages[40][0], None),
        ("list", pages[40][0], "g1"),
        ("detail", None, "g90"),
    ]
    failed_calls.append(("location", None, None))
    for fault_id, (endpoint, polled_at, subject) in enumerate(failed_calls * 2):
        call_fields = {"endpoint": endpoint, "polled_at": polled_at, "subject": subject}
        dataset.add(tables.SERVICE_FAULTS, fault_id=fault_id, **call_fields, body="[]")


def _value_or_null(rng, value, non_null_probability=0.9):
    return value if rng.random() < non_null_probability else None


def _random_amount(rng):
    return _value_or_null(
        rng, Decimal(rng.choice(["0", "1", "1", "2", "2", "3.5", "0.125", "-1", "400"]))
    )


def _random_timestamp(rng):
    """Return a timestamp within the polling period or on one of a few dates across the year."""
    if rng.random() < 0.4:
        return at(rng.randrange(0, 900, 5))
    return datetime(2019, 2, 20) + timedelta(days=rng.randrange(0, 250, 10))


def _add_catalogs(dataset, rng):
    for name in rng.sample(PRODUCT_NAMES, 16) + [
        "TUBO",
        "Cable fino ",
        "Cable  fino",
        None,
        None,
    ]:
        dataset.add_product(name, _random_amount(rng))
        dataset.rows[tables.PRODUCTS][-1]["product_type_id"] = _value_or_null(
            rng, rng.randint(1, 4)
        )
    contacts = [
        (5, "Ana"),
        (5, "Ana"),
        (3, "ANA "),
        (9, "Ana"),
        (7, "íñigo"),
        (8, None),
    ]
    for contact_id, name in contacts:
        dataset.add(tables.CONTACTS, contact_id=contact_id, contact_name=name)
    for event_id in range(60):
        delivered_at = rng.choice(
            [
                _random_timestamp(rng),
                _random_timestamp(rng),
                datetime(2019, 9, 3, 16, 35, 31),
                None,
            ]
        )
        dataset.add(
            tables.SERVICE_EVENTS,
            event_id=event_id // 2,
            folio=_value_or_null(rng, "7"),
            cost_center=rng.choice(COST_CENTERS),
            minutes_spent=_value_or_null(rng, -5),
            date_doc_delivery=delivered_at,
        )
    dataset.rows[tables.SERVICE_EVENTS] += dataset.rows[tables.SERVICE_EVENTS][:10]


def _add_documents(dataset, rng):
    for document_id in range(1, 141):
        key = {"document_id": document_id}
        if rng.random() < 0.9 and document_id < 139:
            source_id = rng.choice(
                [1, 1, document_id - 1, document_id, rng.randint(1, 20), 142]
            )
            dataset.add_document(
                document_id,
                folio=_value_or_null(
                    rng, str(rng.choice([document_id, rng.randint(1, 20)]))
                ),
                document_type_id=rng.choice([40, 40, 40, 41, 41, 42, 7]),
                created_on=_random_timestamp(rng),
                activity_guid=_value_or_null(
                    rng, f"g{rng.choice([7, rng.randrange(NUM_ACTIVITIES)])}", 0.5
                ),
                contact_id=rng.choice([0, 3, 5, 5, 8, 11, None]),
                comments=rng.choice(
                    ["Huele a quemado", "huele a QUEMADO", "Todo bien", "", None]
                ),
                source_document_id=_value_or_null(rng, source_id, 0.6),
                rate=_random_amount(rng),
            )
        if rng.random() < 0.85:
            dataset.add(
                tables.DOCUMENT_EXT,
                **key,
                cost_center=rng.choice(COST_CENTERS),
                is_emergency=rng.choice([0, 0, 1, 1, 2, None]),
                ticket=rng.choice(["s/n", "", None, f"T-{rng.randint(1, 40)}"]),
            )
        if rng.random() < 0.85:
            dataset.add(tables.DOCUMENT_FISCAL, **key, annex_version="3.3")
        for line_number in range(
            1, rng.choice([0, 1, 2, 4, 6, 60 if document_id < 9 else 3]) + 1
        ):
            amount_columns = (
                "quantity",
                "qty_requested",
                "qty_used",
                "cost_price",
                "tax_perc",
            )
            if rng.random() < 0.9:
                dataset.add(
                    tables.ITEMS,
                    **key,
                    line_number=line_number,
                    description=_value_or_null(rng, rng.choice(PRODUCT_NAMES)),
                    catalog_product_id=_value_or_null(rng, rng.randint(1, 24)),
                    **{name: _random_amount(rng) for name in amount_columns},
                )


def _add_activities(dataset, rng):
    minute = 0
    for index in range(NUM_ACTIVITIES):
        minute += (
            5000 if index in (200, 230) else rng.choice([0, 0, 0.5, 5, 5, 10, 10, -10])
        )
        guid = f"g{index}"
        created_on = at(minute - rng.choice([0, 0.5, 5, 10, 10.5, 30, -1]))
        duplicate_guids = [guid] * rng.randint(0, 5)
        for listed_guid in [
            *duplicate_guids,
            rng.choice([None, f"g{rng.randint(0, index)}"]),
        ]:
            dataset.add_listing(
                listed_guid,
                minute,
                folio=rng.choice(
                    [str(200 + index // 3)] * 8 + ["007", "x1", "12\n", None]
                ),
                location_guid=rng.choice(SITES),
                created_on=_value_or_null(
                    rng, created_on + timedelta(microseconds=rng.choice([0, 0, 1500]))
                ),
                visible_at=_value_or_null(
                    rng, at(minute) - timedelta(milliseconds=rng.choice([0, 1, -1]))
                ),
            )
        first_fetch = [guid] if rng.random() < 0.97 else []
        for fetched_guid in first_fetch + [f"g{rng.randint(0, index)}"] * (index % 2):
            delay = rng.choice([0, 0, 0.25, 10, 10.01, -1, 1440])
            dataset.add_fetch(
                fetched_guid, _random_payload(rng, index, created_on), minute + delay
            )
        _add_list_response(dataset, rng, guid, created_on)


def _add_list_response(dataset, rng, guid, created_on):
    entries = [
        {"GUID": guid, "Consecutive": "1"},
        {"GUID": guid},
        {"Consecutive": None},
    ]
    for _ in range(rng.randint(1, 2)):
        start = created_on - timedelta(seconds=rng.choice([0, 0, 30]))
        valid_body = json.dumps(rng.sample(entries, rng.randint(1, 3)))
        dataset.add(
            tables.LIST_RESPONSES,
            response_id=len(dataset.rows[tables.LIST_RESPONSES]) * 37 % 1009,
            window_from=start,
            window_to=start + timedelta(seconds=30),
            body=valid_body if rng.random() < 0.8 else rng.choice(MALFORMED_PAYLOADS),
        )


def _random_payload(rng, activity_index, created_on):
    lines = [_random_line(rng) for _ in range(rng.choice([0, 1, 2, 3, 6]))]
    lines = (
        lines
        if rng.random() < 0.94
        else rng.choice(["[]", "nada", None, [1], {"Value": []}])
    )
    form_guid, items_slot = rng.choice(
        [("frm-req-01", 17)] * 4
        + [("frm-use-01", 6)] * 4
        + [
            ("frm-req-02", 12),
            ("frm-use-02", 6),
            ("frm-req-10", 17),
            ("frm-chk-01", 16),
        ]
    )
    folio = rng.choice(
        [1, rng.randint(1, 20), *[200 + activity_index // 3 + rng.randint(-1, 2)] * 3]
    )
    slots = {
        0: rng.choice(["2019-09-05", "05/09/2019", "", "Ñ", "😀", "￮"]),
        2: rng.choice(["Andén", " ANDÉN", "Taller", ""]),
        3: (
            f"{rng.choice(FOLIO_PREFIXES)}{folio}"
            if items_slot == 6
            else rng.choice(TECHNICIANS)
        ),
        4: rng.choice(["Emergencia"] * 3 + ["emergencia", "Emergencia ", "Rutina"]),
        5: rng.choice(["P1", "P2", "P4", "p1", 17]),
        8: _value_or_null(rng, rng.choice(["", "línea\nnueva", "x" * 5000]), 0.97),
        items_slot: lines,
    }
    suffix = rng.choice(["", "", ".250", "Z", "-06:00"])
    timestamps = [created_on.isoformat() + suffix] * 20 + [
        "2019",
        "",
        "2019-09-31T10:00:00",
        None,
    ]
    size = rng.choice([18] * 30 + [0, 9])
    body = form(
        form_guid,
        slots,
        size,
        LocationGUID=rng.choice(SITES),
        CreatedOn=rng.choice(timestamps),
    )
    if body["Values"] and rng.random() < 0.2:
        body["Values"][1] = rng.choice(
            [{"apiId": "hora", "Value": "1"}, {"Value": "1"}, None, 4]
        )
    if rng.random() < 0.06:
        body[rng.choice(["GUID", "FormGUID", "Values"])] = rng.choice(
            [None, None, "text"]
        )
    text = json.dumps(
        body, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    return (
        text
        if rng.random() < 0.93
        else rng.choice([*MALFORMED_PAYLOADS, text[:-1], text + "}"])
    )


def _random_line(rng):
    quantity = rng.choice(
        VALID_QUANTITIES if rng.random() < 0.95 else INVALID_QUANTITIES
    )
    name = (
        rng.choice(PRODUCT_NAMES)
        if rng.random() < 0.9
        else f"Pieza {rng.randint(1, 30)}"
    )
    return line(
        _value_or_null(rng, name, 0.99),
        quantity,
        _value_or_null(rng, rng.choice(["pieza", "m"]), 0.98),
    )
