"""Parsers for the JSON payloads returned by the form service.

An activity's answers are indexed by position ("slot"), and each slot holds text or an array of line
items. Answers remain raw values (see `json_text`) until accessed, so only the slot containing the
line items is parsed further.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, get, struct, transform, when

from fieldwright.functions.columns import ColumnOrName, as_column, bind_once, built_once
from fieldwright.functions.json_text import (
    parse_object_array,
    parse_object,
    parse_value,
    value_text,
)
from fieldwright.functions.text import cast_number

# An activity's text fields, mapped from column name to the key in the service's JSON.
_ACTIVITY_FIELDS = {
    "payload_guid": "GUID",
    "form_guid": "FormGUID",
    "location_guid": "LocationGUID",
    "created_on_text": "CreatedOn",
}
_ENTRY_FIELDS = ("GUID", "Consecutive")

# Cell indexes within a product line. The unit cell is also used for the pay type.
PRODUCT_CELL_INDEX = 0
QUANTITY_CELL_INDEX = 3
UNIT_CELL_INDEX = 4

# The service type that marks a requisition as urgent.
EMERGENCY = "Emergencia"


@built_once
def parse_payload(text: ColumnOrName) -> Column:
    """Parse an activity's text fields and `answers`; null unless the text is a complete JSON object.

    `answers` holds (apiId, Value) pairs of raw values, or null if `Values` is not an array.
    `has_answers` indicates whether `Values` has a non-null value of any type.
    """

    def build_activity_struct(body: Column) -> Column:
        return _bind_texts(
            [body[field] for field in _ACTIVITY_FIELDS.values()],
            lambda texts: struct(
                *(
                    texts[index].alias(name)
                    for index, name in enumerate(_ACTIVITY_FIELDS)
                ),
                body["has_list_field"].alias("has_answers"),
                body["Values"].alias("answers"),
            ),
        )

    body = parse_object(
        text, [*_ACTIVITY_FIELDS.values(), "Values"], ["apiId", "Value"]
    )
    return bind_once(
        body, lambda parsed: when(parsed.isNotNull(), build_activity_struct(parsed))
    )


@built_once
def list_entries(body: ColumnOrName) -> Column:
    """Parse the entries of a list response; null unless the body is a complete JSON array."""

    def build_entry_struct(entry: Column) -> Column:
        return struct(
            *(value_text(entry[field]).alias(field) for field in _ENTRY_FIELDS)
        )

    entries = bind_once(
        parse_value(body), lambda value: parse_object_array(value, _ENTRY_FIELDS)
    )
    return transform(entries, build_entry_struct)


@built_once
def location_cost_center(payload: ColumnOrName) -> Column:
    """Extract the cost center from the first answer of a location response."""
    return bind_once(
        get_slot_value(parse_object(payload, ["Values"], ["Value"])["Values"], 0),
        value_text,
    )


def get_slot_value(answers: ColumnOrName, slot: ColumnOrName | int) -> Column:
    """Return the raw value of an answer, or null if it is missing."""
    return get(answers, slot)["Value"]


def get_slot_text(answers: ColumnOrName, slot: int) -> Column:
    """Return an answer as text (compact JSON for an array), or null if it is missing."""
    return value_text(get_slot_value(answers, slot))


def get_slot_texts(answers: ColumnOrName, slots: Sequence[int]) -> Column:
    """Return several answers as a text array, with a much smaller plan than `get_slot_text` calls."""
    positions = expr(f"array({', '.join(map(str, slots))})")
    return transform(positions, lambda slot: value_text(get_slot_value(answers, slot)))


@built_once
def product_lines(value: ColumnOrName) -> Column:
    """Parse raw line items as (product_name, quantity_text, quantity, unit); null if not an array."""

    def build_line_struct(cells: Column) -> Column:
        return _bind_texts(
            [
                get(cells, index)
                for index in (PRODUCT_CELL_INDEX, QUANTITY_CELL_INDEX, UNIT_CELL_INDEX)
            ],
            lambda texts: struct(
                texts[0].alias("product_name"),
                texts[1].alias("quantity_text"),
                cast_number(texts[1]).alias("quantity"),
                texts[2].alias("unit"),
            ),
        )

    return transform(
        transform(_get_nested_values(value), _get_nested_values), build_line_struct
    )


def flag_emergency(service_type: ColumnOrName) -> Column:
    """Return 1 if the service type exactly matches `EMERGENCY`, otherwise 0."""
    return as_column(service_type).eqNullSafe(EMERGENCY).cast("int")


def _get_nested_values(value: ColumnOrName) -> Column:
    return parse_object_array(value, ["Value"])["Value"]


def _bind_texts(values: Sequence[Column], func: Callable[[Column], Column]) -> Column:
    return bind_once(transform(array(*values), value_text), func)
