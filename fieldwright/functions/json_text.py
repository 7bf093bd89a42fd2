"""Strict JSON parsing, one nesting level at a time, that preserves values exactly as written.

With a string schema, `from_json` accepts any value, so one unexpected value never nulls out other
fields. However, it normalizes numbers (2.50 becomes 2.5) and makes an array indistinguishable from
a string that looks like one. Before parsing, numbers and such ambiguous strings are therefore
rewritten as strings prefixed with a NUL marker. A parsed *raw value* then starts with a bracket
only if it is an array or an object, and `value_text` removes the markers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
)

from fieldwright.functions.columns import ColumnOrName, as_column, bind_once

# By default the parser rejects strings over 20 million characters, such as an inlined photo.
_UNLIMITED_LENGTH_OPTIONS = {"maxStringLen": str(2**31 - 1)}
_STRICT_JSON_OPTIONS = _UNLIMITED_LENGTH_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRING_BODY = r'(?>[^"\\]*)(?:\\.[^"\\]*)*+'
_AMBIGUOUS_START = r"[\[{]|\\u00(?:00|[57][bB])"
# Punctuation, whitespace and the letters of true, false and null.
_STRUCTURAL_CHARS = r"(?>[\[\]{}:, \t\r\ntruefalsn]*)"
_UNAMBIGUOUS_RUN = rf'{_STRUCTURAL_CHARS}(?:"(?!{_AMBIGUOUS_START}){_STRING_BODY}"{_STRUCTURAL_CHARS})*+'
_NEXT_VALUE_TO_MARK = (
    rf'\G({_UNAMBIGUOUS_RUN})(?:({_NUMBER})(?=\s*+[,\]}}])|"({_STRING_BODY})")'
)
_MARKED_VALUE = r'(?<=[\[{,:])(?:"\\u0000([0-9-][^"]*)"|(")\\u0000)'


def parse_object(
    text: ColumnOrName, fields: Sequence[str], entry_fields: Sequence[str]
) -> Column:
    """Parse `fields` as raw values, or return null unless the text is one complete JSON object.

    The last field should be an array. It is parsed as in `parse_object_array` using `entry_fields`,
    and `has_list_field` indicates whether it has a non-null value of any type.
    """
    *leading_fields, list_field = fields

    def parse(marked_json: Column, list_type: str) -> Column:
        checksum_suffix = concat(lit(',{"_seal":"'), _checksum(text), lit('"}]'))
        schema = f"ARRAY<STRUCT<{_string_fields_ddl([*leading_fields, '_seal'])}, `{list_field}`: {list_type}>>"
        pair = from_json(
            concat(lit("["), marked_json, checksum_suffix), schema, _STRICT_JSON_OPTIONS
        )
        return bind_once(
            pair,
            lambda parsed: when(_has_valid_checksum(parsed["_seal"], text), parsed[0]),
        )

    def build_result(body: Column, entries: Column) -> Column:
        values = (body[field].alias(field) for field in leading_fields)
        has_value = body[list_field].isNotNull().alias("has_list_field")
        return struct(*values, entries.alias(list_field), has_value)

    def build_fast_path(body: Column) -> Column:
        return when(body[list_field].isNotNull(), build_result(body, body[list_field]))

    def build_fallback(body: Column) -> Column:
        return when(
            body.isNotNull(),
            build_result(
                body, _parse_entries_individually(body[list_field], entry_fields)
            ),
        )

    # An array containing only objects is parsed in one pass. Any other input needs a second pass.
    return bind_once(
        _add_markers(text),
        lambda marked_json: coalesce(
            bind_once(
                parse(
                    marked_json, f"ARRAY<STRUCT<{_string_fields_ddl(entry_fields)}>>"
                ),
                build_fast_path,
            ),
            bind_once(parse(marked_json, "STRING"), build_fallback),
        ),
    )


def parse_value(text: ColumnOrName) -> Column:
    """Parse text as a raw value, or return null unless it is one complete JSON value."""
    json_with_checksum = concat(
        lit("["), _add_markers(text), lit(',"'), _checksum(text), lit('"]')
    )
    return bind_once(
        from_json(json_with_checksum, "ARRAY<STRING>", _STRICT_JSON_OPTIONS),
        lambda pair: when(_has_valid_checksum(pair, text), pair[0]),
    )


def parse_object_array(value: ColumnOrName, fields: Sequence[str]) -> Column:
    """Parse `fields` as raw values from each entry of a raw array; null if it is not an array.

    Entries that are not objects become null.
    """
    parsed_array = from_json(
        value, f"ARRAY<STRUCT<{_string_fields_ddl(fields)}>>", _UNLIMITED_LENGTH_OPTIONS
    )
    return coalesce(
        when(is_list(value), parsed_array), _parse_entries_individually(value, fields)
    )


def is_list(value: ColumnOrName) -> Column:
    """Return whether a raw value is a JSON array."""
    return as_column(value).startswith("[").eqNullSafe(True)


def value_text(value: ColumnOrName) -> Column:
    """Convert a raw value to text: numbers as written, arrays and objects as compact JSON."""
    value = as_column(value)
    first_char_code = F.ascii(value)
    return (
        when(first_char_code == 0, substr(value, lit(2)))
        .when(first_char_code.isin(ord("["), ord("{")), _remove_markers(value))
        .otherwise(value)
    )


def _add_markers(text: ColumnOrName) -> Column:
    return regexp_replace(text, _NEXT_VALUE_TO_MARK, r'$1"\\u0000$2$3"')


def _remove_markers(json: Column) -> Column:
    """Remove the NUL markers and decode the surrogate pairs that the parser escaped."""
    quoted = to_json(array(regexp_replace(json, _MARKED_VALUE, "$1$2")))
    unescaped = regexp_replace(quoted, r"(\\{4})|\\(\\uD[89A-F])", "$1$2")
    return from_json(unescaped, "ARRAY<STRING>", _UNLIMITED_LENGTH_OPTIONS)[0]


def _has_valid_checksum(entries: Column, text: ColumnOrName) -> Column:
    """Detect truncated JSON and trailing content, both of which `from_json` silently accepts.
    The checksum is the second and last entry only if the text is exactly one well-formed value.
    """
    return (size(entries) == 2) & (get(entries, 1) == _checksum(text))


def _checksum(text: ColumnOrName) -> Column:
    return xxhash64(text, text).cast("string")


def _parse_entries_individually(value: ColumnOrName, fields: Sequence[str]) -> Column:
    def parse_entry(raw: Column) -> Column:
        parsed = from_json(
            raw, f"STRUCT<{_string_fields_ddl(fields)}>", _UNLIMITED_LENGTH_OPTIONS
        )
        return when(raw.startswith("{"), parsed)

    entries = when(
        is_list(value), from_json(value, "ARRAY<STRING>", _UNLIMITED_LENGTH_OPTIONS)
    )
    return transform(entries, parse_entry)


def _string_fields_ddl(fields: Sequence[str]) -> str:
    return ", ".join(f"`{field}`: STRING" for field in fields)
