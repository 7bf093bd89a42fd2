"""Parsing and normalization of user-entered numbers and names, and formatting of report lines."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    trim,
    when,
)

from fieldwright.functions.columns import ColumnOrName, as_column
from fieldwright.tables import DECIMAL

DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]{1,4})? *\z"
SEQUENCE_NUMBER_PATTERN = r"\A[0-9]{1,18}\z"

# Normalizes a name or folio into a join key. Two values match if their keys are equal.
KeyNormalizer = Callable[[ColumnOrName], Column]


def cast_number(
    text: ColumnOrName, sql_type: str = DECIMAL, shape: str = DECIMAL_PATTERN
) -> Column:
    """Cast text matching the `shape` regex to a number; return null on mismatch or overflow.

    The regex is checked first because a cast alone would accept '1e3' and round '0.00001'.
    """
    text = as_column(text)
    return when(text.rlike(shape), text.try_cast(sql_type))


def normalize_folio(folio: ColumnOrName) -> Column:
    """Strip surrounding spaces, a letter prefix and leading zeros from a folio; null if invalid."""
    return nullif(regexp_extract(folio, r"\A *[A-Za-z]?-?0*([0-9]+) *\z", 1), lit(""))


def format_line(columns: Sequence[ColumnOrName], separator: str) -> Column:
    """Join values into a delimited line, writing nulls as 'null' to preserve field positions."""
    return array_join(
        array(*(as_column(c).cast("string") for c in columns)), separator, "null"
    )


def exact_name(name: ColumnOrName) -> Column:
    """Return the name unchanged, for exact matching."""
    return as_column(name)


def collated_name(name: ColumnOrName) -> Column:
    """Normalize a name to mimic a database collation that ignores case and trailing spaces."""
    return lower(rtrim(name))


def folded_name(name: ColumnOrName) -> Column:
    """Lowercase a name and trim leading and trailing spaces."""
    return lower(trim(name))


def clean_name(name: ColumnOrName) -> Column:
    """Lowercase and trim a name and collapse repeated spaces; return null if it is empty."""
    return nullif(regexp_replace(folded_name(name), " +", " "), lit(""))
