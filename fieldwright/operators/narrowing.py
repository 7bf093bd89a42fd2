"""Prune scans of large stored tables to the rows that match the keys of one run or batch."""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    shiftright,
    xxhash64,
)

from fieldwright import files
from fieldwright.functions.text import KeyNormalizer, exact_name
from fieldwright.operators.keyed import semi_join
from fieldwright.session import shared_property

# Session settings that affect query plans but never results: the maximum number of keys in an IN
# list, and the table size above which a semi-join on a larger key set is worthwhile.
MAX_LISTED_SETTING = "spark.fieldwright.maxListedKeys"
PRUNING_THRESHOLD_SETTING = "spark.fieldwright.narrowFromBytes"
_DEFAULTS = {MAX_LISTED_SETTING: 1000, PRUNING_THRESHOLD_SETTING: 32 * 1024**2}
# Opening a file costs about as much as reading this many bytes.
_FILE_OPEN_COST_BYTES = 128 * 1024
# Maximum Bloom filter size in 64-bit words. The false positive rate is under 10% at 3 million keys.
_BLOOM_FILTER_WORDS = 1 << 18


class KeyFilter:
    """Filter the tables that a run reads by a single column of string or integer keys.

    A small key set, such as one poll's, is pushed down as an IN list, so Parquet statistics and
    Bloom filters can skip unrelated data. Larger sets use a semi-join; ids increase over time, so
    a range predicate still prunes most files. Strings are normalized with `matching`.
    """

    def __init__(
        self,
        keys: DataFrame,
        maybe_few: bool = True,
        matching: KeyNormalizer = exact_name,
    ) -> None:
        ((self.column, self._type),) = keys.dtypes
        self.keys = (
            keys.select(matching(self.column).alias(self.column)).dropna().distinct()
        )
        self.matching = matching
        self._maybe_few = maybe_few and self._type in ("string", "int", "bigint")

    @property
    def is_short(self) -> bool:
        """Whether the key set is small enough for an IN list."""
        return self.listed is not None

    @shared_property
    def listed(self) -> list | None:
        """The keys collected to the driver, or None if there are too many."""
        if not self._maybe_few:
            return None
        limit = _setting(self.keys, MAX_LISTED_SETTING)
        keys = [key for (key,) in self.keys.take(limit + 1)]
        return keys if len(keys) <= limit else None

    @property
    def values(self) -> list | None:
        """The exact stored values that match, or None if they cannot be enumerated."""
        return self.listed if self.matching is exact_name else None

    @shared_property
    def range(self) -> tuple[int | None, int | None]:
        """The (min, max) of a large set of integer keys, otherwise (None, None)."""
        if self.is_short or self._type not in ("int", "bigint"):
            return None, None
        return tuple(self.keys.agg(F.min(self.column), F.max(self.column)).first())

    def leading_to(
        self, keys: DataFrame, matching: KeyNormalizer = exact_name
    ) -> KeyFilter:
        """Build a filter on derived keys, which are collected only if this key set is small."""
        return KeyFilter(keys, self.is_short, matching)

    def condition(self, column: str) -> Column:
        """Return a scan predicate that keeps every matching row, and possibly others."""
        if not self.is_short:
            return lit(True) if None in self.range else col(column).between(*self.range)
        if self.values is None:
            return self.matching(column).isin(self.listed)
        to_literal = _text_literal if self._type == "string" else str
        literals = ", ".join(map(to_literal, self.listed))
        return expr(f"`{column}` IN ({literals})" if literals else "false")

    def pays_off_on(self, df: DataFrame) -> bool:
        return self.is_short or _exceeds_pruning_threshold(df)

    def narrow(self, df: DataFrame, column: str | None = None) -> DataFrame:
        """Return a superset of the rows that match on `column`, which defaults to the key column."""
        if not self.pays_off_on(df):
            return df
        return self.select(df.filter(self.condition(column or self.column)), column)

    def sift(self, df: DataFrame, column: str | None = None) -> DataFrame:
        """Return a superset of the matching rows without shuffling the table.

        A large key set is broadcast as a Bloom filter, whose size is bounded for any key count.
        """
        if self.is_short:
            return self.select(df, column)
        word_index, bit_mask = _bloom_filter_bits(col(self.column))
        bloom_df = self.keys.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
        word_index, bit_mask = _bloom_filter_bits(self.matching(column or self.column))
        may_match = (word_index == col("_word")) & (
            bit_mask.bitwiseAND(col("_bits")) == bit_mask
        )
        return df.join(broadcast(bloom_df), may_match, "left_semi")

    def select(self, df: DataFrame, column: str | None = None) -> DataFrame:
        """Return exactly the rows that match one of the keys."""
        column = column or self.column
        if self.is_short:
            return df.filter(self.condition(column))
        keyed_df = df.withColumn("_key", self.matching(column))
        return semi_join(keyed_df, self.keys.toDF("_key")).drop("_key")


# Returns a superset of the table rows that match the filter's keys.
Lookup = Callable[[KeyFilter], DataFrame]


def prune_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply `KeyFilter.narrow` in a one-off job, without evaluating the keys for a small table."""
    return KeyFilter(keys).narrow(df) if _exceeds_pruning_threshold(df) else df


def _bloom_filter_bits(key: Column) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of the three bits it sets."""
    key_hash = xxhash64(key.cast("string"))
    first, second, third = (
        call_function(
            "shiftleft", lit(1).cast("bigint"), shifted.bitwiseAND(63).cast("int")
        )
        for shifted in (shiftright(key_hash, shift) for shift in (40, 46, 52))
    )
    return key_hash.bitwiseAND(_BLOOM_FILTER_WORDS - 1), first.bitwiseOR(
        second
    ).bitwiseOR(third)


def _text_literal(text: str) -> str:
    return f"string(X'{text.encode().hex()}')"


def _exceeds_pruning_threshold(df: DataFrame) -> bool:
    threshold = _setting(df, PRUNING_THRESHOLD_SETTING)
    paths = map(unquote, df.inputFiles())
    costs = (
        files.get_folder_size(df.sparkSession, path) + _FILE_OPEN_COST_BYTES
        for path in paths
    )
    return any(cost > threshold for cost in accumulate(costs))


def _setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))
