"""Skew-tolerant per-key aggregations and joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from fieldwright.functions.text import KeyNormalizer, exact_name


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, *totals: Column
) -> DataFrame:
    """Return the row with the lowest `order` per key, plus any `totals` aggregated over the key.

    Rows with the same key and `order` must be identical.
    """
    return _select_row_per_key(rows, keys, "min", order, totals)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, *totals: Column
) -> DataFrame:
    """Return the row with the highest `order` per key. See `first_per_key`."""
    return _select_row_per_key(rows, keys, "max", order, totals)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas, so one aggregation can replace many outer joins."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on `keys` in a way that lets Spark split skewed partitions.

    Adaptive query execution (AQE) only splits a skewed join if both sides come directly from a
    shuffle and nothing downstream relies on the partitioning. A lookup table just aggregated by
    the join key prevents this, as does a subsequent join or aggregation on that key. The keys of
    the lookup table and the result are therefore wrapped in `least(key, key)`, which hides their
    partitioning from the optimizer.
    """
    opaque_keys = {key: f"least(`{key}`, `{key}`)" for key in keys}
    adds_columns = how not in ("left_semi", "left_anti")
    right_cols = [
        f"`{column}`"
        for column in lookup_df.columns
        if adds_columns and column not in keys
    ]
    lookup_df = lookup_df.selectExpr(
        *(f"{opaque_keys[key]} AS `_lookup_{key}`" for key in keys), *right_cols
    )
    join_condition = expr(" AND ".join(f"`{key}` = `_lookup_{key}`" for key in keys))
    left_cols = [
        f"{opaque_keys[c]} AS `{c}`" if c in keys else f"`{c}`" for c in rows.columns
    ]
    return rows.join(lookup_df, join_condition, how).selectExpr(*left_cols, *right_cols)


def lookup_by_name(
    rows: DataFrame,
    lookup_df: DataFrame,
    name_col: str,
    matching: KeyNormalizer,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Left join on `keys` and `name_col`; `lookup_df` must hold names normalized by `matching`."""
    if matching is exact_name:
        return lookup(rows, lookup_df, [*keys, name_col])
    normalized = rows.withColumn("_name", matching(name_col))
    return lookup(
        normalized, lookup_df.withColumnRenamed(name_col, "_name"), [*keys, "_name"]
    ).drop("_name")


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a match in `keys`, joining on all of its columns."""
    return lookup(rows, keys.distinct(), keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have no match in `keys`. Expects `rows` to be unique by key."""
    return rows.join(keys.distinct(), keys.columns, "left_anti")


def add_to_totals(
    counts: DataFrame, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add stored totals to the same-named columns of `counts`. Both must have one row per key."""
    measures = [column for column in counts.columns if column not in keys]
    stored_totals = totals.select(*keys, struct(*measures).alias("_old"))
    sum_exprs = (
        f"`{measure}` + coalesce(_old.`{measure}`, 0) AS `{measure}`"
        for measure in measures
    )
    return counts.join(stored_totals, list(keys), "left").selectExpr(*keys, *sum_exprs)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    order: str,
    totals: Sequence[Column],
) -> DataFrame:
    """Select one row per key, aggregating columns separately so Spark can prune unused ones."""
    agg_exprs = [
        expr(f"{agg_func}_by(`{column}`, `{order}`) AS `{column}`")
        for column in rows.columns
        if column not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs, *totals)
