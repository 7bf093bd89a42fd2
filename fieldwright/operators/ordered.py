"""Row numbering, running aggregates and exact quantiles over groups of any size.

A window function sorts a whole group in one task. These operators instead range-partition the rows
by sort order, so a large group spans several partitions. Each partition is processed independently
and then adjusted by the aggregates of the preceding ones. The partitioned rows are materialized
first, so a retried task cannot see different boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
)

from fieldwright.functions.columns import ColumnOrName, coalesce_zero
from fieldwright.operators.keyed import lookup
from fieldwright.scratch import checkpoint, materialize

# `monotonically_increasing_id` stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def assign_ids(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    start_after: int = 0,
    keep_sorted: bool = False,
) -> DataFrame:
    """Assign consecutive ids starting at `start_after + 1`. `order_by` must have no ties.

    With `keep_sorted` the result stays in that order, so a sorted write needs no second sort.
    """
    persist = checkpoint if keep_sorted else materialize
    partitioned_df = persist(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {_ROW_INDEX_MASK} AS _row",
        )
    )
    sizes = dict(
        partitioned_df.groupBy("_range").count().collect()
    )  # one row per shuffle partition
    leading_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    first_ids = ", ".join(
        f"{n}L" for n in accumulate(leading_sizes, initial=start_after + 1)
    )
    row_id = expr(f"array({first_ids})[_range] + _row")
    return partitioned_df.withColumn(output_col, row_id).drop("_range", "_row")


def with_next_value(rows: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add the next higher value of a unique column, dropping the row with the highest value."""
    numbered_df = assign_ids(rows, [column], "_position")
    next_df = numbered_df.selectExpr(
        "_position - 1 AS _position", f"`{column}` AS `{output_col}`"
    )
    return numbered_df.join(next_df, "_position").drop("_position")


def partition_by_range(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition rows and add the partition id as `_range`. Only ties cannot be split."""
    partitioned_df = rows.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    return materialize(partitioned_df)


def prefix_scan_ranges(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, ColumnOrName] | None = None,
    maxima: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Like `with_running_aggregates`, but on pre-partitioned rows that several scans can share."""
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: (F.sum, value) for name, value in sums.items()}
    aggregates |= {name: (F.max, value) for name, value in maxima.items()}
    preceding_frame = (Window.unboundedPreceding, -1)

    range_window = (
        Window.partitionBy(*keys).orderBy("_range").rowsBetween(*preceding_frame)
    )
    carry_df = (
        partitioned_df.groupBy("_range", *keys)
        .agg(*(fn(value).alias(name) for name, (fn, value) in aggregates.items()))
        .select(
            "_range",
            *keys,
            count("*").over(range_window).alias("_earlier_ranges"),
            struct(
                *(
                    fn(name).over(range_window).alias(name)
                    for name, (fn, _) in aggregates.items()
                )
            ).alias("_carried"),
        )
        .filter("_earlier_ranges > 0")
        .drop("_earlier_ranges")
    )

    row_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    local_df = partitioned_df.withColumns(
        {name: fn(value).over(row_window) for name, (fn, value) in aggregates.items()}
    )
    # At most one group crosses each boundary, so `carry_df` has fewer rows than there are ranges.
    joined_df = local_df.join(broadcast(carry_df), ["_range", *keys], "left")
    combined_cols = {
        name: coalesce_zero(name) + coalesce_zero(f"_carried.{name}") for name in sums
    }
    combined_cols |= {name: greatest(name, f"_carried.{name}") for name in maxima}
    return joined_df.withColumns(combined_cols).drop("_carried")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, ColumnOrName] | None = None,
    maxima: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add sums and maxima over the preceding rows of each row's group. Keys must not be null.

    Summing 1 gives a row number. The maximum of a struct that starts with the sort columns gives
    the previous row; restricted to a subset of the rows, it gives an as-of join.
    """
    partitioned_df = partition_by_range(rows, keys, order_by)
    return prefix_scan_ranges(partitioned_df, keys, order_by, sums, maxima).drop(
        "_range"
    )


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **quantiles: Decimal
) -> DataFrame:
    """Return each group's non-null count as `values`, and its linearly interpolated quantiles.

    Integers and decimals are interpolated in decimal arithmetic, without rounding.
    """
    counts_df = rows.filter(col(value).isNotNull()).groupBy(*keys, value).count()
    partitioned_df = partition_by_range(counts_df, keys, [value])
    totals_df = partitioned_df.groupBy(*keys).agg(F.sum("count").alias("values"))
    ranked_df = lookup(
        prefix_scan_ranges(partitioned_df, keys, [value], sums={"_below": "count"}),
        totals_df,
        keys,
    )

    def value_at(rank: Column) -> Column:
        return F.max(when(col("_below") <= rank, col(value)))

    def interpolate(quantile: Decimal) -> Column:
        position = (col("values") - 1) * lit(quantile)
        low = value_at(floor(position))
        high = value_at(ceil(position))
        return low + (high - low) * (position % 1)

    return ranked_df.groupBy(*keys, "values").agg(
        *(interpolate(quantile).alias(name) for name, quantile in quantiles.items())
    )
