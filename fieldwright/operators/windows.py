"""Per-key time windows that avoid pairwise joins and processing a whole key in one task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, when

from fieldwright.functions.times import floor_to_period, interval_lit
from fieldwright.operators.keyed import semi_join
from fieldwright.operators.ordered import with_running_aggregates
from fieldwright.scratch import materialize


def merge_sessions(
    intervals: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    count_col: str,
    gap: timedelta,
) -> DataFrame:
    """Merge each key's time intervals that are at most `gap` apart, summing their counts.

    Intervals that start in the same `gap`-sized bucket always merge, so they are pre-aggregated.
    This bounds the window function's input by the number of buckets, even for a hot key.
    """
    aggregates = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        F.sum(count_col).alias(count_col),
    ]
    buckets_df = intervals.groupBy(
        key, floor_to_period(start_col, gap).alias("_slot")
    ).agg(*aggregates)
    window = Window.partitionBy(key).orderBy("_slot")
    session_cutoff = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + interval_lit(gap)
    return (
        buckets_df.withColumn("_opens", col(start_col) > session_cutoff)
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(key, "_session")
        .agg(*aggregates)
        .drop("_session")
    )


def count_in_trailing_window(
    events: DataFrame, key: str, time_col: str, arrival_col: str, duration: timedelta
) -> DataFrame:
    """For each event, `count` the same-key events in its trailing window that arrived no later.

    `arrival_col` holds unique integers. The window includes both bounds and the event itself.

    When events arrive in time order, this is the difference of two running counts. Keys with
    out-of-order events are recounted by binary decomposition of the arrival number: an event's
    earlier arrivals form one block per set bit, and within a block only event time matters.
    """
    events = events.select(
        key, col(time_col).alias("_time"), col(arrival_col).alias("_arrival")
    )
    flagged_df = events.selectExpr("*", "true AS _asks", "true AS _counts")
    initial_counts_df = materialize(
        _count_preceding_events(flagged_df, [key], duration)
    )
    out_of_order_keys = initial_counts_df.filter("_overtaken").select(key)
    counts_df = initial_counts_df
    if not out_of_order_keys.isEmpty():
        out_of_order_df = semi_join(events, out_of_order_keys)
        min_arrival, max_arrival = out_of_order_df.agg(
            F.min("_arrival"), F.max("_arrival")
        ).first()
        blocks_df = out_of_order_df.selectExpr(
            "*",
            f"explode(sequence(0, {(max_arrival - min_arrival).bit_length() - 1})) AS _bit",
        ).selectExpr(
            "*",
            f"shiftright(_arrival - {min_arrival}, _bit + 1) AS _block",
            f"bit_get(_arrival - {min_arrival}, _bit) = 1 AS _asks",
            f"bit_get(_arrival - {min_arrival}, _bit) = 0 AS _counts",
        )
        recounts_df = _count_preceding_events(
            blocks_df, [key, "_bit", "_block"], duration
        )
        counts_df = initial_counts_df.join(
            recounts_df.selectExpr("_arrival", "_others AS _recount"),
            "_arrival",
            "left",
        ).withColumn("_others", expr("if(_overtaken, coalesce(_recount, 0), _others)"))
    return counts_df.select(
        col("_arrival").alias(arrival_col), (col("_others") + 1).alias("count")
    )


def _count_preceding_events(
    events: DataFrame, keys: Sequence[str], duration: timedelta
) -> DataFrame:
    """For each `_asks` event, count the preceding `_counts` events in its window as `_others`."""
    endpoints_df = events.select(
        "*", expr("explode(if(_asks, array(-1, 1), array(1))) AS _side")
    )
    is_event = col("_side") == 1
    endpoints_df = endpoints_df.withColumns(
        {
            "_time": when(is_event, col("_time")).otherwise(
                col("_time") - interval_lit(duration)
            ),
            "_weight": (is_event & col("_counts")).cast("long"),
            "_event": when(is_event, col("_arrival")),
        }
    )
    running_df = with_running_aggregates(
        endpoints_df,
        keys,
        ["_time", "_side", "_arrival"],
        sums={"_before": "_weight"},
        maxima={"_last_arrival": "_event"},
    )
    return (
        running_df.filter("_asks")
        .groupBy(keys[0], "_arrival")
        .agg(
            F.sum(col("_side") * col("_before")).alias("_others"),
            bool_or(col("_last_arrival") > col("_event")).alias("_overtaken"),
        )
    )
