"""Report on the customer service events delivered at a given timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fieldwright.functions.text import format_line
from fieldwright.functions.times import timestamp_ntz_lit


def filter_delivered_at(events: DataFrame, delivered_at: datetime) -> DataFrame:
    return events.filter(col("date_doc_delivery") == timestamp_ntz_lit(delivered_at))


def select_ordinals(df: DataFrame, ordinals: Sequence[int]) -> DataFrame:
    """Select the columns at the given 1-based positions, cast to string and named `col_N`."""
    if not all(1 <= ordinal <= len(df.columns) for ordinal in ordinals):
        raise ValueError(f"column positions must lie from 1 to {len(df.columns)}")
    return df.select(*(df[n - 1].cast("string").alias(f"col_{n}") for n in ordinals))


def write_event_report(
    events: DataFrame, delivered_at: datetime, ordinals: Sequence[int], folder: str
) -> DataFrame:
    """Write one UTF-8 line per event to a new folder, and return the selected columns plus `line`."""
    selected_df = select_ordinals(filter_delivered_at(events, delivered_at), ordinals)
    report_df = selected_df.withColumn("line", format_line(selected_df.columns, " - "))
    report_df.select("line").write.text(folder)
    return report_df
