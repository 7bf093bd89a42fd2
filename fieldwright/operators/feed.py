"""Transformations for the activity feed and list responses received by the pollers."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    posexplode_outer,
    size,
    when,
)

from fieldwright.functions.columns import with_pushdown_barrier
from fieldwright.functions.payloads import list_entries
from fieldwright.functions.times import (
    MILLISECOND,
    ceil_to_period,
    interval_lit,
    timestamp_ntz_lit,
    week_of,
    whole_units_between,
)
from fieldwright.operators.keyed import first_per_key, anti_join
from fieldwright.operators.ordered import assign_ids
from fieldwright.tables import TIME


def first_listings(feed: DataFrame, *columns: str) -> DataFrame:
    """Return `seq` and `columns` of each non-null guid's first listing, plus a `listings` count."""
    listings = feed.filter(col("guid").isNotNull()).select("guid", "seq", *columns)
    string_cols = [name for name, sql_type in listings.dtypes if sql_type == "string"]
    if string_cols == ["guid"]:
        return first_per_key(listings, string_cols, "seq", count("*").alias("listings"))
    # Aggregating a string column forces a sort aggregate. Duplicates nearly always have the same
    # strings, so grouping by those first uses a hash aggregate and leaves about 5% of rows to sort.
    pre_aggregated = first_per_key(
        listings, string_cols, "seq", count("*").alias("repeats")
    )
    deduplicated = first_per_key(
        pre_aggregated, ["guid"], "seq", F.sum("repeats").alias("listings")
    )
    return deduplicated.drop("repeats")


def get_listed_guids(feed: DataFrame) -> DataFrame:
    return feed.select("guid").filter(col("guid").isNotNull()).distinct()


def get_listing_spans(feed: DataFrame) -> DataFrame:
    """Return the `first_poll` and `last_poll` timestamps for each guid, including the null guid."""
    return feed.groupBy("guid").agg(
        F.min("polled_at").alias("first_poll"), F.max("polled_at").alias("last_poll")
    )


def get_boundary_polls(spans: DataFrame) -> DataFrame:
    """Return the first and last `polled_at` of each span from `get_listing_spans`."""
    return spans.select(explode(array("first_poll", "last_poll")).alias("polled_at"))


def drop_loaded_activities(activities: DataFrame, documents: DataFrame) -> DataFrame:
    """Filter out activities whose guid is already referenced by a document."""
    return anti_join(activities, documents.selectExpr("activity_guid AS guid"))


def is_created_between(start: datetime, end: datetime) -> Column:
    """Return a predicate for `created_on` between `start` and `end`, inclusive."""
    return col("created_on").between(timestamp_ntz_lit(start), timestamp_ntz_lit(end))


def get_activities_created_between(
    feed: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return deduplicated activities created in a range, with their `position` in arrival order."""
    listings = first_listings(
        feed.filter(is_created_between(start, end)), "consecutive"
    )
    return assign_ids(listings, ["seq"], "position")


def get_week_ranges(df: DataFrame, column: str) -> list[tuple[datetime, datetime]]:
    """Return the start and end of each Monday-to-Sunday week that has rows, oldest first."""
    week_starts = df.select(week_of(column).cast(TIME)).distinct().collect()
    return sorted(
        (week_start, week_start + timedelta(weeks=1)) for (week_start,) in week_starts
    )


def parse_list_responses(responses: DataFrame) -> DataFrame:
    """Parse each list response into an `entries` column, which is null if the call failed."""
    return responses.select(
        "*", with_pushdown_barrier(list_entries("body")).alias("entries")
    )


def explode_entries(parsed_responses: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per entry; an empty or failed response yields one row at position 0."""
    status = when(col("entries").isNull(), "failed").when(size("entries") == 0, "empty")
    return (
        parsed_responses.withColumn("status", status.otherwise("entry"))
        .select("*", posexplode_outer("entries").alias("index", "entry"))
        .selectExpr(
            "response_id",
            "window_from",
            "window_to",
            "coalesce(index + 1, 0) AS position",
            "status",
            "entry.GUID AS guid",
            "entry.Consecutive AS consecutive",
            *columns,
        )
    )


def classify_lateness(
    activities: DataFrame, period: timedelta, lookback: timedelta
) -> DataFrame:
    """Mark activities as late if created before the lookback of the first poll after upload."""
    first_tick = col("first_tick")
    deadline = col("created_on") + interval_lit(lookback)
    is_late = first_tick > deadline
    return activities.withColumn(
        "first_tick", ceil_to_period("visible_at", period)
    ).withColumns(
        {
            "status": when(is_late, "late")
            .when(~is_late, "on_time")
            .otherwise("unknown"),
            "late_by_ms": when(
                is_late, whole_units_between(deadline, first_tick, MILLISECOND)
            ),
        }
    )
