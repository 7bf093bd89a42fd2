"""Compact daily feed summaries that merge into approximate distinct counts for any longer period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from fieldwright.functions.times import truncate_to_day, week_of
from fieldwright.sources.changes import upsert_rows
from fieldwright.sources.store import Store
from fieldwright.tables import Table

# Log2 of the number of buckets per sketch, chosen for a standard error below 1%.
HLL_LG_CONFIG_K = 14

DAILY_FEED = Table(
    "daily_feed_summaries",
    key=("day",),
    columns={
        "day": "date",
        "listings": "bigint",
        "activities": "binary",
        "sites": "binary",
    },
)


def write_daily_summaries(feed: DataFrame, target: Store) -> None:
    """Upsert one summary per day, with HyperLogLog sketches of its activity and location guids."""
    daily_summaries = feed.groupBy(truncate_to_day("polled_at").alias("day")).agg(
        count("*").alias("listings"),
        _build_hll_sketch("guid").alias("activities"),
        _build_hll_sketch("location_guid").alias("sites"),
    )
    target.commit([upsert_rows(DAILY_FEED, daily_summaries)])


def estimate_distinct_counts(target: Store) -> DataFrame:
    """Return listing counts and estimated distinct activities and sites per day, per week and overall."""
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'day' WHEN 1 THEN 'week' ELSE 'all' END"
    )
    return (
        target.read(DAILY_FEED)
        .withColumns({"week": week_of("day"), "first_day": col("day")})
        .rollup("week", "day")
        .agg(
            level.alias("level"),
            coalesce("day", "week", F.min("first_day")).alias("period_start"),
            F.sum("listings").alias("listings"),
            hll_sketch_estimate(hll_union_agg("activities")).alias("activities"),
            hll_sketch_estimate(hll_union_agg("sites")).alias("sites"),
        )
        .drop("week", "day")
    )


def _build_hll_sketch(column: str) -> Column:
    """Build an HLL sketch, prefixing values because sketches ignore empty strings. Nulls stay null."""
    return hll_sketch_agg(concat(lit(":"), column), HLL_LG_CONFIG_K)
