"""Polling health reports: per-poll counts, coverage gaps and upload latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    lit,
    make_dt_interval,
    percentile_approx,
    posexplode,
    sequence,
    zeroifnull,
)

from fieldwright.functions.text import SEQUENCE_NUMBER_PATTERN, cast_number, format_line
from fieldwright.functions.times import (
    MILLISECOND,
    SECOND,
    ceil_to_period,
    truncate_to_day,
    floor_to_period,
    format_clock,
    format_timestamp,
    interval_lit,
    units_between,
    whole_units_between,
    get_poll_window,
)
from fieldwright.operators.feed import first_listings, parse_list_responses
from fieldwright.operators.keyed import lookup, union_by_name
from fieldwright.operators.ordered import with_next_value
from fieldwright.operators.windows import merge_sessions
from fieldwright.settings import LOOKBACK, POLL_PERIOD
from fieldwright.sources.store import Store
from fieldwright.tables import DOCUMENTS, FEED, LIST_RESPONSES, PAYLOADS

CANDIDATE_LOOKBACK_MINUTES = (1, 2, 5, 10, 20, 30, 60, 120)
DELAY_PERCENTILES = (50, 90, 95, 99)
# A percentile's rank error is at most the number of values divided by this accuracy.
PERCENTILE_ACCURACY = 1000


def poll_request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's requested time window with its total and new entry counts."""
    feed = Store(spark, data_dir).read(FEED)
    start, end = get_poll_window("polled_at", LOOKBACK)
    is_outside_window = ~floor_to_period("created_on", SECOND).between(start, end)
    polls = feed.groupBy("polled_at").agg(
        count("*").alias("entries"),
        count_if(is_outside_window).alias("outside_window"),
    )
    new_entry_counts = first_listings(feed, "polled_at").groupBy("polled_at").count()
    return polls.join(new_entry_counts, "polled_at", "left").select(
        "polled_at",
        format_timestamp(start).alias("from_text"),
        format_timestamp(end).alias("to_text"),
        format_line([format_clock(start), format_clock(end)], " | ").alias("label"),
        "entries",
        zeroifnull("count").alias("new_entries"),
        "outside_window",
    )


def folio_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of the service's running numbers that no poll listed: evidence of lost activities."""
    sequence_numbers = (
        Store(spark, data_dir).read(FEED).select("consecutive").distinct()
    )
    number = cast_number("consecutive", "bigint", SEQUENCE_NUMBER_PATTERN).alias(
        "number"
    )
    return (
        with_next_value(
            sequence_numbers.select(number).dropna().distinct(), "number", "next_number"
        )
        .filter("next_number > number + 1")
        .selectExpr(
            "number + 1 AS gap_start",
            "next_number - 1 AS gap_end",
            "next_number - number - 1 AS missing",
        )
    )


def poll_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polling gaps longer than the lookback and count activities neither adjacent poll covers."""
    feed = Store(spark, data_dir).read(FEED)
    gap_start = col("silence_start")
    next_window_start = col("silence_end") - interval_lit(LOOKBACK)
    polls = feed.selectExpr("polled_at AS silence_start").distinct()
    gaps = with_next_value(polls, "silence_start", "silence_end").filter(
        next_window_start > gap_start
    )

    # Bin the range join by day. Gaps do not overlap, so each activity joins to only a few of them.
    gap_days = gaps.withColumn(
        "day",
        explode(
            sequence(truncate_to_day(gap_start), truncate_to_day(next_window_start))
        ),
    )
    activities = first_listings(feed, "created_on").withColumn(
        "day", truncate_to_day("created_on")
    )
    uncovered_counts = (
        lookup(activities, gap_days, ["day"], "inner")
        .filter(
            (col("created_on") > gap_start) & (col("created_on") < next_window_start)
        )
        .groupBy("silence_start")
        .count()
    )
    return gaps.join(uncovered_counts, "silence_start", "left").select(
        "silence_start",
        "silence_end",
        whole_units_between(gap_start, "silence_end", MILLISECOND).alias("silence_ms"),
        zeroifnull("count").alias("uncovered"),
    )


def repoll_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges to poll again because every response for their windows failed.

    Failed windows on the same day that are at most one lookback apart are merged into one range.
    """
    failed_windows = (
        parse_list_responses(Store(spark, data_dir).read(LIST_RESPONSES))
        .groupBy(
            col("window_from").alias("range_from"), col("window_to").alias("range_to")
        )
        .agg(count("entries").alias("answers"))
        .filter("answers = 0")
        .withColumns({"day": truncate_to_day("range_from"), "failed_windows": lit(1)})
    )
    ranges = merge_sessions(
        failed_windows, "day", "range_from", "range_to", "failed_windows", LOOKBACK
    )
    return ranges.drop("day")


def lookback_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the activities each candidate lookback would miss and the listings it would return."""
    activities = first_listings(
        Store(spark, data_dir).read(FEED), "created_on", "visible_at"
    )
    first_poll = ceil_to_period(greatest("created_on", "visible_at"), POLL_PERIOD)
    lookback_cutoff = col("created_on") + make_dt_interval(mins="lookback_minutes")
    poll_count = (
        whole_units_between(
            first_poll, floor_to_period(lookback_cutoff, POLL_PERIOD), POLL_PERIOD
        )
        + 1
    )
    return (
        activities.dropna()
        .withColumn("lookback_minutes", explode(lit(list(CANDIDATE_LOOKBACK_MINUTES))))
        .groupBy("lookback_minutes")
        .agg(
            count("*").alias("activities"),
            count_if(poll_count <= 0).alias("missed"),
            F.sum(greatest(poll_count, lit(0))).alias("listings"),
        )
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each activity's presence in the feed, list responses and payloads; count its documents."""
    store = Store(spark, data_dir)
    responses = parse_list_responses(store.read(LIST_RESPONSES))
    sources = [
        store.read(FEED).selectExpr("guid", "true AS in_feed"),
        responses.selectExpr("explode(entries.GUID) AS guid", "true AS in_responses"),
        store.read(PAYLOADS).selectExpr("guid", "true AS has_payload"),
        store.read(DOCUMENTS).selectExpr("activity_guid AS guid", "document_id"),
    ]
    flags = ["in_feed", "in_responses", "has_payload"]
    return (
        union_by_name(sources)
        .filter("guid IS NOT NULL")
        .groupBy("guid")
        .agg(
            *((count(f) > 0).alias(f) for f in flags),
            count("document_id").alias("documents"),
        )
        .filter(" OR ".join(flags))
    )


def approx_upload_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the delay from form creation to upload, in seconds.

    Percentiles are reported per creation day and overall, and show how long the lookback must be.
    """
    delays = (
        first_listings(Store(spark, data_dir).read(FEED), "created_on", "visible_at")
        .select(
            truncate_to_day("created_on").cast("string").alias("day"),
            units_between("created_on", "visible_at", SECOND).alias("delay"),
        )
        .dropna()
    )
    probabilities = [percentile / 100 for percentile in DELAY_PERCENTILES]
    return (
        delays.rollup("day")
        .agg(
            count("*").alias("activities"),
            count_if(col("delay") > LOOKBACK.total_seconds()).alias("over_lookback"),
            percentile_approx("delay", probabilities, PERCENTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select("*", posexplode("quantiles").alias("index", "delay_seconds"))
        .select(
            coalesce("day", lit("all")).alias("scope"),
            get(lit(list(DELAY_PERCENTILES)), "index").alias("percentile"),
            "activities",
            "over_lookback",
            "delay_seconds",
        )
    )
