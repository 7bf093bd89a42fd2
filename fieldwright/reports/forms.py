"""Form content reports: answers, product lines, maintenance mix, layout drift and edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, max_by, min_by, struct, transform

from fieldwright.functions.json_text import is_list, value_text
from fieldwright.functions.text import folded_name, format_line
from fieldwright.operators.forms import (
    explode_answers,
    explode_lines,
    parse_first_payloads,
    get_first_payloads,
    parse_activities,
)
from fieldwright.operators.keyed import lookup
from fieldwright.operators.staging import build_staging_rows
from fieldwright.scratch import materialize
from fieldwright.sources.activities import get_routed_activities
from fieldwright.sources.store import Store
from fieldwright.tables import PAYLOADS

# Answer slots to list: the first fifteen, excluding the photos in slot 6.
LISTED_SLOTS = (*range(6), *range(7, 15))
PRIORITIES = ("P1", "P2", "P3", "P4")


def list_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity's answers as label-value pairs, each with a formatted display line."""
    activities = parse_first_payloads(Store(spark, data_dir).read(PAYLOADS))
    return (
        explode_answers(activities, "guid")
        .filter(col("slot").isin(*LISTED_SLOTS))
        .withColumn("value", value_text("value"))
        .withColumn("line", format_line(["api_id", "value"], ": "))
    )


def explode_form_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product lines of all catalogued forms, keeping unparseable quantities as text."""
    return explode_lines(
        get_routed_activities(Store(spark, data_dir)), "guid", "kind"
    ).select(
        "guid",
        "line_number",
        "kind",
        "product_name",
        "quantity_text",
        "quantity",
        "unit",
    )


def maintenance_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activities by area, maintenance type and priority, with subtotals labelled '*'."""
    dimensions = ["area", "maintenance_type"]
    priority = col("priority")
    grouping_level = expr("elt(int(grouping_id()) + 1, 'pair', 'area', 'type', 'all')")
    counts = {
        "activities": F.count("*"),
        **{code.lower(): count_if(priority == code) for code in PRIORITIES},
        "no_priority": count_if(~priority.isin(*PRIORITIES)),
    }
    return (
        build_staging_rows(get_first_payloads(Store(spark, data_dir).read(PAYLOADS)))
        .withColumns({name: folded_name(name) for name in dimensions})
        .cube(*dimensions)
        .agg(
            grouping_level.alias("level"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .fillna("*", dimensions)
        .select("level", *dimensions, *counts)
    )


def form_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect layout drift by listing the labels observed in each slot of each form.

    Multiple labels in a slot mean that a question was moved or renamed, which silently breaks
    reading answers by position.
    """
    activities = parse_first_payloads(Store(spark, data_dir).read(PAYLOADS))
    slot_key = ["form_guid", "slot"]
    label_stats = materialize(
        explode_answers(activities, "form_guid", "fetched_at")
        .dropna(subset=["form_guid", "api_id"])
        .groupBy(*slot_key, "api_id")
        .agg(
            F.count("*").alias("activities"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    slot_stats = label_stats.groupBy(*slot_key).agg(
        F.count("*").alias("labels_in_slot"),
        min_by("api_id", struct(-col("activities"), "api_id")).alias("usual"),
    )
    is_most_frequent = col("api_id") == col("usual")
    return (
        lookup(label_stats, slot_stats, slot_key)
        .withColumn("is_usual", is_most_frequent)
        .drop("usual")
    )


def edited_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find answers that differ between an activity's first and last parseable fetch.

    The sync never loads these edits. List values are compared by content but output as null.
    """
    payloads = Store(spark, data_dir).read(PAYLOADS)
    refetched_guids = payloads.groupBy("guid").count().filter("count > 1")
    answer_values = transform(
        "answers",
        lambda answer: struct(
            value_text(answer["Value"]).alias("text"),
            is_list(answer["Value"]).alias("is_list"),
        ),
    )
    versions = (
        parse_activities(lookup(payloads, refetched_guids, ["guid"], "left_semi"))
        .filter("answers IS NOT NULL")
        .select("guid", "fetch_id", answer_values.alias("values"))
        .groupBy("guid")
        .agg(
            F.min("fetch_id").alias("old_fetch_id"),
            F.max("fetch_id").alias("new_fetch_id"),
            min_by("values", "fetch_id").alias("old"),
            max_by("values", "fetch_id").alias("new"),
        )
    )
    return (
        versions.selectExpr("*", "posexplode(arrays_zip(old, new)) AS (slot, pair)")
        .filter(
            "NOT (pair.old.text <=> pair.new.text) OR pair.old.is_list != pair.new.is_list"
        )
        .selectExpr(
            "guid",
            "slot",
            "old_fetch_id",
            "new_fetch_id",
            """CASE WHEN pair.old.text IS NULL THEN 'added'
                    WHEN pair.new.text IS NULL THEN 'removed' ELSE 'changed' END AS change""",
            "if(pair.old.is_list, NULL, pair.old.text) AS old_text",
            "if(pair.new.is_list, NULL, pair.new.text) AS new_text",
        )
    )
