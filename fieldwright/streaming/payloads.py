"""Streaming jobs on fetched payloads: emergency alerts and the most frequently mentioned products."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from fieldwright.functions.payloads import flag_emergency, get_slot_text
from fieldwright.operators.forms import (
    REQUISITION_SLOTS,
    lookup_cost_center,
    parse_activities,
    route_forms,
)
from fieldwright.operators.keyed import lookup
from fieldwright.operators.narrowing import KeyFilter
from fieldwright.operators.windows import count_in_trailing_window
from fieldwright.scratch import materialize
from fieldwright.settings import REQUISITION
from fieldwright.sources.changes import Change, append_rows, replace_rows
from fieldwright.sources.store import Store
from fieldwright.streaming.dedup import dedup_stream, get_emitted_guids_table
from fieldwright.streaming.runner import StreamJob
from fieldwright.tables import FORMS, LOCATIONS, TIME, Table

EMERGENCY_ALERTS = Table(
    "emergency_alerts",
    key=("guid",),
    looked_up_by=("fetched_at",),
    columns={
        "guid": "string",
        "fetched_at": TIME,
        "cost_center": "string",
        "recent": "bigint",
        "escalate": "boolean",
        "fetch_id": "bigint",
    },
)

SKETCH_SHARDS = 64
MENTION_SHARDS = Table(
    "mention_shards",
    key=("shard",),
    columns={
        "shard": "int",
        "mentions": "bigint",
        "top": "array<struct<item: string, count: bigint>>",
    },
)

FREQUENT_PRODUCTS = Table(
    "frequent_products",
    key=("product_name",),
    columns={
        "product_name": "string",
        "mentions": "bigint",
        "total_mentions": "bigint",
    },
)


def start_emergency_alerts(
    payloads: DataFrame,
    job: StreamJob,
    within: timedelta = timedelta(hours=24),
    escalate_from: int = 3,
) -> StreamingQuery:
    """Emit one alert per emergency requisition.

    An alert is escalated when its cost center has at least `escalate_from` emergencies in the
    trailing `within` window.
    """

    def build_alerts(first_fetches: DataFrame, target: Store) -> list[Change]:
        emergency_fetches = first_fetches.filter("is_emergency = 1")
        requisition_forms = target.read(FORMS).filter(col("kind") == REQUISITION)
        requisitions = lookup(
            emergency_fetches, requisition_forms, ["form_guid"], "left_semi"
        )
        location_filter = KeyFilter(emergency_fetches.select("location_guid"))
        locations = target.read_matching(LOCATIONS, "location_guid", location_filter)
        emergencies = materialize(lookup_cost_center(requisitions, locations))
        min_fetched_at = emergencies.agg(F.min("fetched_at")).first()[0]
        if min_fetched_at is None:
            return []
        columns = ["cost_center", "fetched_at", "fetch_id"]
        prior_alerts = target.read_from(
            EMERGENCY_ALERTS, "fetched_at", min_fetched_at - within
        )
        events = (
            emergencies.select(columns).union(prior_alerts.select(columns)).dropna()
        )
        counts = count_in_trailing_window(events, *columns, within).withColumnRenamed(
            "count", "recent"
        )
        alerts = (
            emergencies.join(counts, "fetch_id", "left")
            .fillna({"recent": 1})
            .withColumn("escalate", col("recent") >= escalate_from)
        )
        return [append_rows(EMERGENCY_ALERTS, alerts)]

    service_type = get_slot_text("answers", REQUISITION_SLOTS["service_type"])
    fetches = parse_activities(payloads).select(
        "guid",
        "fetch_id",
        "fetched_at",
        "form_guid",
        "location_guid",
        flag_emergency(service_type).alias("is_emergency"),
    )
    emitted_table = get_emitted_guids_table(EMERGENCY_ALERTS)
    return dedup_stream(
        fetches, job, emitted_table, build_alerts, order="fetch_id", time="fetched_at"
    )


def start_frequent_products(
    payloads: DataFrame, job: StreamJob, min_share: float = 0.002
) -> StreamingQuery:
    """Track the product names with at least `min_share` of all mentions, using bounded state.

    The state is a fixed number of frequent-items sketches, each fed by a subset of the input
    partitions. They are sized so that the error of a summed count is under a quarter of `min_share`.
    Every name above that share is therefore reported, and no name below half of it.
    """
    max_error = min_share / 4
    # A sketch of n items overestimates a count by at most 3.5 / n of its mentions, and omits only
    # names below twice that. Truncating to the top k names drops counts of at most 1 / k.
    max_items_tracked = math.ceil(7 / max_error)
    top_k = math.ceil(1 / max_error)

    def publish_batch(updated_shards: DataFrame, target: Store) -> list[Change]:
        shards = (
            target.read(MENTION_SHARDS)
            .join(updated_shards, "shard", "left_anti")
            .union(updated_shards)
        )
        total_mentions = shards.agg(F.sum("mentions")).first()[0] or 0
        frequent_products = (
            shards.selectExpr("inline(top) AS (product_name, mentions)")
            .groupBy("product_name")
            .agg(
                F.sum("mentions").alias("mentions"),
                lit(total_mentions).alias("total_mentions"),
            )
            .filter(col("mentions") >= (min_share - max_error) * total_mentions)
        )
        return [
            replace_rows(MENTION_SHARDS, shards),
            replace_rows(FREQUENT_PRODUCTS, frequent_products),
        ]

    forms = job.open_target(payloads.sparkSession).read(FORMS)
    sketches = (
        route_forms(parse_activities(payloads), forms)
        .select(explode("lines.product_name").alias("product_name"))
        .dropna()
        .withColumn("shard", spark_partition_id() % SKETCH_SHARDS)
        .groupBy("shard")
        .agg(
            count("*").alias("mentions"),
            expr(f"approx_top_k(product_name, {top_k}, {max_items_tracked}) AS top"),
        )
    )
    return job.start(sketches, publish_batch)
