"""Reports on requisition deliveries, lead times and related customer service events."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    when,
)

from fieldwright.functions.columns import coalesce_zero
from fieldwright.functions.times import (
    HOUR,
    MICROSECOND,
    truncate_to_day,
    units_between,
    whole_units_between,
)
from fieldwright.operators.keyed import lookup
from fieldwright.operators.ordered import exact_quantiles, with_running_aggregates
from fieldwright.sources.erp import (
    NO_COST_CENTER,
    get_extended_requisitions,
    requisitions,
)
from fieldwright.sources.store import Store
from fieldwright.tables import DELIVERY_TYPE, DOCUMENTS, ITEMS, SERVICE_EVENTS

BACKLOG_DAYS = (date(2019, 3, 1), date(2019, 9, 30))


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and p90 hours to first delivery, by cost centre and emergency flag."""
    group_keys = ["cost_center", "emergency"]
    lead_micros = whole_units_between("created_on", "delivered_on", MICROSECOND)
    lead_times = _get_first_deliveries(Store(spark, data_dir)).withColumn(
        "lead", lead_micros
    )
    quantiles = exact_quantiles(
        lead_times, group_keys, "lead", median=Decimal("0.5"), p90=Decimal("0.9")
    )
    return (
        lead_times.groupBy(*group_keys)
        .agg(count("*").alias("requisitions"), count("lead").alias("delivered"))
        .join(quantiles, group_keys, "left")
        .selectExpr(
            *group_keys,
            "requisitions",
            "delivered",
            f"double(median) / {HOUR // MICROSECOND} AS median_hours",
            f"double(p90) / {HOUR // MICROSECOND} AS p90_hours",
        )
    )


def open_requisition_backlog(
    spark: SparkSession, data_dir: str, date_range: tuple[date, date] = BACKLOG_DAYS
) -> DataFrame:
    """Count requisitions opened, closed by a delivery and still open, per cost centre and day."""
    start_date, end_date = date_range
    baseline_date = start_date - timedelta(days=1)
    daily_counts = (
        _get_first_deliveries(Store(spark, data_dir))
        .selectExpr(
            "cost_center",
            "stack(2, created_on, 1, 0, delivered_on, 0, 1) AS (at, opened, closed)",
        )
        .filter("at IS NOT NULL")
        # Clamp earlier events to the day before the range to form the opening balance.
        .groupBy(
            "cost_center",
            greatest(truncate_to_day("at"), lit(baseline_date)).alias("day"),
        )
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    date_spine = (
        daily_counts.select("cost_center")
        .distinct()
        .withColumn("day", explode(sequence(lit(baseline_date), lit(end_date))))
    )
    running_window = Window.partitionBy("cost_center").orderBy("day")
    return (
        date_spine.join(daily_counts, ["cost_center", "day"], "left")
        .fillna(0, ["opened", "closed"])
        .withColumn(
            "backlog", F.sum(col("opened") - col("closed")).over(running_window)
        )
        .filter(col("day") >= lit(start_date))
    )


def delivery_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requisition's products whose delivered and requested quantities differ.

    Only requisitions with at least one delivery are included.
    """
    erp = Store(spark, data_dir)
    deliveries = lookup(
        erp.read(DOCUMENTS).filter(col("document_type_id") == DELIVERY_TYPE),
        requisitions(erp).selectExpr("document_id AS source_document_id"),
        ["source_document_id"],
        "left_semi",
    )
    # Map both a delivery and its requisition to the requisition id so their items group together.
    requisition_mapping = deliveries.selectExpr(
        "explode(array(document_id, source_document_id)) AS document_id",
        "source_document_id AS account",
    ).distinct()
    is_requisition = col("document_id") == col("account")
    return (
        lookup(
            erp.read(ITEMS).filter("description IS NOT NULL"),
            requisition_mapping,
            ["document_id"],
            "inner",
        )
        .groupBy("account", "description")
        .agg(
            coalesce_zero(F.sum(when(is_requisition, col("qty_requested")))).alias(
                "requested"
            ),
            coalesce_zero(F.sum(when(~is_requisition, col("quantity")))).alias(
                "delivered"
            ),
        )
        .filter("requested != delivered")
        .withColumnRenamed("account", "document_id")
        .withColumn("difference", expr("if(delivered < requested, 'short', 'over')"))
    )


def service_event_last_emergency(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each service event to its cost centre's latest emergency requisition."""
    erp = Store(spark, data_dir)
    join_keys = ["cost_center", "date_doc_delivery"]
    events = erp.read(SERVICE_EVENTS)
    emergencies = (
        get_extended_requisitions(erp)
        .filter("is_emergency = 1")
        .selectExpr("cost_center", "created_on AS date_doc_delivery", "document_id")
    )
    timeline = (
        emergencies.unionByName(events.select(*join_keys), allowMissingColumns=True)
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.max("document_id").alias("id"))
    )
    emergency = expr("if(id IS NULL, NULL, struct(date_doc_delivery AS at, id))")
    latest = with_running_aggregates(
        timeline, join_keys[:1], join_keys[1:], maxima={"earlier": emergency}
    ).select(*join_keys, coalesce(emergency, "earlier").alias("emergency"))
    return lookup(events, latest, join_keys).select(
        "event_id",
        *join_keys,
        col("emergency.id").alias("emergency_document_id"),
        units_between("emergency.at", "date_doc_delivery", HOUR).alias("hours_since"),
    )


def _get_first_deliveries(erp: Store) -> DataFrame:
    """Return each requisition with its first delivery time, ignoring backdated deliveries."""
    deliveries = (
        erp.read(DOCUMENTS)
        .filter(col("document_type_id") == DELIVERY_TYPE)
        .selectExpr("source_document_id AS document_id", "created_on AS delivered_on")
    )
    creation_times = requisitions(erp).select("document_id", "created_on")
    first_deliveries = (
        lookup(deliveries, creation_times, ["document_id"], "inner")
        .filter("delivered_on >= created_on")
        .groupBy("document_id")
        .agg(F.min("delivered_on").alias("delivered_on"))
    )
    return (
        get_extended_requisitions(erp)
        .join(first_deliveries, "document_id", "left")
        .selectExpr(
            "cost_center",
            "is_emergency <=> 1 AS emergency",
            "created_on",
            "delivered_on",
        )
        .fillna({"cost_center": NO_COST_CENTER})
    )
