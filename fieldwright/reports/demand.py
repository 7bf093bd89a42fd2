"""Demand reports: rolling totals, co-requested products, repeat requests and quantity outliers."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, lag, lit, struct, unix_date, when

from fieldwright.functions.times import (
    HOUR,
    truncate_to_day,
    interval_lit,
    units_between,
)
from fieldwright.operators.baskets import find_frequent_pairs
from fieldwright.operators.keyed import first_per_key, lookup
from fieldwright.operators.ordered import (
    exact_quantiles,
    prefix_scan_ranges,
    partition_by_range,
)
from fieldwright.scratch import materialize
from fieldwright.sources.erp import get_extended_requisitions, requisition_items
from fieldwright.sources.store import Store
from fieldwright.tables import ITEMS

MIN_SHARED_BASKETS = 3
REPEAT_WINDOW = timedelta(days=30)
MIN_OUTLIER_SAMPLE_SIZE = 10
OUTLIER_MAD_THRESHOLD = 10

_MEDIAN_QUANTILE = Decimal("0.5")


def rolling_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily requested quantity per product, with rolling 7-day and 28-day totals."""
    daily_demand = (
        requisition_items(Store(spark, data_dir), "created_on")
        .filter("description IS NOT NULL AND qty_requested > 0")
        .groupBy("description", truncate_to_day("created_on").alias("day"))
        .agg(F.sum("qty_requested").alias("quantity"))
    )
    # Skew is not a concern: after daily aggregation, a product has at most one row per day.
    product_window = Window.partitionBy("description").orderBy("day_number")
    rolling_totals = [
        F.sum("quantity")
        .over(product_window.rangeBetween(1 - days, 0))
        .cast("decimal(28,4)")
        .alias(f"quantity_{days}d")
        for days in (7, 28)
    ]
    gap_days = date_diff("day", lag("day").over(product_window)).alias(
        "days_since_previous"
    )
    return daily_demand.withColumn("day_number", unix_date("day")).select(
        *daily_demand.columns, *rolling_totals, gap_days
    )


def products_requested_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three requisitions, as repair kit candidates.

    `lift` is the ratio of observed co-occurrence to that expected if they were independent.
    """
    items = requisition_items(Store(spark, data_dir))
    basket_items = materialize(
        items.select("document_id", "description").dropna().distinct()
    )
    basket_count = basket_items.select("document_id").distinct().count()
    return find_frequent_pairs(basket_items, MIN_SHARED_BASKETS).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "together",
        "baskets_a",
        "baskets_b",
        f"double(together) * {basket_count} / (double(baskets_a) * baskets_b) AS lift",
    )


def repeat_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that a cost centre requests again within 30 days, a sign of a failed repair.

    `streak` is the request's position in its run of consecutive repeats. Forms loaded more than
    once are deduplicated to their first document.
    """
    store = Store(spark, data_dir)
    headers = get_extended_requisitions(store).selectExpr(
        "activity_guid",
        "if(activity_guid IS NULL, document_id, NULL) AS formless_id",
        "document_id",
        "cost_center",
        "created_on",
    )
    deduplicated = first_per_key(
        headers, ["activity_guid", "formless_id"], "document_id"
    )
    products = (
        store.read(ITEMS).select("document_id", "description").dropna().distinct()
    )
    keys = ["cost_center", "description"]
    order_cols = ["created_on", "document_id"]
    with_cost_center = deduplicated.filter("cost_center IS NOT NULL")
    requests = lookup(products, with_cost_center, ["document_id"], "inner").select(
        *keys, *order_cols
    )

    with_previous = prefix_scan_ranges(
        partition_by_range(requests, keys, order_cols),
        keys,
        order_cols,
        sums={"position": lit(1)},
        maxima={"previous": struct(*order_cols)},
    )
    is_repeat = col("created_on") <= col("previous.created_on") + interval_lit(
        REPEAT_WINDOW
    )
    run_start = when(is_repeat, None).otherwise(col("position"))
    return (
        prefix_scan_ranges(
            with_previous, keys, order_cols, maxima={"run_start": run_start}
        )
        .filter(is_repeat)
        .select(
            "document_id",
            "description",
            "cost_center",
            col("previous.document_id").alias("previous_document_id"),
            units_between("previous.created_on", "created_on", HOUR).alias(
                "hours_between"
            ),
            (col("position") - col("run_start") + 1).alias("streak"),
        )
    )


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested quantities that are outliers for their product and likely data entry errors.

    An outlier differs from the product's median by more than ten median absolute deviations
    (`mad`) and by more than ten units.
    """
    items = materialize(
        requisition_items(Store(spark, data_dir))
        .select("document_id", "line_number", "description", "qty_requested")
        .dropna()
    )
    product_key = ["description"]
    medians = exact_quantiles(
        items, product_key, "qty_requested", median_qty=_MEDIAN_QUANTILE
    )
    eligible_medians = materialize(
        medians.filter(col("values") >= MIN_OUTLIER_SAMPLE_SIZE).drop("values")
    )
    deviations = lookup(items, eligible_medians, product_key, "inner").withColumn(
        "deviation", F.abs(col("qty_requested") - col("median_qty"))
    )
    product_mads = exact_quantiles(
        deviations, product_key, "deviation", mad=_MEDIAN_QUANTILE
    )
    return (
        lookup(
            deviations.filter(col("deviation") > OUTLIER_MAD_THRESHOLD),
            product_mads,
            product_key,
        )
        .filter(col("deviation") > OUTLIER_MAD_THRESHOLD * col("mad"))
        .selectExpr(
            *items.columns, "double(median_qty) AS median_qty", "double(mad) AS mad"
        )
    )
