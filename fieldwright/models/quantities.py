"""Predict the used share of requested quantities and forecast product demand."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_sort,
    col,
    collect_list,
    date_add,
    date_diff,
    explode,
    floor,
    lit,
    map_from_entries,
    map_keys,
    struct,
    transform,
    try_element_at,
    when,
)

from fieldwright.functions.columns import coalesce_zero
from fieldwright.functions.text import clean_name
from fieldwright.functions.times import truncate_to_day, timestamp_ntz_lit
from fieldwright.models.means import ShrinkageLevel, product_family, add_shrunken_means
from fieldwright.operators.keyed import lookup
from fieldwright.sources.erp import requisition_items
from fieldwright.sources.store import Store
from fieldwright.tables import PRODUCTS

TRAINING_END = datetime(2019, 8, 1)

FIRST_TRAINING_WEEK = date(2019, 3, 4)
TRAINING_WEEKS = 22
FORECAST_WEEKS = 4


def predict_used_share(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the used share of each requested quantity before its usage report arrives.

    Trains on requisitions created before `training_end` and scores the later ones, including the
    actual `used_share` where known. The share depends mostly on the product family, so a product
    needs many reports before its estimate deviates from the family mean.
    """
    store = Store(spark, data_dir)
    product_types = store.read(PRODUCTS).selectExpr(
        "product_id AS catalog_product_id", "product_type_id"
    )
    requested_items = requisition_items(store, "created_on").filter("qty_requested > 0")
    share = col("qty_used").cast("double") / col("qty_requested").cast("double")
    items = lookup(requested_items, product_types, ["catalog_product_id"]).select(
        "document_id",
        "line_number",
        "description",
        "product_type_id",
        (col("created_on") < timestamp_ntz_lit(training_end)).alias("is_training"),
        when(share < 0, 0.0).when(share > 1, 1.0).otherwise(share).alias("used_share"),
    )
    levels = [
        ShrinkageLevel(col("product_type_id"), prior_weight=20),
        ShrinkageLevel(product_family("description"), prior_weight=3),
        ShrinkageLevel(clean_name("description"), prior_weight=60),
    ]
    label = when(col("is_training"), col("used_share"))
    return (
        add_shrunken_means(items, label, levels, "predicted_share")
        .filter("NOT is_training")
        .select("document_id", "line_number", "used_share", "predicted_share")
    )


def forecast_product_demand(
    spark: SparkSession,
    data_dir: str,
    first_week: date = FIRST_TRAINING_WEEK,
    training_weeks: int = TRAINING_WEEKS,
    forecast_weeks: int = FORECAST_WEEKS,
) -> DataFrame:
    """Return each product's forecast and actual weekly demand after the training period.

    Demand has little trend but occasional large outliers caused by mistyped quantities. The
    forecast is therefore the median weekly training demand, which also minimises absolute error.
    """
    week_index = floor(
        date_diff(truncate_to_day("created_on"), lit(first_week)) / 7
    ).cast("int")
    weekly_demand = (
        requisition_items(Store(spark, data_dir), "created_on")
        .filter("description IS NOT NULL AND qty_requested > 0")
        .filter(week_index.between(0, training_weeks + forecast_weeks - 1))
        .groupBy("description", week_index.alias("week"))
        .agg(F.sum("qty_requested").alias("demand"))
    )
    # Each product has at most one value per week, so the collected map stays small.
    demand_history = (
        weekly_demand.groupBy("description")
        .agg(map_from_entries(collect_list(struct("week", "demand"))).alias("by_week"))
        .filter(array_min(map_keys("by_week")) < training_weeks)
    )

    def get_demand(week_number: Column) -> Column:
        return coalesce_zero(try_element_at("by_week", week_number))

    sorted_demand = array_sort(transform(lit(list(range(training_weeks))), get_demand))
    median = (
        sorted_demand[(training_weeks - 1) // 2] + sorted_demand[training_weeks // 2]
    ) / 2
    horizon_weeks = lit(list(range(training_weeks, training_weeks + forecast_weeks)))
    return (
        demand_history.withColumn("forecast", median.cast("double"))
        .withColumn("week", explode(horizon_weeks))
        .select(
            "description",
            date_add(lit(first_week), col("week") * 7).alias("week_start"),
            get_demand(col("week")).alias("actual"),
            "forecast",
        )
    )
