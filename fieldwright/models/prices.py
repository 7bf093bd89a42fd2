"""Impute list prices for products that were registered without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, log, regexp_replace, when

from fieldwright.functions.text import clean_name, folded_name
from fieldwright.models.means import ShrinkageLevel, product_family, add_shrunken_means
from fieldwright.sources.store import Store
from fieldwright.tables import PRODUCTS


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every product's list price from similar products with a known price.

    Log prices are averaged by type, unit, family, name without its trailing part number, and full
    name. Estimates are leave-one-out, so the error on priced products indicates the error to
    expect on unpriced ones.
    """
    products = Store(spark, data_dir).read(PRODUCTS)
    cleaned_name = clean_name("product_name")
    levels = [
        ShrinkageLevel(col("product_type_id"), prior_weight=10),
        ShrinkageLevel(folded_name("unit"), prior_weight=10),
        ShrinkageLevel(product_family("product_name"), prior_weight=0.1),
        ShrinkageLevel(regexp_replace(cleaned_name, r" [^ ]*\z", ""), prior_weight=1),
        ShrinkageLevel(cleaned_name, prior_weight=0.5),
    ]
    log_price = when(col("price_list") > 0, log("price_list"))
    return add_shrunken_means(products, log_price, levels, "log_price").select(
        "product_id", "price_list", exp("log_price").alias("estimated_price")
    )
