"""Requisition cost reports by document, cost centre, product and technician."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    try_divide,
)

from fieldwright.functions.columns import coalesce_zero
from fieldwright.functions.times import format_month
from fieldwright.operators.keyed import lookup
from fieldwright.operators.ordered import assign_ids
from fieldwright.sources.erp import (
    NO_COST_CENTER,
    get_extended_requisitions,
    requisition_items,
    requisitions,
)
from fieldwright.sources.store import Store
from fieldwright.tables import CONTACTS, ITEMS

TOP_PRODUCTS = 5


def requisition_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each requisition's cost and tax, since the sync leaves document totals at zero.

    Amounts and taxes are rounded to cents line by line, as on an invoice.
    """
    erp = Store(spark, data_dir)
    amount = F.round(col("quantity") * col("cost_price"), 2)
    aggregates = {
        "lines": count("*"),
        "unpriced_lines": count_if(coalesce_zero("cost_price") == 0),
        "net_cost": F.sum(amount),
        "tax": F.sum(F.round(amount * col("tax_perc"), 2)),
    }
    totals = (
        erp.read(ITEMS)
        .groupBy("document_id")
        .agg(*(v.alias(k) for k, v in aggregates.items()))
    )
    return (
        requisitions(erp)
        .join(totals, "document_id", "left")
        .select(
            "document_id", *(coalesce_zero(name).alias(name) for name in aggregates)
        )
        .withColumn("gross_cost", col("net_cost") + col("tax"))
    )


def cost_center_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requested and used material cost by cost centre and month; '*' marks subtotals."""
    documents = (
        _get_requisitions_with_costs(Store(spark, data_dir))
        .fillna({"cost_center": NO_COST_CENTER})
        .withColumn("month", format_month("created_on"))
    )
    level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'center' ELSE 'all' END"
    )
    aggregates = {
        "requisitions": count("*"),
        "emergencies": count_if(col("is_emergency") == 1),
        "requested_cost": coalesce_zero(F.sum("requested_cost")),
        "used_cost": coalesce_zero(F.sum("used_cost")),
    }
    return (
        documents.rollup("cost_center", "month")
        .agg(
            level.alias("level"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .fillna("*", ["cost_center", "month"])
        .select("level", "cost_center", "month", *aggregates)
    )


def top_products_per_cost_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cost centre's top five products by spend, with their share of its total."""
    spend = (
        requisition_items(Store(spark, data_dir), "cost_center")
        .dropna(subset=["cost_center", "description"])
        .groupBy("cost_center", "description")
        .agg(_total_cost("qty_requested").alias("requested_cost"))
        .filter("requested_cost > 0")
    )
    totals = spend.groupBy("cost_center").agg(F.sum("requested_cost").alias("total"))
    # Spark applies the row_number limit in each task before the shuffle, which limits skew.
    cost_window = Window.partitionBy("cost_center").orderBy(
        desc("requested_cost"), "description"
    )
    top_products = spend.withColumn("place", row_number().over(cost_window)).filter(
        f"place <= {TOP_PRODUCTS}"
    )
    return top_products.join(totals, "cost_center").selectExpr(
        "cost_center",
        "place",
        "description",
        "requested_cost",
        "double(requested_cost) / double(total) AS cost_share",
    )


def product_usage_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare requested and used quantities per product to identify recurring over-ordering."""
    requested = col("qty_requested")
    used = col("qty_used")
    use_rate = try_divide(F.sum(used).cast("double"), F.sum(requested).cast("double"))
    return (
        requisition_items(Store(spark, data_dir))
        .dropna(subset=["description", "qty_requested", "qty_used"])
        .groupBy("description")
        .agg(
            count("*").alias("lines"),
            F.sum(requested).alias("requested"),
            F.sum(used).alias("used"),
            count_if((used == 0) & (requested > 0)).alias("unused_lines"),
            count_if(used > requested).alias("overused_lines"),
            use_rate.alias("use_rate"),
            F.sum((requested - used) * coalesce_zero("cost_price")).alias(
                "surplus_cost"
            ),
        )
    )


def technician_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize requisitions, emergencies, usage reporting rate and cost per technician."""
    erp = Store(spark, data_dir)
    metrics = (
        _get_requisitions_with_costs(erp)
        .groupBy(coalesce_zero("contact_id").alias("contact_id"))
        .agg(
            count("*").alias("requisitions"),
            count_if(col("is_emergency") == 1).alias("emergencies"),
            count_distinct("cost_center").alias("cost_centers"),
            count_if("is_reported").alias("reported"),
            (count_if("is_reported") / count("*")).alias("reported_share"),
            coalesce_zero(F.sum("requested_cost")).alias("requested_cost"),
        )
    )
    numbered = assign_ids(metrics, [desc("requested_cost"), "contact_id"], "place")
    ranks = numbered.groupBy("requested_cost").agg(F.min("place").alias("cost_rank"))
    contacts = erp.read(CONTACTS).distinct()
    return (
        lookup(numbered, ranks, ["requested_cost"])
        .join(contacts, "contact_id", "left")
        .select("contact_id", "contact_name", *metrics.columns[1:], "cost_rank")
    )


def _total_cost(quantity_column: str) -> Column:
    return F.sum(col(quantity_column) * col("cost_price"))


def _get_requisitions_with_costs(erp: Store) -> DataFrame:
    costs = (
        erp.read(ITEMS)
        .groupBy("document_id")
        .agg(
            _total_cost("qty_requested").alias("requested_cost"),
            _total_cost("qty_used").alias("used_cost"),
            (count("qty_used") > 0).alias("is_reported"),
        )
    )
    return get_extended_requisitions(erp).join(costs, "document_id", "left")
