"""Predict a numeric target using hierarchical shrinkage of group means."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substring_index, try_divide, when

from fieldwright.functions.columns import ColumnOrName, coalesce_zero
from fieldwright.functions.text import clean_name
from fieldwright.operators.keyed import lookup
from fieldwright.scratch import materialize


@dataclass(frozen=True)
class ShrinkageLevel:
    """A grouping expression and the weight, in examples, given to the previous level's estimate."""

    group: Column
    prior_weight: float


def product_family(name: ColumnOrName) -> Column:
    """Return the first word of the cleaned product name, which identifies the product family."""
    return substring_index(clean_name(name), " ", 1)


def add_shrunken_means(
    df: DataFrame, label: Column, levels: Sequence[ShrinkageLevel], output_col: str
) -> DataFrame:
    """Add a prediction of `label` as `output_col`, fitted on the rows with a non-null label.

    The prediction starts at the global mean. Each level moves it towards the mean of the row's
    group, weighted by the number of examples in that group. The model consists only of group
    aggregates, so it stays distributed regardless of the number of groups.

    Means are leave-one-out: a row's own label is subtracted from every sum. The sums are decimals,
    so the subtraction is exact and the label does not leak into the prediction.
    """
    group_exprs = {f"_group_{i}": level.group for i, level in enumerate(levels)}
    examples = materialize(
        df.withColumns({"_label": label.cast("decimal(20,10)"), **group_exprs})
    )
    agg_exprs = [F.sum("_label").alias("_sum"), count("_label").alias("_count")]
    leave_one_out_sum = (coalesce_zero("_sum") - coalesce_zero("_label")).cast("double")
    leave_one_out_count = coalesce_zero("_count") - col("_label").isNotNull().cast(
        "int"
    )

    global_stats = examples.agg(*agg_exprs).first().asDict()
    predictions = examples.withColumns(
        {k: lit(v) for k, v in global_stats.items()}
    ).withColumn(
        output_col, coalesce_zero(try_divide(leave_one_out_sum, leave_one_out_count))
    )
    for group_col, level in zip(group_exprs, levels):
        group_stats = (
            examples.filter("_label IS NOT NULL").groupBy(group_col).agg(*agg_exprs)
        )
        prior_weight = level.prior_weight
        shrunken_mean = (leave_one_out_sum + prior_weight * col(output_col)) / (
            leave_one_out_count + prior_weight
        )
        predictions = lookup(
            predictions.drop("_sum", "_count"), group_stats, [group_col]
        ).withColumn(
            output_col,
            when(col("_count").isNull(), col(output_col)).otherwise(shrunken_mean),
        )
    return predictions.select(*df.columns, output_col)
