"""Exact co-occurrence counts for frequent item pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    least,
    row_number,
    struct,
)

from fieldwright.operators.keyed import lookup
from fieldwright.scratch import materialize

# Baskets with more items than this are considered large and split into blocks of about this size.
_ITEMS_PER_BLOCK = 64


def find_frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Find item pairs that co-occur in at least `min_baskets` baskets.

    Expects distinct (basket, item) rows. Returns `item_a` < `item_b`, their co-occurrence count
    `together`, and their support counts `baskets_a` and `baskets_b`.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). A pair that shares n baskets must
    share one that is not among the n - 1 largest of either item. Those baskets, if large, are
    excluded from candidate generation and only probed to verify the candidate pairs.
    """
    basket_items = basket_items.toDF("basket", "item")
    support = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    frequent_items = lookup(
        basket_items, support.filter(col("baskets") >= min_baskets), ["item"], "inner"
    )
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    items_with_size = materialize(
        lookup(frequent_items, basket_sizes, ["basket"], "inner")
    )
    items_with_size = items_with_size.withColumn("weight", struct("size", "basket"))

    excluded_baskets = _get_largest_baskets(items_with_size, min_baskets - 1)
    prefix_items = lookup(items_with_size, excluded_baskets, ["item"]).filter(
        "cut IS NULL OR weight < cut"
    )
    pair_cols = ["item_a", "item_b", "baskets_a", "baskets_b"]
    candidates = (
        _generate_pairs_by_block(prefix_items)
        .groupBy(*pair_cols)
        .agg(
            count("*").alias("found"),
            F.min(least("aside_a", "aside_b")).alias("possible"),
        )
        .filter(col("found") + col("possible") >= min_baskets)
    )
    for side in "ab":
        side_exclusions = excluded_baskets.toDF(
            *(f"{column}_{side}" for column in excluded_baskets.columns)
        )
        candidates = lookup(candidates, side_exclusions, [f"item_{side}"])
    # Any shared basket not yet counted was excluded for the item with the lower cutoff.
    probes = candidates.selectExpr(
        *pair_cols,
        "found",
        "if(cut_a <= cut_b, item_b, item_a) AS item",
        "explode_outer(if(cut_a <= cut_b, largest_a, largest_b)) AS basket",
    )
    large_basket_items = items_with_size.filter(col("size") > _ITEMS_PER_BLOCK).select(
        "basket", "item", "size"
    )
    return (
        lookup(probes, large_basket_items, ["basket", "item"])
        .groupBy(*pair_cols, "found")
        .agg((col("found") + count("size")).alias("together"))
        .filter(col("together") >= min_baskets)
        .select("item_a", "item_b", "together", "baskets_a", "baskets_b")
    )


def _get_largest_baskets(basket_items: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` of each item's largest large baskets, their count and minimum weight."""
    # Spark applies the row_number limit in each task before the shuffle, so hot keys stay small.
    basket_rank = row_number().over(Window.partitionBy("item").orderBy(desc("weight")))
    return (
        basket_items.filter(col("size") > _ITEMS_PER_BLOCK)
        .withColumn("place", basket_rank)
        .filter(col("place") <= limit)
        .groupBy("item")
        .agg(
            collect_list("basket").alias("largest"),
            count("*").alias("aside"),
            F.min("weight").alias("cut"),
        )
    )


def _generate_pairs_by_block(basket_items: DataFrame) -> DataFrame:
    """Self-join on basket, salting the join key by block to spread large baskets across tasks."""
    num_blocks_sql = f"(size div {_ITEMS_PER_BLOCK} + 1)"

    def build_join_side(suffix: str, block_sql: str) -> DataFrame:
        return basket_items.selectExpr(
            "basket",
            f"{block_sql} AS block",
            f"item AS item_{suffix}",
            f"baskets AS baskets_{suffix}",
            f"zeroifnull(aside) AS aside_{suffix}",
        )

    replicated_df = build_join_side("a", f"explode(sequence(0, {num_blocks_sql} - 1))")
    salted_df = build_join_side("b", f"pmod(xxhash64(item), {num_blocks_sql})")
    return replicated_df.join(salted_df.hint("merge"), ["basket", "block"]).filter(
        "item_a < item_b"
    )
