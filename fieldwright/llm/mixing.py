"""Mix corpus sources to target weights by downsampling and upsampling documents."""

from __future__ import annotations

from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from fieldwright.functions.columns import ColumnOrName, as_column
from fieldwright.llm.knapsack import solve_subset_sum
from fieldwright.operators.keyed import lookup
from fieldwright.operators.ordered import assign_ids, with_running_aggregates
from fieldwright.scratch import materialize
from fieldwright.session import register_pickle_by_value

_QUOTA_SCHEMA = "source string, size bigint, source_size bigint, target double, epochs bigint, quota bigint"
_LENGTH_CLASS_KEY = ["source", "size"]
# Estimated in-memory size of a selection rule, excluding its source name.
_BYTES_PER_RULE = 100


def word_count(text: ColumnOrName) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: tuple[float, ...], source: str = "source"
) -> DataFrame:
    """Return (source, weight) rows, assigning `weight_cycle` round-robin.

    Sources are ordered by code point, with nulls last.
    """
    sources = docs.select(col(source).alias("source")).distinct()
    indexed_sources = assign_ids(
        sources, [asc_nulls_last("source")], "place", start_after=-1
    )
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    return indexed_sources.select(
        "source", weights[col("place") % len(weight_cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: ColumnOrName,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    max_broadcast_bytes: int = 64 << 20,
    key: str = "doc_id",
    source: str = "source",
    output: str = "mix",
) -> DataFrame:
    """Add the number of copies of each document needed to match the (source, weight) `weights`.

    A budget of `share` times the corpus's total `size` is allocated to sources by weight. Each
    target is capped at `max_epochs` times the source's size, and the excess is redistributed to the
    other sources by weight. A source is repeated for as many full epochs as fit its target. For the
    remainder, `knapsack.solve_subset_sum` sets a quota per exact document length, and a seeded hash
    samples that many documents of each length. The output struct contains the document's `size`,
    its `source_size`, the source's `target` and the document's `copies`.

    The plan reduces to one selection rule per source and length. Rules totaling up to
    `max_broadcast_bytes` are broadcast to avoid shuffling documents; larger rule sets use a shuffle
    hash join, with the same result.

    Null is treated as a regular source, and sources without a positive weight are not sampled. A
    null or negative size counts as 0, and such documents are not sampled. Rows with the same
    source, size and key, including null keys, are selected or skipped together, whichever is closer
    to the quota. Documents are never truncated, so a very long one can make its source miss the
    target by half the document's size. The result depends on `seed` but not on row order or
    partitioning. Empty input produces empty output. Other columns are preserved; an existing
    `output` column is overwritten.
    """
    size = greatest(as_column(size).cast("bigint"), lit(0)).alias("size")
    sample_hash = xxhash64(lit(seed), key).alias("draw")
    keyed_docs = docs.select(
        _null_safe_source_key(source), size, sample_hash, struct("*").alias("row")
    )
    hash_counts = materialize(keyed_docs.groupBy(*_LENGTH_CLASS_KEY, "draw").count())
    histogram = materialize(
        hash_counts.groupBy(*_LENGTH_CLASS_KEY).agg(F.sum("count").alias("count"))
    )
    targets = _compute_source_targets(histogram, weights, share, max_epochs)
    rules = _build_selection_rules(
        hash_counts,
        _compute_length_quotas(lookup(histogram, targets, ["source"]), seed),
    )

    (rule_bytes,) = rules.agg(F.sum(octet_length("source") + _BYTES_PER_RULE)).first()
    join_hint = (
        "broadcast" if (rule_bytes or 0) <= max_broadcast_bytes else "shuffle_hash"
    )
    copies = expr("epochs + if(draw <= last_draw, 1, 0) AS copies")
    mix_col = f"mix_{uuid4().hex}"
    planned = lookup(keyed_docs, rules.hint(join_hint), _LENGTH_CLASS_KEY).select(
        "row.*", struct("size", "source_size", "target", copies).alias(mix_col)
    )
    return planned.withColumn(output, col(mix_col)).drop(mix_col)


def mix_sources(
    docs: DataFrame, weights: DataFrame, size: ColumnOrName, **options
) -> DataFrame:
    """Resample `docs`, emitting the number of copies of each row that `plan_mix` assigns."""
    mix_col = f"mix_{uuid4().hex}"
    planned = plan_mix(docs, weights, size, output=mix_col, **options)
    copies = array_repeat(lit(0), col(f"{mix_col}.copies").cast("int"))
    return planned.withColumn(mix_col, explode(copies)).drop(mix_col)


def _null_safe_source_key(source: str) -> Column:
    """Encode the source as a non-null string join key, so that null sources match in joins."""
    prefixed = concat(lit("="), col(source).cast("string"))
    return coalesce(prefixed, lit("")).alias("source")


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target size by water-filling.

    The size per unit of weight is increased until no additional source reaches its cap.
    """
    source_sizes = histogram.groupBy("source").agg(
        expr("sum(size * count) AS source_size")
    )
    source_weights = weights.groupBy(_null_safe_source_key("source")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(
        source_sizes.join(source_weights, "source", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    cap = col("source_size") * max_epochs
    weight = col("weight")
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= size_per_weight * weight
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * share - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap, size_per_weight * weight)
            ).drop("weight")
        size_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped


def _compute_length_quotas(histogram: DataFrame, seed: int) -> DataFrame:
    """Compute the number of full epochs and the sampling quota for each source and length.

    A source of size n has at most sqrt(2n) + 1 distinct lengths, so a single task can solve it.
    """
    register_pickle_by_value()

    def solve_quotas(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        nonzero_rows = [row for row in rows if row["size"]]
        first_row = rows[0]
        epochs, budget = divmod(
            round(first_row["target"]), max(first_row["source_size"], 1)
        )
        lengths, counts = (
            [row[name] for row in nonzero_rows] for name in ("size", "count")
        )
        quotas = dict(
            zip(
                lengths,
                solve_subset_sum(
                    lengths, counts, budget, f"{seed}{first_row['source']}"
                ),
            )
        )
        return (
            table.select([*_LENGTH_CLASS_KEY, "source_size", "target"])
            .append_column("epochs", [[epochs if row["size"] else 0 for row in rows]])
            .append_column("quota", [[quotas.get(row["size"], 0) for row in rows]])
        )

    return histogram.groupBy("source").applyInArrow(solve_quotas, _QUOTA_SCHEMA)


def _build_selection_rules(hash_counts: DataFrame, quotas: DataFrame) -> DataFrame:
    """Convert each quota to a hash threshold, `last_draw`.

    Large (source, size) groups are range-partitioned for ranking.
    """
    ranked = with_running_aggregates(
        hash_counts, _LENGTH_CLASS_KEY, ["draw"], sums={"before": "count"}
    )
    hash_threshold = expr(
        "max(if(2 * before + count <= 2 * quota, draw, NULL)) AS last_draw"
    )
    rule_cols = [column for column in quotas.columns if column != "quota"]
    return materialize(
        lookup(ranked, quotas, _LENGTH_CLASS_KEY)
        .groupBy(*rule_cols)
        .agg(hash_threshold)
    )
