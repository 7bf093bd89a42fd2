"""Tests for the subset-sum budget solver and weighted source mixing."""

from collections import Counter
from itertools import product
from math import sumprod
from random import Random

import pyarrow as pa
import pytest

from fieldwright.llm.knapsack import solve_subset_sum
from fieldwright.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    plan_mix,
    word_count,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_column,
    get_explain_output,
    whitespace_words,
)
from tests.support.compare import collect_records, values


def create_word_counts_df(spark, rows):
    columns = dict(zip(("doc_id", "source", "words"), zip(*rows)))
    return spark.createDataFrame(
        pa.table(columns), "doc_id bigint, source string, words bigint"
    )


def create_weights_df(spark, weights):
    return spark.createDataFrame(
        pa.table({"source": [*weights], "weight": [*weights.values()]})
    )


@pytest.mark.parametrize("longest, unit", [(40, 1), (40, 6), (30_000, 1)])
def test_subset_sum_matches_brute_force(longest, unit):
    rng = Random(15)
    for _ in range(600):
        lengths = rng.sample(range(unit, longest * unit, unit), rng.randrange(6))
        counts = [rng.randint(1, 5) for _ in lengths]
        budget = rng.randrange(6 * longest * unit)
        selected_counts = solve_subset_sum(lengths, counts, budget)
        totals = (
            sumprod(lengths, choice)
            for choice in product(*(range(n + 1) for n in counts))
        )
        assert all(
            0 <= selected <= count for selected, count in zip(selected_counts, counts)
        )
        assert sumprod(lengths, selected_counts) == min(
            totals, key=lambda n: (abs(n - budget), n)
        )


def test_subset_sum_revises_proportional_allocation_for_better_fit():
    assert solve_subset_sum([20_000, 19_000], [10, 10], 200_000) == [10, 0]
    lengths, budget = [20_000, 19_001], 10**10 + 7
    assert sumprod(lengths, solve_subset_sum(lengths, [10**6, 10**6], budget)) == budget


def test_subset_sum_meets_large_budget_exactly_without_length_bias():
    lengths = list(range(20, 6000, 3))
    counts = [10**13 // length**2 for length in lengths]
    budget = sumprod(lengths, counts) * 3 // 10
    selected_counts = solve_subset_sum(lengths, counts, budget)
    assert sumprod(lengths, selected_counts) == budget
    assert all(
        selected == pytest.approx(0.3 * count, rel=0.001)
        for selected, count in zip(selected_counts, counts)
    )


def test_word_counts(spark):
    counts_df = documents(spark, EDGE_CASE_TEXTS).withColumn(
        "words", word_count("text")
    )
    assert collect_ordered_column(counts_df, "words") == [
        len(whitespace_words(text)) for text in EDGE_CASE_TEXTS
    ]


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs_df = create_word_counts_df(
        spark, [(0, source, 1) for source in ["b", None, "é", "B", "", "b"]]
    )
    expected = [(None, 2), ("", 1), ("B", 2), ("b", 3), ("é", 1)]
    assert (
        values(assign_round_robin_weights(docs_df, (1, 2, 3)), "source", "weight")
        == expected
    )


def test_plan_mix_redistributes_excess_from_capped_sources(spark, as_if_large):
    sizes_by_source = {
        "hot": [10] * 700 + [1, 2, 3, 4] * 90,
        None: [7, 13] * 50,
        "small": [30, 20] * 20,
        "tiny": [5] * 10,
        "unweighted": [50],
        "blank": [0, None],
    }
    input_rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    docs_df = create_word_counts_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(input_rows)]
    )
    weights_df = create_weights_df(
        spark, {"hot": 2, None: 1, "small": 2, "tiny": 5, "blank": 1}
    )
    rows = collect_records(
        plan_mix(docs_df, weights_df, "words").select("doc_id", "source", "mix.*")
    )
    targets = {"hot": 6850 * 2 / 3, None: 6850 / 3, "small": 3000, "tiny": 150}
    sampled_words = Counter()
    for row in rows:
        sampled_words[row["source"]] += row["size"] * row["copies"]
        assert row["source_size"] == sum(filter(None, sizes_by_source[row["source"]]))
        assert row["target"] == pytest.approx(targets.get(row["source"], 0))
        assert abs(row["copies"] - row["target"] / max(row["source_size"], 1)) < 1
    assert len(rows) == len(input_rows)
    assert +sampled_words == {
        source: round(target) for source, target in targets.items()
    }

    copies = sorted((row["doc_id"], row["copies"]) for row in rows)
    shuffle_join_df = plan_mix(
        docs_df.repartition(5), weights_df, "words", max_broadcast_bytes=0
    )
    assert values(shuffle_join_df, "doc_id", "mix.copies") == copies
    assert (
        values(plan_mix(docs_df, weights_df, "words", seed=1), "doc_id", "mix.copies")
        != copies
    )


def test_mix_sources_upsamples_and_downsamples_without_shuffle(spark, capsys):
    rows = [(1, "a", 5), (1, "a", 5), (None, "a", 4), (None, "b", 2), (3, "b", 0)]
    mixed_df = mix_sources(
        create_word_counts_df(spark, rows),
        create_weights_df(spark, {"a": 1, "b": 1}),
        "words",
    )
    assert (
        values(mixed_df, *mixed_df.columns) == [(None, "b", 2)] * 3 + [(1, "a", 5)] * 2
    )
    assert "hashpartitioning" not in get_explain_output(mixed_df, capsys)


def test_duplicate_rows_are_kept_or_dropped_together_to_best_fit_quota(spark):
    docs_df = create_word_counts_df(
        spark, [(1, "one of three", 1)] * 3 + [(None, "two of three", 1)] * 3
    )
    weights_df = create_weights_df(spark, {"one of three": 1, "two of three": 2})
    assert (
        values(mix_sources(docs_df, weights_df, "words", share=0.5), "source")
        == ["two of three"] * 3
    )
