"""Tests for word tokenization, training data sampling and BFGS minimization."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldwright.llm.texts import (
    WHITESPACE_TABLE,
    LOWERCASE_ALPHANUMERIC_TABLE,
    WordBatch,
    map_text_batches,
)
from fieldwright.llm.training import bounded_sample, is_held_out, minimize_bfgs
from tests.llm.corpus import alphanumeric_words, whitespace_words
from tests.support.compare import values


@pytest.mark.parametrize(
    "rule, split",
    [
        (WHITESPACE_TABLE, whitespace_words),
        (LOWERCASE_ALPHANUMERIC_TABLE, alphanumeric_words),
    ],
    ids=["whitespace", "alphanumeric"],
)
@given(st.lists(st.text(" \n\t\x00\x1cAaZz09_@[`{é 😀", max_size=12), max_size=6))
@settings(database=None, deadline=None)
def test_word_batch_matches_regex_tokenization(rule, split, texts):
    batch = WordBatch(pa.array(["skipped", *texts], pa.string())[1:], rule)
    vocabulary, word_ids = batch.vocabulary()
    assert batch.counts.tolist() == [len(split(text)) for text in texts]
    assert vocabulary.take(word_ids).to_pylist() == [
        f"{w} " for text in texts for w in split(text)
    ]


def test_windows_do_not_cross_text_boundaries():
    starts, ends = WordBatch(
        pa.array(["a b c d", "", "e f", "g h i"]), WHITESPACE_TABLE
    ).windows(3)
    assert list(zip(starts, ends)) == [(0, 3), (1, 4), (4, 6), (6, 9)]


def test_map_text_batches_replaces_nulls_and_invalid_utf8(spark):
    # The second text is intentionally invalid UTF-8.
    texts_df = spark.sql("SELECT explode(array(NULL, CAST(X'61FF' AS STRING))) AS text")
    result_df = texts_df.select(
        map_text_batches(lambda batch: batch, pa.string(), "text").alias("seen")
    )
    assert values(result_df, "seen") == ["", "a�"]


def test_held_out_split_uses_crc32_of_id(spark):
    held_out_df = spark.range(-20, 80).filter(is_held_out("id"))
    assert values(held_out_df, "id") == [
        n for n in range(-20, 80) if crc32(b"%d" % n) % 5 == 0
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000)
    first, second = (
        values(bounded_sample(df.repartition(n), 100), "id") for n in (1, 7)
    )
    assert first == second and len(first) == 100
    assert values(bounded_sample(spark.range(3).union(spark.range(3)), 100), "id") == [
        0,
        1,
        2,
    ]


def test_duplicates_do_not_affect_sample(spark):
    duplicated_df = spark.range(200_000).selectExpr("if(id % 3 = 0, 0, id % 400) AS id")
    sample = values(bounded_sample(duplicated_df, 50), "id")
    assert len(sample) == 50 and sample == values(
        bounded_sample(spark.range(400), 50), "id"
    )
    assert (
        bounded_sample(duplicated_df, 0).isEmpty()
        and bounded_sample(duplicated_df.limit(0), 50).isEmpty()
    )


def test_bfgs_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 500.0])
    optimum = np.array([3.0, -2.0])
    solution = minimize_bfgs(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)), np.zeros(2)
    )
    assert solution == pytest.approx(optimum, abs=1e-3)
