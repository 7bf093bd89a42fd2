"""Test the perfect hash, and compare line deduplication with an in-memory reference."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fieldwright.llm.line_dedup import build_line_index, drop_common_lines
from fieldwright.llm.perfect_hash import PerfectHash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    collect_ordered_column,
    get_explain_output,
)


@pytest.mark.parametrize("count", [0, 1, 2, 64, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 64 * len(perfect_hash.bits) <= 3.6 * count + 256
    assert all(-1 <= slot < count for slot in perfect_hash.slots(keys + 1))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def reference_line_dedup(texts, min_documents, min_length=1):
    def normalize(line):
        return lowercase_ascii(line.strip(" \t\n\x0b\x0c\r"))

    lines_per_doc = [(text or "").split("\n") for text in texts]
    doc_counts = Counter(
        key for lines in lines_per_doc for key in set(map(normalize, lines))
    )
    common_lines = {
        k
        for k, count in doc_counts.items()
        if count >= min_documents and len(k) >= min_length
    }
    retained_per_doc = [
        [line for line in lines if normalize(line) not in common_lines]
        for lines in lines_per_doc
    ]
    return [
        {
            "n_lines": len(lines),
            "n_dropped": len(lines) - len(retained),
            "text": "\n".join(retained),
        }
        for lines, retained in zip(lines_per_doc, retained_per_doc)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = Random(12)
    lines = [
        "",
        " ",
        "Home",
        " HOME\r",
        "home\xa0",
        "É",
        "é",
        "😀",
        *(f"n {n}" for n in range(150)),
    ]
    random_texts = [
        "\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(200)
    ]
    threshold_texts = ["nine times\n" * 20] * 9 + ["ten times"] * 10
    return [*random_texts, *EDGE_CASE_TEXTS, *threshold_texts, "home\nab\n" * 200_000]


@pytest.mark.parametrize(
    "options", [{}, {"max_broadcast_bytes": 0, "probes_per_task": 50_000}]
)
def test_drop_common_lines_matches_reference(spark, texts, options):
    conflicting_columns = dict.fromkeys(
        ["line", "high", "shard", "count", "digest", "deduped"], lit("x")
    )
    docs_df = documents(spark, texts).withColumns(conflicting_columns)
    index = build_line_index(docs_df, keys_per_shard=500)
    assert index.n_shards > 8
    deduped_df = drop_common_lines(docs_df, index, 10, **options)
    assert deduped_df.columns == docs_df.columns
    assert collect_ordered_column(deduped_df, "deduped") == reference_line_dedup(
        texts, 10
    )


def test_pruned_index_matches_reference_without_shuffle(spark, texts, capsys):
    docs_df = documents(spark, texts)
    index = build_line_index(docs_df, min_documents=9, min_length=2)
    deduped_df = drop_common_lines(docs_df, index, 9)
    assert collect_ordered_column(deduped_df, "deduped") == reference_line_dedup(
        texts, 9, min_length=2
    )
    assert "Exchange" not in get_explain_output(deduped_df, capsys)
    with pytest.raises(ValueError, match="under 9"):
        drop_common_lines(docs_df, index, 8)


def test_handles_counts_above_uint8_range_and_empty_index(spark):
    docs_df = documents(spark, ["footer"] * 300)
    index = build_line_index(docs_df)
    for min_documents, expected_dropped in [(300, 1), (301, 0)]:
        deduped_df = drop_common_lines(docs_df, index, min_documents)
        assert set(collect_ordered_column(deduped_df, "deduped.n_dropped")) == {
            expected_dropped
        }
    unchanged_df = drop_common_lines(docs_df, build_line_index(docs_df.limit(0)), 1)
    assert set(collect_ordered_column(unchanged_df, "deduped.text")) == {"footer"}
