"""Test benchmark overlap detection against a brute-force n-gram reference."""

from random import Random

import pytest

from fieldwright.llm import decontamination
from fieldwright.llm.decontamination import (
    redact_contaminated_spans,
    drop_contaminated,
    find_benchmark_overlap,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    documents,
    collect_ordered_column,
)
from tests.support.compare import values


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(2)


def reference_overlap(text, items, ngram_size):
    ngram_index = {}
    for item_id, item_text in items:
        words = alphanumeric_words(item_text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    words, matched_positions, matched_ids = alphanumeric_words(text), set(), set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids
    return (
        len(words),
        sorted(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def assert_overlaps(spark, texts, items, ngram_size, **options):
    docs_df = documents(spark, texts)
    benchmark_df = create_benchmark_df(spark, items)
    overlap_df = find_benchmark_overlap(docs_df, benchmark_df, ngram_size, **options)
    for text, overlap in zip(
        texts, collect_ordered_column(overlap_df, "overlap"), strict=True
    ):
        matched_positions = [
            i for s in overlap["spans"] for i in range(s["first_word"], s["end_word"])
        ]
        assert (
            overlap["n_words"],
            matched_positions,
            overlap["item_ids"],
        ) == reference_overlap(text, items, ngram_size)
        for span in overlap["spans"]:
            span_words = alphanumeric_words(text)[span["first_word"] : span["end_word"]]
            assert alphanumeric_words(text[span["start"] : span["end"]]) == span_words


def generate_random_words(rng, n_words):
    return "".join(
        rng.choice("aAbcé😀") + rng.choice([" ", ", ", "\n"]) for _ in range(n_words)
    )


@pytest.mark.parametrize("max_bytes", [1 << 20, 20])
def test_hash_set_and_filter_join_strategies_match_reference(spark, max_bytes):
    rng = Random(13)
    items = [(n, generate_random_words(rng, rng.randint(3, 9))) for n in range(8, 20)]
    items += [
        (20, None),
        (21, "..."),
        (None, "c c c"),
        (9, "b é b"),
        items[0],
        (22, items[1][1]),
    ]
    items += [(23, LONG_TEXT[-80:]), (24, "one")]
    texts = [
        generate_random_words(rng, rng.randrange(60)) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    assert_overlaps(spark, texts, items, 5, max_broadcast_bytes=max_bytes)


@pytest.mark.parametrize("max_bytes", [1 << 20, 0])
def test_matches_are_verified_when_all_hashes_collide(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(decontamination, "xxh3_64_intdigest", bool)
    texts = ["a b c", "c b a", "x y z a"]
    items = [(1, "a b c"), (2, "y z a")]
    assert_overlaps(spark, texts, items, 3, max_broadcast_bytes=max_bytes)


def test_scans_corpus_once_when_benchmark_exceeds_broadcast_limit(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = documents(spark, [f"so item {n} asks" for n in range(0, 200, 10)])
    docs_df = docs_df.mapInArrow(count_rows, docs_df.schema).selectExpr(
        "*", "1 AS words", "2 AS span"
    )
    benchmark_df = create_benchmark_df(
        spark, [(n, f"Item {n} asks this") for n in range(100)]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, 3, max_broadcast_bytes=100)
    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id") == [*range(10, 20)] and rows_read.value == 20


def test_drops_contaminated_documents_or_redacts_spans(spark):
    docs_df = documents(
        spark, ["😀 So: What is TWO plus two? Four.", "what is three", None]
    )
    benchmark_df = create_benchmark_df(spark, [(1, "What is two plus two")])
    assert collect_ordered_column(
        drop_contaminated(docs_df, benchmark_df, 4), "text"
    ) == ["what is three", None]
    redacted_texts = collect_ordered_column(
        redact_contaminated_spans(docs_df, benchmark_df, 4), "text"
    )
    assert redacted_texts == ["😀 So: […]? Four.", "what is three", None]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 3


def test_redaction_does_not_create_new_match_from_surrounding_text(spark):
    benchmark_df = create_benchmark_df(spark, [(1, "one two three four")])
    redacted_df = redact_contaminated_spans(
        documents(spark, ["one two one two three four three four"]), benchmark_df
    )
    assert collect_ordered_column(
        drop_contaminated(redacted_df, benchmark_df), "text"
    ) == ["one two […] three four"]
