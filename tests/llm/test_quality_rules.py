"""Tests for the linear-chain CRF, exact text counts and rule-based quality filtering."""

import tracemalloc
from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fieldwright.llm.crf import UNLABELLED, LinearChainCRF, fit_crf
from fieldwright.llm.quality_rules import (
    DEFAULT_LINE_MODEL,
    QualityThresholds,
    apply_quality_rules,
    extract_content,
    fit_line_model,
    judge_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_column,
    generate_text,
    whitespace_words,
)

NAV_MENU_TEXT = "Home | About us | Products | Contact | Login"


def compute_label_score(model, features, labels):
    transition_score = sum(model.transitions[a][b] for a, b in pairwise(labels))
    return features @ model.weights @ labels + transition_score


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for length in [*range(9)] * 8:
        model = LinearChainCRF(
            tuple(rng.normal(size=3)), rng.normal(size=(2, 2)).tolist()
        )
        features = rng.normal(size=(length, 3))
        best_labels = max(
            product((0, 1), repeat=length),
            key=lambda y: compute_label_score(model, features, y),
        )
        assert model.decode(features) == list(best_labels)
    assert (
        LinearChainCRF((0.0,), ((0, 0), (0, 0))).decode(np.ones((3, 1))) == [True] * 3
    )


def test_fit_crf_maximises_likelihood_of_partial_labels():
    rng = np.random.default_rng(1)
    lengths = [1, 4, 2, 5, 3]
    features = rng.normal(size=(15, 2))
    labels = rng.integers(UNLABELLED, 2, 15)
    fitted_model = fit_crf(
        features, labels, lengths, LinearChainCRF((0, 0), ((0, 0), (0, 0)))
    )

    def penalised_log_likelihood(parameters):
        model = LinearChainCRF(parameters[:2], parameters[2:].reshape(2, 2))
        total = 0
        for start, end in pairwise(np.cumsum([0, *lengths])):
            paths = np.array(list(product((0, 1), repeat=end - start)))
            weights = np.exp(
                [
                    compute_label_score(model, features[start:end], path)
                    for path in paths
                ]
            )
            matches_labels = (
                (paths == labels[start:end]) | (labels[start:end] == UNLABELLED)
            ).all(axis=1)
            total += np.log(weights[matches_labels].sum() / weights.sum())
        return total - parameters @ parameters / 2

    optimum = np.append(fitted_model.weights, fitted_model.transitions)
    for perturbation in [*np.eye(6) / 50, *-np.eye(6) / 50]:
        assert penalised_log_likelihood(
            optimum + perturbation
        ) < penalised_log_likelihood(optimum)


def test_quality_counts_match_reference(spark):
    rng = Random(6)
    fragments = ["a", "b", "A", "é#", "<|>", " ", " ", " ", "\n", "\r\n"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(80)
    ] + EDGE_CASE_TEXTS
    quality_df = apply_quality_rules(documents(spark, texts))
    for text, actual in zip(texts, collect_ordered_column(quality_df, "quality")):
        words, lines = whitespace_words(text), (text or "").split("\n")
        non_blank_lines = [line for line in lines if whitespace_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeated_positions = {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
        expected = {
            "n_words": len(words),
            "word_chars": len("".join(words)),
            "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
            "n_dup_lines": len(non_blank_lines) - len(set(non_blank_lines)),
            "n_repeat_words": len(repeated_positions),
            "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
        }
        assert expected.items() <= actual.items() and len(
            actual["content_lines"]
        ) == len(lines)
        assert not (actual["base_failed"] and actual["kept"])


def test_documents_exactly_at_threshold_are_kept(spark):
    def make_distinct_words(count):
        return [f"w{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(count)]

    word_lists = [
        make_distinct_words(49),
        make_distinct_words(50),
        make_distinct_words(45) + make_distinct_words(15),
        make_distinct_words(44) + make_distinct_words(15),
    ]
    quality_df = apply_quality_rules(
        documents(spark, [" ".join(words) for words in word_lists])
    )
    assert collect_ordered_column(quality_df, "quality.kept") == [
        False,
        True,
        True,
        False,
    ]


def test_documents_are_filtered_by_content_fraction(spark):
    rng = Random(7)
    articles = [generate_text(rng, 120) for _ in range(30)]
    article_with_boilerplate = f"{NAV_MENU_TEXT}\n\n{articles[0]}\nPrivacy policy, cookies, terms\n{NAV_MENU_TEXT}"
    low_quality_texts = [
        articles[1].replace(" ", " | "),
        articles[2].upper().replace(" ", "!! "),
    ]
    docs_df = documents(
        spark, [article_with_boilerplate, *low_quality_texts, *articles]
    )
    quality_df = apply_quality_rules(docs_df, fit_line_model(docs_df))
    assert collect_ordered_column(quality_df, "quality.kept") == [
        True,
        False,
        False,
        *[True] * 30,
    ]
    cleaned_df = quality_df.withColumn(
        "content", extract_content("text", "quality.content_lines")
    )
    assert collect_ordered_column(cleaned_df, "content")[0] == articles[0]


def test_ambiguous_line_gets_label_of_adjacent_lines(spark):
    first = generate_text(Random(8), 11)
    second = generate_text(Random(9), 11)
    texts = [
        f"{first}\nNext steps\n{second}",
        f"{NAV_MENU_TEXT}\nNext steps\n{NAV_MENU_TEXT} | Cart",
    ]
    labels = collect_ordered_column(
        apply_quality_rules(documents(spark, texts)), "quality.content_lines"
    )
    assert labels == [[True] * 3, [False] * 3]


def test_explicit_line_labels_override_prior(spark):
    rng = Random(10)
    texts = [
        f"{generate_text(rng, 10).upper()}\n{generate_text(rng, 10)}\nunmarked"
        for _ in range(200)
    ]
    docs_df = documents(spark, texts).selectExpr(
        "*", "array(true, false, NULL) AS marks"
    )
    quality_df = apply_quality_rules(docs_df, fit_line_model(docs_df, marks="marks"))
    assert {
        tuple(labels[:2])
        for labels in collect_ordered_column(quality_df, "quality.content_lines")
    } == {(1, 0)}


@pytest.mark.parametrize("texts", [[], [None, " \n"]])
def test_fit_line_model_returns_default_without_training_data(spark, texts):
    assert fit_line_model(documents(spark, texts)) == DEFAULT_LINE_MODEL


def test_memory_is_bounded_for_many_short_lines():
    text = "".join(f"{number % 4000:x}\n" for number in range(400_000))
    tracemalloc.start()
    try:
        (result,) = judge_texts(
            pa.array([text]), DEFAULT_LINE_MODEL, QualityThresholds()
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result["n_dup_lines"].as_py() == 396_000 and peak_bytes < 40 * len(text)
