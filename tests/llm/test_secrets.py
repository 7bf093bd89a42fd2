"""Tests for secret scanning. Every key and password here is made up for the test."""

import re
import string
from itertools import pairwise
from math import exp, fsum, log
from random import Random

import pytest
from pyspark.sql.functions import col

from fieldwright.llm.secrets import (
    fit_randomness_model,
    generate_training_samples,
    scan_secrets,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_column,
    get_explain_output,
    generate_text,
)

SECRET_KEY_PATTERN = "(?:password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = (
    rf"""(?ai){SECRET_KEY_PATTERN}["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
)
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 8),
    ("access", "(AKIA[A-Z0-9]+)", 16),
    ("hex", "([0-9a-f]+)", 32),
]


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(Random(seed), 300) for seed in range(40)]
    return fit_randomness_model(
        generate_training_samples(documents(spark, [*texts, None]))
    )


def reference_secret_spans(text):
    matches = [
        (match.start(1), rank, kind, match.end(1))
        for rank, (kind, pattern, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_pattern_spans_match_python_regex(spark, model):
    rng = Random(11)
    fragments = ["token", "API_KEY", "ſecret", "toKen", "=", "=", ": ", '"']
    fragments += ["AKIA", "EXAMPLE7", "😀", "\n", "0123456789abcdef", "ab12", " "]
    texts = [
        "".join(rng.choices(fragments, k=120)) for _ in range(150)
    ] + EDGE_CASE_TEXTS[:-1]
    texts += [
        "token=token: abcdefghij",
        f"{LONG_TEXT} passwd='12345678'",
        f"{'a' * 32} é" * 3000,
    ]
    findings = collect_ordered_column(
        scan_secrets(documents(spark, texts), model), "secrets"
    )
    spans = [
        [(s["kind"], s["start"], s["end"]) for s in doc_findings]
        for doc_findings in findings
    ]
    pattern_spans = [
        [span for span in doc_spans if span[0] != "random"] for doc_spans in spans
    ]
    assert pattern_spans == [reference_secret_spans(text) for text in texts]
    assert {kind for doc_spans in pattern_spans for kind, _, _ in doc_spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_random_strings_and_ignores_identifiers(spark, model):
    rng = Random(12)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=28))
        for _ in range(100)
    ]
    words = re.findall(r"\b[a-z]{6,}\b", generate_text(Random(99), 3000))
    identifiers = [
        rng.choice(["_", "-", "/", ""]).join(rng.sample(words, 3)) for _ in range(100)
    ]
    texts = [
        f"é {value}."
        for value in [*keys, *identifiers, "4111111111111111", "2019-09-05-1234567"]
    ]
    findings = collect_ordered_column(
        scan_secrets(documents(spark, texts), model), "secrets"
    )
    spans = [
        [(s["kind"], s["start"], s["end"]) for s in doc_findings]
        for doc_findings in findings
    ]
    assert spans == [[("random", 2, 30)]] * 100 + [[]] * 102


def test_log_likelihood_ratio_is_learned_from_labelled_samples(spark):
    rows = [("abab", True), ("aabb", False)] * 50 + [
        (None, True),
        ("", False),
        ("b", None),
    ]
    samples_df = spark.createDataFrame(rows, "sample string, is_random boolean")
    model = fit_randomness_model(samples_df)
    docs_df = documents(spark, ["abab", "aabb", "a"])
    scored_df = docs_df.withColumn("r", model.per_character(col("text")))
    alternating_score, doubled_score, start_score = collect_ordered_column(
        scored_df, "r"
    )
    assert alternating_score > 0 > doubled_score and start_score == pytest.approx(
        model.log_ratios[1], abs=1e-4
    )
    assert (
        fsum(
            abs(exp(r) - 1)
            for r in fit_randomness_model(samples_df.limit(0)).log_ratios
        )
        == 0
    )


def reference_transition_probability(samples, prev_char, next_char):
    """Return a smoothed Markov transition probability. "^" is the start state or any other symbol."""
    char_classes = [
        "^",
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        "+/_-",
    ]
    prev_class, next_class = (
        next(c for c in char_classes if char in c) for char in (prev_char, next_char)
    )
    transitions = [
        transition for sample in samples for transition in pairwise(f"^{sample}")
    ]
    class_successors = [b for a, b in transitions if a in prev_class]
    class_prob = (
        (sum(b in next_class for b in class_successors) + 1)
        / (len(class_successors) + 5)
        / len(next_class)
    )
    char_successors = [b for a, b in transitions if a == prev_char]
    return class_prob / 4 + 0.75 * (
        char_successors.count(next_char) + 67 * class_prob
    ) / (len(char_successors) + 67)


def test_log_likelihood_ratio_matches_reference_markov_chains(spark):
    rng = Random(6)
    keys, identifiers, texts = (
        ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(30)]
        for alphabet in ("abXY01+", "aaabc_^", "abcXZ09_^")
    )
    rows = [(key, True) for key in keys] + [
        (identifier, False) for identifier in identifiers
    ]
    model = fit_randomness_model(
        spark.createDataFrame(rows, "sample string, is_random boolean")
    )

    def reference_log_ratio(text):
        transitions = pairwise(f"^{text}")
        return fsum(
            log(
                reference_transition_probability(keys, *t)
                / reference_transition_probability(identifiers, *t)
            )
            for t in transitions
        )

    scored_df = documents(spark, texts).withColumn(
        "r", model.per_character(col("text"))
    )
    expected = [reference_log_ratio(text) / len(text) for text in texts]
    assert collect_ordered_column(scored_df, "r") == pytest.approx(expected, abs=1e-4)


def test_training_samples_are_not_truncated(spark):
    samples_df = generate_training_samples(
        documents(spark, [f"{'a' * 30} {'b' * 30} {'c' * 30}"])
    )
    lengths = {row.is_random: len(row.sample) for row in samples_df.collect()}
    assert lengths[True] >= 40 and lengths[False] >= 50


def test_scan_runs_without_shuffle_or_python_udfs(spark, model, capsys):
    docs_df = spark.range(3).selectExpr("string(id) AS text")
    plan = get_explain_output(scan_secrets(docs_df, model), capsys)
    assert not any(
        operator in plan for operator in ("Exchange", "Python", "Arrow", "RDD")
    )
