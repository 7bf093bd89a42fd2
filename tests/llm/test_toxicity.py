"""Tests for the clause grammar and the learned lexicon. All abusive text is synthetic."""

import math
import re
from itertools import dropwhile, product, takewhile
from random import Random

import pytest

from fieldwright.llm import toxicity_grammar as grammar
from fieldwright.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_column,
    generate_text,
)

PEOPLE = {grammar.ADDRESSEE, grammar.PERSON}


def has_first_person_subject(before):
    """Return whether the nearest subject in the two preceding words (nearest first) is I or we."""
    words = [word for word in before if word != grammar.LINE_BREAK][:2]
    return grammar.SPEAKER in takewhile(lambda word: word not in PEOPLE, words)


def is_reported(classes, index):
    breaks = [n for n, word in enumerate(classes) if word == grammar.LINE_BREAK]
    breaks += [-1, len(classes)]
    start = max(n for n in breaks if n < index) + 1
    end = min(n for n in breaks if n > index)
    quoted = {n for n in range(start, end) if classes[start:n].count(grammar.QUOTE) % 2}
    return any(
        n < index or (index in quoted and n not in quoted)
        for n in range(start, end)
        if classes[n] == grammar.REPORTING
        and not has_first_person_subject(classes[:n][::-1])
    )


def insult_weight(before, after):
    targets = {*before[:5], *after[:3]} & {*PEOPLE, grammar.POSSESSIVE}
    preceding = [
        *dropwhile(lambda word: word in (grammar.INSULT, grammar.FILLER), before),
        None,
        None,
    ]
    is_direct_address = (
        preceding[0] == grammar.ADDRESSEE and preceding[1] != grammar.REPORTING
    )
    return (3 if targets else 1) * 0.05 ** (
        grammar.NEGATION in before[:4] and not is_direct_address
    )


def threat_weight(before, after):
    target = next((word for word in after if word != grammar.FILLER), None)
    target_weight = 3 if target in PEOPLE else target == grammar.POSSESSIVE
    intent_weight = 0.25
    if grammar.INTENT in before[:3]:
        intent_weight = (
            1.5
            if has_first_person_subject(before[before.index(grammar.INTENT) + 1 :])
            else 0.75
        )
    return target_weight * intent_weight * 0.05 ** (grammar.NEGATION in before[:4])


def weight_by_hand(classes):
    total = 0.0
    weight_fns = {grammar.INSULT: insult_weight, grammar.VIOLENCE: threat_weight}
    for index, word in enumerate(classes):
        if word in weight_fns:
            contexts = classes[:index][::-1], classes[index + 1 :]
            before, after = (
                [w for w in context if w != grammar.LINE_BREAK] for context in contexts
            )
            total += weight_fns[word](before, after) * 0.15 ** is_reported(
                classes, index
            )
    return total


def score_by_hand(text):
    word_to_class = {
        word: word_class
        for word_class, words in grammar.LEXICON.items()
        for word in words
    }
    clauses = [[]]
    for token in re.findall(r'"[^"\n]*"|\n\s*\n|\w+|[.!?;\n]', text.lower()):
        classes = [
            word_to_class.get(word, grammar.OTHER) for word in re.findall(r"\w+", token)
        ]
        if token.startswith('"'):
            clauses[-1] += [grammar.QUOTE, *classes, grammar.QUOTE]
        elif classes or token == "\n":
            clauses[-1] += classes or [grammar.LINE_BREAK]
        else:
            clauses.append([])
    weights = list(map(weight_by_hand, clauses))
    word_count = len(re.findall(r"\w+", text))
    evidence = max(sum(weights) / math.sqrt(1 + word_count / 100), max(weights) - 1)
    return 1 / (1 + math.exp(4 - 3.5 * evidence))


def test_composed_grammar_counts_each_match_once():
    rng, symbols = Random(2), grammar.WORD_CLASSES
    random_clauses = [rng.choices(symbols, k=rng.randrange(25)) for _ in range(5000)]
    for classes in [*product(symbols, repeat=4), *random_clauses]:
        assert math.isclose(
            grammar.clause_grammar().weigh(classes), weight_by_hand(classes)
        )


def test_scores_match_reference_implementation(spark):
    rng = Random(4)
    words = (
        'I you She your will not said KILL idiot all the día . ! , " "'.split()
        + ["\n"] * 2
    )
    texts = [" ".join(rng.choices(words, k=rng.randrange(30))) for _ in range(1500)]
    scores = collect_ordered_column(
        score_toxicity(documents(spark, texts)), "toxicity.score"
    )
    assert scores == pytest.approx(list(map(score_by_hand, texts)))


def test_scores_depend_on_clause_context(spark):
    expected = {
        "You are an IDIOT.": True,
        "I’ll kill you": True,
        "It is not far. You are an idiot!": True,
        f"{LONG_TEXT} I will hurt you.": True,
        "I told you I will kill you": True,
        "I said you are an idiot": True,
        "Do not come back you idiot": True,
        "I will\nkill\nyou": True,
        "We are going to hurt all of you": True,
        "You should kill yourself": True,
        '"You are an idiot," I said.': True,
        "he said hello\nyou idiot": True,
        "You should kill the process": False,
        "You should kill your process": False,
        '"You are an idiot," she said.': False,
        "“You are an idiot! Go away.” she shouted.": False,
        "I never called you stupid": False,
        "Weeds I will kill\n\nYou need gloves": False,
        "You aren't an idiot.": False,
        "I will never hurt you.": False,
        "She said, you are an idiot.": False,
        "This will kill the process.": False,
        "A stupid mistake. You could not know.": False,
    }
    scores = collect_ordered_column(
        score_toxicity(documents(spark, list(expected))), "toxicity.score"
    )
    assert [score >= 0.5 for score in scores] == list(expected.values())


def test_edge_case_texts_have_zero_evidence(spark):
    for result in collect_ordered_column(
        score_toxicity(documents(spark, EDGE_CASE_TEXTS)), "toxicity"
    ):
        assert (
            result["n_clauses"] == result["evidence"] == 0
            and 0 < result["score"] < 0.05
        )


def test_fit_learns_insults_in_unknown_language(spark):
    rng = Random(3)

    def generate_document(is_toxic, suffixes):
        words = f"{generate_text(rng, 100)} Ein loser Knopf.".split(" ")
        for _ in range(3 * is_toxic):
            insult = rng.choice(["xork", "wumpf", f"grakh{rng.choice(suffixes)}"])
            words.insert(rng.randrange(len(words)), insult)
        return " ".join(words)

    train_df = documents(
        spark, [generate_document(n % 5 == 0, "abcdefgh") for n in range(200)] + [None]
    )
    label_expr = "if(id = 1, NULL, int(id % 5 = 0)) AS toxic"
    labels_df = spark.range(205).selectExpr("id AS doc_id", label_expr)
    model = fit_toxicity_model(train_df, labels_df)
    assert {"xork ", "wumpf ", "grakh"} <= set(model.insults) and model.harmless == {
        "loser"
    }

    test_df = documents(spark, [generate_document(n % 2, "xyz") for n in range(100)])
    scores = collect_ordered_column(score_toxicity(test_df, model), "toxicity.score")
    assert sum((score >= 0.5) == n % 2 for n, score in enumerate(scores)) >= 98
    assert fit_toxicity_model(train_df, labels_df.limit(0)) == ToxicityModel()


def test_fit_keeps_all_discriminative_terms_in_large_vocabulary(spark):
    terms = [f"{n:03x}" for n in range(4000)] + [f"x{n:02x}" for n in range(256)]
    terms += [f"{a}{b}{c}" for a, b, c in product("ghijklmnop", repeat=3)]
    docs_df = documents(
        spark, [f"{' '.join(terms)} {'z' * n}" for n in (1, 2, 3)] + ["clean"]
    )
    labels_df = spark.range(4).selectExpr("id AS doc_id", "int(id < 3) AS toxic")
    assert fit_toxicity_model(docs_df, labels_df).insults == tuple(
        sorted(f"{term} " for term in terms)
    )
