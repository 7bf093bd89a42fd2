"""Document toxicity scoring by matching clauses against a weighted pattern grammar."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    count_if,
    explode,
    least,
    left,
    lit,
    rtrim,
    struct,
    when,
)

from fieldwright.llm.texts import (
    LOWERCASE_ALPHANUMERIC_TABLE,
    WordBatch,
    to_list_array,
    map_text_batches,
    prefix_sums,
    to_struct_array,
    segment_sums,
)
from fieldwright.llm.toxicity_grammar import (
    LEXICON,
    INSULT,
    LINE_BREAK,
    LINE_SIGN,
    OTHER,
    QUOTE,
    QUOTE_SIGN,
    VIOLENCE,
    clause_grammar,
)
from fieldwright.llm.training import bounded_sample, minimize_bfgs
from fieldwright.operators.keyed import lookup
from fieldwright.scratch import materialize

_CLAUSE_END_TABLE = bytes(chr(byte) in ".!?;\n" for byte in range(256))
# Applied in order: normalize quotation marks, treat other non-ASCII symbols as word separators, tag
# quotes paired on one line, and end a clause at a blank line but not at a single line break.
_NORMALIZATION_RULES = (
    ("[“”„«»]", '"'),
    (r"[^\x00-\x7F\pL\pM\pN]", " "),
    (r'"([^"\n]*)"', rf" {QUOTE_SIGN} \1 {QUOTE_SIGN} "),
    (r"\n\s*\n", "."),
    (r"\n", f" {LINE_SIGN} "),
)

# A learned term is a whole word or a stem of one of these lengths. It must occur at least _MIN_USES
# times in toxic documents, accounting for at least _MIN_TOXIC_SHARE of all its occurrences.
_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_USES, _MIN_TOXIC_SHARE = 3, 0.85
# Calibration bins the evidence in steps of 0.01 up to this cap, where the score saturates near 1.
_EVIDENCE_CAP = 20
_PRIOR_STRENGTH = 0.05

_TOXICITY_RESULT_TYPE = pa.struct(
    {
        "n_clauses": pa.int64(),
        "strongest_clause": pa.float64(),
        "evidence": pa.float64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon overrides and logistic calibration parameters. The defaults require no labeled data.

    `insults` lists additional terms: one with a trailing space matches a whole word, and any other
    is a stem that matches longer words. `harmless` lists built-in insults that are benign in this
    corpus.
    """

    insults: tuple[str, ...] = ()
    harmless: frozenset[str] = frozenset()
    intercept: float = -4.0
    slope: float = 3.5


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    text: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add a toxicity score for each document in a single pass, without a shuffle.

    The grammar assigns each clause a weight. Insults and threats weigh more when they target a
    person, and far less when negated or part of reported speech. The output struct contains:

    n_clauses:        the number of matching clauses
    strongest_clause: the maximum clause weight
    evidence:         the length-normalized sum of the clause weights, or the maximum clause weight
                      minus the weight of an untargeted insult, whichever is greater
    score:            a value from 0 to 1 that increases with the evidence

    Null and empty texts get zero evidence and the minimum score. Texts are never truncated, and
    duplicate rows get identical scores. Empty input yields empty output. Other columns are
    preserved; an existing `output` column is overwritten.
    """
    grammar = clause_grammar()

    def score_batch(texts: pa.Array) -> pa.Array:
        words = _normalize_and_tokenize(texts)
        classes = _classify_words(words, model)
        clause_ends = np.flatnonzero(
            np.frombuffer(words.raw.translate(_CLAUSE_END_TABLE), bool)
        )
        boundaries = np.append(0, np.searchsorted(words.starts, clause_ends))
        boundaries = boundaries[prefix_sums(classes == QUOTE)[boundaries] % 2 == 0]
        trigger_positions = np.flatnonzero((classes == INSULT) | (classes == VIOLENCE))
        match_counts, max_weights, total_weights = np.zeros((3, len(texts)))
        for clause_idx in np.unique(
            np.searchsorted(boundaries, trigger_positions, "right")
        ):
            start = boundaries[clause_idx - 1]
            end = boundaries[clause_idx]
            text_idx = words.text_of[start]
            weight = grammar.weigh(classes[start:end].tolist())
            match_counts[text_idx] += weight > 0
            max_weights[text_idx] = max(max_weights[text_idx], weight)
            total_weights[text_idx] += weight
        word_counts = segment_sums(
            (classes != QUOTE) & (classes != LINE_BREAK), words.first
        )
        evidence = np.maximum(
            total_weights / np.sqrt(1 + word_counts / 100), max_weights - 1
        )
        return to_struct_array(
            n_clauses=match_counts,
            strongest_clause=max_weights,
            evidence=evidence,
            score=np.exp(-np.logaddexp(0, -model.intercept - model.slope * evidence)),
        )

    return docs.withColumn(
        output, map_text_batches(score_batch, _TOXICITY_RESULT_TYPE, text)
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 10_000,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Learn corpus-specific insults, in any language, and calibrate the score.

    Trains on a sample of at most `max_labels` labels (1 toxic, 0 clean) and keeps the terms that
    occur almost exclusively in toxic documents. Null labels and labels with no matching document
    are dropped, and examples are deduplicated by text and label. Returns the default model if there
    are no labels.
    """
    labels_df = labels.select(
        col(key).alias("key"), col(label).cast("boolean").alias("toxic")
    )
    sampled_labels = bounded_sample(labels_df.dropna(), max_labels)
    texts = docs.select(col(key).alias("key"), col(text).cast("string").alias("text"))
    examples = materialize(
        texts.join(broadcast(sampled_labels), "key").drop("key").distinct()
    )
    word_col = explode(
        map_text_batches(_distinct_words, pa.list_(pa.string()), "text")
    ).alias("word")
    word_counts = (
        examples.select("toxic", word_col)
        .groupBy("word")
        .agg(count_if("toxic"), count("*"))
    )
    word_counts = materialize(word_counts.toDF("word", "toxic_uses", "uses"))
    return _calibrate(
        ToxicityModel(_learn_insults(word_counts), _find_benign_words(word_counts)),
        examples,
    )


def _normalize_and_tokenize(texts: pa.Array) -> WordBatch:
    """Split texts into lowercase words, including sentinel tokens for quotes and line breaks."""
    for pattern, replacement in _NORMALIZATION_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return WordBatch(pc.utf8_lower(texts), LOWERCASE_ALPHANUMERIC_TABLE)


def _classify_words(words: WordBatch, model: ToxicityModel) -> np.ndarray:
    vocabulary, ids = words.vocabulary()
    classes = np.full(len(vocabulary), OTHER)

    def is_in(candidates: pa.Array, terms: Collection[str]) -> np.ndarray:
        return np.asarray(pc.is_in(candidates, pa.array(terms, vocabulary.type)))

    stems = [term for term in model.insults if not term.endswith(" ")]
    truncated_words = pc.utf8_slice_codeunits(vocabulary, 0, -2)
    for length in set(map(len, stems)):
        classes[is_in(pc.utf8_slice_codeunits(truncated_words, 0, length), stems)] = (
            INSULT
        )
    classes[is_in(vocabulary, model.insults)] = INSULT
    for word_class, class_words in LEXICON.items():
        lexicon_terms = [
            f"{word} " for word in class_words if word not in model.harmless
        ]
        classes[is_in(vocabulary, lexicon_terms)] = word_class
    return classes[ids]


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = _normalize_and_tokenize(texts)
    vocabulary, ids = words.vocabulary()
    vocab_size = max(len(vocabulary), 1)
    text_indices, distinct_ids = np.divmod(
        np.unique(words.text_of * vocab_size + ids), vocab_size
    )
    return to_list_array(
        vocabulary.take(distinct_ids),
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
    )


def _learn_insults(word_counts: DataFrame) -> tuple[str, ...]:
    """Return each word's most predictive term, if any, based on toxic and total document counts."""
    word_length = F.length("word") - 1
    stems = (
        when(word_length > length, left("word", lit(length)))
        for length in _STEM_LENGTHS
    )
    terms = word_counts.withColumn(
        "term", explode(array_compact(array("word", *stems)))
    )
    predictive_terms = (
        terms.groupBy("term")
        .agg(F.sum("toxic_uses").alias("toxic_uses"), F.sum("uses").alias("uses"))
        .filter(
            f"toxic_uses >= {_MIN_USES} AND toxic_uses >= {_MIN_TOXIC_SHARE} * uses"
        )
        .selectExpr("term", "toxic_uses / (1 + uses - toxic_uses) AS strength")
    )
    # Break ties in strength by taking the word's longest term, since it is the most specific.
    best_terms = (
        lookup(
            terms.filter("toxic_uses > 0").select("word", "term"),
            predictive_terms,
            ["term"],
            "inner",
        )
        .groupBy("word")
        .agg(F.max(struct("strength", "term")).alias("best"))
    )
    return tuple(
        sorted(row.term for row in best_terms.select("best.term").distinct().collect())
    )


def _find_benign_words(word_counts: DataFrame) -> frozenset[str]:
    builtin_insults = word_counts.filter(rtrim("word").isin(LEXICON[INSULT]))
    benign_words = builtin_insults.filter(
        f"uses >= {_MIN_USES} AND 2 * toxic_uses < uses"
    )
    return frozenset(row.word.strip() for row in benign_words.collect())


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit a logistic regression on binned evidence, regularized toward the model's parameters."""
    evidence_bin = F.round(least("toxicity.evidence", lit(_EVIDENCE_CAP)), 2)
    histogram = (
        score_toxicity(examples, model)
        .groupBy(evidence_bin)
        .agg(count("*"), count_if("toxic"))
    )
    evidence, doc_counts, toxic_counts = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    features = np.column_stack([np.ones_like(evidence), evidence])
    prior = np.array([model.intercept, model.slope])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params
        deviation = params - prior
        log_normalizers = np.logaddexp(0, logits)
        loss = (
            doc_counts @ log_normalizers
            - toxic_counts @ logits
            + _PRIOR_STRENGTH * (deviation @ deviation) / 2
        )
        residuals = doc_counts * np.exp(logits - log_normalizers) - toxic_counts
        return loss, residuals @ features + _PRIOR_STRENGTH * deviation

    intercept, slope = minimize_bfgs(loss_and_gradient, prior).tolist()
    return replace(model, intercept=intercept, slope=slope)
