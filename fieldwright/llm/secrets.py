"""Secret detection for keys and passwords, using regex rules and a string randomness model.

Documents are processed with built-in SQL functions only. Spark aggregates the transition counts
for the character models, which are passed to the scan as one literal array of a few thousand values.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    get,
    greatest,
    initcap,
    inline,
    instr,
    length,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from fieldwright.functions.columns import bind_once, coalesce_zero
from fieldwright.llm.training import bounded_sample

# The model alphabet, by character class. State 0 is the start state and any unknown character.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_STATE_TO_CLASS = (
    0,
    *(class_id for class_id, chars in enumerate(_CHAR_CLASSES, 1) for _ in chars),
)
_NUM_STATES = len(_STATE_TO_CLASS)
# Minimum weight of the class-level estimate in each smoothed transition probability.
_CLASS_SMOOTHING_WEIGHT = 0.25


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one `kind` of secret.

    Matches a `value` of at least `min_length` characters after an optional `lead` prefix. Both
    patterns are Java regular expressions and must not contain capturing groups.
    """

    kind: str
    value: str
    lead: str = ""
    min_length: int = 1


PATTERN_RULES = (
    SecretRule(
        "assign",
        value="[A-Za-z0-9+/_.=-]+",
        lead=r"""(?=[pPsStTaA])(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        min_length=8,
    ),
    SecretRule("access", value="AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", value="[0123456789abcdef]{32,}"),
)
# Java regex matches an enumerated character class in one lookup, but checks ranges one at a time.
_CANDIDATE_RULE = SecretRule("random", value=f"[{_ALPHABET}]{{16,}}")


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary strings) for each state transition."""

    log_ratios: tuple[float, ...]

    def per_character(self, value: Column) -> Column:
        """Return the mean log-likelihood ratio per character; positive values suggest randomness."""
        ratios_csv = ",".join(f"{ratio:.4f}" for ratio in self.log_ratios)
        ratio_table = split(lit(ratios_csv), ",").cast("array<double>")
        total = aggregate(
            _transition_ids(value),
            lit(0.0),
            lambda acc, idx: acc + get(ratio_table, idx),
        )
        return total / greatest(length(value), lit(1))


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    rules: Sequence[SecretRule] = PATTERN_RULES,
    min_log_ratio: float = 0.5,
    text: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Add an array of detected secrets to each document, in one pass with no shuffle.

    Each element has (kind, start, end, log_ratio, match_start). Offsets are zero-based code points
    and `end` is exclusive. `start` is the start of the value; `match_start` is the start of the
    full match, including the rule's `lead` prefix, if any.

    Each rule reports the values of its leftmost non-overlapping matches. The `random` kind covers
    every sequence of 16 or more letters, digits and +/_- whose per-character log-likelihood ratio
    is at least `min_log_ratio`. Spans of different kinds may overlap, and are sorted by start
    offset, then by rule order.

    Null or empty text has no spans. Text is never truncated, and duplicate rows get identical
    spans. Empty input returns an empty DataFrame. Other columns are preserved; an existing `output`
    column is overwritten.
    """
    text_col = coalesce(col(text).cast("string"), lit(""))
    *rule_spans, candidate_spans = (
        _find_spans(text_col, rule, rank, model)
        for rank, rule in enumerate([*rules, _CANDIDATE_RULE])
    )
    random_spans = F.filter(
        candidate_spans, lambda span: span["log_ratio"] >= min_log_ratio
    )
    fields = ("kind", "start", "end", "log_ratio", "match_start")
    spans = transform(
        sort_array(concat(*rule_spans, random_spans)),
        lambda span: struct(*(span[field].alias(field) for field in fields)),
    )
    return docs.withColumn(output, spans)


def fit_randomness_model(
    samples: DataFrame, sample: str = "sample", label: str = "is_random"
) -> RandomnessModel:
    """Train one character-level Markov chain on random samples and another on ordinary samples.

    Null or empty samples and null labels are ignored; duplicates are counted. A chain with no
    samples is uniform over character classes, so empty input gives log ratios of 0.
    """
    valid_df = samples.filter(col(label).isNotNull() & (length(sample) > 0))
    transitions_df = valid_df.select(
        col(label).cast("boolean"), explode(_transition_ids(col(sample)))
    )
    counts = (
        transitions_df.toDF("random", "step")
        .groupBy("random", "step")
        .count()
        .collect()
    )
    random_log_probs, ordinary_log_probs = (
        _transition_log_probs(
            {
                divmod(idx, _NUM_STATES): n
                for row_label, idx, n in counts
                if row_label == is_random
            }
        )
        for is_random in (True, False)
    )
    return RandomnessModel(
        tuple(a - b for a, b in zip(random_log_probs, ordinary_log_probs))
    )


def generate_training_samples(
    docs: DataFrame, max_documents: int = 300, text: str = "text"
) -> DataFrame:
    """Generate synthetic (sample, is_random) rows from up to `max_documents` unlabelled documents.

    Ordinary samples are identifiers built from corpus words in common naming conventions, so the
    corpus's languages are not scored as random. Random samples are hashes in common key encodings.
    """
    sampled_docs = bounded_sample(
        docs.select(col(text).cast("string").alias("text")), max_documents
    )
    trigram_pattern = lit(r"\b[a-z]+\b\W+[a-z]+\b\W+[a-z]+\b")
    trigram = explode(regexp_extract_all(lower("text"), trigram_pattern, 0))
    phrases_df = sampled_docs.select(trigram.alias("found")).select(
        regexp_replace("found", r"\W+", " ").alias("words")
    )
    digest = sha2("words", 256)
    base64 = translate(F.base64(unhex(digest)), "=", "")
    checksum = crc32("words").cast("string")
    camel_case = translate(initcap("words"), " ", "")
    ordinary_variants = [
        *(translate("words", " ", separator) for separator in ("", "_", "-", "/")),
        camel_case,
        concat(camel_case, right(checksum, lit(2))),
        translate(upper("words"), " ", "_"),
        concat_ws("-", substring_index("words", " ", 1), checksum, reverse(checksum)),
    ]
    url_safe = translate(base64, "+/", "-_")
    uppercase = upper(translate(base64, "+/", ""))
    random_variants = [digest, base64, url_safe, uppercase]

    def select_variant(variants: Sequence[Column], is_random: bool) -> Column:
        sample = get(array(*variants), pmod(F.hash("words"), lit(len(variants))))
        return struct(sample.alias("sample"), lit(is_random).alias("is_random"))

    return phrases_df.select(
        inline(
            array(
                select_variant(ordinary_variants, False),
                select_variant(random_variants, True),
            )
        )
    )


def _find_spans(
    text: Column, rule: SecretRule, rank: int, model: RandomnessModel
) -> Column:
    """Return the spans that match `rule`. Spark SQL extracts matches without their offsets, so end
    offsets are computed as the cumulative lengths of the segments ending at each match.
    """
    pattern = f"({rule.lead})({rule.value})"
    segments = regexp_extract_all(text, lit(rf"\G(?s:.*?){pattern}"), 0)

    def build_span(match: Column, end: Column) -> Column:
        prefix, value = match["lead"], match["value"]
        return struct(
            (end - length(value)).alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
            lit(rule.kind).alias("kind"),
            model.per_character(value).alias("log_ratio"),
            (end - length(value) - length(prefix)).alias("match_start"),
        )

    def locate_matches(values: Column) -> Column:
        end_offsets = bind_once(
            transform(segments, lambda segment: length(segment)), _prefix_sums
        )
        prefixes = regexp_extract_all(text, lit(pattern), 1)
        matches = arrays_zip(prefixes.alias("lead"), values.alias("value"))
        return when(
            size(values) > 0, zip_with(matches, end_offsets, build_span)
        ).otherwise(array())

    spans = bind_once(regexp_extract_all(text, lit(pattern), 2), locate_matches)
    return F.filter(spans, lambda span: span["end"] - span["start"] >= rule.min_length)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan; appending to an array would be quadratic."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        shift = F.pow(lit(2), exponent).cast("int")
        return transform(sums, lambda x, i: x + coalesce_zero(get(sums, i - shift)))

    exponents = sequence(lit(0), log2(size(numbers) + 1).cast("int"))
    return aggregate(exponents, numbers, add_shifted)


def _transition_ids(value: Column) -> Column:
    """Return the ID of the (previous state, current state) transition for each character."""

    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce_zero(get(states, i - 1)) * _NUM_STATES + state,
        )

    characters = split(value, "")
    return bind_once(
        transform(characters, lambda char: instr(lit(_ALPHABET), char)),
        encode_transitions,
    )


def _transition_log_probs(counts: Mapping[tuple[int, int], int]) -> list[float]:
    """Return transition log probabilities, smoothed with character-class transition estimates."""
    state_totals = Counter()
    class_transition_counts = Counter()
    class_totals = Counter()
    for (from_state, to_state), count in counts.items():
        state_totals[from_state] += count
        class_totals[_STATE_TO_CLASS[from_state]] += count
        class_transition_counts[
            _STATE_TO_CLASS[from_state], _STATE_TO_CLASS[to_state]
        ] += count
    class_sizes = Counter(_STATE_TO_CLASS)

    def compute_probability(from_state: int, to_state: int) -> float:
        from_class = _STATE_TO_CLASS[from_state]
        to_class = _STATE_TO_CLASS[to_state]
        smoothed_total = class_totals[from_class] + len(class_sizes)
        class_prob = (
            (class_transition_counts[from_class, to_class] + 1)
            / smoothed_total
            / class_sizes[to_class]
        )
        state_prob = (
            counts.get((from_state, to_state), 0) + _NUM_STATES * class_prob
        ) / (state_totals[from_state] + _NUM_STATES)
        return (
            _CLASS_SMOOTHING_WEIGHT * class_prob
            + (1 - _CLASS_SMOOTHING_WEIGHT) * state_prob
        )

    return [
        log(compute_probability(*transition))
        for transition in product(range(_NUM_STATES), repeat=2)
    ]
