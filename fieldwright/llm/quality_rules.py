"""Line-level content/boilerplate classification and rule-based document quality filtering."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    make_valid_utf8,
    split,
    when,
    xxhash64,
    zip_with,
)

from fieldwright.functions.columns import ColumnOrName
from fieldwright.llm.crf import UNLABELLED, LinearChainCRF, fit_crf
from fieldwright.llm.line_counts import LINES_PER_BLOCK, compute_line_stats, share
from fieldwright.llm.texts import (
    to_list_array,
    map_text_batches,
    slice_by_size,
    to_struct_array,
    segment_sums,
)
from fieldwright.llm.training import bounded_sample
from fieldwright.session import register_pickle_by_value

# Line features and their weights before training. Positive weights favour the content label.
_PRIOR_WEIGHTS = {
    "bias": -1.0,
    "log_words": 1.0,
    "sentence_ended": 1.0,
    "duplicate": -6.0,
    "symbol_share": -8.0,
    "sign_share": -6.0,
    "digit_share": -6.0,
    "upper_share": -5.0,
    "bang_share": -3.0,
    "stutter_share": -10.0,
    "repeat_share": -1.0,
    "navigation_share": -10.0,
}
DEFAULT_LINE_MODEL = LinearChainCRF(
    tuple(_PRIOR_WEIGHTS.values()), ((0.5, -0.5), (-0.5, 0.5))
)
# Training documents are split into sequences of at most this many lines to bound the sample size.
LINES_PER_SEQUENCE = 16

_COUNT_FIELD_TO_STAT = {
    "n_words": "words",
    "word_chars": "chars",
    "n_symbols": "symbols",
    "n_dup_lines": "duplicate",
    "n_repeat_words": "repeat_words",
}
_QUALITY_RESULT_TYPE = pa.struct(
    {
        **dict.fromkeys(_COUNT_FIELD_TO_STAT, pa.int64()),
        "base_failed": pa.bool_(),
        "content_lines": pa.list_(pa.bool_()),
        "content_share": pa.float64(),
        "kept": pa.bool_(),
    }
)
_SEQUENCE_SCHEMA = "features array<double>, labels array<bigint>"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame,
    model: LinearChainCRF = DEFAULT_LINE_MODEL,
    limits: QualityThresholds = QualityThresholds(),
    text: str = "text",
    output: str = "quality",
) -> DataFrame:
    """Add line labels and a pass/fail result to each document, in one pass with no shuffle.

    Non-blank lines are labelled by Viterbi decoding, so an ambiguous line tends to get the same
    label as its neighbours. The output struct contains:

    n_words, word_chars: number of whitespace-delimited words, and their total code points
    n_symbols:           number of characters in the set #*$%&|<>
    n_dup_lines:         number of non-blank lines that duplicate an earlier line
    n_repeat_words:      number of words covered by a trigram that occurs at least twice
    base_failed:         whether the document has too few words or too many repeated words
    content_lines:       per-line content flag; false for blank lines
    content_share:       fraction of `word_chars` in content lines
    kept:                whether the document meets all `limits` (inclusive)

    Null or empty text is treated as one blank line, with all counts and `content_share` set to 0.
    Text is never truncated, and duplicate rows get identical results. Label ties resolve to
    content. Empty input returns an empty DataFrame. Other columns are preserved; an existing
    `output` column is overwritten.
    """
    evaluate_batch = partial(judge_texts, model=model, limits=limits)
    return docs.withColumn(
        output, map_text_batches(evaluate_batch, _QUALITY_RESULT_TYPE, text)
    )


def judge_texts(
    texts: pa.Array, model: LinearChainCRF, limits: QualityThresholds
) -> pa.Array:
    """Compute the `apply_quality_rules` result for a batch of texts on an executor."""
    line_stats, line_offsets = compute_line_stats(texts)
    nonblank_lines = np.flatnonzero(line_stats["filled"])
    blocks = np.split(
        nonblank_lines, range(LINES_PER_BLOCK, len(nonblank_lines), LINES_PER_BLOCK)
    )
    scores = np.concatenate(
        [
            model.score(_to_feature_matrix(_compute_line_features(line_stats, b)))
            for b in blocks
        ]
    )
    is_content = np.zeros(line_offsets[-1], bool)
    for start, end in pairwise(np.searchsorted(nonblank_lines, line_offsets)):
        is_content[nonblank_lines[start:end]] = model.decode_scores(scores[start:end])
    totals = {
        field: segment_sums(line_stats[stat], line_offsets)
        for field, stat in _COUNT_FIELD_TO_STAT.items()
    }
    n_words = totals["n_words"]
    n_repeat_words = totals["n_repeat_words"]
    base_failed = (n_words < limits.min_words) | (
        100 * n_repeat_words > limits.max_repeat_percent * n_words
    )
    content_chars = segment_sums(line_stats["chars"] * is_content, line_offsets)
    content_share = share(content_chars, totals["word_chars"])
    return to_struct_array(
        **totals,
        base_failed=base_failed,
        content_lines=to_list_array(is_content, line_offsets),
        content_share=content_share,
        kept=~base_failed & (content_share >= limits.min_content_share),
    )


def drop_low_quality(
    docs: DataFrame,
    model: LinearChainCRF = DEFAULT_LINE_MODEL,
    limits: QualityThresholds = QualityThresholds(),
    text: str = "text",
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, unchanged."""
    quality_col = f"quality_{uuid4().hex}"
    evaluated_df = apply_quality_rules(docs, model, limits, text, quality_col)
    return evaluated_df.filter(f"{quality_col}.kept").drop(quality_col)


def extract_content(text: ColumnOrName, content_lines: ColumnOrName) -> Column:
    """Return the text with only the lines that `apply_quality_rules` labelled as content."""
    lines = zip_with(
        split(text, "\n"),
        content_lines,
        lambda line, is_content: when(is_content, line),
    )
    return array_join(lines, "\n")


def fit_line_model(
    docs: DataFrame,
    marks: str | None = None,
    max_documents: int = 2_000,
    max_sequences: int = 2_000,
    text: str = "text",
) -> LinearChainCRF:
    """Train the line CRF on up to `max_sequences` line sequences from `max_documents` documents.

    `marks` names an array<boolean> column of per-line annotations: true for content, false for
    boilerplate and null for unknown. If omitted, heuristics assign weak labels to the unambiguous
    lines only, and the model learns its feature and transition weights from those. Returns
    `DEFAULT_LINE_MODEL` if there is no training data.
    """
    annotations_col = (
        (col(marks) if marks else lit(None)).cast("array<boolean>").alias("marks")
    )
    texts = docs.select(col(text).cast("string").alias("text"), annotations_col)

    def build_sequences(
        texts: pa.Array, line_annotations: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        line_stats, line_offsets = compute_line_stats(texts)
        nonblank_lines = np.flatnonzero(line_stats["filled"])
        line_labels = _flatten_annotations(line_annotations, line_offsets)
        nonblank_offsets = np.searchsorted(nonblank_lines, line_offsets)
        starts = [
            np.arange(start, end, LINES_PER_SEQUENCE)
            for start, end in pairwise(nonblank_offsets)
        ]
        sequence_offsets = np.concatenate([*starts, [len(nonblank_lines)]])
        sequences_per_block = LINES_PER_BLOCK // LINES_PER_SEQUENCE
        for block_start in range(0, len(sequence_offsets) - 1, sequences_per_block):
            offsets = sequence_offsets[
                block_start : block_start + sequences_per_block + 1
            ]
            line_indices = nonblank_lines[offsets[0] : offsets[-1]]
            offsets = offsets - offsets[0]
            features = _compute_line_features(line_stats, line_indices)
            labels = to_list_array(
                line_labels[line_indices] if marks else _infer_weak_labels(features),
                offsets,
            )
            feature_values = to_list_array(
                _to_feature_matrix(features).ravel(), offsets * len(features)
            )
            yield pa.record_batch({"features": feature_values, "labels": labels})

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.string()).fill_null("")
            for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), 1 << 20):
                yield from build_sequences(texts[row_slice], batch["marks"][row_slice])

    register_pickle_by_value()
    sample_df = bounded_sample(texts, max_documents).withColumn(
        "text", make_valid_utf8("text")
    )
    sequences_df = sample_df.mapInArrow(process_batches, _SEQUENCE_SCHEMA)
    sequences = (
        sequences_df.orderBy(xxhash64("features", "labels"))
        .limit(max_sequences)
        .collect()
    )
    features = np.array(
        [value for sequence in sequences for value in sequence.features]
    )
    return fit_crf(
        features.reshape(-1, len(_PRIOR_WEIGHTS)),
        np.array([label for sequence in sequences for label in sequence.labels]),
        [len(sequence.labels) for sequence in sequences],
        DEFAULT_LINE_MODEL,
    )


def _compute_line_features(
    stats: dict[str, np.ndarray], line_indices: np.ndarray
) -> dict[str, np.ndarray]:
    stats = {name: values[line_indices] for name, values in stats.items()}
    n_words, n_chars = stats["words"], stats["chars"]
    n_letters = stats["lower"] + stats["upper"] + stats["non_ascii"]
    return {
        "bias": np.ones(len(n_words)),
        "log_words": np.log1p(
            np.minimum(np.maximum(n_words, stats["non_ascii"] / 4), 40)
        ),
        "sentence_ended": stats["sentence_ended"],
        "duplicate": stats["duplicate"],
        "symbol_share": np.minimum(share(2 * stats["symbols"], n_words), 1),
        "sign_share": share(stats["other"], n_chars),
        "digit_share": share(stats["digits"], n_chars),
        "upper_share": share(stats["upper"], n_letters),
        "bang_share": np.minimum(share(stats["bangs"], n_words), 1),
        "stutter_share": share(stats["stutters"], n_words),
        "repeat_share": share(stats["repeat_words"], n_words),
        "navigation_share": share(stats["navigation"], n_words),
    }


def _to_feature_matrix(features: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack([features[name] for name in _PRIOR_WEIGHTS])


def _infer_weak_labels(features: dict[str, np.ndarray]) -> np.ndarray:
    """Label lines dominated by one noise type 0, low-noise sentences 1, and the rest UNLABELLED."""
    noise_types = ("symbol", "sign", "digit", "upper", "bang", "stutter", "navigation")
    max_noise = np.max(
        [
            features["duplicate"],
            *(features[f"{noise_type}_share"] for noise_type in noise_types),
        ],
        axis=0,
    )
    is_boilerplate = (max_noise >= 0.6) & (features["log_words"] > np.log1p(2))
    is_content = (
        (max_noise <= 0.15)
        & (features["log_words"] > np.log1p(7))
        & features["sentence_ended"]
    )
    return np.select([is_boilerplate, is_content], [0, 1], UNLABELLED)


def _flatten_annotations(marks: pa.Array, line_offsets: np.ndarray) -> np.ndarray:
    labels = np.full(line_offsets[-1], UNLABELLED)
    for (start, end), doc_annotations in zip(pairwise(line_offsets), marks.to_pylist()):
        for line_index, annotation in zip(range(start, end), doc_annotations or ()):
            labels[line_index] = UNLABELLED if annotation is None else annotation
    return labels
