"""Exact per-line text statistics, used to derive features for the quality operators."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fieldwright.llm.texts import (
    WHITESPACE_TABLE,
    WordBatch,
    dictionary_encode_segments,
    flatten_to_bytes,
    segment_sums,
)

# The bytes in each character class. The first match wins, so `other` covers the remaining ASCII.
_CHAR_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".?",
    "commas": b",;:'\"-()",
    "bangs": b"!",
    "symbols": b"#*$%&|<>",
    "non_ascii": bytes(range(0xC0, 0x100)),
    "uncounted": string.whitespace.encode() + bytes(range(0x80, 0xC0)),
    "other": bytes(range(0x80)),
}
_BYTE_TO_CLASS = bytes(
    next(
        class_id
        for class_id, members in enumerate(_CHAR_CLASSES.values())
        if byte in members
    )
    for byte in range(256)
)
# Boilerplate words typical of menus, banners and footers.
_NAVIGATION_WORDS = (
    """advertisement cart checkout click contact cookie cookies copyright faq home
    javascript login logout menu newsletter policy privacy register reserved rights rss search share
    signup sitemap subscribe terms unsubscribe""".split()
)
# Computations that need many values per line run in blocks of this size to limit memory use.
LINES_PER_BLOCK = 1 << 16
_SENTENCE_END_PATTERN = r"""[.?!…。？！]["'”’»)]* $"""


def compute_line_stats(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return per-line counts keyed by name, and the index of each document's first line.

    Lines are split on line feeds and words on whitespace. The result has one count per character
    class, plus:

    words, chars:   the number of words, and of code points in those words
    new_words:      words occurring for the first time in the document
    stutters:       words identical to the preceding word
    repeat_words:   words in a trigram that occurs at least twice in the document
    navigation:     boilerplate words typical of menus and footers
    filled:         1 if the line contains a word
    duplicate:      1 if the line contains a word and duplicates an earlier line in the document
    sentence_ended: 1 if the line ends with terminal punctuation
    """
    raw, doc_offsets = flatten_to_bytes(texts, closed_by="\n")
    line_offsets = np.append(
        0, np.flatnonzero(np.frombuffer(raw, np.uint8) == ord("\n")) + 1
    )
    first_line = np.searchsorted(line_offsets, doc_offsets)
    counts = _count_words(WordBatch(texts, WHITESPACE_TABLE), line_offsets)
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(first_line))
    is_first = _is_first_occurrence(
        _factorize_pairs(doc_indices, dictionary_encode_segments(raw, line_offsets)[1])
    )
    counts["duplicate"] = counts["filled"] & ~is_first
    return counts | _count_characters(raw, line_offsets), first_line


def share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Return the ratio of two counts, clamping the denominator to at least 1 so that 0 / 0 is 0."""
    return numerator / np.maximum(denominator, 1)


def _count_words(words: WordBatch, line_offsets: np.ndarray) -> dict[str, np.ndarray]:
    first_word = np.searchsorted(words.starts, line_offsets)
    vocabulary, word_ids = words.vocabulary()

    counts = {
        name: segment_sums(flags, first_word).astype(np.int32)
        for name, flags in _flag_words(words, vocabulary, word_ids).items()
    }
    counts["words"] = np.diff(first_word).astype(np.int32)
    counts["filled"] = has_words = counts["words"] > 0
    ends_sentence = np.asarray(
        pc.match_substring_regex(vocabulary, _SENTENCE_END_PATTERN)
    )
    counts["sentence_ended"] = np.zeros_like(has_words)
    counts["sentence_ended"][has_words] = ends_sentence[
        word_ids[first_word[1:][has_words] - 1]
    ]
    return counts


def _count_characters(raw: bytes, line_offsets: np.ndarray) -> dict[str, np.ndarray]:
    class_ids = np.frombuffer(raw.translate(_BYTE_TO_CLASS), np.uint8)
    class_counts = np.zeros((len(line_offsets) - 1, len(_CHAR_CLASSES)), np.int32)
    for start in range(0, len(class_counts), LINES_PER_BLOCK):
        block = class_counts[start : start + LINES_PER_BLOCK]
        block_offsets = line_offsets[start : start + LINES_PER_BLOCK + 1]
        flat_indices = np.repeat(
            np.arange(0, block.size, len(_CHAR_CLASSES)), np.diff(block_offsets)
        )
        flat_indices += class_ids[block_offsets[0] : block_offsets[-1]]
        block.flat = np.bincount(flat_indices, minlength=block.size)
    counts = dict(zip(_CHAR_CLASSES, class_counts.T))
    counts["chars"] = np.diff(line_offsets).astype(np.int32) - counts.pop("uncounted")
    return counts


def _flag_words(
    words: WordBatch, vocabulary: pa.Array, word_ids: np.ndarray
) -> dict[str, np.ndarray]:
    doc_word_ids = _factorize_pairs(words.text_of, word_ids)
    starts = np.flatnonzero(words.text_of[:-2] == words.text_of[2:])
    trigram_ids = _factorize_pairs(
        _factorize_pairs(doc_word_ids[starts], word_ids[starts + 1]),
        word_ids[starts + 2],
    )
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    starts = starts[(np.bincount(trigram_ids) > 1)[trigram_ids]]
    for offset in range(3):
        in_repeated_trigram[offset:][starts] = True
    normalized = pc.ascii_lower(pc.ascii_trim(vocabulary, f"{string.punctuation} "))
    is_navigation = pc.is_in(normalized, pa.array(_NAVIGATION_WORDS, normalized.type))
    return {
        "new_words": _is_first_occurrence(doc_word_ids),
        "stutters": np.diff(doc_word_ids, prepend=-1) == 0,
        "repeat_words": in_repeated_trigram,
        "navigation": np.asarray(is_navigation)[word_ids],
    }


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct pair as a zero-based integer code, in order of first appearance."""
    return pd.factorize(
        left * (right.max(initial=0) + 1) + right, size_hint=LINES_PER_BLOCK
    )[0]


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
