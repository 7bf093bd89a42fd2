"""Detect license tags and notices in documents and score how much they restrict reuse."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldwright.llm.license_expressions import (
    RESTRICTION_LEVELS,
    UNKNOWN_LICENSE,
    strip_trailing_prose,
    evaluate_postfix,
    to_postfix,
)
from fieldwright.llm.texts import (
    LOWERCASE_ALPHANUMERIC_TABLE,
    WordBatch,
    map_text_batches,
)

# Components of a Creative Commons license name: prefix, condition spellings and version.
_CC_PREFIXES = ("cc by", "creative commons by", "creative commons attribution")
_CC_CONDITIONS = {
    "nc": ("nc", "noncommercial", "non commercial"),
    "nd": (
        "nd",
        "noderivs",
        "no derivs",
        "noderivatives",
        "no derivatives",
        "no derivative",
    ),
    "sa": ("sa", "sharealike", "share alike"),
}
_CC_COMBINATIONS = ("", "nc", "nd", "sa", "nc nd", "nd nc", "nc sa", "sa nc")
_CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")


def _build_creative_commons_notices() -> dict[str, str]:
    """Map each spelling of a Creative Commons notice to its license label.

    The tokenizer treats an en dash as a letter, so those variants are listed explicitly. A bare
    "cc by" matches only when followed by a version.
    """
    notices = {
        separator.join(parts): "-".join(["cc-by", *sorted(conditions)])
        for conditions in map(str.split, _CC_COMBINATIONS)
        for parts in product(
            _CC_PREFIXES, *(_CC_CONDITIONS[name] for name in conditions)
        )
        for separator in (" ", "–", " – ")
    }
    cc_by_label = notices.pop("cc by")
    return notices | {f"cc by {version}": cc_by_label for version in _CC_VERSIONS}


# Copyright lines often include this phrase even when a license that grants some rights follows.
ALL_RIGHTS_RESERVED = "all rights reserved"
# Maps common license notice phrases to license labels.
NOTICES = {
    "under the mit license": "mit",
    "the mit license": "mit",
    "permission is hereby granted free of charge to any person": "mit",
    "apache license version 2": "apache-2",
    "apache license 2 0": "apache-2",
    "apache 2 0 license": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "bsd 2 clause license": "bsd-2-clause",
    "bsd 3 clause license": "bsd-3-clause",
    "the isc license": "isc",
    "mozilla public license": "mpl-2",
    "eclipse public license": "epl-2",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc0 1 0": "cc0",
    **_build_creative_commons_notices(),
    "released into the public domain": "public-domain",
    ALL_RIGHTS_RESERVED: "proprietary",
}
SPDX_TAG = "spdx license identifier"

# Two notices are alternatives if separated by at most this many words, one of which is "or".
_MAX_ALTERNATIVE_GAP = 6
_TAG_TOKEN_PATTERN = re.compile(rb"""[ \t:="']*([()]|\w(?:[\w.-]*\w)?\+?)""")
_MATCH_TYPE = pa.struct(
    {"word": pa.int64(), "phrase": pa.string(), "label": pa.string()}
)
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "matches": pa.list_(_MATCH_TYPE),
        "labels": pa.list_(pa.string()),
        "restriction": pa.float64(),
    }
)


class _PhraseMatch(NamedTuple):
    first: int
    end: int
    phrase: str
    label: str | None


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    restrictions: Mapping[str, float] = RESTRICTION_LEVELS,
    text: str = "text",
    output: str = "licenses",
) -> DataFrame:
    """Add a struct column of license findings, in a single pass with no shuffle.

    One Aho-Corasick automaton matches all `notices` and SPDX identifier tags, ignoring case and
    punctuation between words. The output struct contains:

    n_words:     the number of runs of digits, letters and non-ASCII characters
    matches:     all matches, including overlapping ones, as (zero-based word index, phrase, label);
                 SPDX tags have a null label
    labels:      the detected licenses, sorted; a notice nested in a longer one is ignored, as is
                 "all rights reserved" alongside a known license; a malformed tag yields `unknown`
    restriction: a score from 0 to 1; tags and notices are combined with AND, except for notices
                 joined by "or"

    Text with no matches, including null or empty text, has no labels and restriction 0. Text is
    never truncated, and duplicate rows get identical findings. Matches with the same start are
    ordered longest first. Empty input produces empty output. Other columns are preserved; an
    existing `output` column is overwritten.
    """
    automaton = _build_automaton({**notices, SPDX_TAG: None})

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = WordBatch(texts, LOWERCASE_ALPHANUMERIC_TABLE)
        matches = _find_matches(automaton, words)
        findings = [
            _build_findings(words, doc_idx, matches[doc_idx], restrictions)
            for doc_idx in range(len(texts))
        ]
        return pa.array(findings, _FINDINGS_TYPE)

    return docs.withColumn(output, map_text_batches(scan_batch, _FINDINGS_TYPE, text))


def _build_automaton(phrase_labels: Mapping[str, str | None]) -> ahocorasick.Automaton:
    """Build the Aho-Corasick automaton, padding keys with spaces to match whole words only."""
    automaton = ahocorasick.Automaton()
    for phrase, label in phrase_labels.items():
        words = phrase.encode().translate(LOWERCASE_ALPHANUMERIC_TABLE).split()
        if not words:
            raise ValueError(f"the notice {phrase!r} has no words")
        automaton.add_word(
            f" {b' '.join(words).decode('latin-1')} ", (len(words), phrase, label)
        )
    automaton.make_automaton()
    return automaton


def _find_matches(
    automaton: ahocorasick.Automaton, words: WordBatch
) -> dict[int, list[_PhraseMatch]]:
    matches_by_doc = defaultdict(list)
    for end_offset, (n_words, phrase, label) in automaton.iter(
        f" {words.joined.decode('latin-1')}"
    ):
        end = int(words.bounds.searchsorted(end_offset))
        if (doc_idx := words.text_of[end - n_words]) == words.text_of[end - 1]:
            matches_by_doc[doc_idx].append(
                _PhraseMatch(end - n_words, end, phrase, label)
            )
    return matches_by_doc


def _build_findings(
    words: WordBatch,
    doc_idx: int,
    matches: list[_PhraseMatch],
    restrictions: Mapping[str, float],
) -> dict:
    matches.sort(key=lambda match: (match.first, -match.end))
    tags = [
        _parse_spdx_tag(words, match, restrictions)
        for match in matches
        if match.label is None
    ]
    notices = [match for match in matches if match.label is not None]
    grants = [match for match in notices if match.phrase != ALL_RIGHTS_RESERVED]
    if grants or any(token in restrictions for tag in tags for token in tag):
        notices = grants
    results = [
        evaluate_postfix(postfix, restrictions)
        for postfix in tags + _parse_notices(words, notices)
    ]
    return {
        "n_words": words.counts[doc_idx],
        "matches": [
            (match.first - words.first[doc_idx], match.phrase, match.label)
            for match in matches
        ],
        "labels": sorted({label for _, labels in results for label in labels}),
        "restriction": max((restriction for restriction, _ in results), default=0.0),
    }


def _parse_spdx_tag(
    words: WordBatch, tag: _PhraseMatch, restrictions: Mapping[str, float]
) -> list[str]:
    tokens = _tokenize_spdx_tag(words.raw, words.ends[tag.end - 1])
    try:
        return to_postfix(strip_trailing_prose(tokens, restrictions))
    except ValueError:
        return [UNKNOWN_LICENSE]


def _tokenize_spdx_tag(raw: bytes, offset: int) -> Iterator[str]:
    while match := _TAG_TOKEN_PATTERN.match(raw, offset):
        yield match[1].decode()
        offset = match.end()


def _parse_notices(
    words: WordBatch, matches: Sequence[_PhraseMatch]
) -> list[list[str]]:
    """Return one postfix expression per group of consecutive notices joined by "or"."""
    expressions: list[list[str]] = []
    prev_end = 0
    for match in matches:
        if match.end <= prev_end:
            continue
        within_gap = expressions and match.first - prev_end <= _MAX_ALTERNATIVE_GAP
        if (
            within_gap
            and b"or"
            in words.joined[words.bounds[prev_end] : words.bounds[match.first]].split()
        ):
            expressions[-1] += [match.label, "OR"]
        else:
            expressions.append([match.label])
        prev_end = match.end
    return expressions
