"""Detect and remove benchmark contamination in a corpus using n-gram overlap."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from types import SimpleNamespace
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    expr,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from fieldwright.functions.columns import ColumnOrName, as_column
from fieldwright.llm.texts import (
    LOWERCASE_ALPHANUMERIC_TABLE,
    WordBatch,
    to_list_array,
    map_text_batches,
    prefix_sums,
    to_struct_array,
)
from fieldwright.operators.keyed import semi_join, lookup
from fieldwright.scratch import materialize

# Base of the polynomial hash over an n-gram's words, and its inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
# Approximate size of a benchmark's hash set relative to its text.
_HASH_SET_SIZE_FACTOR = 10
# Offsets of the hash slices that select an n-gram's bits in the Bloom filter for large benchmarks.
_BLOOM_BIT_SHIFTS = (40, 46, 52, 58)

# Placeholder for a redacted span. It counts as a word, so no n-gram can form across the gap.
ELLIPSIS = "[\u2026]"

_SPAN_TYPE = pa.struct(
    dict.fromkeys(("first_word", "end_word", "start", "end"), pa.int64())
)
_NGRAM_TYPE = pa.struct({"hash": pa.int64(), "words": pa.binary(), "span": _SPAN_TYPE})
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_broadcast_bytes: int = 8 << 20,
    text: str = "text",
    output: str = "overlap",
) -> DataFrame:
    """Add each document's n-gram overlap with the (item_id, text) rows of `benchmark`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An n-gram is
    `window_words` consecutive words of an item, or the whole item if it is shorter. The n-gram
    hashes are broadcast, every document n-gram is looked up, and each hit is verified by exact
    comparison. The output struct contains:

    n_words:  the number of words
    spans:    the ranges covered by matching n-grams, in order, as (first_word, end_word, start,
              end): zero-based word and code point offsets, with exclusive ends
    item_ids: the ids of the items with a matching n-gram, as sorted, distinct strings

    A benchmark of up to `max_broadcast_bytes` takes a single pass and no shuffle; its hash set is
    about ten times as large. For a larger benchmark, only a Bloom filter capped at that hash set
    size is broadcast. The corpus is still read once, and a join verifies the candidate n-grams,
    which gives the same result.

    Null and empty texts have no words, in both documents and items. An item with a null id
    contributes to `spans` only. Texts are never truncated, and duplicate rows get identical
    results. An n-gram shared by several items matches all of them, and duplicate items count once.
    Empty input gives empty output, and an empty benchmark matches nothing. Other columns are
    preserved; an existing `output` is replaced.
    """
    items = benchmark.selectExpr("CAST(item_id AS STRING)", "CAST(text AS STRING)")
    items = items.where("text != ''").withColumn("text", make_valid_utf8("text"))
    (size_bytes,) = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()
    if (size_bytes or 0) <= max_broadcast_bytes:
        return docs.withColumn(
            output, _compute_overlap(_broadcast_ngram_index(items, window_words), text)
        )
    ngrams_df = materialize(
        items.select("item_id", inline(_extract_ngrams(window_words)))
    )
    bloom_filter = _broadcast_bloom_filter(
        ngrams_df, _HASH_SET_SIZE_FACTOR * max_broadcast_bytes
    )
    return _verify_by_join(
        docs, _find_candidate_ngrams(bloom_filter, text), ngrams_df, output
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, **options
) -> DataFrame:
    """Drop rows in which `find_benchmark_overlap` finds a match. Null and empty texts are kept."""
    overlap_col = f"overlap_{uuid4().hex}"
    overlap_df = find_benchmark_overlap(
        docs, benchmark, window_words, output=overlap_col, **options
    )
    return overlap_df.where(size(f"{overlap_col}.spans") == 0).drop(overlap_col)


def redact_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text: str = "text",
    **options,
) -> DataFrame:
    """Replace each span found by `find_benchmark_overlap` with `ELLIPSIS`, keeping all rows.

    Texts without a match, including null and empty ones, are unchanged.
    """
    overlap_col = f"overlap_{uuid4().hex}"
    options |= {"text": text, "output": overlap_col}
    overlap_df = find_benchmark_overlap(docs, benchmark, window_words, **options)
    return overlap_df.withColumn(
        text, replace_spans(text, f"{overlap_col}.spans", ELLIPSIS)
    ).drop(overlap_col)


def replace_spans(text: ColumnOrName, spans: ColumnOrName, replacement: str) -> Column:
    """Replace each span in a text with `replacement`. Spans are sorted (start, end) structs."""

    def replace(value: str, row_spans: list[dict]) -> str:
        starts = [span["start"] for span in row_spans]
        ends = [span["end"] for span in row_spans]
        return replacement.join(
            value[a:b] for a, b in zip([0, *ends], [*starts, len(value)])
        )

    def replace_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(replace, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    replaced = map_text_batches(replace_batch, pa.string(), text, as_column(spans))
    return when(as_column(text).isNotNull(), replaced)


def _broadcast_ngram_index(items: DataFrame, window_words: int) -> Broadcast:
    """Broadcast a static hash set: n-grams sorted by hash, plus a lookup table of hash prefixes."""
    table = items.toArrow()
    words = WordBatch(
        table["text"].cast(pa.string()).combine_chunks(), LOWERCASE_ALPHANUMERIC_TABLE
    )
    first, end = words.windows(window_words)
    sums, scales = _compute_prefix_hashes(words)
    hashes = (sums[end] - sums[first]) * scales[first]
    order = np.argsort(hashes)
    prefix_bits = max(len(hashes).bit_length() + 2, 18)
    occupied = np.zeros(1 << prefix_bits, bool)
    occupied[hashes >> (64 - prefix_bits)] = True
    ngram_index = SimpleNamespace(
        lengths=np.unique(end - first).tolist(),
        shift=64 - prefix_bits,
        occupied=occupied,
        hashes=hashes[order],
        joined=words.joined,
        starts=words.bounds[first[order]].astype(np.uint32),
        ends=words.bounds[end[order]].astype(np.uint32),
        items=words.text_of[first[order]].astype(np.uint32),
        item_ids=table["item_id"].to_pylist(),
    )
    return items.sparkSession.sparkContext.broadcast(ngram_index)


def _compute_prefix_hashes(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Compute prefix hashes: words[a:b] hash to `(sums[b] - sums[a]) * scales[a]` at any offset."""
    vocabulary, ids = words.vocabulary()
    vocab_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[ids]
    powers, scales = (
        np.full(len(ids), base, np.uint64).cumprod()
        for base in (_HASH_BASE, _HASH_BASE_INVERSE)
    )
    return np.append(np.uint64(0), np.cumsum(hashes * powers)), scales


def _compute_overlap(windows: Broadcast, text: str) -> Column:
    def scan_batch(texts: pa.Array) -> pa.Array:
        words = WordBatch(texts, LOWERCASE_ALPHANUMERIC_TABLE)
        ranges = defaultdict(list)
        matched_items = defaultdict(set)
        for first, end, item_ids in _find_ngram_matches(windows.value, words):
            text_idx = words.text_of[first]
            ranges[text_idx].append(
                (first - words.first[text_idx], end - words.first[text_idx])
            )
            matched_items[text_idx] |= item_ids
        rows = [
            (
                n_words,
                _add_char_offsets(words, text_idx, _merge_ranges(ranges[text_idx])),
                sorted(matched_items[text_idx] - {None}),
            )
            for text_idx, n_words in enumerate(words.counts.tolist())
        ]
        return pa.array(rows, _OVERLAP_TYPE)

    return map_text_batches(scan_batch, _OVERLAP_TYPE, text)


def _find_ngram_matches(
    windows: SimpleNamespace, words: WordBatch
) -> Iterator[tuple[int, int, set]]:
    """Yield (first word, end word, matching item ids) for each verified n-gram match."""
    sums, scales = _compute_prefix_hashes(words)
    item_ids_by_ngram: dict[bytes, set] = {}
    for length in windows.lengths:
        hashes = sums[length:] - sums[:-length]
        hashes *= scales[: len(hashes)]
        candidate_idx = np.flatnonzero(windows.occupied[hashes >> windows.shift])
        candidate_idx = candidate_idx[
            words.text_of[candidate_idx] == words.text_of[candidate_idx + length - 1]
        ]
        lows, highs = (
            windows.hashes.searchsorted(hashes[candidate_idx], side)
            for side in ("left", "right")
        )
        for first, low, high in np.column_stack([candidate_idx, lows, highs])[
            lows < highs
        ].tolist():
            ngram = words.joined[words.bounds[first] : words.bounds[first + length]]
            if ngram not in item_ids_by_ngram:
                item_ids_by_ngram[ngram] = {
                    windows.item_ids[windows.items[entry]]
                    for entry in range(low, high)
                    if windows.joined[windows.starts[entry] : windows.ends[entry]]
                    == ngram
                }
            if item_ids_by_ngram[ngram]:
                yield first, first + length, item_ids_by_ngram[ngram]


def _extract_ngrams(window_words: int) -> Column:
    def extract_batch(texts: pa.Array) -> pa.Array:
        words = WordBatch(texts, LOWERCASE_ALPHANUMERIC_TABLE)
        return _build_ngram_structs(
            words, *words.windows(window_words), *_compute_prefix_hashes(words)
        )

    return map_text_batches(extract_batch, pa.list_(_NGRAM_TYPE), "text")


def _broadcast_bloom_filter(windows: DataFrame, max_bytes: int) -> Broadcast:
    """Broadcast a Bloom filter of n-gram hashes (64-bit blocks) and the distinct n-gram lengths."""
    length = expr("span.end_word - span.first_word")
    count, lengths = windows.agg(F.count("*"), collect_set(length)).first()
    blocks = np.zeros(min(count, max_bytes // 8) + 1, np.int64)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    blocks_df = windows.groupBy(pmod("hash", lit(len(blocks)))).agg(
        bit_or(expr(mask_expr))
    )
    block_idx, values = blocks_df.toArrow().columns
    blocks[block_idx.to_numpy()] = values.to_numpy()
    return windows.sparkSession.sparkContext.broadcast((blocks, lengths))


def _find_candidate_ngrams(bloom_filter: Broadcast, text: str) -> Column:
    """Return each text's `n_words` and the n-grams (`windows`) that pass the Bloom filter."""

    def scan_batch(texts: pa.Array) -> pa.Array:
        (blocks, lengths), words = bloom_filter.value, WordBatch(
            texts, LOWERCASE_ALPHANUMERIC_TABLE
        )
        sums, scales = _compute_prefix_hashes(words)
        is_candidate = np.zeros((len(scales), len(lengths)), bool)
        remaining_words = words.first[words.text_of + 1] - np.arange(len(scales))
        for length_idx, length in enumerate(lengths):
            first = np.flatnonzero(remaining_words >= length)
            hashes = ((sums[first + length] - sums[first]) * scales[first]).view(
                np.int64
            )
            masks = np.bitwise_or.reduce(
                [1 << (hashes >> shift & 63) for shift in _BLOOM_BIT_SHIFTS]
            )
            is_candidate[first, length_idx] = (
                blocks[hashes % len(blocks)] & masks == masks
            )
        first, length_idx = np.nonzero(is_candidate)
        end = first + np.array(lengths, np.int64)[length_idx]
        return to_struct_array(
            n_words=words.counts,
            windows=_build_ngram_structs(words, first, end, sums, scales),
        )

    return map_text_batches(
        scan_batch,
        pa.struct({"n_words": pa.int64(), "windows": pa.list_(_NGRAM_TYPE)}),
        text,
    )


def _build_ngram_structs(
    words: WordBatch,
    first: np.ndarray,
    end: np.ndarray,
    sums: np.ndarray,
    scales: np.ndarray,
) -> pa.Array:
    """Build each text's list of (hash, words, span) for the n-grams from `first` to `end`."""
    text_idx = words.text_of[first]
    char_offsets = prefix_sums(np.frombuffer(words.raw, np.uint8) & 0xC0 != 0x80)
    span = to_struct_array(
        first_word=first - words.first[text_idx],
        end_word=end - words.first[text_idx],
        start=char_offsets[words.starts[first]] - char_offsets[words.offsets[text_idx]],
        end=char_offsets[words.ends[end - 1]] - char_offsets[words.offsets[text_idx]],
    )
    hashes = ((sums[end] - sums[first]) * scales[first]).view(np.int64)
    ngram_bytes = [
        words.joined[a:b] for a, b in zip(words.bounds[first], words.bounds[end])
    ]
    ngrams = to_struct_array(
        hash=hashes, words=pa.array(ngram_bytes, pa.binary()), span=span
    )
    return to_list_array(ngrams, first.searchsorted(words.first))


def _verify_by_join(
    docs: DataFrame, candidates: Column, windows: DataFrame, output: str
) -> DataFrame:
    row_id_col, scan_col, spans_col, items_col = (
        f"{name}_{uuid4().hex}" for name in ("row", "scan", "hits", "items")
    )
    indexed_df = docs.withColumn(row_id_col, monotonically_increasing_id())
    scanned_df = materialize(indexed_df.withColumn(scan_col, candidates))
    matches_df = scanned_df.select(row_id_col, inline(f"{scan_col}.windows"))
    matches_df = materialize(semi_join(matches_df, windows.select("words")))
    ngram_items_df = windows.select("words", "item_id").distinct()
    matched_items_df = lookup(
        matches_df.select(row_id_col, "words").distinct(),
        ngram_items_df,
        ["words"],
        "inner",
    )

    def merge_spans(spans: list[dict]) -> list[tuple[int, ...]]:
        starts = {span["first_word"]: span["start"] for span in spans}
        ends = {span["end_word"]: span["end"] for span in spans}
        ranges = _merge_ranges((span["first_word"], span["end_word"]) for span in spans)
        return [(first, end, starts[first], ends[end]) for first, end in ranges]

    def merge_batch(span_lists: pa.Array) -> pa.Array:
        return pa.array(
            (merge_spans(spans.as_py()) for spans in span_lists), pa.list_(_SPAN_TYPE)
        )

    spans_df = matches_df.groupBy(row_id_col).agg(collect_list("span").alias(spans_col))
    spans_df = spans_df.withColumn(
        spans_col,
        arrow_udf(merge_batch, from_arrow_type(pa.list_(_SPAN_TYPE)))(spans_col),
    )
    item_ids_df = matched_items_df.groupBy(row_id_col).agg(
        sort_array(collect_set("item_id")).alias(items_col)
    )
    overlap = struct(
        col(f"{scan_col}.n_words").alias("n_words"),
        coalesce(spans_col, array()).alias("spans"),
        coalesce(items_col, array()).alias("item_ids"),
    )
    joined_df = scanned_df.join(
        materialize(spans_df.join(item_ids_df, row_id_col)), row_id_col, "left"
    )
    return joined_df.withColumn(output, overlap).drop(
        row_id_col, scan_col, spans_col, items_col
    )


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for first, end in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([first, end])
    return merged


def _add_char_offsets(
    words: WordBatch, text_idx: int, ranges: list[list[int]]
) -> list[tuple[int, ...]]:
    """Add code point offsets to the sorted word ranges of one text."""
    spans = []
    byte_pos = words.offsets[text_idx]
    end_char = 0
    for first, end in ranges:
        start_byte = words.starts[words.first[text_idx] + first]
        end_byte = words.ends[words.first[text_idx] + end - 1]
        start_char = end_char + len(words.raw[byte_pos:start_byte].decode())
        byte_pos = end_byte
        end_char = start_char + len(words.raw[start_byte:end_byte].decode())
        spans.append((first, end, start_char, end_char))
    return spans
