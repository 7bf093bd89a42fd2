"""Align the tokens that two tokenizers produce for the same texts, and score their links."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    shiftright,
)

from fieldwright.llm.texts import (
    dictionary_encode_segments,
    flatten_to_bytes,
    to_list_array,
    prefix_sums,
    stream_text_batches,
    to_struct_array,
    segment_sums,
)
from fieldwright.llm.token_spans import (
    ByteLevelSpanTokenizer,
    SentencePieceSpanTokenizer,
    TokenBatch,
)
from fieldwright.operators.keyed import lookup
from fieldwright.scratch import materialize

# A link packs two token ids into one integer: A in the high bits, B in this many low bits.
B_ID_BITS = 32
# Tokenizer files are broadcast, so their size is capped. File size is independent of the data.
MAX_TOKENIZER_BYTES = 64 << 20

_TOKEN_LIST_FIELDS = dict.fromkeys(
    ("a_ids", "a_ends", "b_ids", "b_ends"), pa.list_(pa.int32())
)
_TOKEN_LIST_FIELDS["links"] = pa.list_(pa.int64())
_ALIGNMENT_TYPE = pa.struct(
    _TOKEN_LIST_FIELDS | {"n_groups": pa.int64(), "groups": pa.string()}
)

_SLICE_BYTES = 512 << 10
_REMEMBERED_BYTES = 96 << 20
_WORDS_PER_CALL = 64
# Prepended to every tokenizer input, so that a word may start with any whitespace.
_DUMMY_PREFIX = " a"


def align_tokens(
    docs: DataFrame,
    byte_level_file: str,
    sentencepiece_file: str,
    text: str = "text",
    output: str = "alignment",
) -> DataFrame:
    """Add the token alignment between a byte-level tokenizer (A) and a SentencePiece one (B).

    Each text is tokenized with a leading space, and special tokens are treated as plain text. Runs
    in a single pass with no shuffle. The output struct contains:

    a_ids, b_ids:   the token ids, in order
    a_ends, b_ends: each token's exclusive end byte offset in the space-prefixed text
    links:          every pair of A and B tokens whose bytes overlap, in order; see `B_ID_BITS`
    groups:         the ids grouped by shared token boundaries, as `a1,a2|b1;a3|b2,b3`
    n_groups:       the number of groups

    Null and empty texts have no tokens, nor do texts that fail to round-trip through A or B, such
    as those containing U+2581. Texts are never truncated, and duplicate rows get identical results.
    Empty input gives empty output. Other columns are preserved; an existing `output` is replaced.
    """
    paths = [Path(byte_level_file), Path(sentencepiece_file)]
    if any(path.stat().st_size > MAX_TOKENIZER_BYTES for path in paths):
        raise ValueError(
            f"a tokenizer file may have {MAX_TOKENIZER_BYTES} bytes at most"
        )
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(
        [path.read_bytes() for path in paths]
    )
    alignment_col = stream_text_batches(
        lambda: _Aligner(*tokenizers_bc.value).align,
        _ALIGNMENT_TYPE,
        text,
        _SLICE_BYTES,
    )
    return docs.withColumn(output, alignment_col)


def count_links(aligned_df: DataFrame, links: str = "alignment.links") -> DataFrame:
    """Build a vocabulary mapping: each `link` in the corpus with its `a_id`, `b_id` and `count`.

    `is_best` flags the most frequent link for each B token, including ties. Duplicate rows are
    counted each time; null and empty lists are ignored.
    """
    counts = aligned_df.select(explode(links).alias("link")).groupBy("link").count()
    id_cols = {
        "a_id": shiftright("link", B_ID_BITS),
        "b_id": col("link") % (1 << B_ID_BITS),
    }
    # Each window partition is bounded by the vocabulary size of A.
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return materialize(
        counts.withColumns(id_cols).withColumn("is_best", col("count") == max_count)
    )


def score_links(
    aligned_df: DataFrame,
    counts: DataFrame,
    key: str = "doc_id",
    max_broadcast_links: int = 2_000_000,
    links: str = "alignment.links",
) -> DataFrame:
    """Return the number of best links (`n_best`) and the total link count (`count_sum`) per `key`.

    `counts` is the output of `count_links`. If it has at most `max_broadcast_links` rows, it is
    broadcast so that only the sums are shuffled. Otherwise it is joined with each key's distinct
    links, which gives the same result.

    Rows are aggregated by key, with null keys forming one group. Links missing from `counts`
    contribute nothing, and a null or empty list gives zeros. Empty input gives empty output, and
    other columns are ignored.
    """
    occurrences_df = aligned_df.select(
        col(key).alias("key"), explode_outer(links).alias("link")
    )
    counts = counts.select("link", "count", "is_best")
    if counts.count() <= max_broadcast_links:
        occurrences_df = occurrences_df.withColumn("uses", lit(1))
        counts = broadcast(counts)
    else:
        occurrences_df = occurrences_df.groupBy("key", "link").agg(
            count("*").alias("uses")
        )
    return (
        lookup(occurrences_df, counts, ["link"])
        .groupBy(col("key").alias(key))
        .agg(
            expr("sum(if(is_best, uses, 0)) AS n_best"),
            expr("sum(uses * coalesce(count, 0)) AS count_sum"),
        )
    )


class _Aligner:
    """Aligns texts word by word, where a word includes its leading whitespace.

    Both tokenizers split at word boundaries and carry no state across them, so a word's alignment
    is independent of its context. Each word is encoded once and stored in a size-bounded cache.
    """

    def __init__(self, byte_level_model: bytes, sentencepiece_model: bytes) -> None:
        self._sides = {
            "a": ByteLevelSpanTokenizer(byte_level_model),
            "b": SentencePieceSpanTokenizer(sentencepiece_model),
        }
        self._known: list[pa.StructArray] = []

    def align(self, texts: pa.Array) -> pa.Array:
        raw, offsets = flatten_to_bytes(pc.binary_join_element_wise("", texts, " "))
        data = np.frombuffer(raw, np.uint8)
        whitespace_idx = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[whitespace_idx[_follows_non_whitespace(data, whitespace_idx)]] = (
            is_boundary[offsets]
        ) = True
        bounds = np.flatnonzero(is_boundary)
        text_idx = offsets.searchsorted(bounds[:-1], "right") - 1
        distinct_words, word_ids = dictionary_encode_segments(raw, bounds)
        alignments = self._recall(distinct_words.cast(pa.string()))

        has_tokens = np.diff(offsets) > 1
        has_tokens[text_idx[~np.asarray(alignments.field("is_spelled"))[word_ids]]] = (
            False
        )
        valid_idx = np.flatnonzero(has_tokens[text_idx])
        word_ids, word_starts = (
            word_ids[valid_idx],
            bounds[valid_idx] - offsets[text_idx[valid_idx]],
        )
        word_offsets = text_idx[valid_idx].searchsorted(np.arange(len(texts) + 1))

        def concat_field(name: str) -> pa.Array:
            lists = alignments.field(name).take(word_ids)
            values = lists.flatten()
            list_offsets = lists.offsets.to_numpy()
            if name.endswith("_ends"):
                values = values.to_numpy() + np.repeat(
                    word_starts.astype(np.int32), np.diff(list_offsets)
                )
            return to_list_array(values, list_offsets[word_offsets])

        return to_struct_array(
            **{name: concat_field(name) for name in _TOKEN_LIST_FIELDS},
            n_groups=segment_sums(
                alignments.field("n_groups").to_numpy()[word_ids], word_offsets
            ),
            groups=pc.binary_join(
                to_list_array(alignments.field("groups").take(word_ids), word_offsets),
                ";",
            ),
        )

    def _recall(self, words: pa.Array) -> pa.StructArray:
        """Return the alignments of distinct words in input order, computing any cache misses."""
        if sum(block.nbytes for block in self._known) > _REMEMBERED_BYTES:
            # Evict the newest blocks, since frequent words tend to be cached first.
            del self._known[len(self._known) // 2 :]
        cached_words = pa.chunked_array(
            [block.field("word") for block in self._known], pa.string()
        )
        is_hit = pc.is_in(cached_words, words).to_numpy()
        block_offsets = prefix_sums(
            np.array([len(block) for block in self._known], np.int64)
        )
        alignments = [
            block.filter(is_hit[start : start + len(block)])
            for block, start in zip(self._known, block_offsets)
        ]
        cache_misses = words.filter(
            pc.invert(pc.is_in(words, cached_words.filter(is_hit).combine_chunks()))
        )
        if len(cache_misses):
            self._known.append(self._align_words(cache_misses))
            alignments.append(self._known[-1])
        alignments = pa.concat_arrays(alignments)
        return alignments.take(pc.index_in(words, alignments.field("word")))

    def _align_words(self, words: pa.Array) -> pa.StructArray:
        """Encode and align words in batches. A word that may end in whitespace ends its batch."""
        raw, bounds = flatten_to_bytes(words)
        starts_batch = ~_follows_non_whitespace(
            np.frombuffer(raw, np.uint8), bounds[:-1]
        )
        starts_batch[::_WORDS_PER_CALL] = True
        order = np.insert(
            np.arange(len(words)), np.flatnonzero(starts_batch), len(words)
        )
        is_prefix = order == len(words)
        words = pa.concat_arrays([words, pa.array([_DUMMY_PREFIX])]).take(order)
        batches = to_list_array(words, np.append(np.flatnonzero(is_prefix), len(words)))
        texts = pc.binary_join(batches, "").to_pylist()
        bounds = prefix_sums(pc.binary_length(words).to_numpy())

        tokens = {
            name: tokenizer.encode(texts) for name, tokenizer in self._sides.items()
        }
        fields = _build_links(*tokens.values(), bounds) | {
            "is_spelled": np.ones(len(words), bool)
        }
        for name, (ids, ends) in tokens.items():
            token_offsets = ends.searchsorted(bounds, "right")
            decoded = pc.binary_join(
                to_list_array(self._sides[name].entries.take(ids), token_offsets), b""
            )
            fields["is_spelled"] &= np.asarray(
                pc.equal(decoded, words.cast(pa.binary()))
            )
            relative_ends = ends - np.repeat(bounds[:-1], np.diff(token_offsets))
            fields[f"{name}_ids"] = to_list_array(ids.astype(np.int32), token_offsets)
            fields[f"{name}_ends"] = to_list_array(
                relative_ends.astype(np.int32), token_offsets
            )
        return to_struct_array(word=words, **fields).filter(~is_prefix)


def _build_links(
    a: TokenBatch, b: TokenBatch, bounds: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Build each word's links and groups. A link spans two consecutive token boundaries."""
    end_counts = np.bincount(np.append(a.ends, b.ends))
    all_ends = np.flatnonzero(end_counts)
    shared_ends = np.flatnonzero(end_counts > 1)
    a_ids, b_ids = (
        tokens.ids.take(tokens.ends.searchsorted(all_ends), mode="clip")
        for tokens in (a, b)
    )

    def format_groups(tokens: TokenBatch) -> pa.Array:
        token_offsets = tokens.ends.searchsorted(np.append(0, shared_ends), "right")
        return pc.binary_join(
            to_list_array(pa.array(tokens.ids).cast(pa.string()), token_offsets), ","
        )

    groups = pc.binary_join_element_wise(format_groups(a), format_groups(b), "|")
    group_offsets = shared_ends.searchsorted(bounds, "right")
    return {
        "links": to_list_array(
            a_ids << B_ID_BITS | b_ids, all_ends.searchsorted(bounds, "right")
        ),
        "n_groups": np.diff(group_offsets),
        "groups": pc.binary_join(to_list_array(groups, group_offsets), ";"),
    }


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether the character before each position is definitely not whitespace or U+2581.

    The check is conservative: in UTF-8, all such non-ASCII characters start with C2, E1, E2 or E3.
    """
    prev1, prev2, prev3 = (data.take(positions - lag, mode="clip") for lag in (1, 2, 3))
    return (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
