"""Token counting with a unigram model (Kudo, ACL 2018), reusing work across common prefixes."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Mapping
from dataclasses import dataclass
from math import log
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fieldwright.llm.texts import (
    dictionary_encode_segments,
    flatten_to_bytes,
    map_text_batches,
    to_struct_array,
    segment_sums,
)
from fieldwright.llm.unigram_trie import COST_UNIT, PretokenTrie, build_piece_table

# Pre-tokenization patterns for byte-level rank files and SentencePiece models, respectively.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SPACE_SPLIT_PATTERN = r" *[^ ]+| +"
# Cap the vocabulary size because it is broadcast. The size is independent of the input data.
MAX_PIECES = 2_000_000

_TOKEN_COUNTS_TYPE = pa.struct(
    {"n_pretokens": pa.int64(), "n_tokens": pa.int64(), "log_prob": pa.float64()}
)


@dataclass(frozen=True)
class UnigramVocabulary:
    """Piece log probabilities, a pre-tokenization regex, and a prefix to prepend to each text.

    Like both built-in patterns, `split` must end the preceding pre-token at a single space
    adjacent to a word.
    """

    log_probs: Mapping[bytes, float]
    split: str = BYTE_LEVEL_SPLIT_PATTERN
    prefix: str = ""


def load_vocabulary(path: str) -> UnigramVocabulary:
    """Load a vocabulary from a `.tiktoken` rank file or a SentencePiece `.model`, without training.

    Both formats list pieces by descending frequency, so probabilities are estimated with Zipf's
    law. For a BPE vocabulary, the best unigram segmentation only approximates the result of
    applying its merges.
    """
    if Path(path).suffix == ".model":
        model = SentencePieceProcessor(model_file=path)
        pieces = [
            model.id_to_piece(rank).replace("▁", " ").encode()
            for rank in range(model.get_piece_size())
            if not (
                model.is_control(rank) or model.is_unknown(rank) or model.is_byte(rank)
            )
        ]
        return UnigramVocabulary(
            _zipf_log_probs(pieces), SPACE_SPLIT_PATTERN, prefix=" "
        )
    lines = [line.split() for line in Path(path).read_bytes().splitlines()]
    ranked_pieces = sorted((int(rank), b64decode(piece)) for piece, rank in lines)
    # Rank files list all single bytes first regardless of frequency, so move them to the end.
    pieces = sorted(
        (piece for _, piece in ranked_pieces if piece),
        key=lambda piece: len(piece) == 1,
    )
    return UnigramVocabulary(_zipf_log_probs(pieces))


def count_tokens(
    docs: DataFrame,
    vocabulary: UnigramVocabulary,
    bytes_per_trie: int = 4 << 20,
    text: str = "text",
    output: str = "tokens",
) -> DataFrame:
    """Add token counts for each document in a single pass, without a shuffle.

    Each pre-token gets its most likely segmentation, with ties broken by fewest tokens. An
    out-of-vocabulary byte counts as one token. The output struct contains `n_pretokens`,
    `n_tokens` and the total `log_prob` of the tokens. One trie is built from the distinct
    pre-tokens in roughly `bytes_per_trie` bytes of text, which bounds task memory without
    affecting the counts.

    Null and empty texts have zero tokens. Texts and pre-tokens are never truncated, and duplicate
    rows get identical counts. Empty input yields empty output. Other columns are preserved; an
    existing `output` column is overwritten.
    """
    if len(vocabulary.log_probs) > MAX_PIECES:
        raise ValueError(f"a vocabulary may have {MAX_PIECES} pieces at most")
    broadcast_pieces = docs.sparkSession.sparkContext.broadcast(
        build_piece_table(vocabulary.log_probs)
    )
    split_pattern = regex.compile(vocabulary.split)
    prefix = vocabulary.prefix

    def count_batch(texts: pa.Array) -> pa.Array:
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise(prefix, texts, "")
        )
        words, word_ids, word_offsets = _dictionary_encode_words(prefixed_texts)
        word_pretokens = pa.array(
            map(split_pattern.findall, words.to_numpy(False)), pa.list_(pa.string())
        )
        pretokens = word_pretokens.flatten().dictionary_encode()
        scores = PretokenTrie(pretokens.dictionary).best_tallies(broadcast_pieces.value)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            word_sums = segment_sums(
                values.astype(np.int64)[pretokens.indices], word_pretokens.offsets
            )
            return segment_sums(word_sums[word_ids], word_offsets)

        return to_struct_array(
            n_pretokens=sum_per_text(np.ones(len(scores))),
            n_tokens=sum_per_text(scores.imag),
            log_prob=-sum_per_text(scores.real) * COST_UNIT,
        )

    return docs.withColumn(
        output,
        map_text_batches(
            count_batch, _TOKEN_COUNTS_TYPE, text, slice_bytes=bytes_per_trie
        ),
    )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into words and dictionary-encode them, so each word is pre-tokenized only once.

    Splits only before spaces that are guaranteed to start a pre-token. Returns the distinct words,
    the dictionary index of each occurrence, and the offset of each text's first word.
    """
    text_bytes, offsets = flatten_to_bytes(texts)
    data = np.frombuffer(text_bytes, np.uint8)
    is_visible_ascii = (data > ord(" ")) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (
        (data[1:-1] == ord(" "))
        & (data[:-2] != ord(" "))
        & (is_visible_ascii[:-2] | is_visible_ascii[2:])
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return *dictionary_encode_segments(text_bytes, boundaries), np.searchsorted(
        boundaries, offsets
    )


def _zipf_log_probs(pieces: list[bytes]) -> dict[bytes, float]:
    normalizer = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return {piece: -log(rank * normalizer) for rank, piece in enumerate(pieces, 1)}
