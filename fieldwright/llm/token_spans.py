"""Exact token byte spans for byte-level and SentencePiece tokenizers.

Both libraries align spans to character boundaries, but a token may cover only part of a multi-byte
character. The reported spans serve as coarse boundaries, and the decoded token lengths locate the
boundaries within a character.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fieldwright.llm.texts import prefix_sums

_SPACE_MARKER = "▁"


class TokenBatch(NamedTuple):
    """Token ids and exclusive end byte offsets for a batch of concatenated texts."""

    ids: np.ndarray
    ends: np.ndarray


class ByteLevelSpanTokenizer:
    """A byte-level tokenizer loaded from serialized JSON. `entries` maps token ids to bytes."""

    def __init__(self, content: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if self._tokenizer.normalizer or not (
            isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        ):
            raise ValueError(
                "expected a tokenizer with the byte-level split and no normalizer"
            )
        # Printable non-space Latin-1 bytes map to themselves; the rest map to U+0100 onwards.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        to_latin1 = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self.entries = pa.array(
            token.translate(to_latin1).encode("latin-1", "replace") for token in tokens
        )

    def encode(self, texts: Sequence[str]) -> TokenBatch:
        ids, spans = [], []
        for text, char_offset in zip(
            texts, prefix_sums(np.array([len(t) for t in texts]))
        ):
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids.append(np.array(encoding.ids, np.int64))
            spans.append(
                np.fromiter(chain.from_iterable(encoding.offsets), np.int64)
                + char_offset
            )
        starts, ends = np.concatenate(spans).reshape(-1, 2).T
        text_bytes = np.frombuffer("".join(texts).encode(), np.uint8)
        char_to_byte = np.append(
            np.flatnonzero(text_bytes & 0xC0 != 0x80), len(text_bytes)
        )
        overlaps_next = np.append(starts[1:] < ends[:-1], False)
        return _refine_end_offsets(
            np.concatenate(ids), char_to_byte[ends], overlaps_next, self.entries
        )


class SentencePieceSpanTokenizer:
    """A SentencePiece tokenizer loaded from a serialized model. `entries` maps token ids to bytes.

    The model prepends a space to every text, so input texts must already start with that space.
    """

    def __init__(self, content: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = [
            self._model.id_to_piece(piece_id)
            for piece_id in range(self._model.get_piece_size())
        ]
        if any(
            re.search(f"[^{_SPACE_MARKER}\n][{_SPACE_MARKER}\n]", piece)
            for piece in pieces
        ):
            raise ValueError(
                "expected a model whose pieces do not reach across white space"
            )
        self.entries = pa.array(map(self._decode, range(len(pieces)), pieces))

    def encode(self, texts: Sequence[str]) -> TokenBatch:
        rows = []
        get_fields = attrgetter("id", "begin", "end")
        offsets = prefix_sums(np.array([len(text.encode()) for text in texts]))
        for text, content_offset in zip(texts, offsets + 1):
            pieces = self._model.encode(text[1:], return_type="proto").pieces
            values = np.fromiter(chain.from_iterable(map(get_fields, pieces)), np.int64)
            rows.append(values.reshape(-1, 3) + (0, content_offset, content_offset))
        ids, starts, ends = np.concatenate(rows).T
        # When a character is split into byte tokens, all but the last have an empty span.
        return _refine_end_offsets(ids, ends, starts == ends, self.entries)

    def _decode(self, piece_id: int, piece: str) -> bytes:
        if self._model.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_SPACE_MARKER, " ").encode()


def _refine_end_offsets(
    ids: np.ndarray, ends: np.ndarray, is_coarse: np.ndarray, token_bytes: pa.Array
) -> TokenBatch:
    """Replace each coarse end offset with the last exact offset plus the bytes decoded since."""
    decoded_offsets = prefix_sums(pc.binary_length(token_bytes).to_numpy()[ids])
    last_exact_idx = np.maximum.accumulate(
        np.where(is_coarse, 0, np.arange(1, len(ids) + 1))
    )
    return TokenBatch(
        ids,
        np.append(0, ends)[last_exact_idx]
        + decoded_offsets[1:]
        - decoded_offsets[last_exact_idx],
    )
