"""Vectorized word tokenization of text batches on executors, with no per-word Python objects."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from fieldwright.functions.columns import ColumnOrName, as_column
from fieldwright.session import register_pickle_by_value

_SPACE = ord(" ")


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    table = bytes(_SPACE if chr(byte) in separators else byte for byte in range(256))
    return table.lower() if fold_case else table


# UTF-8 byte translation tables that map separators to spaces and optionally lowercase A-Z.
WHITESPACE_TABLE = _build_translation_table(string.whitespace, fold_case=False)
LOWERCASE_WHITESPACE_TABLE = _build_translation_table(string.whitespace, fold_case=True)
LOWERCASE_ALPHANUMERIC_TABLE = _build_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum()), fold_case=True
)


def map_text_batches(
    batch_fn: Callable[..., pa.Array],
    return_type: pa.DataType,
    text: ColumnOrName,
    *extra_cols: Column,
    slice_bytes: int = 1 << 20,
) -> Column:
    """Apply `batch_fn` as an Arrow UDF to row slices of `text` and any extra columns.

    To bound task memory, each slice holds about `slice_bytes` of text, or one longer text. Texts
    are never split. Nulls are passed as empty strings, and invalid UTF-8 is converted to
    replacement characters.
    """
    register_pickle_by_value()

    def process_batch(*columns: pa.Array) -> pa.Array:
        texts = columns[0].cast(pa.string()).fill_null("")
        inputs = (texts, *columns[1:])
        slices = slice_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)
        results = [
            batch_fn(*(column[row_slice] for column in inputs)) for row_slice in slices
        ]
        return pa.concat_arrays([result.cast(return_type) for result in results])

    return arrow_udf(process_batch, from_arrow_type(return_type))(
        _to_valid_utf8(text), *extra_cols
    )


def stream_text_batches(
    batch_fn_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: pa.DataType,
    text: ColumnOrName,
    slice_bytes: int = 1 << 20,
) -> Column:
    """Like `map_text_batches`, but yield each slice's result immediately.

    Use this when the output is much larger than the input. Each task calls `batch_fn_factory` to
    create its own batch function, which may keep state across slices.
    """
    register_pickle_by_value()

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = batch_fn_factory()
        for batch in batches:
            texts = batch.cast(pa.string()).fill_null("")
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), slice_bytes
            ):
                yield batch_fn(texts[row_slice]).cast(return_type)
        # The Python worker stays alive during later stages, so release this task's memory.
        del batch_fn
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, from_arrow_type(return_type))(
        _to_valid_utf8(text)
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return contiguous slices whose total size, excluding their first item, is below `limit`."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
    ]


def _to_valid_utf8(text: ColumnOrName) -> Column:
    return make_valid_utf8(as_column(text).cast("string"))


class WordBatch:
    """A tokenized batch of texts, stored as flat arrays spanning the whole batch.

    raw:     concatenated bytes of the newline-terminated texts; text t starts at `offsets[t]`
    starts:  start offset of each word in `raw`; `ends` holds the exclusive end offsets
    joined:  concatenated normalized words, each space-terminated; word w starts at `bounds[w]`
    first:   index of each text's first word; text t has `counts[t]` words
    text_of: index of the text containing each word
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        self.raw, self.offsets = flatten_to_bytes(texts, closed_by="\n")
        translated = np.frombuffer(self.raw.translate(translation_table), np.uint8)
        word_mask = translated != _SPACE
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2]
        word_mask[self.ends] = True
        self.joined = translated[word_mask].tobytes()
        self.bounds = prefix_sums(self.ends - self.starts + 1)
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct space-terminated words and each word's index in that vocabulary."""
        return dictionary_encode_segments(self.joined, self.bounds)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end word indices of each `length`-word sliding window.

        A non-empty text with fewer than `length` words forms a single window.
        """
        word_indices = np.arange(len(self.starts))
        text_ends = self.first[1:][self.text_of]
        is_window_start = (word_indices + length <= text_ends) | (
            word_indices == self.first[self.text_of]
        )
        return (
            word_indices[is_window_start],
            np.minimum(word_indices + length, text_ends)[is_window_start],
        )


def flatten_to_bytes(texts: pa.Array, closed_by: str = "") -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes, and each text's start offset plus the final end offset."""
    terminated = pc.binary_join_element_wise(texts, "", closed_by)
    offsets = prefix_sums(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def dictionary_encode_segments(
    data: bytes, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split UTF-8 `data` at `offsets`; return the distinct segments and each segment's index."""
    encoded = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums along axis 0, with a leading zero."""
    totals = np.zeros((len(values) + 1, *values.shape[1:]), np.int64)
    np.cumsum(values, axis=0, out=totals[1:])
    return totals


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows between each pair of consecutive offsets."""
    return np.diff(prefix_sums(values)[offsets], axis=0)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
