"""Vectorized tokenization and hashing of text batches within a task, without creating a Python object per word."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are tens of times larger than the text. At this chunk size they fit in the CPU cache.
CHUNK_BYTES = 1 << 18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 1 << 64))
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)

# Alphabets are lookup tables marking which UTF-8 bytes belong to a word. Non-ASCII characters count as letters.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))
SYMBOLS = bytes(NON_WHITESPACE[byte] and not ALPHANUMERIC[byte] for byte in range(256))


class Words(NamedTuple):
    """A tokenized batch. Word i is `data[starts[i]:ends[i]]`, and text t has the words `bounds[t]:bounds[t + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        lengths = self.ends - self.starts
        hash_sums = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        word_indices, block_indices = ragged_indices((lengths - 1) >> 3)
        offsets = self.starts[word_indices] + 8 * (block_indices + 1)
        tail_hashes = mix64(
            blocks[offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.ends[word_indices] - offsets, 8)]
        )
        np.add.at(
            hash_sums,
            word_indices,
            mix64(tail_hashes + block_indices.astype(np.uint64)),
        )
        return mix64(hash_sums + lengths.astype(np.uint64))


def split_words(
    texts: pa.Array, alphabet: bytes = NON_WHITESPACE, lower: bool = False
) -> Words:
    """Tokenize texts into maximal runs of bytes from `alphabet`. A null text has no words; `lower` lowercases A-Z."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    empty = pa.scalar(b"", binary.type)
    space = pa.scalar(b" ", binary.type)
    padded = pc.binary_join_element_wise(binary, empty, space)
    _, offsets, values = padded.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(padded) + 1)
    data = values[: offsets[-1]].to_pybytes()
    is_word_byte = np.frombuffer(data.translate(alphabet), bool)
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(
        data.lower() if lower else data, starts, ends, np.searchsorted(starts, offsets)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values + _HASH_MULTIPLIER
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit rolling hash of each word span `starts[i]:ends[i]`, in constant time per span."""
    powers, inverses = (
        np.cumprod(np.full(len(hashes), base))
        for base in (_HASH_MULTIPLIER, _HASH_MULTIPLIER_INVERSE)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a ragged array whose row i has `counts[i]` elements."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]


def to_sorted_distinct_lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Split `values` into lists of the given lengths, then sort and deduplicate each list."""
    values = values.astype(np.int64)
    for row_values in np.split(values, np.cumsum(counts)):
        row_values.sort()
    rows, columns = ragged_indices(counts)
    is_first_occurrence = (columns == 0) | (values != np.roll(values, 1))
    return to_list_array(
        values[is_first_occurrence],
        np.bincount(rows[is_first_occurrence], minlength=len(counts)),
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Split `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Iterate over consecutive row slices with about `CHUNK_BYTES` of text each. A text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 256
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // CHUNK_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `kernel` to chunks of a text column and any additional columns."""

    def apply(*columns):
        return pa.concat_arrays(
            [
                kernel(*(column[chunk] for column in columns))
                for chunk in iter_chunks(columns[0])
            ]
        )

    # The kernels are deterministic. Declaring otherwise stops Spark from re-evaluating one for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()
