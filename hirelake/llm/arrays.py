"""NumPy utilities for byte access, tokenization and hashing of Arrow string batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Process texts in chunks of roughly this size to bound the memory used by intermediate arrays.
CHUNK_BYTES = 1 << 20

_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# 2**64 divided by the golden ratio: the standard odd multiplier for multiplicative hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def byte_class(members: Iterable[int]) -> np.ndarray:
    """Build a boolean lookup table indicating which byte values are in `members`."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_class(b" \t\n\v\f\r")


class Words(NamedTuple):
    """Flattened words for a batch of texts. Text `i` spans `bounds[i]` to `bounds[i+1]`."""

    values: pa.Array
    hashes: np.ndarray
    bounds: np.ndarray


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of roughly `chunk_bytes` each, without splitting a text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    boundaries = (
        np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // chunk_bytes)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow array of the byte strings between consecutive `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Tokenize each text into maximal runs of `word_bytes`, lowercasing ASCII letters."""
    data, offsets = flatten(texts)
    is_word_byte = word_bytes[data]
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]

    lowered = _ASCII_LOWER[data[is_word_byte]]
    values = unflatten(
        lowered, np.append(np.flatnonzero(is_word_start[is_word_byte]), len(lowered))
    )
    encoded = values.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return Words(values, hashes[encoded.indices.to_numpy()], word_offsets)


def ngram_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash for each n-gram of `length` items, in O(log length) passes."""
    hashes = items.astype(np.uint64, copy=False)
    for step in _doubling_steps(length):
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
    return _mix_hashes(hashes)


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` hashes, leftmost on ties."""
    keys = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(width):
        keys = np.minimum(keys[:-step], keys[step:])
    return (keys & _LOW_32_MASK).view(np.int64)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across equal-length columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def is_member(values: np.ndarray, sorted_lookup: np.ndarray) -> np.ndarray:
    """Check whether each value is in `sorted_lookup`, using binary search."""
    if not len(sorted_lookup):
        return np.zeros(len(values), bool)
    return (
        sorted_lookup.take(np.searchsorted(sorted_lookup, values), mode="clip")
        == values
    )


def text_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def remaining_lengths(offsets: np.ndarray) -> np.ndarray:
    """Return the number of items from each position to the end of its text."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield shifts that grow a window from 1 to `length` items, at most doubling it per step."""
    width = 1
    while width < length:
        step = min(width, length - width)
        width += step
        yield step


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed
