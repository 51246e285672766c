"""Task-local suffix operations: grouping by minimizer q-gram and bucket sorting.

Texts are passed as a flat array of symbols plus boundary offsets. A symbol is a byte or a word
hash. A window is the first `length` symbols of a suffix and never crosses a text boundary.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from hirelake.llm import arrays

# Suffixes are initially bucketed by their first eight bytes, which fit in one machine word.
INITIAL_BYTES = 8


class Runs(NamedTuple):
    """Ranges of consecutive windows that share a minimizer (minimum-hash q-gram)."""

    starts: np.ndarray
    ends: np.ndarray
    grams: np.ndarray
    occurrences: np.ndarray


def window_runs(
    data: np.ndarray, bounds: np.ndarray, length: int, n_grams: int
) -> Runs:
    """Group windows into runs by the minimizer of the `n_grams` q-grams in each window.

    Equal windows have the same minimizer regardless of position. A run has fewer than
    `2 * n_grams` windows. `grams` holds each run's minimizer hash, and `occurrences` counts the
    positions at which that minimizer was selected.
    """
    hashes = arrays.ngram_hashes(data, length - n_grams + 1)
    remaining = arrays.remaining_lengths(bounds)
    windows = np.flatnonzero(remaining >= length)
    minimizer_positions = arrays.window_minima(hashes, n_grams)[windows]
    change_idx = arrays.run_starts(minimizer_positions)
    grams = hashes[minimizer_positions[change_idx]]
    offsets = windows[change_idx]
    # Periodic text repeats the same minimizer, so merge adjacent occurrences into one run.
    run_idx = arrays.run_starts(
        grams, arrays.text_indices(offsets, bounds), remaining[offsets] // n_grams
    )
    sizes = np.diff(change_idx[run_idx], append=len(windows)) + length - 1
    starts = offsets[run_idx]
    return Runs(
        starts, starts + sizes, grams[run_idx], np.diff(run_idx, append=len(change_idx))
    )


def repeated_windows(data: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Return the sorted start offsets of all windows that occur more than once.

    Uses bucket-pointer refinement (Schürmann and Stoye, 2007) up to a depth of `length`.
    Each suffix points to its bucket: the suffixes known to share its first `depth` symbols. Sorting
    a bucket by the pointers of the suffixes `depth` symbols later refines it without reading text,
    and the new pointers become the next pass's sort keys. Singleton buckets need no further work.
    """
    remaining = arrays.remaining_lengths(bounds)
    pointer_bits = max(len(data).bit_length(), 1)
    pointers = np.zeros(len(data), np.uint64)
    depth = min(INITIAL_BYTES // data.itemsize, length)
    suffixes = np.flatnonzero(remaining >= depth)
    keys = _pack_sort_keys(data, suffixes, range(depth), 8 * data.itemsize)
    while True:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        bucket_starts = arrays.run_starts(keys[order])
        sizes = np.diff(bucket_starts, append=len(suffixes))
        # Use each bucket's first suffix as its id so that finished buckets keep unique ids.
        pointers[suffixes] = np.repeat(suffixes[bucket_starts], sizes)
        suffixes = suffixes[np.repeat(sizes > 1, sizes)]
        if depth == length:
            return np.sort(suffixes)
        # Compare as many pointers per pass as fit in a machine word.
        next_depth = min(depth * (64 // pointer_bits), length)
        suffixes = suffixes[remaining[suffixes] >= next_depth]
        offsets = [*range(0, next_depth - depth, depth), next_depth - depth]
        keys = _pack_sort_keys(pointers, suffixes, offsets, pointer_bits)
        depth = next_depth


def _pack_sort_keys(
    values: np.ndarray, suffixes: np.ndarray, offsets: Iterable[int], bits: int
) -> np.ndarray:
    """Bit-pack the values at the given offsets from each suffix into one 64-bit sort key."""
    keys = np.zeros(len(suffixes), np.uint64)
    for offset in offsets:
        keys <<= np.uint64(bits)
        keys |= values[offset:][suffixes]
    return keys
