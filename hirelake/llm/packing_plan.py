"""Plan sequences from a length histogram, using bin packing with linear grouping.

This follows Fernandez de la Vega and Lueker (1981). Long pieces are sorted into groups of equal
cardinality and rounded up to their group's maximum length. With few distinct sizes, choosing
configurations is a small linear program, solved by column generation (Gilmore and Gomory, 1961).
Actual lengths then replace the rounded ones, and the remaining pieces are packed by best fit.

Identical sequences share one pattern, so running time and plan size depend on the sequence
capacity rather than the number of pieces.
"""

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np

GROUPS = 192
# A piece is long if it exceeds this fraction of the sequence capacity.
LONG_SHARE = 0.25

_TOLERANCE = 1e-9
# Maximum simplex iterations per size. The solution is feasible after every iteration.
_STEPS_PER_SIZE = 20


class Pattern(NamedTuple):
    """A layout shared by `sequences` sequences: (length, count) `runs` and `free` unused tokens."""

    free: int
    sequences: int
    runs: tuple[tuple[int, int], ...] = ()

    def extended(self, n_sequences: int, length: int, n_pieces: int = 1) -> "Pattern":
        """Return a pattern for `n_sequences` sequences with `n_pieces` pieces of `length` added."""
        return Pattern(
            self.free - length * n_pieces, n_sequences, (*self.runs, (length, n_pieces))
        )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, groups: int = GROUPS
) -> list[Pattern]:
    """Return patterns with exactly `histogram[length]` pieces per length from 1 to `capacity`."""
    remaining = Counter(histogram)
    # Exclude full-length pieces: they need their own sequence and would only coarsen the groups.
    long_counts = {
        size: n
        for size, n in remaining.items()
        if LONG_SHARE * capacity < size < capacity
    }
    group_histograms = linear_groups(long_counts, groups)
    sizes = np.array([max(group) for group in group_histograms], int)
    demands = np.array([group.total() for group in group_histograms], float)

    patterns = []
    for configuration, n_sequences in _best_configurations(sizes, demands, capacity):
        filled = [Pattern(capacity, n_sequences)]
        for group_index in np.repeat(np.arange(len(group_histograms)), configuration):
            filled = [
                part
                for pattern in filled
                for part in _substitute(pattern, group_histograms[group_index])
            ]
        patterns += [pattern for pattern in filled if pattern.runs]
    for pattern in patterns:
        for length, n_pieces in pattern.runs:
            remaining[length] -= n_pieces * pattern.sequences
    return best_fit_decreasing(patterns, remaining, capacity)


def linear_groups(histogram: Mapping[int, int], groups: int) -> list[Counter]:
    """Split a histogram into at most `groups` histograms of equal cardinality, longest first."""
    cardinality = -(-sum(histogram.values()) // groups)
    group_histograms, free_slots = [], 0
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        while n_pieces:
            if not free_slots:
                group_histograms.append(Counter())
                free_slots = cardinality
            group_histograms[-1][length] = n_assigned = min(n_pieces, free_slots)
            n_pieces = n_pieces - n_assigned
            free_slots = free_slots - n_assigned
    return group_histograms


def best_fit_decreasing(
    patterns: list[Pattern], remaining: Mapping[int, int], capacity: int
) -> list[Pattern]:
    """Pack each remaining piece, longest first, into the fullest sequence that can hold it."""
    free_tokens = attrgetter("free")
    patterns = sorted(patterns, key=free_tokens)
    for length, n_pieces in sorted(remaining.items(), reverse=True):
        while n_pieces:
            index = bisect.bisect_left(patterns, length, key=free_tokens)
            fits_existing = index < len(patterns)
            target = (
                patterns.pop(index) if fits_existing else Pattern(capacity, n_pieces)
            )
            per_sequence = min(target.free // length, n_pieces)
            n_sequences = min(target.sequences, n_pieces // per_sequence)
            if fits_existing and n_sequences < target.sequences:
                patterns.insert(
                    index, target._replace(sequences=target.sequences - n_sequences)
                )
            bisect.insort(
                patterns,
                target.extended(n_sequences, length, per_sequence),
                key=free_tokens,
            )
            n_pieces -= n_sequences * per_sequence
    return patterns


def _substitute(pattern: Pattern, group: Counter) -> Iterator[Pattern]:
    """Move one piece from `group` into each of the pattern's sequences until `group` is empty."""
    n_unfilled = pattern.sequences
    for length, n_pieces in group.items():
        if n_assigned := min(n_pieces, n_unfilled):
            group[length] -= n_assigned
            n_unfilled -= n_assigned
            yield pattern.extended(n_assigned, length)
    if n_unfilled:
        yield pattern._replace(sequences=n_unfilled)


def _best_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the LP relaxation and return (configuration, sequence count) pairs.

    A configuration gives the count of each size in one sequence. Sequence counts are rounded down.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands to break ties, which would otherwise stall the simplex method.
    solution = inverse @ (
        demands + np.random.default_rng(0).uniform(0, 1e-4, len(sizes))
    )
    for _ in range(_STEPS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        entering = _max_price_configuration(sizes, prices, capacity)
        if prices @ entering <= 1 + _TOLERANCE:
            break
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        pivot_row = inverse[leaving] / direction[leaving]
        step = solution[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        solution -= direction * step
        basis[leaving], inverse[leaving], solution[leaving] = entering, pivot_row, step
    sequence_counts = np.floor(inverse @ demands + 1e-6).astype(int).tolist()
    return [
        (configuration, n) for configuration, n in zip(basis, sequence_counts) if n > 0
    ]


def _max_price_configuration(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the size counts that maximize total price within `capacity` (unbounded knapsack)."""
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, int)
    min_size = sizes.min()
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        residuals = capacities[:, None] - sizes
        values = np.where(residuals >= 0, best_value[residuals] + prices, 0)
        last_item[capacities] = values.argmax(axis=1)
        best_value[capacities] = values.max(axis=1, initial=0)
    counts = np.zeros(len(sizes), int)
    remaining = capacity
    while best_value[remaining] > 0:
        counts[last_item[remaining]] += 1
        remaining -= sizes[last_item[remaining]]
    return counts
