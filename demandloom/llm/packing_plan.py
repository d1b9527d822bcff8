"""Plan the bin packing of sequences from a histogram of piece lengths.

The plan is a list of patterns with their repeat counts. Its size and cost depend on the sequence
length, not on the number of pieces, so planning scales to a corpus of any size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout repeated ``n_sequences`` times; ``pieces`` maps length to count per sequence."""

    pieces: Counter[int]
    n_sequences: int


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that use every piece exactly once and fit in ``capacity``.

    For each length in descending order, find one, two or three other pieces that fill the
    remaining space exactly, and repeat that combination as often as the counts allow. Pieces with
    no exact fit fall back to best-fit decreasing.

    Raises:
        ValueError: If a length isn't between 1 and ``capacity``.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"Pieces must have between 1 and {capacity} tokens")
    inventory = _PieceInventory(counts, capacity)
    patterns = []
    residuals = {}
    for length in sorted(counts, reverse=True):
        while inventory.counts[length] and (pattern := inventory.exact_fill(length)):
            patterns.append(pattern)
            for piece_length, per_sequence in pattern.pieces.items():
                inventory.take(piece_length, per_sequence * pattern.n_sequences)
        if n_remaining := inventory.counts[length]:
            residuals[length] = n_remaining
            inventory.take(length, n_remaining)
    return patterns + best_fit_decreasing(residuals, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Put each piece, longest first, into the fullest sequence that has room for it.

    Identical sequences are updated in bulk, with the same result as placing pieces one at a time.
    """
    by_gap: list[list[PackingPattern]] = [[] for _ in range(capacity + 1)]
    by_gap[capacity].append(PackingPattern(Counter(), sum(counts.values())))
    for length, n_remaining in sorted(counts.items(), reverse=True):
        gap = length
        while n_remaining:
            while not by_gap[gap]:
                gap += 1
            pieces, n_open = by_gap[gap].pop()
            per_sequence = min(gap // length, n_remaining)
            n_filled = min(n_open, n_remaining // per_sequence)
            by_gap[gap - per_sequence * length].append(
                PackingPattern(pieces + Counter({length: per_sequence}), n_filled)
            )
            if n_open > n_filled:
                by_gap[gap].append(PackingPattern(pieces, n_open - n_filled))
            n_remaining -= per_sequence * n_filled
    return [pattern for patterns in by_gap[:capacity] for pattern in patterns]


class _PieceInventory:
    """Counts of available pieces, with lookup tables for sums of one, two and three lengths.

    Each table is indexed by sum and counts the ordered tuples of lengths with that sum. The tables
    are the coefficients of the first three powers of one polynomial, so they can be updated
    incrementally using the binomial theorem.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = [counts.get(length, 0) for length in range(capacity + 1)]
        self._capacity = capacity
        self._singles = np.zeros(3 * capacity + 1, np.int64)
        self._singles[np.flatnonzero(self.counts)] = 1
        self._pairs = np.convolve(self._singles, self._singles[: capacity + 1])
        self._triples = np.convolve(self._pairs, self._singles[: capacity + 1])

    def take(self, length: int, n_pieces: int) -> None:
        """Decrement the count for ``length``, and remove it from the sum tables if none remain."""
        self.counts[length] -= n_pieces
        if self.counts[length]:
            return
        n_sums = self._capacity + 1
        self._singles[length] = 0
        self._pairs[length : length + n_sums] -= 2 * self._singles[:n_sums]
        self._pairs[2 * length] -= 1
        self._triples[length : length + n_sums] -= 3 * self._pairs[:n_sums]
        self._triples[2 * length : 2 * length + n_sums] -= 3 * self._singles[:n_sums]
        self._triples[3 * length] -= 1

    def exact_fill(self, length: int) -> PackingPattern | None:
        """Return an exact-fit pattern with ``length``, repeated as often as possible, or None."""
        for complement in self._complements(self._capacity - length):
            pieces = Counter((length, *complement))
            if n_sequences := min(
                self.counts[piece_length] // per_sequence
                for piece_length, per_sequence in pieces.items()
            ):
                return PackingPattern(pieces, n_sequences)
        return None

    def _complements(self, gap: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations of up to three lengths that sum to ``gap``.

        Fewer and more evenly sized pieces come first, which saves short pieces for small gaps.
        """
        if not gap:
            yield ()
        if self._singles[gap]:
            yield (gap,)
        yield from self._pairs_for(gap, 1)
        if self._triples[gap]:
            candidates = np.arange(gap // 3, 0, -1)
            is_feasible = self._singles[candidates] * self._pairs[gap - candidates] > 0
            for shortest in candidates[is_feasible].tolist():
                yield from (
                    (*pair, shortest)
                    for pair in self._pairs_for(gap - shortest, shortest)
                )

    def _pairs_for(self, gap: int, min_length: int) -> Iterator[tuple[int, int]]:
        if self._pairs[gap]:
            candidates = np.arange(gap // 2, min_length - 1, -1)
            is_feasible = (
                self._singles[candidates] * self._singles[gap - candidates] > 0
            )
            for shorter in candidates[is_feasible].tolist():
                yield gap - shorter, shorter
