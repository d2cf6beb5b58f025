"""Plan sequence packing using only the histogram of piece lengths.

Each step allocates as many sequences of one pattern as the counts allow, so runtime and plan size
depend on the sequence length rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A combination of piece lengths and the number of sequences that use it."""

    lengths: tuple[int, ...]
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that use every piece once: exact fills first, then best-fit decreasing."""
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must be between 1 and {capacity}")
    inventory = _PieceInventory(histogram, capacity)
    exact_patterns, residual = [], {}
    for length in sorted(histogram, reverse=True):
        while inventory.counts[length]:
            if lengths := _find_exact_fill(inventory, length, capacity):
                exact_patterns.append(inventory.consume(lengths))
            else:
                residual[length] = inventory.consume((length,)).sequences
    return exact_patterns + _pack_best_fit_decreasing(residual, capacity)


class _PieceInventory:
    """Counts of unpacked pieces, with an index of the sums of one, two or three lengths.

    `_ways[n][total]` counts the ordered n-tuples of available lengths that sum to `total`. It is
    indexed directly by the sum, so a single lookup detects a gap with no complement.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in histogram.items():
            if count:
                self.counts[length] = count
                self._index(length, +1)

    def complements(
        self, gap: int, num_pieces: int, min_length: int = 1
    ) -> Iterator[tuple[int, ...]]:
        """Yield available lengths that sum to `gap`, most balanced first to save short pieces."""
        if not self._ways[num_pieces, gap]:
            return
        if num_pieces == 1:
            yield (gap,)
            return
        candidates = np.arange(gap // num_pieces, min_length - 1, -1)
        is_feasible = (self._ways[1, candidates] > 0) & (
            self._ways[num_pieces - 1, gap - candidates] > 0
        )
        for length in candidates[is_feasible].tolist():
            for other_lengths in self.complements(gap - length, num_pieces - 1, length):
                yield (*other_lengths, length)

    def sequences_of(self, lengths: tuple[int, ...]) -> int:
        """Return how many sequences of this pattern the available pieces can fill."""
        return int(
            min(self.counts[length] // n for length, n in Counter(lengths).items())
        )

    def consume(self, lengths: tuple[int, ...]) -> PackingPattern:
        """Allocate as many sequences of this pattern as possible and remove their pieces."""
        num_sequences = self.sequences_of(lengths)
        for length, n in Counter(lengths).items():
            self.counts[length] -= n * num_sequences
            if not self.counts[length]:
                self._index(length, -1)
        return PackingPattern(lengths, num_sequences)

    def _index(self, length: int, sign: int) -> None:
        """Add or remove an indexed length via the binomial expansion of (singles ± length)^n."""
        size = len(self.counts)
        for num_pieces, coefficients in ((3, (3, 3, 1)), (2, (2, 1)), (1, (1,))):
            for power, coefficient in enumerate(coefficients, 1):
                if (shift := power * length) < size:
                    remainder_ways = self._ways[num_pieces - power, : size - shift]
                    self._ways[num_pieces, shift:] += (
                        sign**power * coefficient * remainder_ways
                    )


def _find_exact_fill(
    inventory: _PieceInventory, first_length: int, capacity: int
) -> tuple[int, ...] | None:
    """Find available lengths that fill a sequence exactly, starting with `first_length`.

    Greedily add the longest piece that fits until a single piece, pair or triple fills the gap.
    """
    selected = (first_length,)
    gap = capacity - first_length
    remaining_counts = inventory.counts.copy()
    remaining_counts[first_length] -= 1
    while gap:
        for num_pieces in (1, 2, 3):
            for complement in inventory.complements(gap, num_pieces):
                if inventory.sequences_of(selected + complement):
                    return selected + complement
        candidates = np.flatnonzero(remaining_counts[: gap + 1])
        if not len(candidates):
            return None
        longest = int(candidates[-1])
        copies = int(min(remaining_counts[longest], max(1, gap // longest - 3)))
        selected += (longest,) * copies
        remaining_counts[longest] -= copies
        gap -= longest * copies
    return selected


def _pack_best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence that can hold it."""
    open_bins: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_index = bisect_left(open_bins, length, key=lambda entry: entry[0])
            empty_bin = (capacity, PackingPattern((), remaining))
            gap, pattern = (
                open_bins.pop(best_index) if best_index < len(open_bins) else empty_bin
            )
            copies = min(gap // length, remaining)
            num_filled = min(pattern.sequences, remaining // copies)
            remaining -= num_filled * copies
            extended_pattern = PackingPattern(
                pattern.lengths + (length,) * copies, num_filled
            )
            insort(open_bins, (gap - copies * length, extended_pattern))
            if pattern.lengths and num_filled < pattern.sequences:
                insort(
                    open_bins,
                    (
                        gap,
                        PackingPattern(pattern.lengths, pattern.sequences - num_filled),
                    ),
                )
    return [pattern for _, pattern in open_bins]
