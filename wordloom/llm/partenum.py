"""PartEnum signatures for exact Jaccard joins (Arasu, Ganti and Kaushik, VLDB 2006).

Similar sets have a small Hamming distance. The feature domain is hash-partitioned into groups, and
each group into parts. A signature hashes a set's projection onto one subset of a group's parts. A
small number of differences cannot affect every subset, so similar sets share a signature.

The maximum Hamming distance depends on set size, so each size band has its own partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from wordloom.llm.batches import splitmix64


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a ``threshold``; signatures skip ``omitted`` of a group's ``parts``."""

    threshold: Fraction
    parts: int = 3
    omitted: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 <= self.omitted < self.parts:
            raise ValueError(
                f"{self} needs a threshold in (0, 1] and a part that is not omitted"
            )

    def is_similar(self, overlap, size, other_size):
        """Check the Jaccard threshold in integer arithmetic. Also accepts arrays and columns."""
        num, denom = self.threshold.as_integer_ratio()
        return overlap * (num + denom) >= (size + other_size) * num

    def signatures_per_element(self) -> float:
        """Estimate the number of signatures per element for a large set."""
        sizes = range(1000, 4000, 100)
        total_groups = sum(
            n_groups for size in sizes for _, n_groups, _ in self._bands(size)
        )
        return total_groups * math.comb(self.parts, self.omitted) / sum(sizes)

    def sign(self, elements: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield ``(signatures, min_matches)`` for the one or two bands of a non-empty hash set.

        ``min_matches`` is the number of signatures a similar set must share if the smaller of the
        two is in that band, and is at least one. Signatures of empty projections are the most
        frequent, so they are pruned from the end as far as that bound allows.
        """
        for band, n_groups, max_distance in self._bands(len(elements)):
            sums = np.zeros(n_groups * self.parts, np.uint64)
            np.add.at(sums, (elements % np.uint64(len(sums))).astype(np.intp), elements)
            sums_by_part = sums.reshape(self.parts, n_groups)
            subsets = list(combinations(range(self.parts), self.parts - self.omitted))
            projections = sums_by_part[subsets].sum(axis=1).ravel()
            salts = np.arange(
                band << 40, (band << 40) + len(projections), dtype=np.uint64
            )
            min_matches = self._untouched(n_groups, max_distance)
            pruned = np.flatnonzero(projections == 0)[::-1][: min_matches - 1]
            yield splitmix64(np.delete(projections + salts, pruned)), min_matches - len(
                pruned
            )

    def _bands(self, size: int) -> Iterator[tuple[int, int, int]]:
        """Yield ``(band, n_groups, max_distance)`` for each band in which a set can have a match.

        A pair is compared in the band of its smaller set.
        """
        num, denom = self.threshold.as_integer_ratio()
        band = max_size = 0
        while max_size < size:
            band = band + 1
            max_size = max(max_size + 8, max_size * 3 // 2, max_size * denom // num)
            if max_size * denom >= size * num:
                max_band_distance = max_size * (denom - num) // num
                # Use a third more groups than required so that frequent signatures can be skipped.
                n_groups = 4 * max_band_distance // (3 * (self.omitted + 1)) + 1
                max_other_size = size * denom // num if size <= max_size else max_size
                yield band, n_groups, (size + max_other_size) * (denom - num) // (
                    denom + num
                )

    def _untouched(self, n_groups: int, distance: int) -> int:
        """Count the matching signatures in the worst case, where differences are spread evenly."""
        per_group, remainder = divmod(distance, n_groups)
        low_matches, high_matches = (
            math.comb(max(0, self.parts - n), self.parts - self.omitted)
            for n in (per_group + 1, per_group)
        )
        return remainder * low_matches + (n_groups - remainder) * high_matches
