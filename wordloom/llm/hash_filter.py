"""A size-bounded Bloom filter that lets tasks discard hashes not present in a DataFrame."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.scaling.scratch import measure_table_size

# Bounds on the number of 64-bit slots per filter (0.5 MiB to 32 MiB).
MIN_SLOTS, MAX_SLOTS = 1 << 16, 1 << 22

_SLOTS_PER_HASH = 8
# The low bits of a hash select its slot; the 6 bits at each of these offsets select a bit in it.
_BIT_SHIFTS = (40, 46, 52, 58)


class BloomFilter:
    """Bloom filter over a column of 64-bit hashes.

    There are no false negatives. The false positive rate grows as the filter fills up.
    """

    def __init__(self, df: DataFrame, column: str):
        target_slots = 1 << (_SLOTS_PER_HASH * measure_table_size(df).rows).bit_length()
        self._slots = np.zeros(min(MAX_SLOTS, max(MIN_SLOTS, target_slots)), np.uint64)
        mask_exprs = (
            f"shiftleft(1L, int(shiftright(`{column}`, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        by_slot = df.groupBy(F.col(column).bitwiseAND(len(self._slots) - 1))
        slot_masks = by_slot.agg(
            F.bit_or(reduce(Column.bitwiseOR, map(F.expr, mask_exprs)))
        ).toArrow()
        self._slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy().view(np.uint64)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``hashes`` that may be present in the column."""
        slots = self._slots.take(
            (hashes & np.uint64(len(self._slots) - 1)).view(np.int64)
        )
        indices = np.flatnonzero(slots)
        for shift in _BIT_SHIFTS:
            bit_positions = (hashes[indices] >> np.uint64(shift)) & np.uint64(63)
            indices = indices[(slots[indices] >> bit_positions) & np.uint64(1) == 1]
        return indices
