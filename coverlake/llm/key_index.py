"""An array-backed hash index that can be built once, broadcast and queried repeatedly."""

import numpy as np

from coverlake.llm.arrays import GOLDEN

_SLOTS_PER_KEY = 3


class KeyIndex:
    """Maps distinct 64-bit keys to their indices, using open addressing with linear probing."""

    def __init__(self, keys: np.ndarray):
        self._keys = np.pad(keys, (0, 1))
        self._bits = (_SLOTS_PER_KEY * len(keys) + 1).bit_length()
        self._slots = np.full(1 << self._bits, -1, np.int32)
        pending = np.arange(len(keys))
        slots = self._first_slots(keys)
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            is_collision = self._slots[slots] != pending
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._slots)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is missing."""
        slots = self._first_slots(keys)
        indices = self._slots.take(slots).astype(np.int64)
        pending = np.flatnonzero((self._keys.take(indices) != keys) & (indices >= 0))
        while len(pending):
            slots[pending] += 1
            indices[pending] = candidates = self._slots.take(
                slots[pending], mode="wrap"
            )
            pending = pending[
                (self._keys.take(candidates) != keys[pending]) & (candidates >= 0)
            ]
        return indices

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN >> 64 - self._bits).view(np.int64)
