"""Places of many 64-bit keys at once in a fixed set of keys."""

from __future__ import annotations

import numpy as np

from vatlens.llm.words import mixed


class KeyIndex:
    """Open-addressing index over distinct keys; at most half of its slots are used."""

    def __init__(self, keys: np.ndarray) -> None:
        keys = np.ascontiguousarray(keys, np.uint64)
        self.mask = np.uint64((1 << max(4, (4 * len(keys) - 1).bit_length())) - 1 if len(keys) else 15)
        self.slots = np.zeros(int(self.mask) + 1, np.uint64)
        self.places = np.full(len(self.slots), -1, np.int32)
        waiting, at = np.arange(len(keys)), mixed(keys) & self.mask
        while len(waiting):
            free = self.places[at] < 0
            self.places[at[free]] = waiting[free]
            left = self.places[at] != waiting
            waiting, at = waiting[left], (at[left] + np.uint64(1)) & self.mask
        used = self.places >= 0
        self.slots[used] = keys[self.places[used]]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key in the indexed keys, or -1."""
        at = mixed(keys) & self.mask
        places = self.places[at]
        missed = np.flatnonzero((self.slots[at] != keys) & (places >= 0))
        while len(missed):
            at[missed] = (at[missed] + np.uint64(1)) & self.mask
            places[missed] = self.places[at[missed]]
            missed = missed[(self.slots[at[missed]] != keys[missed]) & (places[missed] >= 0)]
        return places
