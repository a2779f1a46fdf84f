"""Ids of words that were encoded before, kept as sorted arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class Remembered:
    """Encodes every distinct word once. Beyond ``most`` words it starts anew, which
    bounds its memory and changes no result."""

    def __init__(self, most: int):
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.begins, self.counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def encode(self, keys: np.ndarray, word: np.ndarray,
               search: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a sequence of words, and how many each has.

        ``keys`` are the distinct words, ascending, and ``word`` the place of each
        word of the sequence among them. ``search`` encodes the words at some places.
        """
        if len(self.keys) > self.most:
            self._forget()
        place = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), dtype=bool)
        inside = place < len(self.keys)
        new[inside] = self.keys[place[inside]] != keys[inside]
        if new.any():
            ids, counts = search(np.flatnonzero(new))
            begins = len(self.ids) + np.cumsum(counts) - counts
            self.begins = np.insert(self.begins, place[new], begins)
            self.counts = np.insert(self.counts, place[new], counts)
            self.keys = np.insert(self.keys, place[new], keys[new])
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        at = np.searchsorted(self.keys, keys)[word]
        counts = self.counts[at]
        return self.ids[np.repeat(self.begins[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())], counts
