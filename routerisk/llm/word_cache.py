"""Memoization of expensive per-word computations, since most words in a corpus repeat."""

from collections.abc import Callable, Sequence
from itertools import batched, chain

import numpy as np

from routerisk.llm.words import TokenizedTexts, counts_to_offsets, concat_ranges

_WORDS_PER_CALL = 4096


class WordCache:
    """Direct-mapped cache from words to integer lists that calls `compute` only on cache misses.

    Memory is bounded: a new word evicts the entry in its slot, and the cache is cleared when the number of stored
    integers nears `capacity`. Words are keyed by their 64-bit hashes.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], list[Sequence[int]]],
        slot_bits: int = 22,
        capacity: int = 1 << 23,
    ):
        self.compute = compute
        self.shift = np.uint64(64 - slot_bits)
        self.slots = np.zeros(
            1 << slot_bits,
            [("key", np.uint64), ("start", np.int32), ("count", np.int32)],
        )
        self.values = np.empty(capacity, np.int32)
        self.used = 0

    def lookup(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the values of all words, concatenated in order, and the number of values per word."""
        if self.used > len(self.values) * 3 // 4:
            self.slots[:] = 0
            self.used = 0
        slot_indices = (words.hashes >> self.shift).view(np.int64)
        entries = self.slots.take(slot_indices)
        misses = np.flatnonzero(entries["key"] != words.hashes)
        keys, first_indices, inverse = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        new_entries = self._store(keys, words.strings(misses[first_indices]))
        self.slots[slot_indices[misses[first_indices]]] = new_entries
        entries[misses] = new_entries[inverse]
        return (
            self.values.take(concat_ranges(entries["start"], entries["count"])),
            entries["count"],
        )

    def _store(self, keys: np.ndarray, words: list[str]) -> np.ndarray:
        results = [
            result
            for batch in batched(words, _WORDS_PER_CALL)
            for result in self.compute(list(batch))
        ]
        offsets = self.used + counts_to_offsets([len(result) for result in results])
        if offsets[-1] > len(self.values):
            self.values = np.resize(self.values, offsets[-1])
        self.values[self.used : offsets[-1]] = np.fromiter(
            chain.from_iterable(results), np.int32
        )
        self.used = offsets[-1]
        entries = np.empty(len(keys), self.slots.dtype)
        entries["key"], entries["start"], entries["count"] = (
            keys,
            offsets[:-1],
            np.diff(offsets),
        )
        return entries
