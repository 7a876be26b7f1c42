"""Vectorized tokenization of text batches into hashed words and n-grams."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_SPACE = ord(" ")


def build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases ASCII letters."""
    table = bytes(_SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


PRESERVE_CASE = build_translation_table(WHITE_SPACE, lower_case=False)
LOWER_CASE = build_translation_table(WHITE_SPACE, lower_case=True)
LETTERS_AND_DIGITS = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine aligned hash arrays element-wise. The result depends on the order of the arrays."""
    first, *rest = hash_arrays
    combined = first.astype(np.uint64)
    for hashes in rest:
        combined *= _HASH_MULTIPLIER
        combined += hashes
    return mix64(combined)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment `values[offsets[i]:offsets[i + 1]]`, giving zero if empty. Segments must cover `values`."""
    sums = np.zeros(len(offsets) - 1, dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each segment in place and return a mask of each value's first occurrence in its segment."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return is_first[:-1]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each segment of `values`."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def concat_bytes(column: pa.ChunkedArray) -> np.ndarray:
    """Concatenate a column's values into one byte array. The column must not contain nulls."""
    single_list = to_list_array(
        column.cast(pa.binary()).combine_chunks(), np.array([0, len(column)])
    )
    return np.frombuffer(pc.binary_join(single_list, b"")[0].as_py(), np.uint8)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. Word i is `data[starts[i]:ends[i]]`; text t starts at word index `bounds[t]`."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> Self:
        """Tokenize texts using a table from `build_translation_table`. Null texts produce no words."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        byte_offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        content = (
            terminated.buffers()[2].to_pybytes()[: byte_offsets[-1]]
            if len(texts)
            else b""
        )
        # Pad the buffer so that every word can be read eight bytes at a time.
        data = np.frombuffer(content.translate(table) + b" " * 8, np.uint8)
        boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> Self:
        """Lowercase and tokenize texts in any script, treating punctuation and symbols as separators."""
        cleaned = pc.replace_substring_regex(
            texts.cast(pa.string()), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "
        )
        return cls.of(pc.utf8_lower(cleaned), LETTERS_AND_DIGITS)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all its bytes."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = (
            mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_tail_chunks)
        tail_chunks = (
            chunks[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        hashes[long_words] += sum_segments(
            mix64(tail_chunks + offsets.view(np.uint64) * _HASH_MULTIPLIER),
            counts_to_offsets(n_tail_chunks),
        )
        return hashes

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the word n-grams within each text, and per-text offsets into them."""
        counts = np.maximum(self.counts - n + 1, 0)
        n_windows = max(len(self.starts) - n + 1, 0)
        window_hashes = combine_hashes(
            self.hashes[shift : shift + n_windows] for shift in range(n)
        )
        return window_hashes[
            concat_ranges(self.bounds[:-1], counts)
        ], counts_to_offsets(counts)

    def distinct(self, selection: np.ndarray) -> np.ndarray:
        """Deduplicate the selected words per text, returning sorted first-occurrence indices within the selection."""
        dedup_keys = combine_hashes(
            [self.hashes[selection], self.owners[selection].view(np.uint64)]
        )
        return np.sort(np.unique(dedup_keys, return_index=True)[1])

    def strings(self, selection: np.ndarray) -> list[str]:
        """Decode the selected words to strings."""
        with_spaces = self.data[
            concat_ranges(
                self.starts[selection],
                self.ends[selection] - self.starts[selection] + 1,
            )
        ]
        return with_spaces.tobytes().decode(errors="replace").split(" ")[:-1]


class HashIndex:
    """Index for batch lookups of 64-bit hashes. The `keys` must be unique and uniformly distributed."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.order]
        slot_bits = min(max(len(keys).bit_length() + 3, 16), 22)
        self.shift = np.uint64(64 - slot_bits)
        slot_sizes = np.bincount(
            (self.keys >> self.shift).view(np.int64), minlength=1 << slot_bits
        )
        self.slot_bounds = counts_to_offsets(slot_sizes).astype(np.int32)
        self.occupied = slot_sizes > 0

    def __len__(self) -> int:
        return len(self.keys)

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching hashes in ascending order, and the indices of the keys they match."""
        slots = (hashes >> self.shift).view(np.int64)
        candidate_indices = np.flatnonzero(self.occupied.take(slots))
        targets = hashes[candidate_indices]
        slots = slots[candidate_indices]
        cursors = self.slot_bounds[slots]
        last = self.slot_bounds[slots + 1] - 1
        active = np.flatnonzero(cursors < last)
        while len(active):
            active = active[
                (self.keys[cursors[active]] < targets[active])
                & (cursors[active] < last[active])
            ]
            cursors[active] += 1
        is_match = self.keys[cursors] == targets
        return candidate_indices[is_match], self.order[cursors[is_match]]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the key index of each hash, or `len(self)` if it is not found."""
        result = np.full(len(hashes), len(self), np.int32)
        hash_indices, key_indices = self.matches(hashes)
        result[hash_indices] = key_indices
        return result
