"""Benchmark decontamination by approximate matching of benchmark items in documents.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a text: each step emits the current
word, and a random bit derived from the word and step decides whether to advance. Texts within a small edit distance
get embeddings within a small Hamming distance. An item-sized window is embedded at every word position in a document,
and each hash table samples a few coordinates from one segment of the walk. Walks that converge remain identical, so
overlapping windows share most of their computation. Embeddings are added until edited items of each length reach the
target recall. Items that embeddings cannot cover are split into `max_edits + 1` chunks, so every match contains at
least one unedited chunk. Every candidate is verified by its exact word-level edit distance.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routerisk.functions.expressions import aliased_exprs
from routerisk.llm.words import (
    HashIndex,
    TokenizedTexts,
    counts_to_offsets,
    combine_hashes,
    concat_ranges,
)
from routerisk.llm.workers import apply_text_udf
from routerisk.operators.lookup import attach
from routerisk.operators.staging import stage

_STEPS_PER_SEGMENT = 10
_SAMPLES_PER_SEGMENT = 5

# A walk can stall on one word. An item key is only selective enough if it covers this many distinct word positions.
_MIN_KEY_WORDS = 4

# Shorter items have too few segments for an embedding to find them reliably.
_MIN_EMBEDDED_WORDS = 20

_MIN_RECALL_TRIALS = 2000

# Items whose recall trials would exceed this many words are indexed by exact-match chunks, which need no trials.
_MAX_TRIAL_WORDS = 400_000

_MATCHES_DDL = (
    "array<struct<item_id: long, edits: int, item_words: int, end_word: long>>"
)
_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "edits": pa.int32(),
        "item_words": pa.int32(),
        "end_word": pa.int64(),
    }
)

# Parallel arrays of window hash keys and the position of the first word each key covers.
Keys = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class DecontaminationSettings:
    """Matching and indexing settings for benchmark decontamination.

    A passage matches an item if their edit distance is at most `max_edit_percent` of the item's word count.
    `target_recall` applies per item length, with exactly that many edits at random positions. Recall is higher with
    fewer edits, and unedited items are always found. Lengths that miss the target after `max_repetitions` embeddings
    fall back to exact search. Each index holds about `index_bytes` of item text, so larger benchmarks use several.
    """

    max_edit_percent: int = 20
    target_recall: float = 0.995
    max_repetitions: int = 12
    index_bytes: int = 1 << 20
    seed: int = 42


def with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    output_col: str = "matches",
) -> DataFrame:
    """Add `output_col`, listing the benchmark items (`item_id`, `text`) found anywhere in each document's `text`.

    Each item is reported once, using the match with the fewest edits and breaking ties by earliest end position.
    Matching ignores case, punctuation and whitespace. Null or empty texts, items without words and an empty benchmark
    produce no matches. Benchmark items are deduplicated. All input rows and their other columns are preserved.
    """
    items = (
        benchmark.selectExpr("CAST(item_id AS long) AS item_id", "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    n_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
        / settings.index_bytes
    )

    def search_shard(shard: int) -> Column:
        shard_items = items.filter(
            f"pmod(xxhash64(item_id, text), {n_shards}) = {shard}"
        ).toArrow()
        index = benchmark.sparkSession.sparkContext.broadcast(
            BenchmarkIndex.build(shard_items, settings)
        )
        return apply_text_udf(
            benchmark.sparkSession,
            lambda texts: index.value.search(texts),
            _MATCHES_DDL,
        ).alias("found")

    # A task holds one index at a time. Each additional index needs a separate pass, which stages only matching rows.
    digest = F.sha2("text", 256).alias("digest")
    shard_matches = [
        stage(documents.select(digest, search_shard(shard)).filter("size(found) > 0"))
        for shard in range(1, n_shards)
    ]
    result = documents.select(
        F.struct(*documents.drop(output_col)).alias("row"), digest, search_shard(0)
    )
    if shard_matches:
        extra_matches = (
            reduce(DataFrame.union, shard_matches)
            .groupBy("digest")
            .agg(*aliased_exprs(further="flatten(collect_set(found))"))
        )
        result = attach(result, extra_matches, ["digest"]).withColumn(
            "found", F.expr("found || coalesce(further, array())")
        )
    return result.select("row.*", F.sort_array("found").alias(output_col))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop rows whose text matches any benchmark item, preserving all columns."""
    with_matches = with_benchmark_matches(
        documents.selectExpr("text", "struct(*) AS row"), benchmark, settings
    )
    return with_matches.filter("size(matches) = 0").select("row.*")


@dataclass(frozen=True)
class Embedding:
    """CGK embedding parameters, indexed by segment and step.

    A walk advances when the top bit of the word hash times the multiplier is set. `sampled` marks the coordinates
    included in the keys.
    """

    multipliers: np.ndarray
    sampled: np.ndarray

    @classmethod
    def draw(cls, window_words: int, rng: np.random.Generator) -> Self:
        """Generate a random embedding for windows of `window_words` words. A walk averages two steps per word."""
        n_segments = math.ceil(2 * window_words / _STEPS_PER_SEGMENT)
        stride = _STEPS_PER_SEGMENT // _SAMPLES_PER_SEGMENT
        sample_mask = rng.integers(
            stride, size=(n_segments, _SAMPLES_PER_SEGMENT, 1)
        ) == np.arange(stride)
        multipliers = (
            rng.integers(
                1 << 64, size=(n_segments, _STEPS_PER_SEGMENT), dtype=np.uint64
            )
            | 1
        )
        return cls(multipliers, sample_mask.reshape(n_segments, _STEPS_PER_SEGMENT))

    def legs(
        self, words: np.ndarray, ends: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """For each segment, yield the keys of all distinct walks and the word positions of each sample.

        If `ends` gives the end offset of each word's text, walks are restricted to the text in which they started.
        """
        positions = np.arange(len(words))
        for multipliers, sample_mask in zip(self.multipliers, self.sampled):
            samples, sample_positions, limits = (
                [],
                [],
                len(words) if ends is None else ends[positions],
            )
            for multiplier, is_sampled in zip(multipliers, sample_mask):
                current_words = words.take(positions, mode="clip")
                if is_sampled:
                    samples.append(current_words)
                    sample_positions.append(positions)
                positions = positions + (
                    (current_words * multiplier) >> np.uint64(63)
                ).view(np.int64)
            in_bounds = slice(None) if ends is None else sample_positions[-1] < limits
            yield (combine_hashes(samples) ^ multipliers[0])[in_bounds], [
                pos[in_bounds] for pos in sample_positions
            ]
            positions = positions[positions < limits]
            positions = positions[np.diff(positions, prepend=-1) > 0]

    def window_keys(
        self, words: np.ndarray, ends: np.ndarray | None = None
    ) -> Iterator[Keys]:
        """Yield the keys of all sliding windows in a text."""
        return (
            (keys, sample_positions[0])
            for keys, sample_positions in self.legs(words, ends)
        )

    def item_keys(self, items: TokenizedTexts, min_words: np.ndarray) -> Iterator[Keys]:
        """Yield item keys that are independent of surrounding text and cover at least the item's `min_words`."""
        for keys, sample_positions in self.legs(
            items.hashes, items.bounds[items.owners + 1]
        ):
            n_words = 1 + np.count_nonzero(np.diff(sample_positions, axis=0), axis=0)
            is_usable = n_words >= min_words[items.owners[sample_positions[0]]]
            yield keys[is_usable], sample_positions[0][is_usable]


class KeyTable:
    """An inverted index from keys to word positions in the items, combining all hash tables."""

    def __init__(self, entries: Sequence[Keys]):
        keys, positions = map(
            np.concatenate,
            zip((np.empty(0, np.uint64), np.empty(0, np.int64)), *entries),
        )
        unique_keys, self.counts = np.unique(keys, return_counts=True)
        self.index, self.bounds, self.places = (
            HashIndex(unique_keys),
            counts_to_offsets(self.counts),
            positions[np.argsort(keys)],
        )

    def collisions(
        self, windows: Iterator[Keys]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each hash table, yield the text positions and item positions that share a key."""
        for keys, positions in windows:
            window_indices, key_indices = self.index.matches(keys)
            counts = self.counts[key_indices]
            yield np.repeat(positions[window_indices], counts), self.places[
                concat_ranges(self.bounds[key_indices], counts)
            ]


@dataclass(frozen=True)
class BenchmarkIndex:
    """A search index of benchmark items with their edit distance thresholds, embeddings and hash tables.

    `recall` is the lowest estimated recall across item lengths. Items that are short, have no key, or whose length
    misses the target recall are indexed by exact-match chunks. `verbatim_lengths` lists the chunk lengths.
    """

    item_ids: list[int]
    items: TokenizedTexts
    max_edits: np.ndarray
    embeddings: list[Embedding]
    verbatim_lengths: list[int]
    table: KeyTable
    recall: float

    @classmethod
    def build(cls, benchmark: pa.Table, settings: DecontaminationSettings) -> Self:
        """Build the index, adding embeddings until edited items of each length reach the target recall."""
        benchmark = benchmark.sort_by([("item_id", "ascending"), ("text", "ascending")])
        items = TokenizedTexts.normalised(benchmark["text"].combine_chunks())
        max_edits = items.counts * settings.max_edit_percent // 100
        min_words = np.minimum(items.counts // (max_edits + 1), _MIN_KEY_WORDS)
        is_embedded = (items.counts >= _MIN_EMBEDDED_WORDS) & (
            items.counts * _MIN_RECALL_TRIALS <= _MAX_TRIAL_WORDS
        )
        rng = np.random.default_rng(settings.seed)

        embeddings = []
        tables = []
        entries = []
        use_chunks = ~is_embedded
        min_recall = 1.0
        for length in np.unique(items.counts[is_embedded]):
            item_indices = np.flatnonzero(items.counts == length)
            trials = _RecallTrials(items, item_indices, max_edits[item_indices[0]], rng)
            for repetition in range(settings.max_repetitions):
                if repetition == len(embeddings):
                    embeddings.append(
                        Embedding.draw(items.counts[is_embedded].max(), rng)
                    )
                    new_entries = list(
                        embeddings[-1].item_keys(
                            items, np.where(is_embedded, min_words, np.inf)
                        )
                    )
                    tables.append(KeyTable(new_entries))
                    entries += new_entries
                recall = trials.recall_with(embeddings[repetition], tables[repetition])
                if recall >= settings.target_recall:
                    min_recall = min(min_recall, recall)
                    break
            else:
                use_chunks[item_indices] = True

        has_no_keys = np.ones(len(items.counts), bool)
        for table in tables:
            has_no_keys[items.owners[table.places]] = False
        starts, sizes = _split_items(
            items,
            np.where(
                use_chunks | has_no_keys, np.minimum(max_edits + 1, items.counts), 0
            ),
        )
        lengths = np.unique(sizes).tolist()
        entries += [
            _exact_match_keys(items.hashes, starts[sizes == length], length)
            for length in lengths
        ]
        return cls(
            benchmark["item_id"].to_pylist(),
            items,
            max_edits,
            embeddings,
            lengths,
            KeyTable(entries),
            min_recall,
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the matches for each text, verified by edit distance."""
        words = TokenizedTexts.normalised(texts)
        matches = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), candidates in groupby(
            self._candidates(words).tolist(), key=lambda row: row[:2]
        ):
            pattern = self.items.hashes[
                self.items.bounds[item_idx] : self.items.bounds[item_idx + 1]
            ].tolist()
            text_hashes, max_edits = (
                words.hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]],
                self.max_edits[item_idx],
            )
            regions = _merge_overlapping_regions(
                (max(start - max_edits, 0), start + len(pattern) + max_edits)
                for *_, start in candidates
            )
            edits, end = min(
                find_closest_passage(pattern, text_hashes[low:high].tolist(), low)
                for low, high in regions
            )
            if edits <= max_edits:
                matches[text_idx].append(
                    (self.item_ids[item_idx], edits, len(pattern), end)
                )
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _candidates(self, words: TokenizedTexts) -> np.ndarray:
        """Return sorted, distinct rows of (text index, item index, estimated start position in the text)."""
        all_positions = np.arange(len(words.hashes))
        windows = chain(
            *(embedding.window_keys(words.hashes) for embedding in self.embeddings),
            (
                _exact_match_keys(words.hashes, all_positions, length)
                for length in self.verbatim_lengths
            ),
        )
        text_positions, item_positions = map(
            np.concatenate,
            zip(np.empty((2, 0), np.int64), *self.table.collisions(windows)),
        )
        text_indices = words.owners.take(text_positions, mode="clip")
        item_indices = self.items.owners[item_positions]
        starts = (text_positions - words.bounds[text_indices]) - (
            item_positions - self.items.bounds[item_indices]
        )
        return np.unique(np.column_stack([text_indices, item_indices, starts]), axis=0)


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int], offset: int = 0
) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to a passage of `text`, and its earliest end plus `offset`.

    Uses bit-parallel dynamic programming (Myers, 1999): bit vectors record whether the distance increases or decreases
    at each row of the current column.
    """
    word_masks = defaultdict(int)
    for row, word in enumerate(pattern):
        word_masks[word] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, offset)
    for end, word in enumerate(text, offset + 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & full_mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class _RecallTrials:
    """Estimates cumulative recall on copies of equal-length items, each with `n_edits` random edits."""

    def __init__(
        self,
        items: TokenizedTexts,
        item_indices: np.ndarray,
        n_edits: int,
        rng: np.random.Generator,
    ):
        self.item_of_word = items.owners
        self.originals = np.tile(
            item_indices, math.ceil(_MIN_RECALL_TRIALS / len(item_indices))
        )
        positions = items.bounds[self.originals, None] + np.arange(
            items.counts[item_indices[0]]
        )
        self.words, lengths = _apply_random_edits(items.hashes[positions], n_edits, rng)
        self.copy_of_word = np.repeat(np.arange(len(lengths)), lengths)
        self.ends = np.cumsum(lengths)[self.copy_of_word]
        self.found = np.zeros(len(lengths), bool)

    def recall_with(self, embedding: Embedding, table: KeyTable) -> float:
        for copy_positions, item_positions in table.collisions(
            embedding.window_keys(self.words, self.ends)
        ):
            copy_indices = self.copy_of_word[copy_positions]
            self.found[
                copy_indices[
                    self.originals[copy_indices] == self.item_of_word[item_positions]
                ]
            ] = True
        return float(self.found.mean())


def _apply_random_edits(
    words: np.ndarray, n_edits: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Apply random deletions, substitutions and insertions to each row. Return the flattened words and row lengths."""
    edit_masks = np.array([[False, True], [False, False], [True, False], [True, True]])
    edit_types = np.zeros(words.shape, np.int64)
    edit_types[:, :n_edits] = rng.integers(
        1, len(edit_masks), size=(len(words), n_edits)
    )
    keep_mask = edit_masks[rng.permuted(edit_types, axis=1)]
    new_words = rng.integers(1 << 64, size=words.shape, dtype=np.uint64)
    return np.stack([new_words, words], axis=2)[keep_mask], keep_mask.sum(axis=(1, 2))


def _split_items(
    items: TokenizedTexts, n_chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each item evenly into its `n_chunks` and return the chunk start positions and lengths."""
    item_indices = np.repeat(np.arange(len(n_chunks)), n_chunks)
    chunk_indices = concat_ranges(0 * n_chunks, n_chunks)
    starts, ends = (
        items.counts[item_indices] * boundary // n_chunks[item_indices]
        for boundary in (chunk_indices, chunk_indices + 1)
    )
    return items.bounds[item_indices] + starts, ends - starts


def _exact_match_keys(words: np.ndarray, starts: np.ndarray, length: int) -> Keys:
    return (
        combine_hashes(
            words.take(starts + shift, mode="clip") for shift in range(length)
        ),
        starts,
    )


def _merge_overlapping_regions(
    regions: Iterator[tuple[int, int]],
) -> Iterator[tuple[int, int]]:
    """Merge overlapping regions. The input must be sorted and non-empty."""
    low, high = next(regions)
    for start, end in regions:
        if start > high:
            yield low, high
            low = start
        high = end
    yield low, high
