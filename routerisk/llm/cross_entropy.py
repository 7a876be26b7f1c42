"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models with the same vocabulary and smoothing are trained: one on a target corpus and a background model on
all documents. A document's score is the mean per-token loss under the target model minus that under the background
model. Lower scores indicate greater similarity to the target.

The vocabulary and bigram counts grow with the corpus, so both stay distributed. Texts are encoded in blocks. Each block
sends its word counts, and then its bigram counts, to the shards that own those keys, and each shard responds with the
global totals. Hot words and bigrams, which occur in most blocks, would skew their shards, so a bounded number of them
are pre-aggregated within tasks and broadcast instead. Counts and scores are the same on either path.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routerisk.functions.expressions import aliased_exprs
from routerisk.llm import varints
from routerisk.llm.words import (
    LOWER_CASE,
    HashIndex,
    TokenizedTexts,
    to_binary_array,
    to_list_array,
    concat_bytes,
    mix64,
    sum_segments,
)
from routerisk.llm.workers import map_groups, map_slices
from routerisk.operators.staging import stage, stage_with
from routerisk.sources.folders import Folder

# Token ids start with these two special tokens, followed by the hot words and then the block-local rare words.
_END, _UNKNOWN, _N_MARKS = 0, 1, 2

# Sample size for hot bigram detection. A bigram that occurs in most blocks is likely to repeat within a sampled block.
_SAMPLE_TOKENS = 10_000_000

_RAW_BLOCK_SCHEMA = "is_target boolean, n_tokens long, doc_ids array<long>, tokens binary, rare_hashes binary"
_BLOCK_SCHEMA = "block long, is_target boolean, doc_ids array<long>, tokens binary, rare_words binary, n_ids long"
_WORD_REQUEST_SCHEMA = (
    "shard long, block long, is_target boolean, hashes binary, counts binary"
)
_BIGRAM_REQUEST_SCHEMA = (
    "shard long, block long, is_target boolean, key_steps binary, counts binary"
)
_RESPONSE_SCHEMA = "block long, shard long, figures binary"
_SCORE_SCHEMA = "doc_id long, n_tokens long, n_unknown long, score double"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class LanguageModelSettings:
    """Vocabulary, smoothing and partitioning settings for the bigram models.

    The vocabulary contains words that occur at least twice in the target and make up at least `min_word_share` of it.
    All other words map to one unknown token. Each context is smoothed with `prior_tokens` pseudo-counts from the
    unigram model. The remaining settings limit task and broadcast sizes and do not affect scores.
    """

    min_word_share: float = 0.0
    prior_tokens: float = 500.0
    block_bytes: int = 2 << 20
    shard_tokens: int = 1_500_000
    broadcast_bigrams: int = 200_000
    broadcast_words: int = 100_000


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> DataFrame:
    """Score each row against `target`, returning `doc_id`, `n_tokens`, `n_unknown` and `score` in bits per token.

    The full text is tokenized into words with A-Z lower-cased, followed by an end token. Null and empty texts contain
    only the end token. Duplicate rows and rows with a null id are counted and scored like any other. If the target is
    empty, all words are unknown. If `documents` is empty, so is the result. Other columns are ignored.
    """
    sc = documents.sparkSession.sparkContext
    target = target.selectExpr("CAST(NULL AS long) AS doc_id", "text")
    with Folder.temporary(documents.sparkSession) as folder:
        vocabulary, n_words = _build_vocabulary(target, settings, folder)
        top_words = (
            vocabulary.orderBy(F.desc("n"), "word")
            .limit(settings.broadcast_words)
            .toArrow()
        )
        hot_words = sc.broadcast(
            HashIndex(top_words["word"].to_numpy().view(np.uint64))
        )
        first_rare_id = _N_MARKS + len(top_words)

        def encode_texts(texts: DataFrame, is_target: bool) -> DataFrame:
            def encode_batches(batches: Batches) -> Batches:
                return (_encode(batch, hot_words.value, is_target) for batch in batches)

            return map_slices(
                texts, encode_batches, _RAW_BLOCK_SCHEMA, size=settings.block_bytes
            )

        encoded = encode_texts(
            documents.selectExpr("CAST(doc_id AS long)", "text"), False
        ).union(encode_texts(target, True))
        with Folder.temporary(documents.sparkSession) as raw_folder:
            with_block_ids = encoded.withColumn(
                "block", F.monotonically_increasing_id()
            )
            raw_blocks, token_stats = stage_with(
                with_block_ids, raw_folder, n="coalesce(sum(n_tokens), 1)"
            )
            n_shards = math.ceil(token_stats["n"] / settings.shard_tokens)
            resolved = _RareWordLookup(first_rare_id, n_shards).resolve(
                raw_blocks, vocabulary
            )
            blocks, id_stats = stage_with(
                resolved, folder, n=f"coalesce(max(n_ids), {first_rare_id})"
            )
        if id_stats["n"] ** 2 >= 1 << 63:
            raise OverflowError(
                f"The bigrams of {n_words} words do not fit 64-bit keys"
            )

        hot_bigrams = _find_hot_bigrams(
            blocks, id_stats["n"], token_stats["n"], settings.broadcast_bigrams
        )
        counts = _broadcast_counts(blocks, id_stats["n"], first_rare_id, hot_bigrams)
        models = _BigramModels(
            *counts,
            hot_bigrams,
            n_words + _N_MARKS,
            id_stats["n"],
            settings.prior_tokens,
            n_shards,
        )
        models = sc.broadcast(models)

        requests = blocks.drop("doc_ids").mapInArrow(
            lambda batches: models.value.requests(batches), _BIGRAM_REQUEST_SCHEMA
        )
        answers = map_groups(
            requests,
            ["shard"],
            lambda shard: models.value.answer(shard),
            _RESPONSE_SCHEMA,
        )
        by_block = (
            blocks.filter("NOT is_target")
            .groupBy("block")
            .cogroup(answers.groupBy("block"))
        )
        return stage(
            by_block.applyInArrow(
                lambda block, responses: models.value.score(block, responses),
                _SCORE_SCHEMA,
            )
        )


class _BigramSet:
    """A hash-indexed set of distinct `bigrams` with vectorized lookup."""

    def __init__(self, bigrams: np.ndarray):
        self.bigrams = bigrams
        self._index = HashIndex(mix64(bigrams.view(np.uint64)))

    def matches(self, bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching bigrams in the input and in the set."""
        return self._index.matches(mix64(bigrams.view(np.uint64)))


@dataclass(frozen=True)
class _RareWordLookup:
    """Sharded vocabulary lookup for non-broadcast words, whose token ids start at `first`."""

    first: int
    n_shards: int

    def resolve(self, raw_blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
        """Add each rare word's id, background count and target count. Out-of-vocabulary words map to `_UNKNOWN`."""
        requests = raw_blocks.drop("doc_ids").mapInArrow(
            lambda batches: self._requests(batches), _WORD_REQUEST_SCHEMA
        )
        sharded_vocab = vocabulary.selectExpr(
            f"pmod(word, {self.n_shards}) AS shard", "word", "n"
        )
        by_shard = requests.groupBy("shard").cogroup(sharded_vocab.groupBy("shard"))
        answers = by_shard.applyInArrow(
            lambda shard_requests, vocab: self._answer(shard_requests, vocab),
            _RESPONSE_SCHEMA,
        )
        by_block = raw_blocks.groupBy("block").cogroup(answers.groupBy("block"))
        return by_block.applyInArrow(
            lambda raw_block, responses: self._block(raw_block, responses),
            _BLOCK_SCHEMA,
        )

    def _requests(self, batches: Batches) -> Batches:
        for raw_block, tokens in _decode_blocks(batches):
            hashes = np.frombuffer(raw_block["rare_hashes"].as_py(), np.int64)
            order, shards, offsets = _partition_by_shard(hashes, self.n_shards)
            counts = varints.encode(np.bincount(tokens)[self.first :][order], offsets)
            yield _build_requests(
                raw_block,
                shards,
                hashes=to_binary_array(hashes[order], offsets),
                counts=counts,
            )

    def _answer(self, requests: pa.Table, vocab: pa.Table) -> pa.Table:
        vocab, (counts, offsets) = vocab.sort_by("word"), varints.decode(
            requests["counts"]
        )
        index = HashIndex(vocab["word"].to_numpy().view(np.uint64))
        vocab_indices = index.find(concat_bytes(requests["hashes"]).view(np.uint64))
        is_background = np.repeat(~requests["is_target"].to_numpy(), np.diff(offsets))
        word_stats = np.column_stack(
            [
                np.append(
                    self.first
                    + np.arange(len(vocab)) * self.n_shards
                    + vocab["shard"].to_numpy(),
                    _UNKNOWN,
                ),
                np.bincount(
                    vocab_indices, counts * is_background, len(vocab) + 1
                ).astype(np.int64),
                np.append(vocab["n"].to_numpy(), 0),
            ]
        )
        return _build_responses(requests, word_stats, vocab_indices, offsets)

    def _block(self, raw_block: pa.Table, answers: pa.Table) -> pa.Table:
        order, _, _ = _partition_by_shard(
            np.frombuffer(raw_block["rare_hashes"][0].as_py(), np.int64), self.n_shards
        )
        word_stats = np.empty((len(order), 3), np.int64)
        word_stats[order] = _decode_responses(answers, 3)
        in_vocab = word_stats[:, 0] != _UNKNOWN
        token_map = np.append(
            np.arange(self.first),
            np.where(in_vocab, self.first + np.cumsum(in_vocab) - 1, _UNKNOWN),
        )
        return pa.table(
            {
                **{name: raw_block[name] for name in ("block", "is_target", "doc_ids")},
                "tokens": [
                    _compress_tokens(
                        token_map.astype(np.uint32)[
                            _decompress_tokens(raw_block["tokens"][0])
                        ]
                    )
                ],
                "rare_words": varints.encode(
                    word_stats[in_vocab].ravel(), np.array([0, 3 * in_vocab.sum()])
                ),
                "n_ids": [word_stats[:, 0].max(initial=self.first - 1) + 1],
            }
        )


@dataclass(frozen=True)
class _BigramModels:
    """Token totals, hot word counts and hot bigram counts for the background (row 0) and target (row 1) models.

    `n_words` is the vocabulary size, including special tokens. Word ids are non-contiguous and less than `n_ids`.
    """

    totals: np.ndarray
    unigrams: np.ndarray
    hot_counts: np.ndarray
    hot: _BigramSet
    n_words: int
    n_ids: int
    prior_tokens: float
    n_shards: int

    def requests(self, batches: Batches) -> Batches:
        for block, tokens in _decode_blocks(batches):
            bigrams, counts = np.unique(
                _compute_bigram_keys(tokens, _decode_rare_words(block), self.n_ids),
                return_counts=True,
            )
            indices, shards, offsets = self._asked(
                bigrams, self.hot.matches(bigrams)[0]
            )
            deltas = np.diff(bigrams[indices], prepend=0)
            deltas[offsets[:-1]] = bigrams[indices[offsets[:-1]]]
            encoded_deltas = varints.encode(deltas, offsets)
            counts = varints.encode(counts[indices], offsets)
            yield _build_requests(
                block, shards, key_steps=encoded_deltas, counts=counts
            )

    def answer(self, shard: pa.Table) -> pa.Table:
        (deltas, offsets), (counts, _) = varints.decode(
            shard["key_steps"]
        ), varints.decode(shard["counts"])
        # Subtract the previous request's total at each boundary so one cumulative sum delta-decodes all requests.
        deltas[offsets[1:-1]] -= sum_segments(deltas, offsets)[:-1]
        _, inverse = np.unique(np.cumsum(deltas), return_inverse=True)
        is_target = shard["is_target"].to_numpy()
        target_counts = np.bincount(
            inverse, counts * np.repeat(is_target, np.diff(offsets))
        )
        totals = np.column_stack(
            [np.bincount(inverse, counts) - target_counts, target_counts]
        ).astype(np.int64)
        return _build_responses(shard, totals, inverse, offsets).filter(~is_target)

    def score(self, table: pa.Table, answers: pa.Table) -> pa.Table:
        block, tokens = next(_decode_blocks(table.to_batches()))
        rare_words = _decode_rare_words(block)
        bigrams, inverse = np.unique(
            _compute_bigram_keys(tokens, rare_words, self.n_ids), return_inverse=True
        )
        hot_positions, hot_ids = self.hot.matches(bigrams)
        counts, token_pairs = np.empty((2, 2, len(bigrams)), np.int64)
        counts[:, hot_positions] = self.hot_counts[:, hot_ids]
        counts[:, self._asked(bigrams, hot_positions)[0]] = _decode_responses(
            answers, 2
        ).T
        token_pairs[0, inverse], token_pairs[1, inverse] = np.roll(tokens, 1), tokens
        token_scores = self._loss_differences(
            *token_pairs, counts, np.hstack([self.unigrams, rare_words[1:]])
        )[inverse]
        offsets = np.append(0, np.flatnonzero(tokens == _END) + 1)
        return pa.table(
            {
                "doc_id": block["doc_ids"].values,
                "n_tokens": np.diff(offsets),
                "n_unknown": sum_segments(tokens == _UNKNOWN, offsets, np.int64),
                "score": sum_segments(token_scores.astype(float), offsets)
                / np.diff(offsets),
            }
        )

    def _asked(
        self, bigrams: np.ndarray, hot_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions of non-hot bigrams sorted by shard, the shard ids, and the shard offsets."""
        positions = np.delete(np.arange(len(bigrams)), hot_positions)
        order, shards, offsets = _partition_by_shard(
            mix64(bigrams[positions].view(np.uint64)).view(np.int64), self.n_shards
        )
        return positions[order], shards, offsets

    def _loss_differences(
        self,
        context: np.ndarray,
        word: np.ndarray,
        bigram_counts: np.ndarray,
        unigram_counts: np.ndarray,
    ) -> np.ndarray:
        """Return the target loss minus the background loss for each bigram.

        Background counts are scaled to the target's size so that smoothing affects both models equally. They also
        exclude the token being scored (leave-one-out); otherwise the background model would memorize every document.
        """
        totals = self.totals.ravel()

        def log_probability(model: int, n_excluded: int, scale: float) -> np.ndarray:
            unigram_prob = (scale * (unigram_counts[model, word] - n_excluded) + 1) / (
                scale * (totals[model] - n_excluded) + self.n_words
            )
            bigram_count, context_count = (
                scale * np.maximum(n - n_excluded, 0)
                for n in (bigram_counts[model], unigram_counts[model, context])
            )
            return np.log2(
                (bigram_count + self.prior_tokens * unigram_prob)
                / (context_count + self.prior_tokens)
            )

        return (
            log_probability(0, 1, totals[1] / totals[0]) - log_probability(1, 0, 1.0)
        ).astype(np.float32)


def _build_vocabulary(
    target: DataFrame, settings: LanguageModelSettings, folder: Folder
) -> tuple[DataFrame, int]:
    """Return the vocabulary (`word` hash and target count `n`) and its size."""

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            words, counts = np.unique(
                TokenizedTexts.of(batch["text"], LOWER_CASE).hashes, return_counts=True
            )
            yield pa.record_batch({"word": words.view(np.int64), "n": counts})

    partial_counts = map_slices(
        target.select("text"),
        count_words,
        "word long, n long",
        size=2 * settings.block_bytes,
    )
    counts, total = stage_with(
        partial_counts.groupBy("word").agg(*aliased_exprs(n="sum(n)")),
        folder,
        n="sum(n)",
    )
    vocabulary = counts.filter(
        F.col("n") >= max(2, (total["n"] or 0) * settings.min_word_share)
    )
    return vocabulary, vocabulary.count()


def _encode(
    batch: pa.RecordBatch, hot_words: HashIndex, is_target: bool
) -> pa.RecordBatch:
    words = TokenizedTexts.of(batch["text"], LOWER_CASE)
    word_ids = hot_words.find(words.hashes)
    is_rare = word_ids == len(hot_words)
    rare_hashes, inverse = np.unique(words.hashes[is_rare], return_inverse=True)
    word_ids[is_rare] += inverse
    tokens = np.insert(word_ids + _N_MARKS, words.bounds[1:], _END).astype(np.uint32)
    return pa.record_batch(
        {
            "is_target": [is_target],
            "n_tokens": [len(tokens)],
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "tokens": [_compress_tokens(tokens)],
            "rare_hashes": [rare_hashes.tobytes()],
        }
    )


def _partition_by_shard(
    hashes: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partition signed hashes by shard, returning the stable sort order, non-empty shard ids, and shard offsets."""
    shard_ids = hashes % n_shards
    order = np.argsort(shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable")
    starts = np.flatnonzero(np.diff(shard_ids[order], prepend=-1))
    return order, shard_ids[order[starts]], np.append(starts, len(hashes))


def _build_requests(
    block: pa.StructScalar, shards: np.ndarray, **content: pa.Array
) -> pa.RecordBatch:
    block_columns = {
        name: pa.repeat(block[name], len(shards)) for name in ("block", "is_target")
    }
    return pa.record_batch({"shard": shards, **block_columns, **content})


def _build_responses(
    requests: pa.Table, values: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Build one response per request from the rows of `values` selected by its slice of `indices`."""
    rows = varints.encode(values.ravel(), values.shape[1] * np.arange(len(values) + 1))
    payloads = pc.binary_join(to_list_array(rows.take(indices), offsets), b"")
    return requests.select(["block", "shard"]).append_column("figures", payloads)


def _decode_responses(answers: pa.Table, width: int) -> np.ndarray:
    """Decode a block's responses into rows, in request order."""
    return varints.decode(answers.sort_by("shard")["figures"])[0].reshape(-1, width)


def _decode_rare_words(block: pa.StructScalar) -> np.ndarray:
    """Decode a block's rare words into three rows: word ids, background counts and target counts."""
    return (
        varints.decode(pa.chunked_array([pa.repeat(block["rare_words"], 1)]))[0]
        .reshape(-1, 3)
        .T
    )


def _compute_bigram_keys(
    tokens: np.ndarray, rare_words: np.ndarray, n_ids: int
) -> np.ndarray:
    """Return the key of the bigram ending at each token. The block's final end token wraps around as a start token.

    The highest token values are block-local references to `rare_words`. All others are already global word ids.
    """
    ids = np.append(
        np.arange(int(tokens.max()) + 1 - len(rare_words[0])), rare_words[0]
    )[tokens]
    return np.roll(ids, 1) * n_ids + ids


def _find_hot_bigrams(
    blocks: DataFrame, n_ids: int, n_tokens: int, limit: int
) -> _BigramSet:
    """Select up to `limit` bigrams to broadcast, ranked by how often they repeat within sampled blocks."""

    def count_repeats(batches: Batches) -> Batches:
        for block, tokens in _decode_blocks(batches):
            bigrams, counts = np.unique(
                _compute_bigram_keys(tokens, _decode_rare_words(block), n_ids),
                return_counts=True,
            )
            yield pa.record_batch({"bigram": bigrams, "n": counts}).filter(counts > 1)

    sampled_blocks = blocks.filter(
        f"pmod(xxhash64(block), {math.ceil(n_tokens / _SAMPLE_TOKENS)}) = 0"
    )
    partial_counts = sampled_blocks.select("tokens", "rare_words").mapInArrow(
        count_repeats, "bigram long, n long"
    )
    repeat_counts = partial_counts.groupBy("bigram").agg(*aliased_exprs(n="sum(n)"))
    return _BigramSet(
        repeat_counts.orderBy(F.desc("n"), "bigram")
        .limit(limit)
        .toArrow()["bigram"]
        .to_numpy()
    )


def _broadcast_counts(
    blocks: DataFrame, n_ids: int, first_rare_id: int, hot_bigrams: _BigramSet
) -> list[np.ndarray]:
    """Aggregate token totals, hot word counts and hot bigram counts in the layout `_BigramModels` expects."""
    hot_broadcast = blocks.sparkSession.sparkContext.broadcast(hot_bigrams)
    width = 1 + first_rare_id + len(hot_bigrams.bigrams)

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros((2, width), np.int64)
        for block, tokens in _decode_blocks(batches):
            _, hot_ids = hot_broadcast.value.matches(
                _compute_bigram_keys(tokens, _decode_rare_words(block), n_ids)
            )
            word_counts = np.bincount(tokens, minlength=first_rare_id)[:first_rare_id]
            bigram_counts = np.bincount(
                hot_ids, minlength=len(hot_broadcast.value.bigrams)
            )
            counts[int(block["is_target"].as_py())] += np.concatenate(
                [[len(tokens)], word_counts, bigram_counts]
            )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})

    partial_counts = blocks.select("is_target", "tokens", "rare_words").mapInArrow(
        count_tokens, "cell long, n long"
    )
    totals = partial_counts.groupBy("cell").agg(*aliased_exprs(n="sum(n)")).toArrow()
    counts = np.bincount(totals["cell"].to_numpy(), totals["n"].to_numpy(), 2 * width)
    return np.hsplit(counts.reshape(2, width), [1, 1 + first_rare_id])


def _decode_blocks(batches: Batches) -> Iterator[tuple[pa.StructScalar, np.ndarray]]:
    return (
        (block, _decompress_tokens(block["tokens"]))
        for batch in batches
        for block in batch.to_struct_array()
    )


def _compress_tokens(tokens: np.ndarray) -> bytes:
    """Split 32-bit tokens into byte planes and compress them with Zstandard."""
    return zstandard.compress(tokens.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _decompress_tokens(compressed: pa.BinaryScalar) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(compressed.as_buffer()), np.uint8
    ).reshape(4, -1)
    return np.stack(list(byte_planes), axis=1).view(np.uint32).ravel()
