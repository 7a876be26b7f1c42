"""Packing tokenised documents into training sequences of balanced attention cost.

Attention stays within a document, so a piece of n tokens costs a linear part plus a part in n squared. Pieces are
placed longest first, each into the cheapest sequence that still has room. Documents are dealt by hash into pools of
bounded size that are packed independently, so the result does not depend on the cluster or the input's files.
A row that repeats often enough to overfill a pool travels as counted shares, which are dealt like documents.
"""

import heapq
import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from routerisk.functions.expressions import aliased_exprs
from routerisk.llm.word_cache import WordCache
from routerisk.llm.words import (
    PRESERVE_CASE,
    TokenizedTexts,
    to_binary_array,
    counts_to_offsets,
    sum_segments,
)
from routerisk.llm.workers import (
    repartition_round_robin,
    map_groups,
    get_or_build_cached,
    iter_text_slices,
)
from routerisk.operators.lookup import attach
from routerisk.operators.staging import stage_with
from routerisk.sources.folders import Folder

_PIECE_SCHEMA = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"

# What a document adds to a pool besides its text, so that pools of empty texts are bounded too.
_DOCUMENT_OVERHEAD_BYTES = 64
_SHARES_PER_POOL = 8


@dataclass(frozen=True)
class PackingSettings:
    """`capacity` tokens per sequence; `end_id` follows every document; pools hold about `pool_bytes` of text.

    `break_even_length` is the piece length at which attention costs as much as the rest of the model.
    """

    capacity: int = 2048
    end_id: int = 1
    break_even_length: int = 4096
    pool_bytes: int = 4 << 20

    def cost(self, length: int) -> float:
        """The estimated cost of training on a piece, in tokens of linear work."""
        return length + length * length / self.break_even_length


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Cut the `text` of every `doc_id` into pieces, and give each piece a place in a sequence.

    A row per piece has its `start` and `length` among the `doc_tokens` of its document, its `token_ids` as
    little-endian 32-bit integers, and its `sequence_id` and `offset`. Sequence ids are unique but not consecutive.
    A pool leaves less than one sequence unfilled.

    A null or empty text is just the end id. Long texts span several sequences. Repeated rows and rows without id
    are each packed. Ties go to the smaller id. No documents give no pieces. Other columns are ignored.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = documents.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "coalesce(text, '') AS text"
    )
    pools = repartition_round_robin(_assign_pools(texts, settings.pool_bytes), "pool")
    return map_groups(
        pools,
        ["pool"],
        lambda rows: _pack_pool(rows, definition.value, settings),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = PackingSettings.capacity, pad_id: int = 0
) -> DataFrame:
    """One row per sequence with its `token_ids` and the `piece_lengths` that its attention mask needs.

    A sequence is padded to `capacity` unless its length is a power of two.
    """
    gathered = pieces.groupBy("sequence_id").agg(
        *aliased_exprs(
            n_tokens="sum(length)",
            parts="sort_array(collect_list(struct(offset, length, token_ids)))",
        )
    )
    padded_bytes = F.expr(f"4 * int(IF(bit_count(n_tokens) = 1, n_tokens, {capacity}))")
    content = F.expr(
        "aggregate(parts.token_ids, X'', (head, part) -> concat(head, part))"
    )
    padded = F.rpad(content, padded_bytes, F.lit(pad_id.to_bytes(4, "little")))
    return gathered.select(
        "sequence_id",
        "n_tokens",
        *aliased_exprs(piece_lengths="parts.length", token_ids=padded),
    )


def place_by_cost(
    lengths: Sequence[int], settings: PackingSettings
) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of the pieces that fill the fewest possible sequences.

    A document is cut only when no sequence has room for it; its head then fills the roomiest one.
    """
    capacity = settings.capacity
    pending = [(-length, document, 0) for document, length in enumerate(lengths)]
    heapq.heapify(pending)
    # Pieces only get shorter, so a sequence that fits the current piece fits all later ones until it is used.
    by_cost: list[tuple[float, int, int]] = []
    by_room = [
        (0, sequence, 0.0) for sequence in range(math.ceil(sum(lengths) / capacity))
    ]
    while pending:
        negated, document, start = heapq.heappop(pending)
        length = -negated
        while by_room and by_room[0][0] + length <= capacity:
            used, sequence, cost = heapq.heappop(by_room)
            heapq.heappush(by_cost, (cost, sequence, used))
        if by_cost:
            cost, sequence, used = heapq.heappop(by_cost)
        else:
            used, sequence, cost = heapq.heappop(by_room)
            room = capacity - used
            heapq.heappush(pending, (room - length, document, start + room))
            length = room
        yield document, start, length, sequence, used
        if used + length < capacity:
            heapq.heappush(
                by_room, (used + length, sequence, cost + settings.cost(length))
            )


class Encoder:
    """Token ids for batches of texts.

    A tokenizer that marks word ends and drops white space encodes every word on its own, so each word needs to be
    encoded only once. Any other tokenizer gets whole texts.
    """

    def __init__(self, definition: str):
        # A task has one core to work with.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = partial(_encode_texts, tokenizer)
        together, first, second = self._encode([" One,\t\n two ", "One,", "two"])
        by_word = (
            getattr(tokenizer.model, "end_of_word_suffix", None)
            and together == first + second
        )
        self.cache = WordCache(self._encode) if by_word else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and how many belong to each text."""
        if self.cache is None:
            lists = pa.array(self._encode(texts.to_pylist()), pa.list_(pa.int32()))
            return lists.values.to_numpy(), lists.value_lengths().to_numpy()
        words = TokenizedTexts.of(texts, PRESERVE_CASE)
        ids, counts = self.cache.lookup(words)
        return ids, sum_segments(counts, words.bounds)


def _assign_pools(texts: DataFrame, pool_bytes: int) -> DataFrame:
    """The rows with their `pool`, each standing for `n_copies` equal rows."""
    keyed = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    row_bytes = f"(octet_length(text) + {_DOCUMENT_OVERHEAD_BYTES})"
    share_bytes = pool_bytes // _SHARES_PER_POOL
    with Folder.temporary(texts.sparkSession) as folder:
        sizes = keyed.groupBy("key").agg(
            *aliased_exprs(n="count(*)", n_bytes=f"sum({row_bytes})")
        )
        sizes, total = stage_with(sizes, folder, n_bytes="sum(n_bytes)")
        marked = attach(
            keyed, sizes.filter(f"n > 1 AND n_bytes > {share_bytes}"), ["key"]
        )
    shares = (
        marked.filter("n IS NOT NULL")
        .groupBy("doc_id", "text")
        .agg(*aliased_exprs(n="count(*)"))
        .selectExpr("*", f"greatest({share_bytes} DIV {row_bytes}, 1) AS step")
        .selectExpr("*", "explode(sequence(0L, n - 1, step)) AS skipped")
        .selectExpr(
            "doc_id",
            "text",
            "xxhash64(doc_id, text, skipped) AS key",
            "least(step, n - skipped) AS n_copies",
        )
    )
    rows = (
        marked.filter("n IS NULL")
        .selectExpr("doc_id", "text", "key", "1L AS n_copies")
        .union(shares)
    )
    n_pools = math.ceil((total["n_bytes"] or 1) / pool_bytes)
    return rows.selectExpr(
        "doc_id", "text", "n_copies", f"int(pmod(key, {n_pools})) AS pool"
    )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _pack_pool(pool: pa.Table, definition: str, settings: PackingSettings) -> pa.Table:
    pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    pool = pool.take(np.repeat(np.arange(len(pool)), pool["n_copies"].to_numpy()))
    texts = pool["text"].combine_chunks()
    encoder = get_or_build_cached(Encoder, definition)
    ids, counts = map(
        np.concatenate,
        zip(*(encoder.encode(texts[rows]) for rows in iter_text_slices(texts))),
    )
    ids = np.insert(ids, np.cumsum(counts), settings.end_id).astype("<u4")
    doc_tokens = counts.astype(np.int64) + 1

    # In order of document and start, the pieces are consecutive runs of `ids`.
    document, start, length, sequence, offset = np.array(
        sorted(place_by_cost(doc_tokens.tolist(), settings))
    ).T
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(document),
            "start": start,
            "length": length,
            "token_ids": to_binary_array(ids, counts_to_offsets(length)),
            "doc_tokens": doc_tokens[document],
            "sequence_id": (pool["pool"][0].as_py() << 32) + sequence,
            "offset": offset,
        }
    )
