"""Exact top-k inner-product search using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

The dimensions are split into m ranges, each of which produces a list of partial scores per query.

1. Compute and collect full scores for the top entries of each list. Their k-th best score is a safe cutoff, even
   though partial scores can be negative.
2. Broadcast the cutoff. A row can only reach it if one of its partial scores is at least cutoff / m, so only those
   entries become candidates. Prune rows whose upper bound is still below the cutoff.
3. Compute exact scores for the remaining rows.

All of a row's partial scores are computed in the same task, so pruning and scoring are partition-local, and each
task emits at most k rows per query in either pass.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routerisk.functions.expressions import aliased_exprs
from routerisk.llm.workers import ship_library
from routerisk.operators.staging import stage, stage_with
from routerisk.sources.folders import Folder

_LOWEST, _HIGHEST = -(2**63) + 1, 2**63 - 1

# Maximum number of matrix cells that a task processes at once.
_MAX_CELLS_PER_STEP = 1 << 20

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SearchSettings:
    """Settings for finding `k` results per query from `n_lists` partial score lists.

    Phase 1 reads `head_factor` * k entries per list, split across tasks, with each task reading between k and 2k.
    Queries are broadcast in blocks of about `block_components` vector components. Only `k` affects the result.
    """

    k: int = 10
    n_lists: int = 2
    head_factor: int = 8
    block_components: int = 1 << 19


def quantise_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and the integer `vector` floor(scale * x) for each `embedding` with only finite components."""
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    )
    vector_expr = f"transform(embedding, x -> floor(greatest(least({scale} * double(x), 9.2e18), -9.2e18))) AS vector"
    return embeddings.filter(is_finite).selectExpr("vec_id", vector_expr)


def top_k(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's k highest inner products.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Self-matches are excluded, and
    ties go to the smaller ID. Rows with a null ID, vector or component are dropped, and duplicate IDs keep the
    smallest vector. Shorter vectors are zero-padded. Scores are exact within 64 bits and saturate on overflow.
    A query with fewer than k candidates returns all of them, and an empty input yields no rows.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    # Among identical vectors, only the k smallest IDs can be returned. Keep one extra in case of a self-match.
    pruned_vectors = _top_n_per_group(
        _clean_vectors(vectors), "vector", "vec_id", settings.k + 1
    ).drop("rank")
    results_folder = Folder.scratch(spark)
    with Folder.temporary(spark) as folder:
        candidates = stage(pruned_vectors, folder)
        queries, query_stats = stage_with(
            _clean_vectors(queries), folder, n="count(*)", width="max(size(vector))"
        )
        n_dims = query_stats["width"] or 1
        n_blocks = max(
            math.ceil(query_stats["n"] * max(n_dims, 64) / settings.block_components), 1
        )
        blocks = (
            queries.filter(f"pmod(xxhash64(vec_id), {n_blocks}) = {block}")
            for block in range(n_blocks)
        )
        results = [
            stage(
                _search(candidates, block.toArrow(), n_dims, settings), results_folder
            )
            for block in blocks
        ]
    return reduce(DataFrame.union, results)


class _TopKAccumulator:
    """Track each query's top `depth` entries that meet its minimum score. The minimums rise as entries are added.

    Each entry is a matrix column holding the query's index in its block, a row ID, a score and any extra fields.
    """

    def __init__(self, min_scores: np.ndarray, depth: int, n_fields: int = 3):
        self.floors = min_scores.copy()
        self._depth = depth
        self._held = [np.empty((n_fields, 0), np.int64)]
        self._n_unsorted = 0

    def add(
        self,
        query_idx: np.ndarray,
        row_ids: np.ndarray,
        scores: np.ndarray,
        *extra_fields: np.ndarray,
    ) -> None:
        self._held.append(
            np.stack([query_idx, row_ids, scores, *extra_fields])[
                :, scores >= self.floors[query_idx]
            ]
        )
        self._n_unsorted += self._held[-1].shape[1]
        # Compaction sorts the whole buffer, so defer it until the new entries alone would fill the accumulator.
        if self._n_unsorted >= self._depth * len(self.floors):
            self.settle()

    def settle(self) -> np.ndarray:
        """Deduplicate the buffer, compact it to each query's top entries and return them."""
        entries = np.hstack(self._held)
        entries = entries[:, np.lexsort((entries[1], -entries[2], entries[0]))]
        entries = entries[:, np.diff(entries[:2], prepend=-1).any(axis=0)]
        rank = np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0])
        is_cutoff = rank == self._depth - 1
        self.floors[entries[0, is_cutoff]] = entries[2, is_cutoff]
        self._held, self._n_unsorted = [entries[:, rank < self._depth]], 0
        return self._held[0]


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries sorted by ID, with the per-partition logic for each search phase."""

    ids: np.ndarray
    vectors: np.ndarray
    settings: SearchSettings

    def heads(self, batches: Batches, depth: int) -> Batches:
        """Phase 1: take the partition's top `depth` entries per list and yield each query's top k by full score."""
        initial_min_scores = np.full(len(self.ids), _LOWEST)
        accumulators = [
            _TopKAccumulator(initial_min_scores, depth, n_fields=4)
            for _ in range(self.settings.n_lists)
        ]
        for step, (row_ids, scores) in enumerate(self._partial_scores(batches)):
            for acc, partial in zip(accumulators, scores):
                min_scores = acc.floors
                if step == 0 and len(row_ids) > depth:
                    min_scores = np.partition(partial, -depth - 1, axis=0)[-depth - 1]
                row_idx, query_idx = self._pairs(
                    _meets_threshold(partial, min_scores), row_ids
                )
                acc.add(
                    query_idx,
                    row_ids[row_idx],
                    _clip_scores(partial[row_idx, query_idx]),
                    self.resolve(scores, row_idx, query_idx),
                )
        best = _TopKAccumulator(initial_min_scores, self.settings.k)
        for acc in accumulators:
            query_idx, row_ids, _, full_scores = acc.settle()
            best.add(query_idx, row_ids, full_scores)
        yield self._entries(*best.settle())

    def above(
        self,
        batches: Batches,
        kth_ids: np.ndarray,
        cutoffs: np.ndarray,
        thresholds: np.ndarray,
    ) -> Batches:
        """Phases 2 and 3: yield each query's top k among the partition's rows that meet its cutoff."""
        best = _TopKAccumulator(cutoffs, self.settings.k)
        for row_ids, scores in self._partial_scores(batches):
            row_idx, query_idx = self._pairs(
                _meets_threshold(scores, thresholds).any(axis=0), row_ids
            )
            bounds = _clip_scores(
                np.maximum(
                    scores[:, row_idx, query_idx], thresholds[query_idx] - 1
                ).sum(axis=0)
            )
            # Ties go to the smaller ID, so a row with a larger ID than the k-th result needs a strictly higher score.
            keep = np.where(
                row_ids[row_idx] <= kth_ids[query_idx],
                bounds >= cutoffs[query_idx],
                bounds > cutoffs[query_idx],
            )
            row_idx = row_idx[keep]
            query_idx = query_idx[keep]
            best.add(
                query_idx, row_ids[row_idx], self.resolve(scores, row_idx, query_idx)
            )
        yield self._entries(*best.settle())

    @staticmethod
    def resolve(
        scores: np.ndarray, row_idx: np.ndarray, query_idx: np.ndarray
    ) -> np.ndarray:
        """Sum the partial scores across all lists to get exact scores for the given (row, query) pairs."""
        return _clip_scores(scores[:, row_idx, query_idx].sum(axis=0))

    def _partial_scores(
        self, batches: Batches
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row IDs and partial scores indexed by (list, row, query), one chunk of rows at a time."""
        (n_queries, n_dims), n_lists = self.vectors.shape, self.settings.n_lists
        max_query_norm = _max_norm(self.vectors)
        cast_queries = cache(self.vectors.astype)
        for batch in batches:
            for start in range(
                0,
                len(batch),
                step := max(_MAX_CELLS_PER_STEP // max(n_lists * n_queries, n_dims), 1),
            ):
                rows = batch[start : start + step]
                matrix = _to_matrix(rows["vector"], n_dims)
                dtype = _select_exact_dtype(max_query_norm * _max_norm(matrix))
                yield rows["vec_id"].to_numpy(), _partial_inner_products(
                    matrix.astype(dtype), cast_queries(dtype), n_lists
                )

    def _pairs(
        self, mask: np.ndarray, row_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and query indices where `mask` is true, excluding self-matches."""
        row_idx, query_idx = np.divmod(np.flatnonzero(mask), len(self.ids))
        not_self_match = row_ids[row_idx] != self.ids[query_idx]
        return row_idx[not_self_match], query_idx[not_self_match]

    def _entries(
        self, query_idx: np.ndarray, row_ids: np.ndarray, scores: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"query_id": self.ids[query_idx], "vec_id": row_ids, "score": scores}
        )


def _search(
    candidates: DataFrame, queries: pa.Table, n_dims: int, settings: SearchSettings
) -> DataFrame:
    spark, k = candidates.sparkSession, settings.k
    queries = queries.sort_by("vec_id")
    ids = queries["vec_id"].to_numpy()
    block = spark.sparkContext.broadcast(
        _QueryBlock(
            ids, _to_matrix(queries["vector"].combine_chunks(), n_dims), settings
        )
    )

    def run_pass(score_partition: Callable[[Batches], Batches]) -> DataFrame:
        scored = candidates.mapInArrow(
            score_partition, "query_id long, vec_id long, score long"
        )
        return _top_n_per_group(scored, "query_id", "score DESC, vec_id", k).select(
            "query_id", "rank", "vec_id", "score"
        )

    # Any candidate set gives a safe cutoff, and a list's top entries are spread across all partitions.
    entries_per_partition = math.ceil(
        k * settings.head_factor / max(candidates.rdd.getNumPartitions(), 1)
    )
    depth = min(max(entries_per_partition, k), 2 * k)
    initial_top_k = run_pass(lambda batches: block.value.heads(batches, depth))
    kth_results = (
        initial_top_k.filter(f"rank = {k}")
        .select("query_id", "vec_id", "score")
        .toArrow()
    )

    # A query with fewer than k candidates has no cutoff.
    kth_ids, kth_scores, thresholds = (
        np.full(len(ids), bound) for bound in (_HIGHEST, _LOWEST, _LOWEST)
    )
    query_idx = np.searchsorted(ids, kth_results["query_id"].to_numpy())
    kth_ids[query_idx], kth_scores[query_idx] = (
        kth_results["vec_id"].to_numpy(),
        kth_results["score"].to_numpy(),
    )
    thresholds[query_idx] = -(-kth_scores[query_idx] // settings.n_lists)
    cutoffs = spark.sparkContext.broadcast((kth_ids, kth_scores, thresholds))
    return run_pass(lambda batches: block.value.above(batches, *cutoffs.value))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    non_null = typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return non_null.groupBy("vec_id").agg(*aliased_exprs(vector="min(vector)"))


def _top_n_per_group(
    table: DataFrame, partition_by: str, order_by: str, limit: int
) -> DataFrame:
    """Return the top `limit` rows per group. Spark applies the limit both before and after the shuffle."""
    rank_expr = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS rank"
    )
    return table.selectExpr("*", rank_expr).filter(f"rank <= {limit}")


def _to_matrix(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=n_dims)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :n_dims]


def _partial_inner_products(
    left: np.ndarray, right: np.ndarray, n_parts: int
) -> np.ndarray:
    """Compute pairwise inner products between the rows of two matrices for each of `n_parts` dimension ranges."""
    products = np.empty((n_parts, len(left), len(right)), left.dtype)
    for out, left_part, right_part in zip(
        products, np.array_split(left, n_parts, 1), np.array_split(right, n_parts, 1)
    ):
        np.matmul(left_part, right_part.T, out=out)
    return products


def _max_norm(matrix: np.ndarray) -> float:
    return np.linalg.norm(matrix, axis=1).max(initial=0)


def _select_exact_dtype(norm_product: float) -> type:
    """Return the cheapest dtype that gives exact inner products of integer vectors, given the product of their norms.

    No partial sum exceeds `norm_product` (Cauchy-Schwarz). One bit of headroom covers rounding error in that bound.
    """
    return (
        np.float32
        if norm_product < 2**23
        else np.float64 if norm_product < 2**52 else object
    )


def _meets_threshold(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return a mask of scores that meet their query's threshold. Scores saturate, so all of them meet `_LOWEST`."""
    return (scores >= thresholds.astype(scores.dtype)) | (thresholds == _LOWEST)


def _clip_scores(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, _LOWEST, _HIGHEST).astype(np.int64)
