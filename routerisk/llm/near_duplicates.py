"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each document gets a few small collections of minhashes, and every pair of collections is the key of one hash table:
by default 72 minhashes produce 276 tables, for which standard banding would need 1,656. The false negative probability
is 4e-5 for a pair at the threshold and 1e-6 at similarity 0.8. Candidate pairs are verified on the full shingle sets.

Buckets are never capped and their pairs are never enumerated. Exact duplicates are reduced to one representative. Each
document is then compared with two pivots from its buckets, which resolves large near-duplicate clusters in linear time.
In buckets that still span components, documents that share too few shingles with other components are pruned, which
handles widely quoted passages. Only the remaining documents are compared tile by tile.

Frequent hashes are partially aggregated within tasks first. The aggregates are staged before being joined back, because
adaptive query execution splits skewed join keys only when both sides of the join come directly from a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routerisk.functions.expressions import explode_rows, aliased_exprs
from routerisk.llm.linkage import (
    map_to_components,
    find_connected_components,
    verified_links,
)
from routerisk.llm.words import (
    LOWER_CASE,
    TokenizedTexts,
    to_list_array,
    counts_to_offsets,
    combine_hashes,
    mix64,
    concat_ranges,
    sum_segments,
    sort_segments,
)
from routerisk.llm.workers import apply_text_udf, to_struct_array
from routerisk.operators.lookup import attach, filter_by_keys
from routerisk.operators.staging import stage, stage_with
from routerisk.sources.folders import Folder

_SKETCH_DDL = (
    "struct<n_shingles: long, digest_a: long, digest_b: long, collections: array<long>>"
)
_DIGEST_COLUMNS = ["digest_a", "digest_b"]


@dataclass(frozen=True)
class MinHashSettings:
    """Documents match if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent`.

    The last three settings limit the data per task and control pivot retries; they do not affect the results.
    """

    shingle_words: int = 5
    percent: int = 75
    n_collections: int = 24
    collection_size: int = 3
    seed: int = 42
    block_shingles: int = 120_000
    task_links: int = 1_000_000
    few_probes: int = 2_000


def near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return `n_shingles`, `component_id` (the smallest id in the component) and a `kept` flag for each `doc_id`.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with too few words forms one shingle; a null or
    blank text has none and never matches. Texts are not truncated. Rows with the same id are deduplicated to the text
    with the lowest hash. Rows with a null id are dropped, and other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "text", "xxhash64(text) AS version"
    )
    with Folder.temporary(spark) as folder:
        sketches = stage(
            texts.withColumn(
                "sketch",
                apply_text_udf(
                    spark, lambda batch: _compute_sketches(batch, settings), _SKETCH_DDL
                ),
            )
            .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
            .agg(
                *aliased_exprs(version="min(version)", sketch="min_by(sketch, version)")
            )
            .select("doc_id", "version", "sketch.*"),
            folder,
        )
        digest_groups = (
            sketches.filter("n_shingles > 0")
            .groupBy(_DIGEST_COLUMNS)
            .agg(*aliased_exprs(original="min(doc_id)", n="count(*)"))
        )
        assignments = attach(
            sketches, digest_groups.filter("n > 1").drop("n"), _DIGEST_COLUMNS
        )
        assignments = assignments.withColumn(
            "component", F.coalesce("original", "doc_id")
        )

        colliding_docs = stage(
            _filter_shared_collections(
                assignments.filter("component = doc_id"), folder
            ),
            folder,
        )
        shingles = apply_text_udf(
            spark, lambda batch: _compute_shingle_lists(batch, settings), "array<long>"
        )
        shingle_sets = filter_by_keys(
            texts, colliding_docs.select("doc_id", "version")
        ).select("doc_id", shingles.alias("shingles"))
        candidates = (
            colliding_docs.join(shingle_sets, "doc_id")
            .dropDuplicates(["doc_id"])
            .withColumn("component", F.col("doc_id"))
        )
        for component_mapping in _iter_component_merges(candidates, settings, folder):
            assignments = map_to_components(assignments, "component", component_mapping)
        return stage(
            assignments.selectExpr(
                "doc_id",
                "n_shingles",
                "component component_id",
                "doc_id = component AS kept",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one row per near-duplicate cluster, preserving all columns. Rows with a null id are always kept."""
    kept_ids = near_duplicates(documents, settings).filter("kept").select("doc_id")
    rows = documents.selectExpr(
        "doc_id", "xxhash64(text) AS version", "struct(*) AS row"
    ).join(kept_ids, "doc_id")
    ranked = rows.selectExpr(
        "row", "row_number() OVER (PARTITION BY doc_id ORDER BY version) AS place"
    )
    return (
        ranked.filter("place = 1")
        .select("row.*")
        .union(documents.filter("doc_id IS NULL"))
    )


def compute_shingle_sets(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with per-text offsets."""
    tokens = TokenizedTexts.of(texts, LOWER_CASE)
    shingles, offsets = tokens.ngrams(n_words)
    is_short = (tokens.counts > 0) & (tokens.counts < n_words)
    counts = tokens.counts[is_short]
    hashes_and_positions = [
        tokens.hashes[concat_ranges(tokens.bounds[:-1][is_short], counts)],
        concat_ranges(0 * counts, counts).view(np.uint64),
    ]
    shingles = np.insert(
        shingles,
        offsets[:-1][is_short],
        sum_segments(combine_hashes(hashes_and_positions), counts_to_offsets(counts)),
    )
    offsets = offsets + counts_to_offsets(is_short)
    is_first = sort_segments(shingles, offsets)
    return shingles[is_first], counts_to_offsets(
        sum_segments(is_first, offsets, np.int64)
    )


def _compute_shingle_lists(texts: pa.Array, settings: MinHashSettings) -> pa.Array:
    shingles, offsets = compute_shingle_sets(texts, settings.shingle_words)
    return to_list_array(shingles.view(np.int64), offsets)


def _compute_sketches(texts: pa.Array, settings: MinHashSettings) -> pa.Array:
    shingles, offsets = compute_shingle_sets(texts, settings.shingle_words)
    sizes = np.diff(offsets)
    starts = offsets[:-1][sizes > 0]
    hashes = shingles.astype(np.uint32)
    shape = (settings.n_collections, settings.collection_size)
    # Shingle hashes are random already, so multiplying by an odd number is a good enough permutation.
    multipliers = (
        np.random.default_rng(settings.seed).integers(
            1 << 32, size=shape, dtype=np.uint32
        )
        | 1
    )
    collections = [
        combine_hashes(np.minimum.reduceat(hashes * factor, starts) for factor in row)
        for row in multipliers
    ]
    return to_struct_array(
        n_shingles=sizes,
        digest_a=sum_segments(shingles, offsets).view(np.int64),
        digest_b=sum_segments(mix64(shingles), offsets).view(np.int64),
        collections=to_list_array(
            np.column_stack(collections).ravel().view(np.int64),
            shape[0] * counts_to_offsets(sizes > 0),
        ),
    )


def _filter_shared_collections(sketches: DataFrame, folder: Folder) -> DataFrame:
    """Keep only collections that occur more than once, since a bucket key can collide only if both its halves do."""
    doc_collections = sketches.selectExpr(
        "doc_id", "version", "n_shingles", "explode(collections) AS collection"
    )
    shared_collections = stage(
        doc_collections.groupBy("collection")
        .count()
        .filter("count > 1")
        .select("collection"),
        folder,
    )
    return (
        doc_collections.join(shared_collections, "collection", "left_semi")
        .groupBy("doc_id", "version", "n_shingles")
        .agg(*aliased_exprs(collections="sort_array(collect_list(collection))"))
        .filter("size(collections) > 1")
    )


def _assign_lsh_buckets(candidates: DataFrame) -> DataFrame:
    """Return one row per document and LSH table, with the document's `bucket`."""
    doc_columns = ["doc_id", "n_shingles", "component"]
    return (
        candidates.selectExpr(
            *doc_columns, "collections", "posexplode(collections) AS (place, half)"
        )
        .selectExpr(
            *doc_columns, "half", "explode(slice(collections, 1, place)) AS other_half"
        )
        .selectExpr(*doc_columns, "xxhash64(half, other_half) AS bucket")
    )


def _find_unresolved_buckets(candidates: DataFrame, folder: Folder) -> DataFrame:
    """Return the rows of buckets that span multiple components, with each bucket's `lowest` component id."""
    members = _assign_lsh_buckets(candidates)
    component_ranges = members.groupBy("bucket").agg(
        *aliased_exprs(lowest="min(component)", highest="max(component)")
    )
    return members.join(
        stage(component_ranges.filter("lowest < highest").drop("highest"), folder),
        "bucket",
    )


def _iter_component_merges(
    candidates: DataFrame, settings: MinHashSettings, folder: Folder
) -> Iterator[DataFrame]:
    """Yield successive component mappings until no bucket contains an unmerged near-duplicate pair."""

    def find_verified_components(
        members: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        links = verified_links(
            members, shingle_sets, settings.percent, settings.block_shingles, folder
        )
        return find_connected_components(links, settings.task_links, folder)

    candidates = stage(candidates, folder)
    prev_n_probes = math.inf
    for attempt in count():
        component_mapping = find_verified_components(
            _build_pivot_groups(candidates, attempt, folder), candidates
        )
        yield component_mapping
        unresolved_docs = _find_unresolved_documents(
            map_to_components(candidates, "component", component_mapping),
            settings.percent,
            folder,
        )
        candidates, candidate_stats = stage_with(unresolved_docs, folder, n="count(*)")
        if not candidate_stats["n"]:
            return
        members = stage(_build_connected_groups(candidates, settings, folder), folder)
        n_probes = (
            members.filter("probe")
            .groupBy("cohort")
            .count()
            .agg(F.max("count"))
            .first()[0]
            or 0
        )
        if n_probes <= settings.few_probes or n_probes > 0.75 * prev_n_probes:
            yield find_verified_components(members, candidates)
            return
        prev_n_probes = n_probes


def _build_pivot_groups(
    candidates: DataFrame, attempt: int, folder: Folder
) -> DataFrame:
    """Build cohorts of one pivot (the probe) and the documents from other components that most often share its bucket.

    Each bucket has two pivots: a random member, which is representative of a near-duplicate cluster, and the shortest
    member, which is the most similar to all others when they share one passage.
    """
    members = _assign_lsh_buckets(candidates)
    random_key = f"xxhash64({attempt}, doc_id)"
    sort_keys = {
        "typical": random_key,
        "shortest": f"shiftleft(n_shingles, 32) + shiftrightunsigned({random_key}, 32)",
    }
    pivot_aggs = {
        f"{kind}_{column}": f"min_by({column}, {sort_key})"
        for kind, sort_key in sort_keys.items()
        for column in ("doc_id", "component")
    }
    pivots = stage(
        members.groupBy("bucket")
        .agg(*aliased_exprs(n="count(*)", **pivot_aggs))
        .filter("n > 1")
        .drop("n"),
        folder,
    )
    exploded_pivots = explode_rows(
        {"kind": f"'{kind}'", "cohort": f"{kind}_doc_id", "owner": f"{kind}_component"}
        for kind in sort_keys
    )
    selected_pivots = (
        members.join(pivots, "bucket")
        .select("doc_id", "component", exploded_pivots)
        .filter("owner <> component")
        .groupBy("doc_id", "kind")
        .agg(*aliased_exprs(cohort="mode(cohort, true)"))
    )
    return selected_pivots.selectExpr(
        "cohort", "stack(2, doc_id, false, cohort, true) AS (doc_id, probe)"
    ).distinct()


def _find_unresolved_documents(
    candidates: DataFrame, percent: int, folder: Folder
) -> DataFrame:
    """Return documents that could still match another component, keeping only shingles shared across components."""
    unresolved_docs = filter_by_keys(
        candidates, _find_unresolved_buckets(candidates, folder).select("doc_id")
    )
    doc_shingles = unresolved_docs.selectExpr(
        "doc_id", "component", "explode(shingles) AS shingle"
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        *aliased_exprs(shared="min(component) < max(component)")
    )
    shared_shingles = stage(shingle_flags.filter("shared"), folder)
    shingle_sets = (
        doc_shingles.join(shared_shingles, "shingle", "left_semi")
        .groupBy("doc_id")
        .agg(*aliased_exprs(shingles="collect_list(shingle)"))
    )
    return (
        unresolved_docs.drop("shingles")
        .join(shingle_sets, "doc_id")
        .filter(f"100L * size(shingles) >= {percent} * n_shingles")
    )


def _build_connected_groups(
    candidates: DataFrame, settings: MinHashSettings, folder: Folder
) -> DataFrame:
    """Build cohorts of documents connected by unresolved buckets. Those outside the largest component are probes."""
    bucket_edges = (
        _find_unresolved_buckets(candidates, folder)
        .selectExpr("component AS a", "lowest AS b")
        .filter("a <> b")
        .distinct()
    )
    members = candidates.selectExpr("doc_id", "component", "component AS cohort")
    members = map_to_components(
        members,
        "cohort",
        find_connected_components(bucket_edges, settings.task_links, folder),
    )
    component_sizes = members.groupBy("cohort", "component").count()
    largest_components = (
        component_sizes.groupBy("cohort")
        .agg(*aliased_exprs(largest="max_by(component, count)", n="count(*)"))
        .filter("n > 1")
    )
    return attach(members, largest_components, ["cohort"], "inner").selectExpr(
        "cohort", "doc_id", "component <> largest AS probe"
    )
