"""Exact Jaccard comparison of shingle sets in bounded-size tiles, and connected components of the resulting graph."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routerisk.functions.expressions import aliased_exprs
from routerisk.llm.words import counts_to_offsets, sum_segments
from routerisk.llm.workers import repartition_round_robin, map_groups
from routerisk.operators.lookup import attach
from routerisk.operators.staging import stage, stage_with
from routerisk.sources.folders import Folder


def verified_links(
    members: DataFrame,
    sets: DataFrame,
    percent: int,
    block_shingles: int,
    folder: Folder,
) -> DataFrame:
    """Return edges (`a`, `b`) between the components of documents whose Jaccard similarity is at least `percent`.

    Each probe in `members` (`cohort`, `doc_id`, `probe`) is compared with every document in its cohort. Large cohorts
    are split into blocks of about `block_shingles` shingles. Each task compares a block of probes with one other block
    and returns a spanning forest instead of all pairs. `sets` provides each document's `component`, `n_shingles` and
    `shingles`; the `shingles` array may omit those that occur in no other component.
    """
    members_with_sizes = members.join(sets.select("doc_id", "n_shingles"), "doc_id")
    members, totals = stage_with(members_with_sizes, folder, n="sum(n_shingles)")
    n_blocks_sql = f"least(count_if({{0}}), ceil(sum(IF({{0}}, n_shingles, 0)) / {block_shingles}))".format
    block_counts = (
        members.groupBy("cohort")
        .agg(
            *aliased_exprs(
                size="sum(n_shingles)",
                probe_blocks=n_blocks_sql("probe"),
                other_blocks=n_blocks_sql("NOT probe"),
            )
        )
        .filter(f"size > {2 * block_shingles}")
    )
    block_assignments = attach(members, block_counts, ["cohort"]).selectExpr(
        "*",
        """coalesce(IF(probe, pmod(xxhash64(doc_id), probe_blocks),
                       probe_blocks + pmod(xxhash64(doc_id), other_blocks)), 0) AS block""",
        "explode(sequence(0L, coalesce(probe_blocks + IF(probe, other_blocks, 0) - 1, 0))) AS partner",
    )
    # Most cohorts have only a few documents, so batch them into bundles.
    n_bundles = math.ceil((totals["n"] or 1) / block_shingles)
    tiles = block_assignments.selectExpr(
        "cohort",
        "doc_id",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "probe AND block <= partner AS probe",
        f"IF(size IS NULL, pmod(xxhash64(cohort), {n_bundles}), xxhash64(cohort, low, high)) AS bundle",
    ).join(sets.select("doc_id", "component", "n_shingles", "shingles"), "doc_id")
    return map_groups(
        tiles,
        ["bundle"],
        lambda bundle: _find_bundle_edges(bundle, percent),
        "a long, b long",
    )


def find_connected_components(
    links: DataFrame, edges_per_task: int, folder: Folder
) -> DataFrame:
    """Map each `node` in `links` (`a`, `b`) to the `smallest` node in its component, omitting self-mappings.

    Edges are hashed into one partition per core, or more to keep each within about `edges_per_task`. Each node is
    merged into the lowest-ranked node it connects to in any partition, and the remaining edges are repartitioned.
    Nodes are re-ranked every two passes: a random order shortens chains, and using it twice contracts any star graph.
    """
    links, edge_stats = stage_with(links.filter("a <> b"), folder, n="count(*)")
    partition_size = max(
        min(
            edges_per_task,
            math.ceil(
                edge_stats["n"] / links.sparkSession.sparkContext.defaultParallelism
            ),
        ),
        1,
    )
    merges = []
    while edge_stats["n"]:
        ranked_edges = links.selectExpr(
            "a",
            "b",
            *(
                f"xxhash64({len(merges) // 2}, {endpoint}) AS rank_{endpoint}"
                for endpoint in "ab"
            ),
            f"int(pmod(xxhash64(a, b, {len(merges)}), {math.ceil(edge_stats['n'] / partition_size)})) AS part",
        )
        roots = map_groups(
            repartition_round_robin(ranked_edges, "part"),
            ["part"],
            _find_component_roots,
            "node long, root long, rank long",
        )
        merges.append(
            stage(
                roots.groupBy("node").agg(
                    *aliased_exprs(component="min_by(root, rank)")
                ),
                folder,
            )
        )
        if edge_stats["n"] <= partition_size:
            break
        relabelled_edges = map_to_components(
            map_to_components(links, "a", merges[-1]), "b", merges[-1]
        ).filter("a <> b")
        remaining_edges = relabelled_edges.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        links, edge_stats = stage_with(remaining_edges, folder, n="count(*)")

    if not merges:
        return links.toDF("node", "smallest")
    members = merges.pop()
    for merge in reversed(merges):
        members = merge.join(
            members.toDF("component", "merged_into"), "component", "left"
        ).selectExpr("node", "coalesce(merged_into, component) AS component")
    members = stage(members, folder)
    nodes = attach(
        members,
        members.groupBy("component").agg(*aliased_exprs(smallest="min(node)")),
        ["component"],
    )
    return stage(nodes.filter("smallest < node").select("node", "smallest"), folder)


def map_to_components(
    table: DataFrame, column: str, component_mapping: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its component id, leaving unmapped nodes unchanged."""
    joined = attach(table, component_mapping.toDF(column, "smallest"), [column])
    return joined.withColumn(column, F.coalesce("smallest", column)).drop("smallest")


def _find_bundle_edges(bundle: pa.Table, percent: int) -> pa.Table:
    tile_key = ["cohort", "low", "high"]
    bundle = bundle.sort_by([(name, "ascending") for name in tile_key])
    tile_starts = (
        np.flatnonzero(
            np.diff([bundle[name].to_numpy() for name in tile_key]).any(axis=0)
        )
        + 1
    )
    sets = bundle["shingles"].combine_chunks()
    shingles = sets.flatten().to_numpy()
    offsets = counts_to_offsets(sets.value_lengths().to_numpy())
    sizes, is_probe, old_components = (
        bundle[name].to_numpy() for name in ("n_shingles", "probe", "component")
    )
    new_components = old_components.copy()
    for start, end in pairwise([0, *tile_starts, len(bundle)]):
        tile_sets = (
            shingles[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )
        _merge_tile_components(
            *tile_sets,
            sizes[start:end],
            is_probe[start:end],
            new_components[start:end],
            percent,
        )
    a, b = np.unique(
        np.stack([old_components, new_components])[:, old_components != new_components],
        axis=1,
    )
    return pa.table({"a": a, "b": b})


def _merge_tile_components(
    shingles: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    is_probe: np.ndarray,
    components: np.ndarray,
    percent: int,
) -> None:
    """Merge each probe's component in place with those of all documents that meet the similarity threshold."""
    unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    for probe in np.flatnonzero(is_probe):
        if (components == components[probe]).all():
            break
        in_probe = np.zeros(len(unique_shingles), bool)
        in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = True
        n_shared = sum_segments(in_probe.take(shingle_ids), offsets, np.int64)
        to_merge = np.append(
            components[100 * n_shared >= percent * (sizes + sizes[probe] - n_shared)],
            components[probe],
        )
        components[np.isin(components, to_merge)] = to_merge.min()


def _find_component_roots(links: pa.Table) -> pa.Table:
    """Return each node's `root`, the node with the lowest `rank` in its component. Ranks must be unique."""
    ranks, endpoints = np.unique(
        np.stack([links["rank_a"].to_numpy(), links["rank_b"].to_numpy()]),
        return_inverse=True,
    )
    nodes = np.empty(len(ranks), np.int64)
    roots = np.arange(len(ranks))
    nodes[endpoints] = links["a"].to_numpy(), links["b"].to_numpy()
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.table({"node": nodes, "root": nodes[roots], "rank": ranks[roots]})
