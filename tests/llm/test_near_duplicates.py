import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from routerisk.llm import linkage, queries, queries_sql
from routerisk.llm import near_duplicates as module
from routerisk.llm.linkage import find_connected_components
from routerisk.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicates,
)
from routerisk.operators import components
from tests.llm.support import (
    assert_matches_sql,
    create_documents_df,
    make_dataframe,
    generate_words,
)
from tests.support import assert_same_rows

SMALL_BLOCK_SETTINGS = MinHashSettings(block_shingles=600, few_probes=0)


def brute_force_clusters(texts):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    cluster_ids = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        if intersection_size and 100 * intersection_size >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size
        ):
            min_id, max_id = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def make_unique_words(prefix, n_words):
    return [f"{prefix}{i}" for i in range(n_words)]


def make_edge_case_texts():
    rng = random.Random(7)
    shared_passage = make_unique_words("p", 100)
    chain_words = make_unique_words("c", 500)
    long_words = generate_words(9, 120_000)
    texts = [chain_words[start : start + 104] for start in range(0, 390, 13)]
    texts += [
        shared_passage + make_unique_words(f"t{suffix_length}x", suffix_length)
        for suffix_length in range(8, 68)
    ]
    base_words = make_unique_words("b", 150)
    texts += [
        [f"{word}'{i}" if rng.random() < 0.025 else word for word in base_words]
        for i in range(90)
    ]
    texts += [
        make_unique_words("e", 104),
        make_unique_words("e", 79),
        make_unique_words("f", 104),
        make_unique_words("f", 78),
    ]
    texts += [
        long_words,
        long_words[:100_000],
        long_words[:80_000] + make_unique_words("g", 40_000),
    ]
    texts = [" ".join(words) for words in texts] + ["the same few words"] * 70
    texts += [
        None,
        None,
        "",
        " \n",
        "One\ttwo",
        "one  TWO",
        "two one",
        "É",
        "é",
        "a a a a a",
        "a a a a a a",
        "a a a a",
    ]
    rng.shuffle(texts)
    return texts


def test_duplicate_groups_matches_sql(spark, month_dir):
    assert_matches_sql(
        queries.duplicate_groups(spark, month_dir),
        month_dir,
        queries_sql.DUPLICATE_GROUPS,
    )


@pytest.mark.parametrize("settings", [MinHashSettings(), SMALL_BLOCK_SETTINGS])
def test_edge_case_clusters_match_brute_force(spark, settings):
    texts = make_edge_case_texts()
    assert_same_rows(
        near_duplicates(create_documents_df(spark, texts), settings),
        brute_force_clusters(texts),
    )


def test_large_candidate_groups_need_linear_number_of_comparisons(spark, monkeypatch):
    original_verified_links = module.verified_links
    comparison_counts = []

    def spy_verified_links(members_df, *args):
        cohort_sizes_df = (
            members_df.groupBy("cohort")
            .agg({"*": "count"})
            .join(members_df.filter("probe"), "cohort")
        )
        comparison_counts.extend(row[1] for row in cohort_sizes_df.collect())
        return original_verified_links(members_df, *args)

    monkeypatch.setattr(module, "verified_links", spy_verified_links)
    near_duplicate_docs = [
        [*make_unique_words("b", 100), f"own{i}"] for i in range(1000)
    ]
    shared_passage_docs = [
        make_unique_words("p", 100) + make_unique_words(f"t{i}x", 40)
        for i in range(1000)
    ]
    clusters_df = near_duplicates(
        create_documents_df(
            spark, map(" ".join, near_duplicate_docs + shared_passage_docs)
        )
    )
    assert (
        clusters_df.filter("kept").count() == 1001 and sum(comparison_counts) < 3 * 2000
    )


def test_pairs_at_similarity_threshold_share_lsh_table():
    paired_texts = [
        " ".join(make_unique_words(f"w{pair_id}x", n_words))
        for pair_id in range(3000)
        for n_words in (44, 34)
    ]
    band_hashes = (
        module._compute_sketches(pa.array(paired_texts), MinHashSettings())
        .field("collections")
        .values.to_numpy()
    )
    long_text_hashes, short_text_hashes = band_hashes.reshape(3000, 2, -1).transpose(
        1, 0, 2
    )
    assert (long_text_hashes == short_text_hashes).mean() == pytest.approx(
        0.75**3, abs=0.01
    )
    assert np.mean((long_text_hashes == short_text_hashes).sum(axis=1) >= 2) >= 0.999


@pytest.mark.parametrize("task_links", [0, 1000])
def test_connected_components_match_in_single_task_and_distributed_modes(
    spark, folder, task_links
):
    nodes = random.Random(1).sample(range(40), 40)
    edges_df = spark.createDataFrame(
        [*itertools.pairwise(nodes), (50, 51), (51, 50), (60, 60)], "a long, b long"
    )
    assert_same_rows(
        find_connected_components(edges_df, task_links, folder),
        [*((node, 0) for node in range(1, 40)), (51, 50)],
    )


def test_star_graph_converges_in_two_iterations(spark, folder, monkeypatch):
    original_stage_with = components.stage_with
    edge_counts = []

    def spy_stage_with(*args, **aggregates):
        staged_df, metrics = original_stage_with(*args, **aggregates)
        edge_counts.append(metrics["n_edges"])
        return staged_df, metrics

    monkeypatch.setattr(components, "stage_with", spy_stage_with)
    edges_df = spark.range(5000).selectExpr("id AS a", "4000L AS b")
    assert_same_rows(
        find_connected_components(edges_df, 0, folder),
        [(node, 0) for node in range(1, 5000)],
    )
    assert_same_rows(
        components.connected_components(edges_df, folder),
        [(node, 0) for node in range(5000)],
    )
    assert edge_counts == [4999, 4000, 0]


def test_small_graph_is_partitioned_across_cores(spark, folder, monkeypatch):
    original_map_groups = linkage.map_groups
    partition_counts = []

    def spy_map_groups(partitioned_df, *args):
        partition_counts.append(partitioned_df.select("part").distinct().count())
        return original_map_groups(partitioned_df, *args)

    monkeypatch.setattr(linkage, "map_groups", spy_map_groups)
    edges_df = spark.range(5000).selectExpr("id AS a", "4000L AS b")
    components_df = find_connected_components(
        edges_df, MinHashSettings().task_links, folder
    )
    assert_same_rows(components_df, [(node, 0) for node in range(1, 5000)])
    assert (
        partition_counts[0] > spark.sparkContext.defaultParallelism / 2
        and len(partition_counts) <= 2
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "A B"),
        (4, None),
        (5, None),
        (None, "a b"),
        (None, "a b"),
    ]
    deduplicated_df = drop_near_duplicates(make_dataframe(spark, "documents", rows))
    assert_same_rows(
        deduplicated_df, make_dataframe(spark, "documents", [rows[0], *rows[3:]])
    )
