import math
import random
import re

import pytest

from routerisk.llm import queries, queries_sql
from routerisk.llm.top_k import SearchSettings, quantise_embeddings, top_k
from routerisk.operators.staging import stage
from tests.llm.support import assert_matches_sql, make_dataframe
from tests.support import assert_same_rows


def brute_force_top_k(rows, query_ids, k):
    valid_rows = [
        (i, v)
        for i, v in rows
        if None not in (i, v) and all(x is not None and math.isfinite(x) for x in v)
    ]
    vectors = {i: [math.floor(1024 * x) for x in v] for i, v in valid_rows}
    for query_id in query_ids & vectors.keys():
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], v)), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        )


def search(spark, rows, query_ids, settings):
    vectors_df = quantise_embeddings(make_dataframe(spark, "embeddings", rows))
    return top_k(
        vectors_df, vectors_df.filter(vectors_df.vec_id.isin(list(query_ids))), settings
    )


@pytest.fixture
def staged_plans(spark, monkeypatch, capsys) -> list[str]:
    """Capture the physical plans staged by a small search: candidates first, then results."""
    plans = []

    def explain_and_stage(df, folder):
        capsys.readouterr()
        df.explain()
        plans.append(capsys.readouterr().out)
        return stage(df, folder)

    monkeypatch.setattr("routerisk.llm.top_k.stage", explain_and_stage)
    vectors_df = quantise_embeddings(
        stage(make_dataframe(spark, "embeddings", [(0, [1.0, -1.0]), (1, [0.5, 1.0])]))
    )
    top_k(vectors_df, vectors_df)
    return plans


def test_nearest_embeddings_matches_sql(spark, month_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, month_dir),
        month_dir,
        queries_sql.NEAREST_EMBEDDINGS,
    )


@pytest.mark.parametrize(
    "settings",
    [SearchSettings(), SearchSettings(3, 4, head_factor=1, block_components=640)],
)
def test_edge_cases_ties_and_duplicates_match_brute_force(spark, as_if_large, settings):
    rng = random.Random(5)
    rows = [(i, [rng.randint(-8, 8) / 8 for _ in range(7)]) for i in range(300)]
    rows += [(i, [1.0] * 7) for i in range(300, 450)] + [rows[3], (None, [9.0] * 7)]
    edge_cases = [
        [0.0] * 7,
        [],
        [-0.0001],
        [0.5] * 9,
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [2.0**20] * 2,
        [2.0**20, 1],
    ]
    rows += list(enumerate(edge_cases, -len(edge_cases)))
    query_ids = {*range(-len(edge_cases), 4), 300, 305, 449}
    assert_same_rows(
        search(spark, rows, query_ids, settings),
        brute_force_top_k(rows, query_ids, settings.k),
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(0, [1.0, -1.0]), (1, [-1.0, 1.0]), (2, [-0.5, 0.0])]
    assert_same_rows(
        search(spark, rows, {0}, SearchSettings()),
        [(0, 1, 2, -(2**19)), (0, 2, 1, -(2**21))],
    )


def test_scoring_avoids_joins_and_hash_partitions_only_by_query_id(staged_plans):
    assert "Join" not in staged_plans[-1]
    assert re.findall(r"Exchange hashpartitioning\((\w+)", staged_plans[-1]) == [
        "query_id"
    ]


@pytest.mark.parametrize("size", [2**10, 2**12, 2**27, 2**31])
def test_close_scores_are_exact_and_saturate_at_int64_max(spark, size):
    rng = random.Random(size)
    rows = [(i, [size + rng.randint(-2, 2) for _ in range(4)]) for i in range(60)]
    vectors_df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    expected = []
    for query_id, query_vector in rows[:3]:
        scores = [
            (-min(math.sumprod(query_vector, vector), 2**63 - 1), i)
            for i, vector in rows
            if i != query_id
        ]
        expected += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:10], 1)
        ]
    assert_same_rows(top_k(vectors_df, vectors_df.filter("vec_id < 3")), expected)


def test_ignores_nulls_and_keeps_smallest_valid_vector_per_id(spark):
    rows = [
        (0, [1, 1]),
        (1, [3, 0]),
        (1, [2, 5]),
        (1, [None, 9]),
        (1, None),
        (2, [4, None]),
        (3, None),
        (4, []),
    ]
    vectors_df = spark.createDataFrame(
        [*rows, (None, [9, 9])], "vec_id long, vector array<long>"
    )
    expected = [
        (0, 1, 1, 7),
        (0, 2, 4, 0),
        (1, 1, 0, 7),
        (1, 2, 4, 0),
        (4, 1, 0, 0),
        (4, 2, 1, 0),
    ]
    assert_same_rows(top_k(vectors_df, vectors_df), expected)


def test_empty_candidates_or_queries_return_no_rows(spark):
    vectors_df = stage(
        quantise_embeddings(
            make_dataframe(spark, "embeddings", [(0, [1.0]), (1, [0.5])])
        )
    )
    assert top_k(vectors_df.filter("vec_id < 0"), vectors_df).isEmpty()
    assert top_k(vectors_df, vectors_df.filter("vec_id < 0")).isEmpty()
