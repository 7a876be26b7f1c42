"""Tests for stratified splitting and class balancing, checked against brute-force results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from routerisk.config import MODEL_FEATURES
from routerisk.ml import smote
from routerisk.ml.neighbours import NeighbourIndex
from routerisk.ml.split import allocate_quotas, stratified_split
from routerisk.plans import features, training
from routerisk.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, read_rows, write_tables


def create_labelled_df(spark, class_sizes):
    boundaries = np.cumsum(class_sizes)
    label_expr = f"int(id >= {boundaries[0]}) + int(id >= {boundaries[1]}) AS label"
    return spark.range(int(boundaries[-1])).selectExpr("id * 3 AS txn_id", label_expr)


def test_allocate_quotas_uses_largest_remainder_method():
    assert allocate_quotas(20, {0: 20, 1: 50, 2: 30}) == {0: 4, 1: 10, 2: 6}
    assert allocate_quotas(3, {0: 2, 1: 4, 2: 5}) == {0: 1, 1: 1, 2: 1}
    assert allocate_quotas(0, {}) == {}


@pytest.mark.parametrize(
    "sizes", [(0, 0, 0), (0, 1, 0), (1, 2, 3), (20, 50, 30), (7, 1_300_001, 5000)]
)
def test_stratified_split_has_exact_sizes(spark, sizes):
    split = stratified_split(create_labelled_df(spark, sizes))
    quotas = allocate_quotas(
        math.ceil(sum(sizes) / 5),
        {label: size for label, size in enumerate(sizes) if size},
    )
    assert Counter(dict(split.test.groupBy("label").count().collect())) == Counter(
        quotas
    )
    assert (split.train.count(), split.test_sizes) == (split.n_train, quotas)
    assert split.n_train + split.n_test == sum(sizes)


def test_stratified_split_is_uniform_over_ids_and_independent_of_partitioning(spark):
    examples_df = create_labelled_df(spark, (0, 10_000, 0))
    test_ids = {row.txn_id for row in stratified_split(examples_df).test.collect()}
    assert all(140 < n < 260 for n in np.histogram(list(test_ids), 10)[0])
    assert {
        row.txn_id
        for row in stratified_split(examples_df.repartition(5)).test.collect()
    } == test_ids
    assert (
        len(
            {row.txn_id for row in stratified_split(examples_df, seed=1).test.collect()}
            & test_ids
        )
        < 500
    )


@pytest.mark.parametrize("block_size", [16, 1000])
def test_neighbours_are_exact_across_blocks(spark, as_if_large, block_size):
    rng = np.random.default_rng(4)
    vectors_by_label = {
        0: np.column_stack(
            [
                rng.choice([1, 2, 3, 9, 9, 9, 40], 400),
                rng.normal(size=(400, 3)).round(1),
            ]
        ),
        1: np.vstack(
            [
                np.tile([5.0, 1, 0, 0], (150, 1)),
                [[5, 1.5, 0, 0], [500, 0, 0, 0], [4, 90, 0, 0]],
            ]
        ),
        2: np.array([[1.0, 0, 0, 0], [2, 0, 0, 0], [7, 0, 0, 0]]),
    }
    rows = [
        (label, 1000 * label + n, vector)
        for label, vectors in vectors_by_label.items()
        for n, vector in enumerate(vectors.tolist())
    ]
    points_df = create_local_dataframe(
        spark, rows, {"label": "int", "id": "bigint", "vector": "array<double>"}
    )
    index = NeighbourIndex(
        points_df,
        {label: len(vectors) for label, vectors in vectors_by_label.items()},
        (0, 1),
        block_size,
    )
    neighbours_by_id = defaultdict(dict)
    for row in index.search(
        points_df.selectExpr("label", "id % 1000 AS place"), k=5
    ).collect():
        neighbours_by_id[row.id][row.rank] = row.neighbour_id
    for label, point_id, vector in rows:
        distances = np.linalg.norm(vectors_by_label[label] - vector, axis=1)
        neighbours = [
            neighbours_by_id[point_id][rank]
            for rank in range(len(neighbours_by_id[point_id]))
        ]
        assert len({point_id, *neighbours}) == len(neighbours) + 1
        assert [
            distances[neighbour_id - 1000 * label] for neighbour_id in neighbours
        ] == pytest.approx(np.sort(distances)[1:6])


@pytest.fixture
def passes(monkeypatch):
    """Record the number of queries and points shuffled in each neighbour search pass."""
    original_search_blocks = NeighbourIndex._search_blocks
    pass_sizes = []

    def spy_search_blocks(index, queries, points, k):
        pass_sizes.append((queries.count(), points.count()))
        return original_search_blocks(index, queries, points, k)

    monkeypatch.setattr(NeighbourIndex, "_search_blocks", spy_search_blocks)
    return pass_sizes


def test_grid_separates_equal_volume_cells_and_ring_passes_shuffle_only_visited_blocks(
    spark, passes
):
    vector_expr = "array(64D, pmod(xxhash64(id), 1000) / 4000, id % 10 / 10, (id DIV 10) % 10 / 10) AS vector"
    points_df = spark.range(6400).selectExpr("0 AS label", "id", vector_expr)
    index = NeighbourIndex(
        points_df, {0: 6400}, (0, 1), block_size=32, grid={2: 0.093, 3: 0.093}
    )
    neighbours = (
        index.search(spark.range(320).selectExpr("0 AS label", "id AS place"), k=3)
        .where("rank = 2")
        .collect()
    )
    vectors = np.array([row.vector for row in points_df.collect()])
    for row in neighbours:
        distances = np.linalg.norm(vectors - row.vector, axis=1)
        assert distances[row.neighbour_id] == pytest.approx(np.sort(distances)[3])
    assert (
        len(neighbours) == 320
        and sum(n_queries for n_queries, _ in passes[1:]) < 320 / 4
    )
    assert all(n_points <= 320 + 32 for _, n_points in passes[1:])


def test_queries_near_grid_boundary_do_not_scan_entire_cell(spark, monkeypatch):
    search_radii = []
    original_next_ring = NeighbourIndex._next_ring

    def spy_next_ring(index, searched, **kwargs):
        search_radii.append(kwargs["reach"])
        return original_next_ring(index, searched, **kwargs)

    monkeypatch.setattr(NeighbourIndex, "_next_ring", spy_next_ring)
    points_df = spark.range(3200).selectExpr(
        "0 AS label", "id", "array(1.4999D, id / 1024) AS vector"
    )
    neighbours_df = NeighbourIndex(points_df, {0: 3200}, (0, 1), 32).search(
        points_df.selectExpr("label", "id AS place"), k=2
    )
    assert {
        row.neighbour_id - row.id
        for row in neighbours_df.collect()
        if 0 < row.id < 3199
    } == {-1, 1}
    assert search_radii == [1]


def test_queries_with_rare_feature_value_do_not_scan_every_block(spark, passes):
    points_df = spark.range(6400).selectExpr(
        "0 AS label", "id", "array(1D, id / 6400, IF(id % 32 = 0, 9, 0)) AS vector"
    )
    rare_queries_df = points_df.where("id % 32 = 0").selectExpr("label", "id AS place")
    neighbours = (
        NeighbourIndex(points_df, {0: 6400}, (0, 1), block_size=32)
        .search(rare_queries_df, k=2)
        .collect()
    )
    assert {row.neighbour_id - row.id for row in neighbours if 0 < row.id < 6368} == {
        -32,
        32,
    }
    assert sum(n_queries for n_queries, _ in passes) < 200 * 15


@pytest.mark.parametrize("data", ["month_dir", "unruly_dir"])
def test_smote_interpolates_between_base_and_one_of_five_nearest_neighbours(
    spark, request, folder, data
):
    data_dir = request.getfixturevalue(data)
    oversampled_df = training.smote_oversample(spark, data_dir, folder.path)
    originals_df = oversampled_df.where("copy_no = 0").select(
        "txn_id", *MODEL_FEATURES, "label"
    )
    assert_same_rows(originals_df, features.model_input(spark, data_dir))

    rows = oversampled_df.toPandas()
    columns = list(MODEL_FEATURES)
    train = rows[rows.origin == "train"].set_index("txn_id")
    synthetic = rows[rows.origin == "synthetic"]
    majority_size = train.label.value_counts().max()
    assert set(rows[rows.origin != "test"].label.value_counts()) == {majority_size}
    assert {
        entry["n"] for entry in folder.read_json("class_balance.json")["after"].values()
    } == {majority_size}
    assert all(
        sorted(copies) == list(range(1, len(copies) + 1))
        for _, copies in synthetic.groupby("txn_id").copy_no
    )
    assert abs(synthetic.gap.mean() - 0.5) < 1.5 / math.sqrt(len(synthetic))

    bases = train.loc[synthetic.txn_id]
    neighbours = train.loc[synthetic.neighbour_txn_id]
    assert list(bases.label) == list(neighbours.label) == list(synthetic.label)
    assert (bases.index != neighbours.index).all()
    starts = bases[columns].to_numpy()
    ends = neighbours[columns].to_numpy()
    assert np.allclose(
        synthetic[columns],
        starts + synthetic[["gap"]].to_numpy() * (ends - starts),
        rtol=0,
        atol=1e-9,
    )
    vectors_by_label = {
        label: group[columns].to_numpy() for label, group in train.groupby("label")
    }
    for label, start, end in zip(synthetic.label, starts, ends):
        assert (
            np.linalg.norm(end - start)
            <= np.partition(np.linalg.norm(vectors_by_label[label] - start, axis=1), 5)[
                5
            ]
            + 1e-9
        )


def test_oversampling_is_independent_of_row_order(spark, tiny_dir, tmp_path):
    reversed_tables = {
        name: read_rows(tiny_dir, name)[::-1] for name in ("routed_payments", "routes")
    }
    actual_df = training.smote_oversample(
        spark, write_tables(tmp_path, **reversed_tables)
    )
    assert_same_rows(actual_df, training.smote_oversample(spark, tiny_dir), tolerance=0)


def test_oversampling_duplicates_singleton_class_and_skips_empty_class(spark):
    train_df = create_labelled_df(spark, (1, 2500, 0)).selectExpr(
        "*", *(f"double(txn_id + 1) AS {name}" for name in MODEL_FEATURES)
    )
    synthetic_rows = (
        smote.oversample(train_df, {0: 1, 1: 2500, 2: 0}).where("copy_no > 0").collect()
    )
    assert sorted(row.copy_no for row in synthetic_rows) == list(range(1, 2500))
    assert {
        (row.txn_id, row.label, row.neighbour_id, row.log_amount)
        for row in synthetic_rows
    } == {(0, 0, 0, 1.0)}
