"""Check spatial partitioning, nearest neighbors and density clustering against brute force, using deliberately tiny cells."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.support import (
    assert_same_rows,
    read_complete_samples,
    pairwise_distances,
    read_complete_requests,
    run_sql,
    standardize,
    make_vectors_df,
)
from tilth.operators import cells, components, density, neighbors, skew
from tilth.operators.kdtree import KdTree, ball_intersection_test
from tilth.operators.scaling import StandardizedPoints
from tilth.plans import advice, clustering, clustering_sql

grid_points_strategy = arrays(
    float, st.tuples(st.integers(1, 60), st.just(3)), elements=st.integers(-3, 3)
)


@settings(deadline=None, database=None)
@given(
    points=grid_points_strategy, queries=grid_points_strategy, radius=st.integers(0, 4)
)
def test_radius_query_returns_cell_of_every_point_in_range(points, queries, radius):
    tree = KdTree.grow(points, 4)
    query_cell_pairs = set(
        zip(
            *tree.reach(
                queries.shape,
                ball_intersection_test(queries, np.full(len(queries), radius**2)),
            )
        )
    )
    query_idx, point_idx = np.nonzero(pairwise_distances(queries, points) <= radius)
    assert set(zip(query_idx, tree.home(points)[point_idx])) <= query_cell_pairs


def test_multi_step_partitioning_balances_cells_on_skewed_data(spark, monkeypatch):
    monkeypatch.setattr(cells, "CELLS_PER_STEP", 4)
    rng = np.random.default_rng(2)
    points = rng.lognormal(sigma=3, size=(8000, 4)) * (
        rng.random((8000, 4)) < [1, 0.5, 0.1, 0.1]
    )
    tree = cells.partition_space(make_vectors_df(spark, "id", points), len(points), 250)
    cell_sizes = np.bincount(tree.home(points), minlength=tree.cells)
    assert cell_sizes.min() > 0 and cell_sizes.max() < 1.5 * 250


def test_cogroup_splits_hot_cell_queries_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_VISITORS", 50)
    tree = KdTree.single_cell()
    queries_df, points_df = (
        cells.assign_cells(make_vectors_df(spark, "id", np.ones((num_rows, 2))), tree)
        for num_rows in (1000, 3)
    )
    group_sizes = cells.cogroup_by_cell(
        queries_df,
        points_df,
        tree.cells,
        "id",
        lambda a, b: pa.table({"a": [len(a)], "b": [len(b)]}),
        "a long, b long",
    ).toPandas()
    assert (
        group_sizes.a.sum() == 1000
        and group_sizes.a.max() < 100
        and set(group_sizes.b) == {3}
    )


@pytest.mark.parametrize("cell_rows", [4, 60, 10_000])
def test_nearest_neighbors_are_exact_with_ties_duplicates_and_outliers(
    spark, monkeypatch, cell_rows
):
    monkeypatch.setattr(neighbors, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(3)
    points = rng.permutation(
        np.vstack(
            [rng.integers(0, 5, (300, 3)), np.ones((300, 3)), rng.normal(size=(400, 3))]
        )
    )
    queries = np.vstack(
        [points[:60], rng.normal(2, 2, (60, 3)), [[1e4, 0, 0], [0.5, 0.5, 0.5]]]
    )
    actual = neighbors.nearest_neighbors(
        make_vectors_df(spark, "query_id", queries),
        make_vectors_df(spark, "neighbor_id", points),
        neighbors.SearchParams(5),
    ).toPandas()
    expected = pairwise_distances(queries, points).argsort(axis=1, kind="stable")[:, :5]
    assert (
        actual.sort_values(["query_id", "place"]).neighbor_id.tolist()
        == expected.ravel().tolist()
    )


def test_nearest_neighbors_returns_all_points_when_fewer_than_k(spark):
    queries_df = make_vectors_df(spark, "query_id", [[0.0]])
    points_df = make_vectors_df(spark, "neighbor_id", [[2.0], [1.0]])
    actual_df = neighbors.nearest_neighbors(
        queries_df, points_df, neighbors.SearchParams(5)
    )
    assert sorted(actual_df.select("place", "neighbor_id", "distance").collect()) == [
        (1, 1, 1.0),
        (2, 0, 2.0),
    ]


@pytest.mark.parametrize("tables, cell_rows", [("medium", 500), ("odd", 50)])
def test_approx_nearest_neighbors_have_high_recall(
    spark, request, monkeypatch, tables, cell_rows
):
    monkeypatch.setattr(neighbors, "CELL_ROWS", cell_rows)
    data_dir = request.getfixturevalue(tables)
    samples = read_complete_samples(data_dir)
    requests = read_complete_requests(data_dir)
    actual = (
        advice.approx_nearest_samples(spark, data_dir)
        .toPandas()
        .sort_values(["request_id", "place"])
    )
    assert actual.request_id.tolist() == requests.request_id.repeat(5).tolist()
    assert not actual.duplicated(["request_id", "sample_id"]).any()
    assert actual.equals(actual.sort_values(["request_id", "distance", "sample_id"]))
    exact_distances = pairwise_distances(
        standardize(requests, samples), standardize(samples)
    )
    neighbor_idx = np.searchsorted(samples.sample_id, actual.sample_id).reshape(-1, 5)
    assert actual.label.tolist() == samples.label.iloc[neighbor_idx.ravel()].tolist()
    actual_distances = actual.distance.to_numpy().reshape(-1, 5)
    assert actual_distances == pytest.approx(
        np.take_along_axis(exact_distances, neighbor_idx, axis=1)
    )
    assert (actual_distances <= np.sort(exact_distances)[:, 4:5] + 1e-9).mean() >= 0.9


@pytest.mark.parametrize("block_edges", [20, 1000])
def test_connected_components_on_shuffled_path_and_star_graphs(
    spark, monkeypatch, block_edges
):
    monkeypatch.setattr(components, "BLOCK_EDGES", block_edges)
    ids = np.random.default_rng(4).permutation(260).tolist()
    groups = ids[:150], ids[150:152], ids[152:]
    edges = [
        *zip(groups[0], groups[0][1:]),
        tuple(groups[1]),
        *((groups[2][0], node) for node in groups[2]),
    ]
    actual = components.connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, min(group)) for group in groups for node in group if node != min(group)
    )


def test_density_clusters_are_transitive_and_count_duplicates(spark, monkeypatch):
    monkeypatch.setattr(density, "CELL_ROWS", 16)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    chain = [[0.25 * step, 0] for step in range(80)]
    vectors = [*chain, *[[50, 50]] * 60, [20.01, 0]]
    actual = density.find_density_clusters(
        StandardizedPoints(make_vectors_df(spark, "id", vectors), len(vectors)), 0.25
    ).collect()
    expected = [(i, 1 if i in (0, 79) else 2, 0, 80) for i in range(80)]
    assert sorted(actual) == [
        *expected,
        *((i, 59, 80, 60) for i in range(80, 140)),
        (140, 0, None, None),
    ]


def test_neighbor_counts_are_exact_in_and_around_dense_cluster(spark, monkeypatch):
    monkeypatch.setattr(density, "CELL_ROWS", 700)
    rng = np.random.default_rng(5)
    vectors = np.vstack([rng.normal(0, 0.01, (1000, 3)), rng.normal(0, 0.6, (1000, 3))])
    actual = density.find_density_clusters(
        StandardizedPoints(make_vectors_df(spark, "id", vectors), len(vectors)), 0.25
    ).toPandas()
    adjacency = pairwise_distances(vectors, vectors) <= 0.25
    labels = np.arange(len(vectors))
    while not np.array_equal(
        labels, labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        continue
    actual = actual.sort_values("id")
    assert actual.neighbors.tolist() == (adjacency.sum(axis=1) - 1).tolist()
    assert actual.cluster_id.fillna(actual.id).tolist() == labels.tolist()


def test_site_clusters_match_sql_across_cells(spark, medium, monkeypatch):
    monkeypatch.setattr(density, "CELL_ROWS", 40)
    actual = clustering.site_density_clusters(spark, medium).toArrow()
    assert_same_rows(actual, run_sql(medium, clustering_sql.SITE_DENSITY_CLUSTERS))
