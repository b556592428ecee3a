"""Tests for clustering, silhouette scores and PCA against NumPy reference implementations."""

from itertools import combinations

import numpy as np
import pytest

from tests.support import (
    DEFAULT_MEASUREMENTS,
    MEASUREMENT_COLUMNS,
    best_kmeans_inertia,
    read_complete_samples,
    pairwise_distances,
    read_pandas,
    read_records,
    read_csv_report,
    compute_inertia,
    reference_silhouettes,
    standardize,
    write_input_table,
)
from tilth.plans import clustering

parametrize_datasets = pytest.mark.parametrize("tables", ["medium", "odd"])
# This error tolerance gives 200 landmarks per group, so sampling applies even to these small tables.
COARSE_TOLERANCE = 200**-0.5


def read_complete_rows(data_dir, table_name, sort_key):
    return (
        read_pandas(data_dir, table_name)
        .dropna(subset=MEASUREMENT_COLUMNS)
        .sort_values(sort_key)
    )


def compute_crop_means(data_dir):
    return (
        read_pandas(data_dir, "soil_samples")
        .groupby("label")[MEASUREMENT_COLUMNS]
        .mean()
        .dropna()
    )


def distances_to_centroids(points, labels):
    return pairwise_distances(
        points,
        np.array([points[labels == label].mean(axis=0) for label in np.unique(labels)]),
    )


@parametrize_datasets
def test_sample_clustering_converges_to_five_clusters(spark, request, out, tables):
    data_dir = request.getfixturevalue(tables)
    points = standardize(read_complete_rows(data_dir, "soil_samples", "sample_id"))
    result = (
        clustering.cluster_samples(spark, data_dir, out)
        .toPandas()
        .sort_values("sample_id")
    )
    assert result.cluster_id.unique().tolist() == [1, 2, 3, 4, 5]
    labels = result.cluster_id.to_numpy() - 1
    distances = distances_to_centroids(points, labels)
    assert result.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(labels)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert compute_inertia(points, labels) <= 1.1 * best_kmeans_inertia(points, 5)
    assert read_csv_report(f"{out}/sample_clusters").samples.sum() == len(points)


def test_outliers_among_duplicates_form_singleton_clusters(spark, tmp_path):
    measurements = [DEFAULT_MEASUREMENTS] * 30_000 + [
        DEFAULT_MEASUREMENTS | {"n": 1e6},
        DEFAULT_MEASUREMENTS | {"n": 51.0},
    ]
    data_dir = write_input_table(
        tmp_path,
        "soil_samples",
        [{"sample_id": i, **values} for i, values in enumerate(measurements)],
    )
    cluster_sizes = (
        clustering.cluster_samples(spark, data_dir)
        .groupBy("cluster_id")
        .count()
        .collect()
    )
    assert sorted(cluster_sizes) == [(1, 30_000), (2, 1), (3, 1)]
    assert clustering.cluster_count_sweep(spark, data_dir).select(
        "clusters", "is_elbow"
    ).collect() == [(2, False)]


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_sweep_inertia_and_silhouette_match_reported_centroids(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = standardize(read_complete_rows(data_dir, "soil_samples", "sample_id"))
    sweep = (
        clustering.cluster_count_sweep(spark, data_dir, error=COARSE_TOLERANCE)
        .toPandas()
        .sort_values("clusters")
    )
    assert sweep.clusters.tolist() == list(range(2, 11))
    for row in sweep.itertuples():
        distances = pairwise_distances(np.stack(row.centres), points)
        assert len(distances) == row.clusters and row.inertia == pytest.approx(
            (distances.min(axis=0) ** 2).sum()
        )
        assert row.inertia <= 1.1 * best_kmeans_inertia(points, row.clusters)
        assert row.silhouette == pytest.approx(
            reference_silhouettes(points, distances.argmin(axis=0)).mean(), abs=0.03
        )
    assert sweep.bend.tolist() == pytest.approx(
        [np.nan, np.nan, *np.diff(sweep.inertia, 2)], nan_ok=True
    )
    assert sweep.index[sweep.is_elbow].tolist() == [sweep.bend.idxmax()]


def test_approx_crop_silhouette_is_robust_to_extreme_outliers(spark, medium, tmp_path):
    rows = read_records(medium, "soil_samples")
    rows[10]["k"], rows[20]["rainfall"] = 1e7, -1e5
    data_dir = write_input_table(tmp_path, "soil_samples", rows)
    samples = read_complete_samples(data_dir)
    expected = (
        samples.assign(value=reference_silhouettes(standardize(samples), samples.label))
        .groupby("label")
        .value
    )
    result = (
        clustering.approx_crop_silhouette(spark, data_dir, error=COARSE_TOLERANCE)
        .toPandas()
        .sort_values("crop")
    )
    assert result.samples.tolist() == expected.size().tolist()
    assert result.silhouette.to_numpy() == pytest.approx(
        expected.mean().to_numpy(), abs=0.03
    )
    verdicts = np.array(["POOR", "FAIR", "GOOD", "EXCELLENT"])
    assert (
        result.verdict.tolist()
        == verdicts[
            np.digitize(result.silhouette, [0.2, 0.3, 0.5], right=True)
        ].tolist()
    )


def test_silhouettes_of_small_groups_are_exact(spark, odd):
    samples = read_complete_samples(odd)
    expected = (
        samples.assign(value=reference_silhouettes(standardize(samples), samples.label))
        .groupby("label")
        .value.mean()
    )
    result = (
        clustering.approx_crop_silhouette(spark, odd).toPandas().sort_values("crop")
    )
    assert result.silhouette.to_numpy() == pytest.approx(expected.to_numpy(), abs=1e-7)


@parametrize_datasets
def test_crop_clustering_report(spark, request, out, tables):
    data_dir = request.getfixturevalue(tables)
    means = compute_crop_means(data_dir)
    points = standardize(means)
    result = (
        clustering.crop_clustering_report(spark, data_dir, out)
        .toPandas()
        .sort_values("crop")
    )
    assert (
        result.crop.tolist() == means.index.tolist()
        and result.cluster_id.unique().tolist() == [1, 2, 3, 4, 5]
    )
    labels = result.cluster_id.to_numpy() - 1
    assert (
        distances_to_centroids(points, labels).argmin(axis=1).tolist()
        == labels.tolist()
    )
    assert compute_inertia(points, labels) <= 1.25 * best_kmeans_inertia(points, 5)
    assert result.silhouette.to_numpy() == pytest.approx(
        reference_silhouettes(points, labels), abs=1e-9
    )

    assert sorted(read_csv_report(f"{out}/cluster_counts").clusters) == list(
        range(2, min(11, len(points)))
    )
    assert read_csv_report(f"{out}/crop_clusters").shape == (len(points), 30)
    assert read_csv_report(f"{out}/cluster_quality").silhouette[0] == pytest.approx(
        result.silhouette.mean()
    )
    is_isolated = (pairwise_distances(points, points) <= 1.5).sum(axis=1) == 1
    assert (
        sorted(read_csv_report(f"{out}/isolated_crops").crop)
        == means.index[is_isolated].tolist()
    )
    assert read_csv_report(f"{out}/crop_hierarchy").group_5.nunique() == 5
    assert read_csv_report(f"{out}/crop_coordinates").shape == (len(points), 4)


def test_cluster_summary_matches_member_crops(spark, odd, out):
    means = compute_crop_means(odd)
    summary = sorted(clustering.crop_cluster_summary(spark, odd, out).collect())
    assert sorted(crop for row in summary for crop in row.crops) == means.index.tolist()
    assert [row.crops for row in summary] == sorted(
        sorted(row.crops) for row in summary
    )
    for row in summary:
        assert [row[f"avg_{name}"] for name in MEASUREMENT_COLUMNS] == pytest.approx(
            means.loc[row.crops].mean().tolist()
        )
        conditions = [
            row.avg_n < 50,
            row.avg_rainfall > 150,
            row.avg_rainfall < 80,
            row.avg_n > 80,
            True,
        ]
        assert row.cluster_type.startswith(
            ("Nitrogen", "Water", "Drought", "Heavy", "Balanced")[
                conditions.index(True)
            ]
        )
        conditions[1] = row.avg_rainfall > 200
        assert row.insight.startswith(
            ("low", "high", "drought", "heavy", "balanced")[conditions.index(True)]
        )
    assert len(read_csv_report(f"{out}/cluster_summary")) == len(summary) == 5


def test_crop_hierarchy_matches_ward_linkage(spark, medium):
    means = compute_crop_means(medium)
    points, labels = standardize(means), np.arange(len(means))
    result = clustering.crop_hierarchy(spark, medium).toPandas().sort_values("crop")
    for num_clusters in range(len(means) - 1, 1, -1):
        candidate_merges = (
            np.where(labels == b, a, labels)
            for a, b in combinations(np.unique(labels), 2)
        )
        labels = min(
            candidate_merges, key=lambda merged: compute_inertia(points, merged)
        )
        if num_clusters <= 5:
            assert (
                result[f"group_{num_clusters}"].tolist() == means.index[labels].tolist()
            )


@parametrize_datasets
def test_site_hierarchy_is_nested_and_compact(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = standardize(read_complete_rows(data_dir, "sites", "site_id"))
    result = (
        clustering.site_hierarchy(spark, data_dir)
        .toPandas()
        .sort_values("site_id")
        .assign(group_1=0)
    )
    for num_clusters in range(2, 6):
        groups = result.groupby(f"group_{num_clusters}")
        assert (
            groups.ngroups == num_clusters
            and (groups[f"group_{num_clusters - 1}"].nunique() == 1).all()
        )
        assert groups.site_id.min().tolist() == list(groups.groups)
        assert compute_inertia(
            points, groups.ngroup().to_numpy()
        ) <= 1.4 * best_kmeans_inertia(points, num_clusters)
    assert (
        result.group_5.groupby(
            np.unique(points, axis=0, return_inverse=True)[1]
        ).nunique()
        == 1
    ).all()


@parametrize_datasets
def test_principal_components_match_svd(spark, request, out, tables):
    data_dir = request.getfixturevalue(tables)
    points = standardize(read_complete_rows(data_dir, "soil_samples", "sample_id"))
    _, singular_values, components = np.linalg.svd(points, full_matrices=False)
    components *= np.sign(components[np.arange(7), np.abs(components).argmax(axis=1)])[
        :, None
    ]
    variance_ratios = singular_values**2 / (singular_values**2).sum()

    loadings = (
        clustering.principal_loadings(spark, data_dir)
        .toPandas()
        .pivot(index="component", columns="measurement")
    )
    assert loadings.loading[MEASUREMENT_COLUMNS].to_numpy() == pytest.approx(components)
    assert loadings.variance_share.n.to_numpy() == pytest.approx(variance_ratios)
    assert loadings.cumulative_share.ph.to_numpy() == pytest.approx(
        variance_ratios.cumsum()
    )
    projected = (
        clustering.principal_projection(spark, data_dir, out)
        .toPandas()
        .sort_values("sample_id")
    )
    assert np.allclose(projected[["pc1", "pc2", "pc3"]], points @ components[:3].T)
    assert read_csv_report(
        f"{out}/explained_variance"
    ).variance_share.to_numpy() == pytest.approx(variance_ratios[:3])


def test_identical_points_have_no_principal_components(spark, tmp_path):
    rows = [
        {"sample_id": i, **dict.fromkeys(MEASUREMENT_COLUMNS, 0.1)} for i in range(3)
    ]
    data_dir = write_input_table(tmp_path, "soil_samples", rows)
    assert clustering.principal_loadings(spark, data_dir).isEmpty()
    assert clustering.principal_projection(spark, data_dir).isEmpty()
