"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilth.functions.measurements import MEASUREMENTS
from tilth.sources.schemas import TABLE_SCHEMAS

MEASUREMENT_COLUMNS = list(MEASUREMENTS)
DEFAULT_MEASUREMENTS = dict(
    zip(MEASUREMENTS, (50.0, 50.0, 50.0, 25.0, 60.0, 6.5, 100.0))
)


def write_input_table(data_dir, name, rows, part="part-0"):
    """Write dict rows as one Parquet part file of an input table, filling missing columns with null."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"{part}.parquet"
    )
    return str(data_dir)


@contextmanager
def stopped_at(owner, name, call=1):
    """Inject an ``InterruptedError`` in place of call number ``call`` to ``owner.name`` and expect the block to raise it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def raise_or_delegate(*args, **kwargs):
        if next(call_counter) == call:
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, name, raise_or_delegate)
        yield


def read_records(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_pandas(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def read_csv_report(report_dir):
    """Read the part files of a CSV report into a pandas DataFrame without using Spark."""
    return pd.concat(
        map(pd.read_csv, sorted(Path(report_dir).glob("*.csv"))), ignore_index=True
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def _sorted_rows(table):
    def non_floats_first(row):
        return [repr(value) for value in row if not isinstance(value, float)], [
            value for value in row if isinstance(value, float)
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=non_floats_first
    )


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def standardize(df, fit_df=None):
    fit_features = (df if fit_df is None else fit_df)[MEASUREMENT_COLUMNS]
    return (
        (df[MEASUREMENT_COLUMNS] - fit_features.mean())
        / fit_features.std(ddof=0).replace(0, 1)
    ).to_numpy()


def pairwise_distances(left, right):
    return np.stack([np.linalg.norm(right - point, axis=1) for point in left])


def read_complete_samples(data_dir):
    """Return the samples with no nulls, sorted by ID, with a ``fold`` assigned round-robin within each label."""
    samples = read_pandas(data_dir, "soil_samples").dropna().sort_values("sample_id")
    return samples.assign(fold=samples.groupby("label").cumcount() % 5 + 1)


def read_complete_requests(data_dir):
    requests = read_pandas(data_dir, "farm_requests").drop_duplicates("request_id")
    return requests.dropna(subset=MEASUREMENT_COLUMNS).sort_values("request_id")


def nearest_crops_hit_rate(samples, measurements, predicted_crops):
    """Return the fraction of rows whose predicted crop is among the three nearest crop centroids."""
    centroids = samples.groupby("label")[MEASUREMENT_COLUMNS].mean()
    nearest = pairwise_distances(
        standardize(measurements, samples), standardize(centroids, samples)
    ).argsort(axis=1)[:, :3]
    return (
        (centroids.index.to_numpy()[nearest] == np.asarray(predicted_crops)[:, None])
        .any(axis=1)
        .mean()
    )


def reference_silhouettes(points, labels):
    """Compute each point's silhouette coefficient from all pairwise distances."""
    _, cluster_ids, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    silhouettes = np.zeros(len(points))
    for index, (point, cluster_id) in enumerate(zip(points, cluster_ids)):
        if sizes[cluster_id] > 1 and len(sizes) > 1:
            distance_sums = np.bincount(
                cluster_ids, np.linalg.norm(points - point, axis=1)
            )
            intra_distance = distance_sums[cluster_id] / (sizes[cluster_id] - 1)
            inter_distance = np.delete(distance_sums / sizes, cluster_id).min()
            silhouettes[index] = (inter_distance - intra_distance) / (
                max(intra_distance, inter_distance) or 1
            )
    return silhouettes


def compute_inertia(points, labels):
    """Return the sum of squared distances from each point to its cluster centroid."""
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in np.unique(labels)
    )


def best_kmeans_inertia(points, num_clusters):
    """Return the lowest inertia from ten randomly initialized runs of standard k-means, each run to convergence."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centroids, labels = (
            rng.permutation(np.unique(points, axis=0))[:num_clusters],
            None,
        )
        while not np.array_equal(
            labels, labels := pairwise_distances(centroids, points).argmin(axis=0)
        ):
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(compute_inertia(points, labels))
    return min(inertias)


def make_vectors_df(spark, id_column, vectors):
    """Create a DataFrame with one row per matrix row, with a zero-based ``id_column`` and a ``vector`` column."""
    table = pa.table(
        {
            id_column: np.arange(len(vectors)),
            "vector": np.asarray(vectors, float).tolist(),
        }
    )
    return spark.createDataFrame(table)
