"""Principal component analysis. Spark aggregates the 7 x 7 covariance matrix and the driver decomposes it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.measurements import MEASUREMENTS
from tilth.operators.bounded import create_local_df
from tilth.operators.scaling import StandardizedPoints


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit ``directions`` and their explained variance ratios (``shares``), largest first; empty for constant data."""

    directions: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, points: StandardizedPoints) -> PrincipalComponents:
        num_features = len(MEASUREMENTS)
        lower_triangle = np.tril_indices(num_features)
        covariance = np.zeros((num_features, num_features))
        covariance_exprs = [
            f"coalesce(avg(vector[{row}] * vector[{column}]), 0)"
            for row, column in zip(*lower_triangle)
        ]
        covariance[lower_triangle] = list(
            points.rows.selectExpr(*covariance_exprs).first()
        )
        # Each non-constant measurement contributes 1 to the trace.
        if covariance.trace() < 0.5:
            return cls(np.empty((0, num_features)), np.empty(0))
        variances, eigenvectors = np.linalg.eigh(covariance)
        variances = np.maximum(variances[::-1], 0)
        directions = eigenvectors.T[::-1]
        max_loading_idx = np.abs(directions).round(12).argmax(axis=1)
        signs = np.sign(directions[np.arange(num_features), max_loading_idx])
        return cls(directions * signs[:, None], variances / variances.sum())

    def variances(self, spark: SparkSession) -> DataFrame:
        """Return the individual and cumulative explained variance ratio of each component."""
        rows = zip(
            range(1, len(self.shares) + 1),
            self.shares.tolist(),
            self.shares.cumsum().tolist(),
        )
        return create_local_df(
            spark, rows, "component int, variance_share double, cumulative_share double"
        )

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return each measurement's loading on each component, with the component's explained variance ratios."""
        rows = [
            (
                index + 1,
                name,
                loading,
                float(self.shares[index]),
                float(self.shares[: index + 1].sum()),
            )
            for index, direction in enumerate(self.directions.tolist())
            for name, loading in zip(MEASUREMENTS, direction)
        ]
        schema = "component int, measurement string, loading double, variance_share double, cumulative_share double"
        return create_local_df(spark, rows, schema)

    def project(self, points: StandardizedPoints, num_components: int) -> DataFrame:
        """Add the projected coordinates ``pc1``, ``pc2``, etc. Return no rows if the fitted data was constant."""
        column_names = [f"pc{component}" for component in range(1, num_components + 1)]
        if not len(self.directions):
            return points.rows.limit(0).withColumns(
                {name: F.lit(0.0) for name in column_names}
            )
        projection_exprs = [
            " + ".join(
                f"vector[{axis}] * {loading!r}D"
                for axis, loading in enumerate(direction)
            )
            for direction in self.directions.tolist()
        ]
        return points.rows.withColumns(
            dict(zip(column_names, map(F.expr, projection_exprs)))
        )
