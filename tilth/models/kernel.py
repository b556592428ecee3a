"""An RBF kernel classifier fitted without iterative optimization.

The model is a least-squares support vector machine (Suykens and Vandewalle, 1999) whose solution is spanned by a
fixed number of landmark rows (the Nystroem method). Spark aggregates the contributions of all training rows into
one small linear system. Scores are converted to probabilities by a softmax whose logit scale (inverse temperature)
is fitted on all rows in a second scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.draws import hash_uniform
from tilth.models.encoding import TrainingSet
from tilth.operators.passes import (
    split_into_chunks,
    repartition_if_small,
    squared_distances,
    sum_over_batches,
    to_list_array,
    to_matrix,
)
from tilth.sources.sinks import load_parameters, save_parameters

_LOGIT_SCALE_GRID = np.geomspace(1, 16, 25)
_ROWS_PER_TASK = 4_096
_ROW_BATCH_SIZE = 512


def _rbf_features(points: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Return an intercept column followed by the RBF kernel (gamma = 1 / dimensions) between points and landmarks."""
    features = np.ones((len(points), len(landmarks) + 1))
    np.exp(squared_distances(points, landmarks) / -points.shape[1], out=features[:, 1:])
    return features


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _sample_landmarks(df: DataFrame, row_count: int, num_landmarks: int) -> np.ndarray:
    """Return the ``num_landmarks`` distinct vectors with the smallest hashes, or all of them if there are fewer."""
    vector_hash = hash_uniform("vector")
    # Try a small sample first to avoid a full shuffle; it is enough unless most rows are duplicates.
    for fraction in sorted({min(8 * num_landmarks / row_count, 1), 1}):
        sample = (
            df.select("vector")
            .where(vector_hash < fraction)
            .distinct()
            .orderBy(vector_hash)
            .limit(num_landmarks)
            .toArrow()
        )
        if sample.num_rows == num_landmarks:
            break
    return to_matrix(sample["vector"])


def _iter_chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    columns = to_matrix(batch["vector"]), batch["class_no"].to_numpy()
    return zip(*(split_into_chunks(column, _ROW_BATCH_SIZE) for column in columns))


def _normal_equations(
    landmarks: np.ndarray, classes: int, batch: pa.RecordBatch
) -> np.ndarray:
    gram, rhs = 0, 0
    for points, class_no in _iter_chunks(batch):
        design = _rbf_features(points, landmarks)
        gram = gram + design.T @ design
        rhs = rhs + design.T @ np.eye(classes)[class_no]
    return np.hstack([gram, rhs])


def _log_likelihoods(
    landmarks: np.ndarray, weights: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Return the log-likelihood of the true classes for each candidate logit scale."""
    totals = np.zeros(len(_LOGIT_SCALE_GRID))
    for points, class_no in _iter_chunks(batch):
        scores, label_idx = _rbf_features(points, landmarks) @ weights, (
            np.arange(len(class_no)),
            class_no,
        )
        totals += [
            np.log(_softmax(scale * scores)[label_idx]).sum()
            for scale in _LOGIT_SCALE_GRID
        ]
    return totals


@dataclass(frozen=True)
class RadialKernel:
    """RBF kernel classifier hyperparameters; a larger ``c`` means weaker regularization.

    ``landmarks`` is the number of randomly sampled rows that span the solution. All rows are used to fit it.
    """

    c: float = 10.0
    landmarks: int = 512

    def fit(self, training: TrainingSet) -> KernelModel:
        df = training.rows.select("vector", "class_no")
        landmarks = _sample_landmarks(df, training.row_count, self.landmarks)
        size = len(landmarks) + 1
        partitioned = repartition_if_small(df, training.row_count, _ROWS_PER_TASK)
        equations = sum_over_batches(
            partitioned, partial(_normal_equations, landmarks, training.classes)
        )
        gram, rhs = np.hsplit(equations.reshape(size, -1), [size])
        gram[1:, 1:] += _rbf_features(landmarks, landmarks)[:, 1:] / self.c
        # Add diagonal jitter, since near-duplicate landmarks would otherwise make the system singular.
        jitter = np.eye(size) * (1e-6 + 1e-13 * gram.trace())
        weights = np.linalg.solve(gram + jitter, rhs)
        log_likelihoods = sum_over_batches(
            partitioned, partial(_log_likelihoods, landmarks, weights)
        )
        return KernelModel(
            landmarks, weights * _LOGIT_SCALE_GRID[log_likelihoods.argmax()]
        )


@dataclass(frozen=True)
class KernelModel:
    """A fitted RBF kernel classifier. Its size is fixed, and scoring needs no shuffle."""

    landmarks: np.ndarray
    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KernelModel:
        return cls(
            **{
                name: np.array(values)
                for name, values in load_parameters(spark, path).items()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_parameters(spark, path, asdict(self))

    def probabilities(self, df: DataFrame, key: str) -> DataFrame:
        landmarks, weights = self.landmarks, self.weights
        doubled_landmarks = 2 * landmarks.T.copy()
        squared_norms = (landmarks**2).sum(axis=1)

        def score_chunk(points: np.ndarray) -> np.ndarray:
            # Multiply row by row, so a row's result does not depend on its position in the batch.
            sq_distances = (
                (points**2).sum(axis=1)[:, None, None]
                + squared_norms
                - points[:, None] @ doubled_landmarks
            )
            return _softmax(
                (np.exp(sq_distances / -points.shape[1]) @ weights[1:])[:, 0]
                + weights[0]
            )

        @F.arrow_udf("array<double>")
        def predict_proba(vectors: pa.Array) -> pa.Array:
            return to_list_array(
                np.concatenate(
                    [
                        score_chunk(chunk)
                        for chunk in split_into_chunks(
                            to_matrix(vectors), _ROW_BATCH_SIZE
                        )
                    ]
                )
            )

        return df.withColumn("probabilities", predict_proba("vector")).drop("vector")
