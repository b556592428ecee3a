"""A crop classifier that pairs a fitted model with the encoder used to train it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.models.binning import BinnedSets
from tilth.models.boosting import Boosting
from tilth.models.encoding import Encoder, InputKind, TrainingSet, string_array_literal
from tilth.models.forests import Forest
from tilth.models.kernel import KernelModel
from tilth.models.tree_model import TreeModel
from tilth.models.voting import VoteModel
from tilth.operators.bounded import create_local_df
from tilth.operators.passes import run_concurrently
from tilth.sources import manifest
from tilth.sources.sinks import load_parameters, save_parameters

_MODEL_REGISTRY = {
    model.__name__: model for model in (KernelModel, TreeModel, VoteModel)
}


class Model(Protocol):
    """Interface for a fitted model."""

    def probabilities(self, rows: DataFrame, key: str) -> DataFrame:
        """Replace ``vector`` with per-class ``probabilities``. ``key`` names the column that identifies a row."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""


class Learner(Protocol):
    """Interface for an estimator and its hyperparameters, such as ``Forest`` or ``RadialKernel``."""

    def fit(self, training: TrainingSet) -> Model:
        """Fit a model on all rows of ``training``."""


@dataclass(frozen=True)
class Classifier:
    """Predicts crops for any rows that have the seven measurements."""

    encoder: Encoder
    model: Model

    @classmethod
    def fit(
        cls, samples: DataFrame, learner: Learner, inputs: InputKind = "measurements"
    ) -> Classifier:
        """Fit the encoder and model on complete, labelled samples."""
        encoder = Encoder.fit(samples, inputs)
        return cls(encoder, learner.fit(encoder.training_set(samples)))

    @classmethod
    def fit_each(
        cls,
        sample_sets: Sequence[DataFrame],
        learner: Learner,
        inputs: InputKind = "measurements",
    ) -> list[Classifier]:
        """Fit one classifier per sample set, equivalent to ``fit`` on each. Tree learners share scans across sets."""
        encoders = run_concurrently(
            *(partial(Encoder.fit, samples, inputs) for samples in sample_sets)
        )
        training_sets = [
            encoder.training_set(samples)
            for encoder, samples in zip(encoders, sample_sets)
        ]
        if isinstance(learner, (Forest, Boosting)):
            models = learner.fit_each(BinnedSets.of(training_sets))
        else:
            models = run_concurrently(
                *(partial(learner.fit, training) for training in training_sets)
            )
        return list(map(cls, encoders, models))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        version_dir = manifest.get_version_dir(spark, path)
        params = load_parameters(spark, f"{version_dir}/encoding")
        kind = params.pop("model")
        return cls(
            Encoder.from_parameters(params),
            _MODEL_REGISTRY[kind].load(spark, f"{version_dir}/{kind}"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model with its scaling and label encoding. Any previous version stays active until this finishes."""
        kind = type(self.model).__name__
        with manifest.new_version(spark, path) as version_dir:
            run_concurrently(
                lambda: self.model.save(spark, f"{version_dir}/{kind}"),
                lambda: save_parameters(
                    spark,
                    f"{version_dir}/encoding",
                    {"model": kind, **self.encoder.parameters()},
                ),
            )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a ``save`` to this path has completed."""
        return manifest.is_saved(spark, path)

    def predict(self, rows: DataFrame, key: str = "sample_id") -> DataFrame:
        """Add ``probs``, the most probable ``predicted_crop`` and its ``confidence`` in percent."""
        labels = string_array_literal(self.encoder.labels)
        # Labels are sorted, so ties resolve to the lexicographically smallest label.
        best_position = F.expr(
            "int(array_position(probabilities, array_max(probabilities)))"
        )
        columns = {
            "probs": F.arrays_zip(labels, "probabilities").cast(
                "array<struct<crop string, prob double>>"
            ),
            "predicted_crop": F.element_at(labels, best_position),
            "confidence": F.expr("100 * array_max(probabilities)"),
        }
        return (
            self.model.probabilities(self.encoder.encode(rows), key)
            .withColumns(columns)
            .drop("probabilities")
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of a tree model's total impurity decrease, with its rank in ``place``."""
        gains = zip(self.encoder.features, self.model.split_gains().tolist())
        return (
            create_local_df(spark, gains, "feature string, gain double")
            .coalesce(1)
            .selectExpr(
                "row_number() OVER (ORDER BY gain DESC, feature) AS place",
                "feature",
                "coalesce(try_divide(gain, sum(gain) OVER ()), 0) AS importance",
            )
        )
