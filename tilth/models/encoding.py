"""Encode samples as numeric feature vectors and class indices for the classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.features import (
    NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
    feature_columns,
)
from tilth.functions.measurements import MEASUREMENTS
from tilth.operators.bounded import collect_bounded
from tilth.operators.passes import run_concurrently
from tilth.operators.scaling import Scaler

# Either the seven measurements alone, or with engineered features whose categories are ordinal or one-hot encoded.
InputKind = Literal["measurements", "codes", "indicators"]


def fit_vocabularies(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Collect the distinct non-null values of each string column in a single scan, sorted bytewise."""
    distinct_df = (
        df.unpivot([], list(columns), "column", "value")
        .where("value IS NOT NULL")
        .distinct()
    )
    pairs = collect_bounded(distinct_df, "categories")
    return {
        name: sorted(value for column, value in pairs if column == name)
        for name in columns
    }


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a string array literal, which may be empty."""
    return F.lit(list(values)).cast("array<string>")


def encode_category(column: str, vocabulary: Sequence[str]) -> Column:
    """Return each value's zero-based index in the vocabulary, or -1 for null and unknown values."""
    return (
        F.coalesce(
            F.array_position(string_array_literal(vocabulary), F.col(column)), F.lit(0)
        ).cast("int")
        - 1
    )


def _ensure_features(df: DataFrame) -> DataFrame:
    """Add the engineered feature columns unless they are all present, as in a stored feature table."""
    return (
        df
        if {*NUMERIC_FEATURES, *CATEGORICAL_FEATURES} <= set(df.columns)
        else df.withColumns(feature_columns())
    )


def _encode_inputs(
    df: DataFrame, inputs: InputKind, vocabularies: dict[str, list[str]]
) -> tuple[DataFrame, list[str]]:
    """Encode every input as a numeric column, and return the DataFrame and the input column names."""
    if inputs == "measurements":
        return df, list(MEASUREMENTS)
    if inputs == "codes":
        encoded = {
            name: encode_category(name, vocabularies[name])
            for name in CATEGORICAL_FEATURES
        }
    else:
        categories = [
            (name, value)
            for name in CATEGORICAL_FEATURES
            for value in vocabularies[name]
        ]
        encoded = {
            f"{name}_{value}": F.expr(f"int({name} <=> '{value}')")
            for name, value in categories
        }
    return _ensure_features(df).withColumns(encoded), [
        *MEASUREMENTS,
        *NUMERIC_FEATURES,
        *encoded,
    ]


@dataclass(frozen=True)
class Encoder:
    """Label encoding, categorical encoding and scaling fitted on a classifier's training data."""

    inputs: InputKind
    vocabularies: dict[str, list[str]]
    scaler: Scaler

    @classmethod
    def fit(cls, samples: DataFrame, inputs: InputKind = "measurements") -> Encoder:
        if inputs == "measurements":
            return cls(
                inputs,
                *run_concurrently(
                    lambda: fit_vocabularies(samples, ["label"]),
                    lambda: Scaler.fit(samples),
                ),
            )
        vocabularies = fit_vocabularies(
            _ensure_features(samples), ["label", *CATEGORICAL_FEATURES]
        )
        return cls(
            inputs,
            vocabularies,
            Scaler.fit(*_encode_inputs(samples, inputs, vocabularies)),
        )

    @classmethod
    def from_parameters(cls, params: dict[str, Any]) -> Encoder:
        return cls(params["inputs"], params["vocabularies"], Scaler(**params["scaler"]))

    def parameters(self) -> dict[str, Any]:
        return asdict(self)

    @property
    def labels(self) -> list[str]:
        return self.vocabularies["label"]

    @property
    def features(self) -> list[str]:
        return list(self.scaler.means)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the standardised inputs as ``vector``."""
        numeric_df, _ = _encode_inputs(df, self.inputs, self.vocabularies)
        return numeric_df.select(*df.columns, self.scaler.vector().alias("vector"))

    def training_set(self, samples: DataFrame) -> TrainingSet:
        """Build an encoded training set from the samples this encoder was fitted on."""
        if not self.labels:
            raise ValueError("There are no complete, labelled samples to train on.")
        encoded_df = self.encode(samples).withColumn(
            "class_no", encode_category("label", self.labels)
        )
        return TrainingSet(
            encoded_df.drop("label", *MEASUREMENTS),
            self.scaler.row_count,
            len(self.labels),
        )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data: ``row_count`` rows of ``sample_id``, ``vector`` and ``class_no`` in ``range(classes)``."""

    rows: DataFrame
    row_count: int
    classes: int
