"""k-nearest-neighbours (k-NN) classification by majority vote."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.models.encoding import TrainingSet
from tilth.operators.neighbors import SearchParams, nearest_neighbors
from tilth.sources.sinks import load_parameters, save_parameters, write_table


@dataclass(frozen=True)
class NeighborVote:
    """k-NN classifier settings. Distances are rounded to nine decimals, and ties go to the smaller ``sample_id``."""

    neighbors: int = 5

    def fit(self, training: TrainingSet) -> VoteModel:
        samples = training.rows.select(
            F.col("sample_id").alias("neighbor_id"), "vector", "class_no"
        )
        return VoteModel(self.neighbors, training.classes, samples)


@dataclass(frozen=True)
class VoteModel:
    """A fitted k-NN model that keeps the encoded training samples in a distributed DataFrame."""

    neighbors: int
    classes: int
    voters: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VoteModel:
        return cls(
            **load_parameters(spark, f"{path}/parameters"),
            voters=spark.read.parquet(f"{path}/voters"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_parameters(
            spark,
            f"{path}/parameters",
            {"neighbors": self.neighbors, "classes": self.classes},
        )
        write_table(self.voters, f"{path}/voters")

    def probabilities(self, rows: DataFrame, key: str) -> DataFrame:
        """Add class ``probabilities``, the top class's ``votes`` and ``radius``, the farthest neighbour's distance."""
        params = SearchParams(
            self.neighbors, rank_by=lambda squared_dist: np.sqrt(squared_dist).round(9)
        )
        matches = nearest_neighbors(
            rows.select(F.col(key).alias("query_id"), "vector"), self.voters, params
        )
        count_exprs = [
            f"count_if(class_no = {class_no})" for class_no in range(self.classes)
        ]
        scores = matches.groupBy(F.col("query_id").alias(key)).agg(
            F.expr(
                f"array({', '.join(f'{expr} / count(*)' for expr in count_exprs)}) AS probabilities"
            ),
            F.expr(f"int(greatest(0, {', '.join(count_exprs)})) AS votes"),
            F.max("distance").alias("radius"),
        )
        return rows.drop("vector").join(scores, key)
