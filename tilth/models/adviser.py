"""Generate hybrid crop recommendations from saved models (inference only)."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions import wording
from tilth.functions.measurements import MEASUREMENTS, has_all_measurements
from tilth.functions.scores import ranking
from tilth.models.classifier import Classifier
from tilth.models.user_neighbors import NeighborModel
from tilth.operators import advice
from tilth.operators.bounded import create_local_df
from tilth.sources.manifest import is_saved
from tilth.sources.storage import checkpoint

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Adviser:
    """Combines a crop ``classifier`` with user-based collaborative filtering (``neighbors``). Both are optional."""

    classifier: Classifier | None
    neighbors: NeighborModel | None

    @classmethod
    def load(
        cls, spark: SparkSession, model: str | None, neighbor_model: str | None
    ) -> Adviser:
        """Load each model that is saved at its path, and log which models are available."""

        def load_if_saved(
            model_class: type, path: str | None
        ) -> Classifier | NeighborModel | None:
            return (
                model_class.load(spark, path)
                if path and is_saved(spark, path)
                else None
            )

        classifier = load_if_saved(Classifier, model)
        neighbors = load_if_saved(NeighborModel, neighbor_model)
        if not classifier:
            logger.warning(
                "There is no classifier at %s, so no request can be scored.", model
            )
        if neighbors:
            logger.info("The neighbour model at %s is active.", neighbor_model)
        else:
            logger.warning(
                "There is no neighbour model at %s; advice rests on the classifier alone.",
                neighbor_model,
            )
        return cls(classifier, neighbors)

    def _scored(self, requests: DataFrame) -> DataFrame:
        request_columns = ("request_id", "user_id", "limits")
        null_probs = F.expr(
            "CAST(NULL AS array<struct<crop string, prob double>>) AS probs"
        )
        if not self.classifier:
            return requests.select(*request_columns, null_probs)
        scored = self.classifier.predict(
            requests.where(has_all_measurements()).select(
                *request_columns, *MEASUREMENTS
            ),
            "request_id",
        )
        return scored.select(*request_columns, "probs").union(
            requests.where(~has_all_measurements()).select(*request_columns, null_probs)
        )

    def advise(
        self, requests: DataFrame, known_users: DataFrame, resources: DataFrame
    ) -> DataFrame:
        """Return ``probs``, the recommended crop and an explanation for each raw request.

        ``requests`` and ``known_users`` must be deduplicated. Ratings are used only for ``known_users``. A request
        that cannot be scored gets the method 'error'.
        """
        scored = checkpoint(self._scored(requests))
        recommendations = checkpoint(
            advice.select_feasible_crop(
                scored.select("*", ranking(advice.NUM_CANDIDATES)), resources
            )
        )
        if self.neighbors:
            ratings = self.neighbors.ratings_of(
                advice.get_top_user_crops(recommendations).join(known_users, "user_id")
            )
        else:
            ratings = create_local_df(
                requests.sparkSession, [], "user_id string, crop string, rating double"
            )
        return (
            advice.boost_liked_crops(recommendations, ratings)
            .drop("runners_up", "rating")
            .withColumn("explanation", wording.personalized_sentence())
            .join(scored.select("request_id", "probs"), "request_id")
        )
