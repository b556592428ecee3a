"""Expressions that parse a farmer's ``action`` on a recommendation. Matching is case-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLANTED_PREFIX = "planted_"

# Implicit ratings, on a scale of 1 to 5, for planting a crop and for rejecting a recommendation.
PLANTED_RATING = 3.0
REJECTED_RATING = 1.0


def is_planted() -> Column:
    """Return whether the farmer planted a crop."""
    return F.col("action").startswith(PLANTED_PREFIX)


def is_rejected() -> Column:
    """Return whether the farmer rejected the recommendation."""
    return F.col("action") == "rejected"


def planted_crop() -> Column:
    """Extract the planted crop from the action, or null if it has none."""
    suffix = F.substr("action", F.lit(len(PLANTED_PREFIX) + 1))
    return F.when(is_planted() & (suffix != ""), suffix)


def implied_rating() -> Column:
    """Return the implicit rating for a planted or rejected action, or null for any other action."""
    return F.when(is_planted(), PLANTED_RATING).when(is_rejected(), REJECTED_RATING)
