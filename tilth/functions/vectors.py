"""Vector arithmetic on arrays of the seven measurements, unrolled to stay within whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilth.functions.measurements import MEASUREMENTS

_DIMENSION_INDICES = range(len(MEASUREMENTS))


def squared_norm(vector: str) -> Column:
    """Return the squared Euclidean norm of a vector."""
    return F.expr(" + ".join(f"pow({vector}[{dim}], 2)" for dim in _DIMENSION_INDICES))


def distance(left: str, right: str) -> Column:
    """Return the Euclidean distance between two vectors."""
    return F.sqrt(
        F.expr(
            " + ".join(
                f"pow({left}[{dim}] - {right}[{dim}], 2)" for dim in _DIMENSION_INDICES
            )
        )
    )


def mean_vector(vector: str) -> Column:
    """Aggregate a group's vectors into their element-wise mean."""
    return F.expr(
        f"array({', '.join(f'avg({vector}[{dim}])' for dim in _DIMENSION_INDICES)})"
    )
