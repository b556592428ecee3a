"""Expressions that rank a row's class probabilities ``probs``, an ``array<struct<crop, prob>>``.

Crops are ordered by probability descending, then by name ascending. Ranking inside the array needs no window and
therefore no shuffle. Lambda functions are avoided because Spark interprets them instead of using codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PROBS_SORTED_BY_CROP = "sort_array(probs)"


def top_crop() -> Column:
    """Return the most probable crop. The array is sorted only when the highest probability is tied."""
    argmax_sql = "element_at({0}.crop, int(array_position({0}.prob, array_max(probs.prob))))".format
    has_unique_max = (
        "size(array_remove(probs.prob, array_max(probs.prob))) = size(probs) - 1"
    )
    return F.expr(
        f"if({has_unique_max}, {argmax_sql('probs')}, {argmax_sql(_PROBS_SORTED_BY_CROP)})"
    )


def top_confidence() -> Column:
    """Return the highest probability as a percentage."""
    return F.expr("100 * array_max(probs.prob)")


def ranking(top_n: int | None = None) -> Column:
    """Return a ``ranking`` column of the ``top_n`` entries (default all) in rank order, with ``crop`` and ``prob``."""
    entries = f"arrays_zip({_PROBS_SORTED_BY_CROP}.prob, sequence(size(probs), 1), {_PROBS_SORTED_BY_CROP}.crop)"
    ranked = f"slice(sort_array({entries}, false), 1, {top_n or 'size(probs)'})"
    return F.expr(
        f"CAST({ranked} AS array<struct<prob double, tie_break int, crop string>>) AS ranking"
    )


def crop_probability(crop_col: str) -> Column:
    """Return the probability of the crop in ``crop_col``, or null if it is not in ``probs``."""
    return F.expr(f"get(probs.prob, int(array_position(probs.crop, {crop_col})) - 1)")
