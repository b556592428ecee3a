"""Column expression helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(values: Column) -> Column:
    """Return the prefix sums of a non-empty integer array.

    Uses a Hillis-Steele scan (doubling strides) to avoid copying the array once per element.
    """

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def step_indices(array: Column) -> Column:
        return F.sequence(F.lit(0), F.ceil(F.log2(F.size(array))))

    return let(values, lambda array: F.aggregate(step_indices(array), array, scan_step))


def in_fold(key: Column | str, num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the key as a string, modulo ``num_folds``, equals ``fold``; false for a null key."""
    key = F.col(key) if isinstance(key, str) else key
    return (F.crc32(key.cast("string").cast("binary")) % num_folds).eqNullSafe(fold)
