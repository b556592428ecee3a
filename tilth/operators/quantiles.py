"""Exact quantiles without sorting the table or collecting a column into one task.

Spark's ``percentile`` holds every distinct value in one aggregation buffer. Here each target rank is tracked with
a bracket, a value range known to contain it. Each scan builds histograms for all brackets and narrows each one to
the bin containing its rank, until a single value remains. This takes two or three scans for a million rows and
about five for a trillion, and only the histograms are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.operators.statistics import MeasurementSummary

BINS = 4096


class _Bracket(NamedTuple):
    column: str
    low: float
    high: float

    def binned(self) -> str:
        """Build a SQL expression for a (value, bin) struct that is null outside the bracket."""
        scale = 0.5 if math.isinf(self.high - self.low) else 1.0
        start = self.low * scale
        width = self.high * scale - self.low * scale
        bin_expr = (
            f"floor(({self.column} * {scale}D - {start!r}D) / {width!r}D * {BINS})"
        )
        in_range_expr = f"{self.column} BETWEEN {self.low!r}D AND {self.high!r}D"
        return f"if({in_range_expr}, struct({self.column} AS value, {bin_expr} AS bin), NULL)"


def _histograms(
    rows: DataFrame, brackets: Sequence[_Bracket]
) -> dict[_Bracket, pd.DataFrame]:
    bin_exprs = ", ".join(bracket.binned() for bracket in brackets)
    bins_pdf = (
        rows.selectExpr(f"posexplode(array({bin_exprs})) AS (bracket, hit)")
        .where("hit IS NOT NULL")
        .groupBy("bracket", "hit.bin")
        .agg(
            F.count("*").alias("members"),
            F.min("hit.value").alias("low"),
            F.max("hit.value").alias("high"),
        )
        .toArrow()
        .to_pandas()
    )
    return {
        brackets[index]: group.sort_values("bin")
        for index, group in bins_pdf.groupby("bracket")
    }


def _narrow_bracket(
    bracket: _Bracket, rank: int, histogram: pd.DataFrame
) -> tuple[_Bracket, int]:
    bin_idx = histogram.members.cumsum().searchsorted(rank, side="right")
    narrowed_bracket = _Bracket(
        bracket.column,
        float(histogram.low.iloc[bin_idx]),
        float(histogram.high.iloc[bin_idx]),
    )
    return narrowed_bracket, rank - int(histogram.members.iloc[:bin_idx].sum())


def exact_quantiles(
    rows: DataFrame,
    summaries: Mapping[str, MeasurementSummary],
    probabilities: Sequence[float],
) -> dict[str, list[float | None]]:
    """Compute linearly interpolated quantiles for each column in ``summaries``, ignoring nulls."""
    search_states = {
        (name, rank): (_Bracket(name, summary.minimum, summary.maximum), rank)
        for name, summary in summaries.items()
        if summary.samples
        for probability in probabilities
        for rank in (
            math.floor(probability * (summary.samples - 1)),
            math.ceil(probability * (summary.samples - 1)),
        )
    }
    while unresolved_brackets := sorted(
        {bracket for bracket, _ in search_states.values() if bracket.low < bracket.high}
    ):
        histograms = _histograms(rows, unresolved_brackets)
        for target, (bracket, rank) in search_states.items():
            if bracket.low < bracket.high:
                search_states[target] = _narrow_bracket(
                    bracket, rank, histograms[bracket]
                )

    def interpolate_quantile(name: str, probability: float) -> float | None:
        if not summaries[name].samples:
            return None
        position = probability * (summaries[name].samples - 1)
        lower, upper = (
            search_states[name, rank][0].low
            for rank in (math.floor(position), math.ceil(position))
        )
        return lower + (upper - lower) * (position % 1)

    return {
        name: [interpolate_quantile(name, probability) for probability in probabilities]
        for name in summaries
    }
