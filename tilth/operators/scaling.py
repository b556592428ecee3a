"""Feature standardisation using the mean and population standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.measurements import MEASUREMENTS, has_all_measurements


@dataclass(frozen=True)
class Scaler:
    """Per-column mean and standard deviation, fitted on ``row_count`` rows. Constant columns use a scale of 1.

    Spark ML's scaler is not used because it divides by the sample standard deviation and cannot skip nulls per column.
    """

    means: dict[str, float | None]
    deviations: dict[str, float]
    row_count: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] = MEASUREMENTS) -> Scaler:
        # Grouping by column position keeps the generated code small regardless of the number of columns.
        value_exprs = ", ".join(f"double(`{name}`)" for name in columns)
        grouped = df.selectExpr(
            f"posexplode(array({value_exprs})) AS (position, value)"
        ).groupBy("position")
        column_stats = grouped.agg(
            F.avg("value"), F.stddev_pop("value"), F.count("*")
        ).collect()
        means = dict.fromkeys(columns)
        stddevs = dict.fromkeys(columns, 1.0)
        row_count = 0
        for position, mean, stddev, row_count in column_stats:
            means[columns[position]], stddevs[columns[position]] = mean, stddev or 1.0
        return cls(means, stddevs, row_count)

    def standardized(self, name: str) -> Column:
        """Return the standardised column; null if the value is null or the fitted column had no values."""
        return F.expr(self._formula(name))

    def vector(self) -> Column:
        """Assemble all standardised columns into an array, imputing missing values with the mean."""
        return F.expr(
            f"array({', '.join(f'coalesce({self._formula(name)}, 0D)' for name in self.means)})"
        )

    def _formula(self, name: str) -> str:
        if self.means[name] is None:
            return "double(NULL)"
        return f"(`{name}` - {self.means[name]!r}D) / {self.deviations[name]!r}D"


@dataclass(frozen=True)
class StandardizedPoints:
    """A DataFrame of ``count`` rows, each with a unique ``id`` and a ``vector`` of standardised measurements."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame, id_col: str) -> StandardizedPoints:
        """Fit and apply a scaler to the rows that have all measurements, keeping their original columns."""
        complete_df = df.where(has_all_measurements())
        scaler = Scaler.fit(complete_df)
        return cls(
            complete_df.withColumns({"id": F.col(id_col), "vector": scaler.vector()}),
            scaler.row_count,
        )
