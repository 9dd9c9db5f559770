"""Min-max and standard scaling, with inverse transforms.

The scalers work on plain columns rather than MLlib vectors. Nulls are preserved, values are not
clipped, and constant columns use a divisor of 1.
"""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.frames import ColumnStats, collect_column_stats, require_columns
from lotline.functions import aggregates
from lotline.functions.sql import double, quoted
from lotline.operators.fitted import Fitted

MIN_MAX, STANDARD = "min_max", "standard"


class Scaler(Fitted):
    """Writes ``(x - offset) / divisor`` to a column named after the input plus ``suffix``."""

    suffix: str

    @abstractmethod
    def terms(self) -> dict[str, tuple[float | None, float]]:
        """Return each column's offset and divisor. The offset is ``None`` if it had no values."""

    @property
    def outputs(self) -> list[str]:
        """The names of the scaled columns."""
        return [column + self.suffix for column in self.terms()]

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.terms())
        scaled_exprs = {
            column
            + self.suffix: f"({quoted(column)} - {double(offset)}) / {double(divisor)}"
            for column, (offset, divisor) in self.terms().items()
        }
        return df.withColumns({name: F.expr(sql) for name, sql in scaled_exprs.items()})

    def only(self, columns: Sequence[str], suffix: str) -> Self:
        """Return a copy of this scaler restricted to ``columns``, using the given suffix."""
        stats = {
            name: {c: values[c] for c in columns}
            for name, values in vars(self).items()
            if name != "suffix"
        }
        return replace(self, **stats, suffix=suffix)

    def invert(self, df: DataFrame) -> DataFrame:
        """Apply the inverse transform, restoring each column to its original units."""
        require_columns(df, self.outputs)
        inverse_exprs = {
            column: f"{quoted(column + self.suffix)} * {double(divisor)} + {double(offset)}"
            for column, (offset, divisor) in self.terms().items()
        }
        return df.withColumns(
            {name: F.expr(sql) for name, sql in inverse_exprs.items()}
        )


@dataclass(frozen=True)
class MinMaxScaler(Scaler):
    """Scales columns so that the training data ranges from 0 to 1."""

    minimum: ColumnStats
    maximum: ColumnStats
    suffix: str = ""

    def terms(self) -> dict[str, tuple[float | None, float]]:
        return {
            column: (
                low,
                1.0 if low == self.maximum[column] else self.maximum[column] - low,
            )
            for column, low in self.minimum.items()
        }


@dataclass(frozen=True)
class StandardScaler(Scaler):
    """Scales columns so that the training data has mean 0 and population standard deviation 1."""

    mean: ColumnStats
    deviation: ColumnStats
    suffix: str = ""

    def terms(self) -> dict[str, tuple[float | None, float]]:
        return {
            column: (mean, self.deviation[column] or 1.0)
            for column, mean in self.mean.items()
        }


def fit_min_max(
    train: DataFrame, columns: Sequence[str], suffix: str = ""
) -> MinMaxScaler:
    """Fit a scaler from each column's minimum and maximum in one scan."""
    return MinMaxScaler(
        *collect_column_stats(train, columns, "min({0})", "max({0})"), suffix
    )


def fit_standard(
    train: DataFrame, columns: Sequence[str], suffix: str = ""
) -> StandardScaler:
    """Fit a scaler from each column's mean and population standard deviation in one scan."""
    stats = collect_column_stats(
        train,
        columns,
        aggregates.mean("{0}"),
        aggregates.stable_dispersion("stddev_pop", "{0}"),
    )
    return StandardScaler(*stats, suffix)


def fit_scaler(
    scaler_type: str, train: DataFrame, columns: Sequence[str], suffix: str = ""
) -> Scaler:
    """Fit a scaler of the given type, ``min_max`` or ``standard``."""
    fit_fns = {MIN_MAX: fit_min_max, STANDARD: fit_standard}
    if scaler_type not in fit_fns:
        raise ValueError(
            f"the scaler must be one of {', '.join(fit_fns)}, not {scaler_type}"
        )
    return fit_fns[scaler_type](train, columns, suffix)
