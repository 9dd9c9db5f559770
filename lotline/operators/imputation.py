"""Missing value imputation using statistics fitted on training data."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.frames import require_columns
from lotline.functions.sql import quoted
from lotline.operators.fitted import Fitted
from lotline.operators.missing import count_non_null
from lotline.operators.profiles import compute_modes
from lotline.operators.quantiles import exact_medians


@dataclass(frozen=True)
class Fills(Fitted):
    """Imputer with one fill value per column. A fill value of ``None`` leaves the column unchanged.

    An integer column is widened to hold a fractional fill value, which ``fillna`` would truncate.
    """

    values: dict[str, Any]

    def transform(self, df: DataFrame, count: str | None = None) -> DataFrame:
        """Impute nulls. ``count`` names an optional output column for the number of imputed values per row."""
        require_columns(df, self.values)
        fill_values = {
            column: value for column, value in self.values.items() if value is not None
        }
        column_exprs = {
            column: F.coalesce(quoted(column), F.lit(value))
            for column, value in fill_values.items()
        }
        if count:
            column_exprs[count] = len(fill_values) - count_non_null(list(fill_values))
        return df.withColumns(column_exprs)


def fit_mode_fills(train: DataFrame, columns: Sequence[str]) -> Fills:
    """Fit a mode imputer for categorical columns, breaking ties by the smallest value."""
    require_columns(train, columns)
    dtypes = dict(train.dtypes)
    modes = {}
    for dtype in {dtypes[column] for column in columns}:
        modes_df = compute_modes(
            train, [column for column in columns if dtypes[column] == dtype]
        )
        modes |= dict(modes_df.select("column_name", "mode_value").collect())
    return Fills({column: modes[column] for column in columns})


def fit_median_fills(train: DataFrame, columns: Sequence[str]) -> Fills:
    """Fit an exact median imputer for numeric columns, averaging the middle two values for an even count."""
    return Fills(exact_medians(train, columns))
