"""One-hot encode categorical columns as 0/1 indicator columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.frames import require_columns
from lotline.functions.sql import quoted
from lotline.operators.fitted import Fitted
from lotline.session import run_concurrently


@dataclass(frozen=True)
class Indicators(Fitted):
    """One-hot encoder. ``levels`` maps each categorical column to ``{indicator name: level}``.

    The same indicator columns are appended to every input. Nulls and levels without an indicator
    are encoded as all zeros. An indicator whose level is ``None`` is always 0.
    """

    levels: dict[str, dict[str, Any]]

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.levels)
        indicator_columns = {
            name: (F.col(quoted(column)) == level).eqNullSafe(True).cast("int")
            for column, indicators in self.levels.items()
            for name, level in indicators.items()
        }
        return df.withColumns(indicator_columns).drop(*self.levels)


def observed_levels(df: DataFrame, column: str, max_levels: int = 1000) -> list[Any]:
    """Return the sorted distinct non-null values of a column. Strings sort by code point.

    Raises ``ValueError`` if there are more than ``max_levels``, since each level becomes a column.
    """
    require_columns(df, [column])
    distinct_df = (
        df.select(quoted(column)).filter(F.isnotnull(quoted(column))).distinct()
    )
    levels = [level for (level,) in distinct_df.take(max_levels + 1)]
    if len(levels) > max_levels:
        raise ValueError(
            f"{column} has more than {max_levels} levels, too many for indicators"
        )
    return sorted(levels)


def fit_indicators(
    train_df: DataFrame,
    columns: Sequence[str],
    omit: Mapping[str, Any] | None = None,
    max_levels: int = 1000,
    expected: Mapping[str, Sequence[Any]] | None = None,
) -> Indicators:
    """Fit a one-hot encoder with one ``<column>_<level>`` indicator per level in ``train_df``.

    ``omit`` maps a column to its reference level, which gets no indicator. Spark column names are
    case-insensitive, so levels that differ only in case get the suffixes ``_2``, ``_3`` and so on
    after the first. A column's ``expected`` levels always get an indicator, which stays 0 if the
    level is absent from ``train_df``.
    """
    tasks = (
        partial(observed_levels, train_df, column, max_levels) for column in columns
    )
    used_names = {name.casefold() for name in train_df.columns}
    levels = {}
    for column, observed in zip(
        columns, run_concurrently(train_df.sparkSession, *tasks)
    ):
        reference_level = (omit or {}).get(column)
        levels[column] = {
            _reserve_unique_name(f"{column}_{level}", used_names): (
                level if level in observed else None
            )
            for level in sorted({*observed, *(expected or {}).get(column, ())})
            if level != reference_level
        }
    return Indicators(levels)


def _reserve_unique_name(base_name: str, used_names: set[str]) -> str:
    candidates = (
        base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
    )
    name = next(name for name in candidates if name.casefold() not in used_names)
    used_names.add(name.casefold())
    return name
