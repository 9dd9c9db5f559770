"""Outlier removal based on the interquartile range (Tukey's fences)."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.frames import require_columns
from lotline.functions.sql import array, double, quoted, text
from lotline.operators.fitted import Fitted
from lotline.operators.quantiles import (
    approx_quantiles,
    exact_quantiles_of_subset,
    compute_column_histograms,
)

_log = logging.getLogger(__name__)

_QUARTILES = (0.25, 0.75)


@dataclass(frozen=True)
class Fence(Fitted):
    """Filter that keeps values strictly between ``q1 - k * IQR`` and ``q3 + k * IQR``.

    Nulls and boundary values are dropped, so no rows are kept if the quartiles are equal or unknown.
    """

    column: str
    k: float
    q1: float | None
    q3: float | None

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - self.k * (self.q3 - self.q1)

    @property
    def upper(self) -> float | None:
        return None if self.q3 is None else self.q3 + self.k * (self.q3 - self.q1)

    @property
    def condition(self) -> str:
        value = quoted(self.column)
        return f"{value} > {double(self.lower)} AND {value} < {double(self.upper)}"

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, [self.column])
        return df.filter(self.condition)

    def verdict(self) -> Column:
        """Label each value with its rejection reason (``missing``, ``low`` or ``high``), or else ``kept``."""
        value = F.col(quoted(self.column))
        return (
            F.when(value.isNull(), "missing")
            .when(value <= self.lower, "low")
            .when(value >= self.upper, "high")
            .otherwise("kept")
        )


@dataclass(frozen=True)
class Fences(Fitted):
    """A sequence of per-column fences, each fitted on the rows that passed the previous ones."""

    steps: list[Fence]

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, [fence.column for fence in self.steps])
        return df.filter(
            " AND ".join(["true", *(fence.condition for fence in self.steps)])
        )

    def losses(self, df: DataFrame) -> DataFrame:
        """Return one row per step with its bounds and its input, null and retained row counts."""
        step_exprs = [f"""struct(
                {step} AS step, {text(fence.column)} AS column_name,
                {double(fence.q1)} AS q1, {double(fence.q3)} AS q3,
                {double(fence.lower)} AS lower_fence, {double(fence.upper)} AS upper_fence,
                count_if(_passed >= {step - 1}) AS rows_in,
                count_if(_passed >= {step - 1} AND {quoted(fence.column)} IS NULL) AS rows_null,
                count_if(_passed >= {step}) AS rows_kept
            )""" for step, fence in enumerate(self.steps, start=1)]
        first_failure_sql = " ".join(
            f"WHEN ({fence.condition}) IS NOT TRUE THEN {steps_passed}"
            for steps_passed, fence in enumerate(self.steps)
        )
        annotated_df = df.selectExpr(
            "*", f"CASE {first_failure_sql} ELSE {len(self.steps)} END AS _passed"
        )
        return annotated_df.selectExpr(f"{array(step_exprs)} AS steps").selectExpr(
            "inline(steps)"
        )


def fit_fences(df: DataFrame, columns: Sequence[str], k: float) -> Fences:
    """Fit a fence from exact quartiles for each column in sequence, so column order matters.

    Histograms for all columns are computed together first. They bound how many rows earlier fences
    can have removed, and therefore how far the next quartiles can have shifted, which saves one scan
    per column. Several scans are still needed, so materialize ``df`` first if it is expensive to compute.
    """
    require_columns(df, columns)
    histograms = compute_column_histograms(
        df.selectExpr("*", "0 AS _every_row"), [*columns, "_every_row"]
    )
    row_count = histograms["_every_row"].count
    steps, max_rows_removed = [], 0
    for column in columns:
        remaining_df = Fences(steps).transform(df)
        q1, q3 = exact_quantiles_of_subset(
            remaining_df, column, _QUARTILES, histograms[column], max_rows_removed
        )
        if q1 is not None and q1 == q3:
            _log.warning(
                "Both quartiles of %s are %s, so its fence removes every row",
                column,
                q1,
            )
        fence = Fence(column, k, q1, q3)
        min_rows_kept = (
            0
            if q1 is None
            else histograms[column].surely_between(fence.lower, fence.upper)
        )
        steps = [*steps, fence]
        max_rows_removed = max_rows_removed + row_count - min_rows_kept
    return Fences(steps)


def estimate_fences(
    df: DataFrame, columns: Sequence[str], k: float, rank_error: float
) -> Fences:
    """Fit fences like :func:`fit_fences`, but from approximate quartiles, in exactly one scan per column."""
    steps = []
    for column in columns:
        quartiles = approx_quantiles(
            Fences(steps).transform(df), [column], _QUARTILES, rank_error
        )
        steps = [*steps, Fence(column, k, *quartiles[column])]
    return Fences(steps)


def remove_outliers(df: DataFrame, columns: Sequence[str], k: float) -> DataFrame:
    """Remove outliers by fitting and applying an exact fence to each column in sequence."""
    return fit_fences(df, columns, k).transform(df)
