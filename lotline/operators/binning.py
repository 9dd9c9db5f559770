"""Bin a numeric column into labelled intervals."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.frames import require_columns
from lotline.operators.fitted import Fitted


@dataclass(frozen=True)
class Intervals(Fitted):
    """Right-closed bins from ``lowest`` to ``highest``, split at ``cuts``.

    Left edges are exclusive, so a value equal to ``lowest`` maps to null unless ``include_lowest`` is set.
    """

    column: str
    output: str
    cuts: list[float]
    lowest: float | None
    highest: float | None
    include_lowest: bool = False

    @property
    def labels(self) -> list[str]:
        """One label per interval, such as ``(1970.0, 2000.0]``."""
        edges = [
            "?" if edge is None else f"{edge:.1f}"
            for edge in (self.lowest, *self.cuts, self.highest)
        ]
        return [f"({left}, {right}]" for left, right in pairwise(edges)]

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, [self.column])
        value = F.col(self.column)
        is_below_range = (
            value < self.lowest if self.include_lowest else value <= self.lowest
        )
        label_expr = F.when(is_below_range, None)
        for right_edge, label in zip([*self.cuts, self.highest], self.labels):
            label_expr = label_expr.when(value <= right_edge, label)
        return df.withColumn(self.output, label_expr)


def fit_intervals(
    df: DataFrame,
    column: str,
    cuts: Sequence[float],
    output: str,
    include_lowest: bool = False,
) -> Intervals:
    """Fit bins at the given cut points, using the column's minimum and maximum as the outer edges."""
    if any(left >= right for left, right in pairwise(cuts)):
        raise ValueError(f"cuts must increase, got {cuts}")
    require_columns(df, [column])
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    return Intervals(column, output, list(cuts), min_value, max_value, include_lowest)
