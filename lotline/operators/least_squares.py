"""Ordinary least squares in two scans, one for the means and one for the co-moments.

Spark aggregates the rows, optionally by group, into means and co-moments. The size of the resulting
normal equations depends only on the number of features. The same scans therefore support a global
model, a model per group and a model with per-group intercepts, and show whether each solution is unique.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.frames import compute_centering_offsets, require_columns
from lotline.functions.sql import array, double, quoted
from lotline.operators.fitted import Fitted

PREDICTION_COL = "prediction"
MAX_GROUPS = 1000
# Features are collinear if a linear combination of them has less than this fraction of their variance.
_COLLINEARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearModel(Fitted):
    """Linear model that adds ``prediction``, which is null if a feature is null or the training set was empty.

    ``rows`` is the training row count. ``unique`` is false if other weights would fit equally well.
    """

    weights: dict[str, float | None]
    intercept: float | None
    rows: int
    unique: bool

    def prediction(self) -> Column:
        terms = [
            f"{double(weight)} * {quoted(feature)}"
            for feature, weight in self.weights.items()
        ]
        return F.expr(" + ".join([double(self.intercept), *terms]))

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.weights)
        return df.withColumn(PREDICTION_COL, self.prediction())


@dataclass(frozen=True)
class GroupModels(Fitted):
    """Adds ``prediction`` using the model for the row's group, or ``fallback`` if the group has none."""

    by: str
    groups: list[Any]
    models: list[LinearModel]
    fallback: LinearModel | None = None

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(
            df, {self.by, *(f for model in self.models for f in model.weights)}
        )
        case_expr = F.when(F.lit(False), F.lit(0.0))
        for group, model in zip(self.groups, self.models):
            case_expr = case_expr.when(
                F.col(self.by).eqNullSafe(group), model.prediction()
            )
        return df.withColumn(
            PREDICTION_COL,
            case_expr.otherwise(self.fallback and self.fallback.prediction()),
        )


@dataclass(frozen=True)
class GroupMoments:
    """Row count, mean vector and scatter matrix of the features followed by the target."""

    rows: int
    mean: np.ndarray
    scatter: np.ndarray


@dataclass(frozen=True)
class Moments:
    """Per-group sufficient statistics for least squares."""

    features: list[str]
    by: str | None
    groups: Mapping[Any, GroupMoments]

    def combined(self) -> GroupMoments:
        """Merge the moments of all groups. Requires at least one group."""
        groups = list(self.groups.values())
        row_count = sum(group.rows for group in groups)
        reference_mean = groups[0].mean
        mean = (
            reference_mean
            + sum(group.rows * (group.mean - reference_mean) for group in groups)
            / row_count
        )
        scatter = sum(
            g.scatter + g.rows * np.outer(g.mean - mean, g.mean - mean) for g in groups
        )
        return GroupMoments(row_count, mean, scatter)

    def overall(self) -> LinearModel:
        """Fit a single model to all rows."""
        if not self.groups:
            return LinearModel(dict.fromkeys(self.features), None, 0, False)
        return self._solve(self.combined())

    def per_group(self, fallback: LinearModel | None = None) -> GroupModels:
        """Fit a separate model for each group that has a unique solution."""
        return self._determined(self.groups, fallback)

    def intercept_per_group(self, fallback: LinearModel | None = None) -> GroupModels:
        """Fit shared slopes and per-group intercepts (fixed effects), as if the groups were one-hot encoded."""
        within_scatter = sum(group.scatter for group in self.groups.values())
        pooled_moments = {
            key: GroupMoments(group.rows, group.mean, within_scatter)
            for key, group in self.groups.items()
        }
        return self._determined(pooled_moments, fallback)

    def _determined(
        self, groups: Mapping[Any, GroupMoments], fallback: LinearModel | None
    ) -> GroupModels:
        models = {
            key: model
            for key, group in groups.items()
            if (model := self._solve(group)).unique
        }
        return GroupModels(self.by, list(models), list(models.values()), fallback)

    def _solve(self, group: GroupMoments) -> LinearModel:
        # Solve using the correlation matrix so that a feature's scale cannot make it appear collinear.
        scale = np.sqrt(np.diag(group.scatter)[:-1].clip(min=0))
        scale[scale == 0] = 1
        correlations = group.scatter[:-1, :-1] / np.outer(scale, scale)
        scaled_weights, _, rank, _ = np.linalg.lstsq(
            correlations, group.scatter[:-1, -1] / scale, _COLLINEARITY_TOLERANCE
        )
        weights = scaled_weights / scale
        return LinearModel(
            weights=dict(zip(self.features, weights.tolist())),
            intercept=float(group.mean[-1] - weights @ group.mean[:-1]),
            rows=group.rows,
            unique=bool(rank == len(self.features)),
        )


def compute_moments(
    train: DataFrame, features: Sequence[str], target: str, by: str | None = None
) -> Moments:
    """Compute moments over rows with no missing feature or target, optionally ``by`` a low-cardinality column."""
    require_columns(train, [*features, target, *([by] if by else [])])
    columns = [*features, target]
    offsets = compute_centering_offsets(train, columns)
    centered_exprs = {
        f"_offset_{index}": f"{quoted(column)} - {double(offset)}"
        for index, (column, offset) in enumerate(zip(columns, offsets))
    }
    # Separate incomplete rows with a grouping key. A filter would be pushed down and would
    # duplicate the full expression of every derived feature.
    agg_rows = (
        train.selectExpr(
            f"{quoted(by) if by else 'true'} AS _group",
            *(f"{sql} AS {name}" for name, sql in centered_exprs.items()),
        )
        .groupBy(
            "_group", F.expr(f"nanvl({' + '.join(centered_exprs)}, NULL) IS NOT NULL")
        )
        .agg(
            F.expr("count(1)"),
            F.expr(array(f"sum({x})" for x in centered_exprs)),
            F.expr(
                array(
                    f"IF(min({x}) = max({x}), min({x}), NULL)" for x in centered_exprs
                )
            ),
            F.expr(
                array(
                    f"sum({x} * {y})"
                    for x, y in combinations_with_replacement(centered_exprs, 2)
                )
            ),
        )
        .take(2 * MAX_GROUPS + 1)
    )
    if len({row[0] for row in agg_rows}) > MAX_GROUPS:
        raise ValueError(
            f"{by} has more than {MAX_GROUPS} values, too many for a model each"
        )
    groups = {
        key: _group(offsets, *stats)
        for key, is_complete, *stats in agg_rows
        if is_complete
    }
    return Moments(list(features), by, groups)


def _group(
    offsets: Sequence[float],
    row_count: int,
    sums: list,
    constants: list,
    cross_products: list,
) -> GroupMoments:
    upper_triangle = np.zeros((len(sums), len(sums)))
    upper_triangle[np.triu_indices(len(sums))] = cross_products
    scatter = (
        upper_triangle + np.triu(upper_triangle, 1).T - np.outer(sums, sums) / row_count
    )
    # Give constant columns their exact value and zero variance, which rounding error would otherwise perturb.
    is_varying = np.array([constant is None for constant in constants])
    centered_mean = np.where(
        is_varying, np.array(sums) / row_count, np.array(constants, float)
    )
    return GroupMoments(
        row_count,
        np.array(offsets, float) + centered_mean,
        scatter * np.outer(is_varying, is_varying),
    )


def fit_least_squares(
    train: DataFrame, features: Sequence[str], target: str
) -> LinearModel:
    """Fit a least-squares model with an intercept, using the minimum-norm solution if it is not unique."""
    return compute_moments(train, features, target).overall()
