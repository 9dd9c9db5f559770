"""MLlib regression models wrapped in the ``Fitted`` interface."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.frames import require_columns
from lotline.operators.fitted import Fitted
from lotline.operators.least_squares import PREDICTION_COL, fit_least_squares


@dataclass(frozen=True)
class MLlibModel(Fitted):
    """Adds ``prediction`` from a fitted MLlib pipeline. Features must not be null."""

    features: list[str]
    pipeline: PipelineModel

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.features)
        return self.pipeline.transform(df.drop(PREDICTION_COL)).drop(
            "_features", "_terms"
        )


@dataclass(frozen=True)
class CorrectedModel(Fitted):
    """Adds ``prediction`` as the sum of the base model's and the residual model's predictions."""

    base: Fitted
    correction: Fitted

    def transform(self, df: DataFrame) -> DataFrame:
        scored_df = self.correction.transform(
            self.base.transform(df).withColumnRenamed(PREDICTION_COL, "_base")
        )
        return scored_df.withColumn(
            PREDICTION_COL, F.col("_base") + F.col(PREDICTION_COL)
        ).drop("_base")


def fit_quadratic(
    train: DataFrame, features: Sequence[str], target: str, reg_param: float
) -> MLlibModel:
    """Fit a ridge regression on the features, their squares and their pairwise interactions."""
    return _fit_pipeline(
        train,
        features,
        PolynomialExpansion(degree=2, inputCol="_features", outputCol="_terms"),
        LinearRegression(
            featuresCol="_terms", labelCol=target, regParam=reg_param, solver="normal"
        ),
    )


def fit_forest(
    train: DataFrame,
    features: Sequence[str],
    target: str,
    seed: int,
    **settings: object,
) -> MLlibModel:
    """Fit a random forest, passing ``settings`` to MLlib's ``RandomForestRegressor``."""
    forest = RandomForestRegressor(
        featuresCol="_features", labelCol=target, seed=seed, **settings
    )
    return _fit_pipeline(train, features, forest)


def fit_linear_with_residual_forest(
    train: DataFrame,
    trend_features: Sequence[str],
    features: Sequence[str],
    target: str,
    seed: int,
    **settings: object,
) -> Fitted:
    """Fit a linear model for the trend, then a random forest on its residuals for local effects.

    Trees approximate trends poorly, so the combination outperforms either model alone. Exclude
    features with outliers from ``trend_features``: the linear model extrapolates without bound.
    """
    linear_model = fit_least_squares(train, trend_features, target)
    if linear_model.rows == 0:
        return linear_model
    residuals_df = linear_model.transform(train).select(
        *features, (F.col(target) - F.col(PREDICTION_COL)).alias(target)
    )
    return CorrectedModel(
        linear_model, fit_forest(residuals_df, features, target, seed, **settings)
    )


def _fit_pipeline(
    train: DataFrame, features: Sequence[str], *stages: object
) -> MLlibModel:
    require_columns(train, features)
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    return MLlibModel(list(features), Pipeline(stages=[assembler, *stages]).fit(train))
