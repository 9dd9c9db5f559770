"""Model evaluation: error metrics, a median baseline and feature importances."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.frames import require_columns
from lotline.functions.sql import array, double, quoted, text
from lotline.operators.fitted import Fitted
from lotline.operators.least_squares import PREDICTION_COL
from lotline.operators.quantiles import exact_medians
from lotline.operators.splits import SPLIT, TRAIN


def rmse(actual: str, predicted: str) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    error = f"({quoted(actual)} - {quoted(predicted)})"
    return F.expr(f"sqrt(avg({error} * {error}))")


def mae(actual: str, predicted: str) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return F.expr(f"avg(abs({quoted(actual)} - {quoted(predicted)}))")


def score_against_baseline(
    df: DataFrame,
    group_cols: Sequence[str],
    target: str,
    predicted: str = PREDICTION_COL,
) -> DataFrame:
    """Compute each group's row count ``n`` and the RMSE and MAE of ``baseline`` and the model."""
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        rmse(target, "baseline").alias("baseline_rmse"),
        rmse(target, predicted).alias("model_rmse"),
        mae(target, "baseline").alias("baseline_mae"),
        mae(target, predicted).alias("model_mae"),
    )


def medians_by_level(
    df: DataFrame, column: str, group_col: str, levels: Sequence[str]
) -> dict[str, float | None]:
    """Return the exact median of ``column`` for a few known levels of ``group_col``, sharing scans."""
    require_columns(df, [column, group_col])
    level_cols = [
        F.when(F.col(group_col) == level, F.col(column)).alias(level)
        for level in levels
    ]
    return exact_medians(df.select(*level_cols), levels)


def with_median_baseline(
    df: DataFrame, target: str, held_out_from: str = TRAIN
) -> DataFrame:
    """Add ``baseline``: the train median on train rows, and the ``held_out_from`` split's on others."""
    medians = medians_by_level(df, target, SPLIT, sorted({TRAIN, held_out_from}))
    baseline = F.when(F.col(SPLIT) == TRAIN, medians[TRAIN]).otherwise(
        medians[held_out_from]
    )
    return df.withColumn("baseline", baseline.cast("double"))


def ablation_importances(
    df: DataFrame, model: Fitted, fill_values: dict[str, float | None], target: str
) -> DataFrame:
    """Measure the increase in error when each feature is replaced by its entry in ``fill_values``.

    This is model-agnostic and takes one scan for all features. ``share`` is each feature's fraction
    of the total increase in squared error.
    """
    features = list(fill_values)
    ablated_exprs = [
        f"IF(_hidden = {position}, {double(fill_values[feature])}, {quoted(feature)}) AS {quoted(feature)}"
        for position, feature in enumerate(features)
    ]
    # Score each row once per ablated feature, and once unchanged as variant -1.
    variants_df = df.selectExpr(
        "*", f"explode(sequence(-1, {len(features) - 1})) AS _hidden"
    )
    rmse_df = (
        model.transform(
            variants_df.selectExpr("_hidden", quoted(target), *ablated_exprs)
        )
        .groupBy()
        .pivot("_hidden", list(range(-1, len(features))))
        .agg(rmse(target, PREDICTION_COL))
    )
    ablated_rmses = array(
        f"struct({text(feature)} AS feature, `{position}` AS rmse)"
        for position, feature in enumerate(features)
    )
    mse_increase = "greatest(0, pow({}, 2) - pow(`-1`, 2))"
    total_increase = " + ".join(
        mse_increase.format(f"`{position}`") for position in range(len(features))
    )
    return rmse_df.selectExpr("*", f"inline({ablated_rmses})").selectExpr(
        "feature",
        "`-1` AS rmse_with",
        "rmse AS rmse_without",
        f"try_divide({mse_increase.format('rmse')}, {total_increase}) AS share",
    )
