"""Linear and nonlinear models of log error and tax value, evaluated on held-out data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.frames import create_local_df
from lotline.operators.encoding import Indicators
from lotline.operators.fitted import Chain, Fitted
from lotline.operators.imputation import Fills
from lotline.operators.kmeans import fit_kmeans
from lotline.operators.least_squares import PREDICTION_COL, fit_least_squares
from lotline.operators.quantiles import exact_medians
from lotline.operators.regressors import (
    fit_forest,
    fit_linear_with_residual_forest,
    fit_quadratic,
)
from lotline.operators.scaling import fit_min_max
from lotline.operators.scoring import ablation_importances, rmse, with_median_baseline
from lotline.operators.splits import SPLIT, TEST, TRAIN, VALIDATE, filter_split
from lotline.plans.cleaning import read_clean_homes
from lotline.plans.homes import (
    AREA,
    ERROR,
    HOME_KEY,
    LOCATION_AND_AGE,
    LOT,
    SEED,
    VALUE,
    with_id_split,
)
from lotline.plans.linear_models import ERROR_FEATURES, read_labelled_examples
from lotline.plans.model_data import CLUSTER, CLUSTER_COUNT, CLUSTER_INDICATORS
from lotline.session import run_concurrently
from lotline.sources.tables import Source
from lotline.sources.versions import publish

VALUE_TREND_FEATURES = (
    "bathroomcnt",
    "bedroomcnt",
    AREA,
    "age",
    "latitude",
    "longitude",
)
VALUE_FEATURES = (*VALUE_TREND_FEATURES, LOT)
# The log error is mostly noise, so its models are regularised. With bootstrapping disabled, each tree
# uses every training row, so its training error cannot exceed that of a constant prediction.
ERROR_RIDGE_PENALTY = 0.0001
ERROR_FOREST = {
    "numTrees": 10,
    "maxDepth": 5,
    "minInstancesPerNode": 20,
    "featureSubsetStrategy": "0.5",
    "bootstrap": False,
}
VALUE_FOREST = {
    "numTrees": 10,
    "maxDepth": 7,
    "minInstancesPerNode": 20,
    "featureSubsetStrategy": "0.7",
}


def fit_error_candidates(train: DataFrame) -> dict[str, Fitted]:
    """Fit four candidate models of the log error on scaled features, in order of increasing complexity."""

    def linear() -> Fitted:
        return fit_least_squares(train, ERROR_FEATURES, ERROR)

    def linear_with_clusters() -> Fitted:
        centres = fit_kmeans(
            train, LOCATION_AND_AGE, CLUSTER_COUNT, SEED, CLUSTER
        ).centres
        encoder = Chain([centres, Indicators({CLUSTER: CLUSTER_INDICATORS})])
        features = [*ERROR_FEATURES, *CLUSTER_INDICATORS]
        return Chain(
            [encoder, fit_least_squares(encoder.transform(train), features, ERROR)]
        )

    def quadratic_ridge() -> Fitted:
        return fit_quadratic(train, ERROR_FEATURES, ERROR, ERROR_RIDGE_PENALTY)

    def random_forest() -> Fitted:
        return fit_forest(train, ERROR_FEATURES, ERROR, SEED, **ERROR_FOREST)

    fit_fns = (linear, linear_with_clusters, quadratic_ridge, random_forest)
    # MLlib cannot fit an empty DataFrame, so fall back to the linear model, which then predicts null.
    models = (
        [linear()] * len(fit_fns)
        if train.isEmpty()
        else run_concurrently(train.sparkSession, *fit_fns)
    )
    return {fit_fn.__name__: model for fit_fn, model in zip(fit_fns, models)}


def compare_error_models(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fit four models of the log error and select the one with the lowest validation RMSE.

    Publishes every home's ``predictions``, the ``scores`` of the models and the median baseline,
    and the selected ``model``. Test scores are reported only for that model and the baseline. If the
    training set is empty, the baseline, predictions and best model are null.
    """
    homes = read_labelled_examples(spark, source, "property_id")
    scaler = fit_min_max(filter_split(homes, TRAIN), ERROR_FEATURES)
    scaled = scaler.transform(homes)
    models, scored = run_concurrently(
        spark,
        lambda: fit_error_candidates(filter_split(scaled, TRAIN)),
        lambda: with_median_baseline(scaled, ERROR),
    )
    prediction_columns = {
        name: f"{PREDICTION_COL}_{number}"
        for number, name in enumerate(models, start=1)
    }
    for name, model in models.items():
        scored = model.transform(scored).withColumnRenamed(
            PREDICTION_COL, prediction_columns[name]
        )

    with publish(spark, output) as version:
        predictions = version.write(
            "predictions",
            scored.select(
                *HOME_KEY, SPLIT, ERROR, "baseline", *prediction_columns.values()
            ),
        )
        best_name, scores = _select_best_model(predictions, prediction_columns)
        version.write("scores", scores)
        Chain([scaler, models[best_name]]).save(version)
    return predictions.withColumn(
        "best_model", F.when(F.isnotnull("baseline"), list(models).index(best_name) + 1)
    )


def _select_best_model(
    predictions: DataFrame, prediction_columns: dict[str, str]
) -> tuple[str, DataFrame]:
    """Return the name of the model with the lowest validation RMSE (first on ties) and the scores table."""
    all_columns = {"baseline": "baseline", **prediction_columns}
    rmse_by_split = predictions.groupBy(SPLIT).agg(
        *(rmse(ERROR, c).alias(name) for name, c in all_columns.items())
    )
    errors = {
        (name, row[SPLIT]): row[name]
        for row in rmse_by_split.collect()
        for name in all_columns
    }
    best_name = min(
        prediction_columns, key=lambda name: errors.get((name, VALIDATE)) or 0.0
    )
    scores = [
        (
            number,
            name,
            errors.get((name, TRAIN)),
            errors.get((name, VALIDATE)),
            errors.get((name, TEST)) if name in ("baseline", best_name) else None,
            name == best_name,
        )
        for number, name in enumerate(all_columns)
    ]
    schema = (
        "number int, model string, train_rmse double, validate_rmse double, test_rmse double, "
        "chosen boolean"
    )
    return best_name, create_local_df(predictions.sparkSession, scores, schema)


def _fit_value_model(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, Chain, DataFrame]:
    """Fit the tax value model on the training set, and return the homes, model and feature importances."""
    homes = with_id_split(
        read_clean_homes(spark, source, *HOME_KEY, *VALUE_FEATURES, VALUE),
        "prediction_id",
    )
    medians = exact_medians(filter_split(homes, TRAIN), VALUE_FEATURES)
    imputer = Fills({feature: median or 0.0 for feature, median in medians.items()})
    train = imputer.transform(filter_split(homes, TRAIN))
    regressor = fit_linear_with_residual_forest(
        train, VALUE_TREND_FEATURES, VALUE_FEATURES, VALUE, SEED, **VALUE_FOREST
    )
    model = Chain([imputer, regressor])
    return (
        homes,
        model,
        ablation_importances(
            filter_split(homes, VALIDATE), model, imputer.values, VALUE
        ),
    )


def tax_value_model(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Predict each cleaned home's tax value from its size, room counts, age and location.

    Publishes the model and, as ``contributions``, the result of :func:`tax_value_contributions`.
    """
    homes, model, importances = _fit_value_model(spark, source)
    with publish(spark, output) as version:
        run_concurrently(
            spark,
            lambda: model.save(version),
            lambda: version.write("contributions", importances),
        )
    return model.transform(homes).selectExpr(
        *HOME_KEY, SPLIT, VALUE, f"{PREDICTION_COL} AS predicted_value"
    )


def tax_value_contributions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each feature's ablation importance in the tax value model, given all the other features.

    Importance is the increase in validation error when the feature is replaced by its
    training median.
    """
    _, _, importances = _fit_value_model(spark, source)
    return importances
