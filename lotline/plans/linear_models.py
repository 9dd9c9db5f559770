"""Linear models of the log error, fitted on the training set and evaluated on every split."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.frames import create_local_df, require_columns
from lotline.operators.fitted import Chain
from lotline.operators.least_squares import (
    PREDICTION_COL,
    fit_least_squares,
    compute_moments,
)
from lotline.operators.scaling import fit_min_max
from lotline.operators.scoring import (
    medians_by_level,
    rmse,
    score_against_baseline,
    with_median_baseline,
)
from lotline.operators.significance import coefficient_tests
from lotline.operators.splits import SPLIT, TRAIN, filter_split
from lotline.plans.cleaning import read_clean_homes
from lotline.plans.clusters import DEFAULT_CENTRES
from lotline.plans.homes import (
    AREA,
    ERROR,
    LOCATION_AND_AGE,
    COUNTY_GROUPS,
    VALUE,
    read_properties,
    with_derived_features,
    with_id_split,
)
from lotline.session import run_concurrently
from lotline.sources.tables import Source
from lotline.sources.versions import Version, get_current_version, publish

ERROR_FEATURES = (
    "bathroomcnt",
    "bedroomcnt",
    AREA,
    VALUE,
    "age",
    "latitude",
    "longitude",
)


def read_labelled_examples(
    spark: SparkSession, source: Source, *extra_columns: str
) -> DataFrame:
    """Read the cleaned homes with their features, log error and a split assigned by sale id."""
    homes = read_clean_homes(
        spark, source, *extra_columns, "prediction_id", *ERROR_FEATURES, ERROR
    )
    return with_id_split(homes, "prediction_id")


def fit_error_model(train: DataFrame) -> Chain:
    """Fit a min-max scaler followed by a linear model. Scaling makes the coefficients comparable."""
    scaler = fit_min_max(train, ERROR_FEATURES)
    return Chain(
        [scaler, fit_least_squares(scaler.transform(train), ERROR_FEATURES, ERROR)]
    )


def linear_error_model(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fit and publish the linear model of the log error, and return its coefficients."""
    model = fit_error_model(filter_split(read_labelled_examples(spark, source), TRAIN))
    model.publish(spark, output)
    regression = model.steps[-1]
    coefficients = {**regression.weights, "intercept": regression.intercept}
    return create_local_df(
        spark,
        [
            (term, coefficient, regression.rows)
            for term, coefficient in coefficients.items()
        ],
        "term string, coefficient double, train_rows bigint",
    )


def linear_error_significance(spark: SparkSession, source: Source) -> DataFrame:
    """Test each feature's significance as a predictor of log error, controlling for the others."""
    train = filter_split(read_labelled_examples(spark, source), TRAIN)
    return coefficient_tests(
        fit_min_max(train, ERROR_FEATURES).transform(train), ERROR_FEATURES, ERROR
    )


def linear_error_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the linear model against the training median baseline on each split."""
    homes = read_labelled_examples(spark, source)
    model, with_baseline = run_concurrently(
        spark,
        lambda: fit_error_model(filter_split(homes, TRAIN)),
        lambda: with_median_baseline(homes, ERROR),
    )
    return score_against_baseline(model.transform(with_baseline), [SPLIT], ERROR)


def cluster_feature_gain(spark: SparkSession, source: Source) -> DataFrame:
    """Measure whether the default clusters improve RMSE, as indicators or with one model per cluster."""
    homes = read_labelled_examples(spark, source)
    scaler = fit_min_max(filter_split(homes, TRAIN), ERROR_FEATURES)
    centres = replace(DEFAULT_CENTRES, features=list(LOCATION_AND_AGE))
    homes = Chain([scaler, centres]).transform(homes)

    moments = compute_moments(
        filter_split(homes, TRAIN), ERROR_FEATURES, ERROR, by="cluster"
    )
    pooled_model = moments.overall()
    variants = {
        "plain": pooled_model,
        "indicators": moments.intercept_per_group(fallback=pooled_model),
        "per_cluster": moments.per_group(fallback=pooled_model),
    }
    for name, model in variants.items():
        homes = model.transform(homes).withColumnRenamed(PREDICTION_COL, name)
    scores = homes.groupBy(SPLIT).agg(
        F.count("*").alias("n"), *(rmse(ERROR, name).alias(name) for name in variants)
    )
    return scores.unpivot([SPLIT, "n"], list(variants), "variant", "rmse").select(
        "variant", SPLIT, "n", "rmse"
    )


def error_models_by_location(spark: SparkSession, source: Source) -> DataFrame:
    """Fit and evaluate separate models and baselines for Los Angeles county and everywhere else."""
    homes = read_labelled_examples(spark, source, "side")
    train = filter_split(homes, TRAIN)
    moments, medians = run_concurrently(
        spark,
        lambda: compute_moments(train, ERROR_FEATURES, ERROR, by="side"),
        lambda: medians_by_level(train, ERROR, "side", COUNTY_GROUPS),
    )
    baseline = F.when(
        F.col("side") == COUNTY_GROUPS[0], medians[COUNTY_GROUPS[0]]
    ).otherwise(medians[COUNTY_GROUPS[1]])
    return (
        moments.per_group()
        .transform(homes.withColumn("baseline", baseline))
        .groupBy("side", SPLIT)
        .agg(
            F.count("*").alias("n"),
            rmse(ERROR, "baseline").alias("baseline_rmse"),
            rmse(ERROR, PREDICTION_COL).alias("model_rmse"),
        )
    )


def score_properties(properties: DataFrame, saved: Version) -> DataFrame:
    """Predict the log error of raw property records with a saved model. Nulls are not imputed."""
    require_columns(properties, ["id", "parcelid", "yearbuilt"], "the properties")
    scored = Chain.load(saved).transform(with_derived_features(properties, ["age"]))
    return scored.selectExpr(
        "id", "parcelid", f"{PREDICTION_COL} AS predicted_logerror"
    )


def score_all_homes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    saved: str | None = None,
) -> DataFrame:
    """Publish the predicted log error of every property, sold or not.

    Uses the model published at ``saved``. If ``saved`` is not set, fits the linear model first and
    saves it alongside the predictions.
    """
    with publish(spark, output) as version:
        if not saved:
            fit_error_model(
                filter_split(read_labelled_examples(spark, source), TRAIN)
            ).save(version)
        model_version = get_current_version(spark, saved) if saved else version
        return version.write(
            "predictions",
            score_properties(read_properties(spark, source), model_version),
        )
