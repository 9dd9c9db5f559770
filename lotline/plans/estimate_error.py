"""Analyse the price estimate error by location and rank the features associated with it."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.operators.correlation import pair_statistics
from lotline.operators.group_summary import summarise_groups
from lotline.operators.significance import one_way_anova, welch_tests
from lotline.plans.cleaning import read_clean_homes
from lotline.plans.homes import (
    COUNTIES,
    ERROR,
    ABS_ERROR,
    EXPLORED_FEATURES,
    read_sold_properties,
    with_derived_features,
)
from lotline.sources.storage import stage
from lotline.sources.tables import Source

TARGETS = (ERROR, ABS_ERROR)
FACTORS = (
    "county",
    "age_bin",
    "regionidcity",
    "regionidzip",
    "heatingorsystemdesc",
    "propertylandusedesc",
)
# Bounds the rank error of the approximate median to 1/500 of a group's row count.
MEDIAN_ACCURACY = 500


def _effect_size_desc(column: str) -> Column:
    # Round so that the same feature in different units ties despite floating-point noise.
    return F.round(column, 14).desc_nulls_last()


def error_by_county_and_era(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the estimate error of the clean homes by county and building era."""
    return summarise_groups(
        read_clean_homes(spark, source, "county", "age_bin", *TARGETS),
        ["county", "age_bin"],
        F.count("*").alias("row_count"),
        F.avg(ERROR).alias("mean_logerror"),
        median_abs_logerror=(ABS_ERROR, 0.5),
    )


def error_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the estimate error by city, with a t-statistic against the mean error of all sales."""
    errors = stage(
        read_sold_properties(spark, source, "regionidcity", ERROR).dropna(subset=ERROR),
        "errors",
    )
    (overall_mean,) = errors.agg(F.avg(ERROR)).first()
    standard_error = F.stddev_samp(ERROR) / F.sqrt(F.count("*"))
    t_statistic = F.when(
        F.min(ERROR) < F.max(ERROR),
        F.try_divide(F.avg(ERROR) - overall_mean, standard_error),
    )
    city_stats = summarise_groups(
        with_derived_features(errors, [ABS_ERROR]),
        ["regionidcity"],
        F.count("*").alias("n"),
        F.avg(ERROR).alias("mean_logerror"),
        t_statistic.alias("t_statistic"),
        median_abs_logerror=(ABS_ERROR, 0.5),
    )
    return city_stats.select(
        "regionidcity", "n", "mean_logerror", "median_abs_logerror", "t_statistic"
    )


def approx_median_error_by_zip(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the approximate median absolute error per ZIP code in a single pass."""
    errors = read_sold_properties(spark, source, "regionidzip", ABS_ERROR).dropna(
        subset=ABS_ERROR
    )
    return errors.groupBy("regionidzip").agg(
        F.count("*").alias("n"),
        F.percentile_approx(ABS_ERROR, 0.5, MEDIAN_ACCURACY).alias(
            "median_abs_logerror"
        ),
    )


def error_county_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each county's mean signed and absolute error with all other homes using Welch's t-test."""
    return welch_tests(
        read_clean_homes(spark, source, "county", *TARGETS), "county", COUNTIES, TARGETS
    )


def rank_error_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the numeric features by R-squared against the signed and absolute estimate error."""
    homes = read_clean_homes(spark, source, *EXPLORED_FEATURES, *TARGETS)
    pairs = [(feature, target) for target in TARGETS for feature in EXPLORED_FEATURES]
    correlations = pair_statistics(homes, pairs).selectExpr(
        "column_y AS target", "column_x AS feature", "n", "correlation", "r_squared"
    )
    rank_window = Window.partitionBy("target").orderBy(
        _effect_size_desc("r_squared"), "feature"
    )
    return correlations.withColumn("driver_rank", F.row_number().over(rank_window))


def rank_categorical_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Rank location, era, heating and land use by the absolute error variance they explain (eta-squared)."""
    homes = read_clean_homes(spark, source, *FACTORS, ABS_ERROR)
    anova_results = one_way_anova(
        homes, FACTORS, ABS_ERROR, null_is_level=True
    ).selectExpr("factor", "levels AS level_count", "eta_squared", "f_statistic")
    # An unpartitioned window is safe here because there is only one row per factor.
    rank_window = Window.orderBy(_effect_size_desc("eta_squared"), "factor")
    return anova_results.withColumn("driver_rank", F.row_number().over(rank_window))
