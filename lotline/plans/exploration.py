"""Aggregates for exploratory charts of the cleaned homes. Output size does not grow with the input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotline.operators.bands import (
    BOOTSTRAP_UNITS,
    bands_from_lines,
    bootstrap_confidence_bands,
    fit_lines_with_margins,
    normal_confidence_bands,
)
from lotline.operators.correlation import pairwise_correlations, pair_statistics
from lotline.operators.density import density_curves
from lotline.operators.histograms import compute_histograms, compute_pair_histograms
from lotline.operators.splits import TRAIN, VALIDATE, filter_split
from lotline.plans.cleaning import read_clean_homes
from lotline.plans.homes import (
    AREA,
    ERROR,
    ABS_ERROR,
    EXPLORED_FEATURES,
    HOME_KEY,
    LOT,
    SEED,
    VALUE,
    with_id_split,
)
from lotline.sources.tables import Source
from lotline.sources.versions import publish

EXPLORED_COLUMNS = (*EXPLORED_FEATURES, ABS_ERROR, ERROR)
COUNTY_EXPLORED_COLUMNS = ("age", "latitude", "longitude", "dollars_per_sqft", AREA)
VALUE_DRIVERS = (AREA, LOT, "bedroomcnt", "bathroomcnt", "latitude", "longitude")


def regression_lines(
    spark: SparkSession,
    source: Source,
    features: Sequence[str] = EXPLORED_FEATURES,
    target: str = ERROR,
) -> DataFrame:
    """Fit a simple linear regression of the target (log error by default) on each feature."""
    homes = read_clean_homes(spark, source, *features, target)
    pair_stats = pair_statistics(homes, [(feature, target) for feature in features])
    return pair_stats.selectExpr(
        "column_x AS feature", "n", "slope", "intercept", "r_squared"
    )


def regression_bands(
    spark: SparkSession,
    source: Source,
    features: Sequence[str] = EXPLORED_FEATURES,
    target: str = ERROR,
) -> DataFrame:
    """Return the regression line of the target on each feature, with its 95% confidence band."""
    return normal_confidence_bands(
        read_clean_homes(spark, source, *features, target), features, target
    )


def regression_bands_bootstrap(
    spark: SparkSession,
    source: Source,
    seed: int = SEED,
    features: Sequence[str] = (AREA, "age"),
    target: str = ERROR,
    units: int = BOOTSTRAP_UNITS,
) -> DataFrame:
    """Return the regression line of the target on each feature, with a 95% bootstrap confidence band.

    Rows are resampled in ``units`` random groups, or individually if ``units`` is 0.
    """
    homes = read_clean_homes(spark, source, *HOME_KEY, *features, target)
    return bootstrap_confidence_bands(
        homes, features, target, HOME_KEY, seed, units=units
    )


def confirm_target_drivers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    features: Sequence[str] = VALUE_DRIVERS,
    target: str = VALUE,
) -> DataFrame:
    """Regress the target on each feature using the training set, and evaluate on the validation set.

    ``validate_gain`` is the relative reduction in validation squared error compared with predicting
    the training mean. A driver is ``confirmed`` if the gain is positive and the absolute slope exceeds
    its 95% margin of error. Publishes the fitted ``lines`` and their ``bands``. The test set is not used.
    """
    homes = with_id_split(
        read_clean_homes(spark, source, "prediction_id", *features, target),
        "prediction_id",
    )
    with publish(spark, output) as version:
        lines = version.write(
            "lines",
            fit_lines_with_margins(filter_split(homes, TRAIN), features, target),
        )
        version.write("bands", bands_from_lines(lines))
    train_fits = lines.selectExpr(
        "column_x",
        "n AS train_rows",
        "mean_y AS train_mean",
        *(
            f"IF(slope_margin IS NULL, NULL, {name}) AS {name}"
            for name in ("slope", "intercept", "slope_margin")
        ),
    )
    validation_stats = pair_statistics(
        filter_split(homes, VALIDATE), [(feature, target) for feature in features]
    )
    sse_expr = "syy - 2 * slope * sxy + slope * slope * sxx + n * pow(mean_y - intercept - slope * mean_x, 2)"
    gain_expr = f"1 - try_divide({sse_expr}, syy + n * pow(mean_y - train_mean, 2))"
    return (
        validation_stats.drop("slope", "intercept")
        .join(train_fits, "column_x")
        .selectExpr(
            "column_x AS feature",
            *("train_rows", "n AS validate_rows", "slope", "intercept", "slope_margin"),
            f"{gain_expr} AS validate_gain",
            f"(abs(slope) > slope_margin AND {gain_expr} > 0) IS TRUE AS confirmed",
        )
    )


def pair_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise correlations of the twelve ``EXPLORED_COLUMNS``."""
    return pairwise_correlations(
        read_clean_homes(spark, source, *EXPLORED_COLUMNS), EXPLORED_COLUMNS
    )


def column_histograms(spark: SparkSession, source: Source, bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram for each of ``EXPLORED_COLUMNS``."""
    return compute_histograms(
        read_clean_homes(spark, source, *EXPLORED_COLUMNS), EXPLORED_COLUMNS, bins
    )


def pair_grids(spark: SparkSession, source: Source, bins: int = 20) -> DataFrame:
    """Compute a 2D histogram for each pair of ``EXPLORED_COLUMNS``, in place of scatter plots."""
    return compute_pair_histograms(
        read_clean_homes(spark, source, *EXPLORED_COLUMNS), EXPLORED_COLUMNS, bins=bins
    )


def county_pair_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute per-county correlations of age, coordinates, price per square foot and area."""
    homes = read_clean_homes(spark, source, "county", *COUNTY_EXPLORED_COLUMNS)
    return pairwise_correlations(homes, COUNTY_EXPLORED_COLUMNS, by=["county"])


def county_pair_grids(spark: SparkSession, source: Source, bins: int = 20) -> DataFrame:
    """Compute per-county 2D histograms of ``COUNTY_EXPLORED_COLUMNS``, with shared bin edges."""
    homes = read_clean_homes(spark, source, "county", *COUNTY_EXPLORED_COLUMNS)
    return compute_pair_histograms(
        homes, COUNTY_EXPLORED_COLUMNS, by=["county"], bins=bins
    )


def county_densities(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate per-county density curves of age, coordinates, price per square foot and area."""
    homes = read_clean_homes(spark, source, "county", *COUNTY_EXPLORED_COLUMNS)
    return density_curves(homes, COUNTY_EXPLORED_COLUMNS, by=["county"])
