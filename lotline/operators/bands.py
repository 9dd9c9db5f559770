"""Least-squares lines with 95% confidence bands, evaluated at evenly spaced points for plotting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.frames import create_local_df
from lotline.functions.draws import poisson_count, uniform_draw
from lotline.operators.correlation import (
    pair_name_exprs,
    explode_pairs,
    pair_statistics,
)

_Z_SCORE_95 = 1.959964
_BAND_COLUMNS = ("column_x AS feature", "point", "x", "fitted")
# With this many buckets, the error that bucketing adds to a bound is well under 1% of the band's width.
BOOTSTRAP_UNITS = 4096


def _evaluate_lines(lines_df: DataFrame, points: int) -> DataFrame:
    return (
        lines_df.selectExpr("*", f"explode(sequence(0, {points - 1})) AS point")
        .selectExpr("*", f"min_x + point * (max_x - min_x) / {points - 1} AS x")
        .selectExpr("*", "mean_y + slope * (x - mean_x) AS fitted")
    )


def normal_confidence_bands(
    df: DataFrame, features: Sequence[str], target: str, points: int = 100
) -> DataFrame:
    """Return each feature's regression line and confidence band, assuming normal, homoscedastic errors.

    Features with fewer than three values, or only one distinct value, are omitted.
    """
    return bands_from_lines(fit_lines_with_margins(df, features, target), points)


def fit_lines_with_margins(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Return :func:`pair_statistics` of the target on each feature, plus a 95% ``slope_margin`` where defined."""
    lines_df = pair_statistics(df, [(feature, target) for feature in features])
    margin_sql = (
        f"{_Z_SCORE_95}D * sqrt(greatest(0, syy - slope * sxy) / (n - 2) / sxx)"
    )
    return lines_df.selectExpr(
        "*", f"IF(n >= 3 AND sxx > 0, {margin_sql}, NULL) AS slope_margin"
    )


def bands_from_lines(lines_df: DataFrame, points: int = 100) -> DataFrame:
    """Compute :func:`normal_confidence_bands` from the output of :func:`fit_lines_with_margins`."""
    margin_sql = "slope_margin * sqrt(sxx / n + (x - mean_x) * (x - mean_x))"
    return _evaluate_lines(
        lines_df.filter("slope_margin IS NOT NULL"), points
    ).selectExpr(
        *_BAND_COLUMNS,
        f"fitted - {margin_sql} AS lower_bound",
        f"fitted + {margin_sql} AS upper_bound",
    )


def bootstrap_confidence_bands(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    keys: Sequence[str],
    seed: int,
    num_resamples: int = 1000,
    points: int = 100,
    units: int | None = BOOTSTRAP_UNITS,
) -> DataFrame:
    """Return each feature's regression line with a 95% percentile bootstrap confidence band.

    Rows are randomly assigned to ``units`` buckets and aggregated once. Each resample gives every
    bucket, and so each of its rows, a Poisson weight (Chamandy et al., "Estimating Uncertainty
    for Massive Data Streams", 2012). This makes the resampling cost independent of table size.
    If ``units`` is ``None`` or 0, rows are resampled individually, at O(rows * resamples) cost.
    """
    bucket_id = (
        F.floor(uniform_draw(keys, seed) * units) if units else F.xxhash64(*keys)
    )
    pairs = [(feature, target) for feature in features]
    stat_columns = ["min_x", "max_x", "mean_x", "mean_y", "slope"]
    fitted_rows = (
        pair_statistics(df, pairs)
        .filter("sxx > 0")
        .select("column_x", *stat_columns)
        .collect()
    )
    schema = ", ".join(
        ["column_x string", *(f"{name} double" for name in stat_columns)]
    )
    lines_df = F.broadcast(create_local_df(df.sparkSession, fitted_rows, schema))

    centred_df = (
        explode_pairs(df.withColumn("unit", bucket_id), pairs, ["unit"])
        .selectExpr("*", *pair_name_exprs(pairs))
        .join(lines_df, "column_x")
        .selectExpr("column_x", "unit", "x - mean_x AS dx", "y - mean_y AS dy")
    )
    resampled_df = _fit_bootstrap_lines(centred_df, num_resamples, seed)
    prediction_sql = "mean_y + resampled_level + resampled_slope * (x - mean_x)"
    return (
        _evaluate_lines(resampled_df.join(lines_df, "column_x"), points)
        .groupBy("column_x", "point", "x", "fitted")
        .agg(F.expr(f"percentile({prediction_sql}, array(0.025D, 0.975D)) AS bounds"))
        .selectExpr(
            *_BAND_COLUMNS, "bounds[0] AS lower_bound", "bounds[1] AS upper_bound"
        )
    )


def _fit_bootstrap_lines(
    centred_df: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Return the slope and the intercept at ``dx = 0`` for each resample in which ``dx`` varies."""
    terms = {"n": "1", "sx": "dx", "sy": "dy", "sxx": "dx * dx", "sxy": "dx * dy"}
    buckets_df = centred_df.groupBy("column_x", "unit").agg(
        *(F.expr(f"sum({term}) AS {name}") for name, term in terms.items()),
        F.expr("min(dx) AS low"),
        F.expr("max(dx) AS high"),
    )
    # Repartition first: the buckets may fit in one task, but each explodes into one row per resample.
    weighted_df = (
        buckets_df.repartition(
            centred_df.sparkSession.sparkContext.defaultParallelism, "unit"
        )
        .selectExpr("*", f"explode(sequence(1, {num_resamples})) AS resample")
        .withColumn("draw", uniform_draw(["unit", "resample"], seed + 1))
        .withColumn("times", poisson_count("draw"))
    )
    totals_df = weighted_df.groupBy("column_x", "resample").agg(
        *(F.expr(f"sum(times * {name}) AS {name}") for name in terms),
        F.expr(
            "min(IF(times > 0, low, NULL)) < max(IF(times > 0, high, NULL)) AS varies"
        ),
    )
    return (
        totals_df.filter("varies")
        .selectExpr(
            "*", "try_divide(n * sxy - sx * sy, n * sxx - sx * sx) AS resampled_slope"
        )
        .selectExpr(
            "column_x",
            "resampled_slope",
            "(sy - resampled_slope * sx) / n AS resampled_level",
        )
    )
