"""Hypothesis tests computed from grouped counts, means and variances."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.frames import create_local_df, require_columns
from lotline.functions.aggregates import stable_dispersion
from lotline.functions.distributions import f_upper_tail, t_two_sided_tail
from lotline.functions.sql import array, double, quoted, text
from lotline.operators.correlation import pair_statistics
from lotline.operators.least_squares import PREDICTION_COL, compute_moments

# A correlation is treated as perfect when 1 - r_squared is within this rounding tolerance.
_ROUNDING_TOLERANCE = 1e-14


def correlation_tests(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Compute each feature's Pearson correlation with the target and t-test it against zero.

    Test results are null for a perfect or undefined correlation, or with fewer than three rows.
    """
    pair_stats_df = pair_statistics(df, [(feature, target) for feature in features])
    is_testable = f"n >= 3 AND 1 - r_squared > {_ROUNDING_TOLERANCE}"
    return pair_stats_df.selectExpr(
        "column_x AS feature",
        "n",
        "correlation",
        f"IF({is_testable}, correlation * sqrt((n - 2) / (1 - r_squared)), NULL) AS t_statistic",
    ).withColumn("p_value", t_two_sided_tail(F.col("t_statistic"), F.col("n") - 2))


def coefficient_tests(
    train: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Fit a multiple linear regression and t-test each feature's coefficient against zero.

    Uses White's heteroskedasticity-robust (HC1) standard errors. ``variance_inflation`` is the
    factor by which collinearity with the other features inflates a coefficient's variance (VIF).
    Test results are null unless the fit is unique and has positive residual degrees of freedom.
    """
    moments = compute_moments(train, features, target)
    model = moments.overall()
    residual_dof = model.rows - len(features) - 1
    std_errors = vifs = [None] * len(features)
    if model.unique and residual_dof > 0:
        combined_moments = moments.combined()
        score_exprs = [
            f"({quoted(target)} - {PREDICTION_COL}) * ({quoted(feature)} - {double(mean)}) AS {quoted(feature)}"
            for feature, mean in zip(features, combined_moments.mean)
        ]
        score_moments = compute_moments(
            model.transform(train).selectExpr(*score_exprs, quoted(target)),
            features,
            target,
        )
        inv_scatter = np.linalg.inv(combined_moments.scatter[:-1, :-1])
        covariance = (
            inv_scatter
            @ score_moments.combined().scatter[:-1, :-1]
            @ inv_scatter
            * model.rows
            / residual_dof
        )
        std_errors = np.sqrt(np.diag(covariance))
        vifs = np.diag(inv_scatter) * np.diag(combined_moments.scatter)[:-1]
    coefficients_df = create_local_df(
        train.sparkSession,
        zip(features, model.weights.values(), std_errors, vifs),
        "feature string, coefficient double, standard_error double, variance_inflation double",
    )
    t_statistic = F.try_divide("coefficient", "standard_error")
    p_value = t_two_sided_tail(t_statistic, F.lit(residual_dof))
    return coefficients_df.withColumns({"t_statistic": t_statistic, "p_value": p_value})


def welch_tests(
    df: DataFrame, group_col: str, levels: Sequence[str | int], targets: Sequence[str]
) -> DataFrame:
    """Run a one-vs-rest Welch's t-test for each target and each of the ``levels`` in the data.

    Test results are null if either sample has fewer than two rows, or both samples are constant.
    """
    require_columns(df, [group_col, *targets])
    targets_sql = array(f"double({quoted(target)})" for target in targets)
    levels_sql = array(
        text(level) if isinstance(level, str) else str(level) for level in levels
    )
    values_df = df.selectExpr(
        f"array_position({levels_sql}, {quoted(group_col)}) AS own_level",
        f"posexplode({targets_sql}) AS (position, value)",
    ).selectExpr("*", f"explode(sequence(1, {len(levels)})) AS level")
    sample_exprs = {
        "in": "IF(own_level = level, value, NULL)",
        "out": "IF(own_level = level, NULL, value)",
    }
    agg_templates = {
        "n": "count({0})",
        "mean": "avg({0})",
        "noise": f"try_divide({stable_dispersion('var_samp', '{0}')}, count({{0}}))",
    }
    stats_df = values_df.groupBy("position", "level").agg(
        *(
            F.expr(f"{sql.format(value)} AS {name}_{sample}")
            for name, sql in agg_templates.items()
            for sample, value in sample_exprs.items()
        )
    )
    diff_variance = "nullif(noise_in + noise_out, 0)"
    dof_denominator = "try_divide(pow(noise_in, 2), n_in - 1) + try_divide(pow(noise_out, 2), n_out - 1)"
    results_df = stats_df.filter("n_in > 0").selectExpr(
        f"{array(map(text, targets))}[position] AS target",
        f"{levels_sql}[level - 1] AS {quoted(group_col)}",
        *("n_in", "n_out", "mean_in", "mean_out"),
        f"(mean_in - mean_out) / sqrt({diff_variance}) AS t_statistic",
        f"try_divide(pow({diff_variance}, 2), {dof_denominator}) AS degrees_of_freedom",
    )
    p_value = t_two_sided_tail(F.col("t_statistic"), F.col("degrees_of_freedom"))
    return results_df.withColumn("p_value", p_value)


def one_way_anova(
    df: DataFrame, factors: Sequence[str], target: str, null_is_level: bool = False
) -> DataFrame:
    """Run a one-way ANOVA per factor, returning the F-test and the variance explained (eta squared).

    Rows with a null factor are excluded from its test unless ``null_is_level``. Test results are
    null with fewer than two levels, or if the target is constant within every level.
    """
    require_columns(df, [*factors, target])
    # Centring keeps the sums of squares numerically stable when the target is far from zero.
    (grand_mean,) = df.agg(F.avg(target)).first()
    centred_df = df.select(
        *factors, (F.col(target) - grand_mean).alias("_value")
    ).dropna(subset="_value")
    factor_index_sql = " + ".join(
        f"{i} * (1 - grouping({quoted(factor)}))" for i, factor in enumerate(factors)
    )
    level_stats_df = centred_df.groupingSets(
        [[factor] for factor in factors], *factors
    ).agg(
        F.expr(f"{factor_index_sql} AS position"),
        F.expr("count(1) AS size"),
        F.expr("avg(_value) AS mean"),
        F.expr(f"count(1) * {stable_dispersion('var_pop', '_value')} AS squares"),
    )
    if not null_is_level:
        level_stats_df = level_stats_df.dropna(how="all", subset=list(factors))
    totals_df = level_stats_df.groupBy("position").agg(
        F.expr("sum(size) AS n"),
        F.expr("count(1) AS levels"),
        F.expr(
            "greatest(0, sum(size * mean * mean) - pow(sum(size * mean), 2) / sum(size)) AS across"
        ),
        F.expr("IF(count(1) > 1, nullif(sum(squares), 0), NULL) AS inside"),
    )
    factors_df = create_local_df(
        df.sparkSession, enumerate(factors), "position int, factor string"
    )
    results_df = factors_df.join(F.broadcast(totals_df), "position", "left").selectExpr(
        "factor",
        "coalesce(n, 0) AS n",
        "coalesce(levels, 0) AS levels",
        "try_divide(across * (n - levels), inside * (levels - 1)) AS f_statistic",
        "across / (across + inside) AS eta_squared",
    )
    p_value = f_upper_tail(
        F.col("f_statistic"), F.expr("levels - 1"), F.expr("n - levels")
    )
    return results_df.withColumn("p_value", p_value)
