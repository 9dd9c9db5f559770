"""Gaussian kernel density estimation with a per-row cost independent of the number of grid points.

Evaluating the kernel for every value at every grid point would take hundreds of exponentials per
value. Instead, as in the fast Gauss transform (Greengard and Strain, 1991), values are aggregated
into cells much narrower than the bandwidth. Let ``d`` and ``u`` be the offsets of a value and a
grid point from the cell centre, in bandwidths. Then

    exp(-(u - d)^2 / 2) = exp(-u^2 / 2) * sum over k of (u^k / k!) * (d^k * exp(-d^2 / 2))

and the last factor can be pre-aggregated per cell. No value is rounded or dropped, and the series
is truncated only where further terms are negligible in double precision.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.frames import require_columns
from lotline.functions.sql import array, double, quoted, text
from lotline.operators.joins import join_lookup
from lotline.sources.storage import stage

# |d| is at most 1/32 and the kernel underflows beyond |u| = 39, so 16 terms keep the error under 1e-11.
_CELLS_PER_BANDWIDTH = 16
_NUM_TAYLOR_TERMS = 16
_KERNEL_CUTOFF = 39
_MARGIN_BANDWIDTHS = 3


def density_curves(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), points: int = 200
) -> DataFrame:
    """Estimate a density curve for each group and column with at least two distinct values.

    The bandwidth follows Scott's rule. Grid points are evenly spaced from three bandwidths below
    the minimum to three above the maximum.
    """
    require_columns(df, [*by, *columns])
    curve_keys = [*by, "position"]
    values_sql = array(f"double({quoted(column)})" for column in columns)
    values_df = df.selectExpr(
        *by, f"posexplode({values_sql}) AS (position, value)"
    ).dropna(subset="value")
    bandwidths_df = values_df.groupBy(*curve_keys).agg(
        F.expr("count(1) AS n"),
        F.expr("stddev_samp(value) * pow(count(1), -0.2D) AS bandwidth"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )
    bandwidths_df = stage(bandwidths_df.filter("low < high"), "bandwidths")
    moments_df = _compute_cell_moments(
        join_lookup(
            values_df, bandwidths_df, curve_keys, ["value"], "inner", match_nulls=True
        ),
        bandwidths_df.columns,
    )

    margin_sql = f"{_MARGIN_BANDWIDTHS} * bandwidth"
    x_sql = f"(low - {margin_sql}) + point * ((high + {margin_sql}) - (low - {margin_sql})) / {points - 1}"
    series_sql = "0D"
    for power in reversed(range(_NUM_TAYLOR_TERMS)):
        series_sql = f"moment_{power} + u * ({series_sql})"
    kernel_sum_sql = f"sum(IF(abs(u) < {_KERNEL_CUTOFF}, exp(-u * u / 2) * ({series_sql}), 0D)) AS kernels"
    return (
        moments_df.selectExpr("*", f"explode(sequence(0, {points - 1})) AS point")
        .selectExpr(
            "*", f"({x_sql} - low) / bandwidth - cell / {_CELLS_PER_BANDWIDTH} AS u"
        )
        .groupBy(*bandwidths_df.columns, "point")
        .agg(F.expr(kernel_sum_sql))
        .selectExpr(
            *by,
            f"{array(map(text, columns))}[position] AS column_name",
            "point",
            "n",
            "bandwidth",
            f"{x_sql} AS x",
            "kernels / (n * bandwidth * sqrt(2 * pi())) AS density",
        )
    )


def _compute_cell_moments(values_df: DataFrame, curve_keys: Sequence[str]) -> DataFrame:
    """Sum ``d^k * exp(-d^2 / 2) / k!`` per curve and cell, for each Taylor term ``k``."""
    moment_exprs = [
        f"sum({' * '.join(['damping', *['d'] * power])}) / {double(math.factorial(power))} "
        f"AS moment_{power}"
        for power in range(_NUM_TAYLOR_TERMS)
    ]
    return (
        values_df.selectExpr(*curve_keys, "(value - low) / bandwidth AS place")
        .selectExpr("*", f"bigint(rint(place * {_CELLS_PER_BANDWIDTH})) AS cell")
        .selectExpr("*", f"place - cell / {_CELLS_PER_BANDWIDTH} AS d")
        .selectExpr("*", "exp(-d * d / 2) AS damping")
        .groupBy(*curve_keys, "cell")
        .agg(*map(F.expr, moment_exprs))
    )
