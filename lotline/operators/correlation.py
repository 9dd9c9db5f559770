"""Correlations and least-squares lines for many pairs of columns in one scan."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.frames import compute_centering_offsets, require_columns, append_null_row
from lotline.functions.aggregates import mean, stable_dispersion
from lotline.functions.sql import array, double, quoted, text

ColumnPair = tuple[str, str]


def explode_pairs(
    df: DataFrame, pairs: Sequence[ColumnPair], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per column pair.

    The output has ``passthrough_columns``, the ``pair`` index, and the values ``x`` and ``y``.
    If either value is null, both are set to null.
    """
    columns = list(dict.fromkeys(column for pair in pairs for column in pair))
    require_columns(df, [*passthrough_columns, *columns])
    pair_structs = array(
        f"struct({pair_index}, {columns.index(x)}, {columns.index(y)})"
        for pair_index, (x, y) in enumerate(pairs)
    )
    passthrough_exprs = list(map(quoted, passthrough_columns))
    return (
        df.selectExpr(*passthrough_exprs, f"{array(map(quoted, columns))} AS _values")
        .selectExpr("*", f"inline({pair_structs}) AS (pair, _x, _y)")
        .selectExpr(
            *passthrough_exprs,
            "pair",
            "IF(_values[_y] IS NULL, NULL, _values[_x]) AS x",
            "IF(_values[_x] IS NULL, NULL, _values[_y]) AS y",
        )
    )


def pair_name_exprs(pairs: Sequence[ColumnPair]) -> list[str]:
    """Return SQL expressions that map a ``pair`` index to its ``column_x`` and ``column_y`` names."""
    x_names, y_names = (array(map(text, names)) for names in zip(*pairs))
    return [f"{x_names}[pair] AS column_x", f"{y_names}[pair] AS column_y"]


def pair_statistics(
    df: DataFrame, pairs: Sequence[ColumnPair], by: Sequence[str] = ()
) -> DataFrame:
    """Compute regression statistics per group and pair, over the ``n`` rows where both columns are non-null.

    ``slope`` and ``intercept`` describe the regression of y on x, and are null unless x varies.
    ``correlation`` (Pearson) and ``r_squared`` are null unless both columns vary. ``sxx``, ``syy``
    and ``sxy`` are the centred sums of squares and cross-products.
    """
    pairs_df = explode_pairs(df if by else append_null_row(df), pairs, by)
    agg_exprs = [
        "count(x) AS n",
        "min(x) AS min_x",
        "max(x) AS max_x",
        f"{mean('x')} AS mean_x",
        f"{mean('y')} AS mean_y",
        f"count(x) * {stable_dispersion('var_pop', 'x')} AS sxx",
        f"count(x) * {stable_dispersion('var_pop', 'y')} AS syy",
        "IF(min(x) < max(x) AND min(y) < max(y), count(x) * covar_pop(x, y), 0) AS sxy",
    ]
    pearson_sql = "greatest(-1, least(1, sxy / (sqrt(sxx) * sqrt(syy))))"
    return (
        pairs_df.groupBy(*by, "pair")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*",
            *pair_name_exprs(pairs),
            "try_divide(sxy, sxx) AS slope",
            f"IF(sxx > 0 AND syy > 0, {pearson_sql}, NULL) AS correlation",
        )
        .selectExpr(
            "*",
            "mean_y - slope * mean_x AS intercept",
            "correlation * correlation AS r_squared",
        )
        .drop("pair")
    )


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and ``correlation``, as in :func:`pair_statistics`, for every pair of ``columns``.

    To avoid exploding the input per pair, rows are pre-aggregated by null pattern. Each pair then
    combines the patterns in which both of its columns are non-null.
    """
    require_columns(df, [*by, *columns])
    group_keys = list(map(quoted, by))
    value_columns = [f"_value_{index}" for index in range(len(columns))]
    centred_exprs = (
        f"{quoted(c)} - {double(o)} AS {v}"
        for c, o, v in zip(
            columns, compute_centering_offsets(df, columns), value_columns
        )
    )
    stats_template = "struct(sum({0}) AS total, sum({0} * {0}) AS squares, min({0}) AS low, max({0}) AS high)"
    stats_sql = array(map(stats_template.format, value_columns))
    products_sql = array(f"sum({x} * {y})" for x, y in combinations(value_columns, 2))
    null_patterns_df = (
        (df if by else append_null_row(df))
        .selectExpr(*group_keys, *centred_exprs)
        .groupBy(*group_keys, *map(F.isnull, value_columns))
        .agg(
            F.expr("count(1) AS _rows"),
            F.expr(f"{stats_sql} AS _figures"),
            F.expr(f"{products_sql} AS _products"),
        )
    )
    pair_structs = array(
        f"struct({pair_index}, {x}, {y})"
        for pair_index, (x, y) in enumerate(combinations(range(len(columns)), 2))
    )
    pairs_df = null_patterns_df.selectExpr(
        "*", f"inline({pair_structs}) AS (pair, _x, _y)"
    ).selectExpr(
        *group_keys,
        "pair",
        "_products[pair] AS xy",
        "IF(_products[pair] IS NULL, NULL, _rows) AS rows",
        "IF(_products[pair] IS NULL, NULL, _figures[_x]) AS x",
        "IF(_products[pair] IS NULL, NULL, _figures[_y]) AS y",
    )
    norm_exprs = [
        f"sqrt(sum({v}.squares) - pow(sum({v}.total), 2) / sum(rows))" for v in "xy"
    ]
    pearson_sql = f"try_divide(sum(xy) - sum(x.total) * sum(y.total) / sum(rows), {' * '.join(norm_exprs)})"
    both_vary = "min(x.low) < max(x.high) AND min(y.low) < max(y.high)"
    return (
        pairs_df.groupBy(*group_keys, "pair")
        .agg(
            F.expr("coalesce(sum(rows), 0) AS n"),
            F.expr(
                f"IF({both_vary}, greatest(-1, least(1, {pearson_sql})), NULL) AS correlation"
            ),
        )
        .selectExpr(
            *group_keys,
            *pair_name_exprs(list(combinations(columns, 2))),
            "n",
            "correlation",
        )
    )
