"""Grouped aggregates with exact quantiles, for any number of groups of any size.

Uses the iterative range refinement of :mod:`lotline.operators.quantiles`, but keeps the search
state in a DataFrame so that nothing is collected to the driver. Large groups are split across many
histogram cells for counting, and only the few values near each quantile are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.frames import require_columns
from lotline.functions.sql import array, double, quoted
from lotline.operators.joins import can_broadcast, join_lookup
from lotline.operators.quantiles import coarse_cell_sql, fine_cell_sql
from lotline.sources.storage import stage

# Cells are subdivided until they are small enough to sort in a single task.
SORT_LIMIT = 500_000


def summarise_groups(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    **quantiles: tuple[str, float],
) -> DataFrame:
    """Return ``df.groupBy(keys).agg(aggregates)`` plus a quantile column per ``name=(column, probability)``.

    Quantiles are exact, linearly interpolated and ignore nulls. Null keys form their own group.
    ``df`` is scanned at least three times, so stage it first if it is expensive to compute.
    """
    columns = list(dict.fromkeys(column for column, _ in quantiles.values()))
    require_columns(df, [*keys, *columns])
    values_sql = array(f"CAST({quoted(column)} AS DOUBLE)" for column in columns)
    values_df = (
        df.selectExpr(
            *map(quoted, keys), f"posexplode({values_sql}) AS (_series, _value)"
        )
        .filter("_value IS NOT NULL AND NOT isnan(_value)")
        .selectExpr("*", f"{coarse_cell_sql('_value')} AS _cell", "1L AS _weight")
    )
    quantile_specs = [
        (columns.index(column), probability)
        for column, probability in quantiles.values()
    ]
    bounds_df = _search_quantiles(values_df, list(keys), quantile_specs)

    # Union instead of join: both sides have only a few rows per group, and a join would not match null keys.
    aggregated_df = (
        df.groupBy(*keys).agg(F.expr("count(1) AS _rows"), *aggregates).drop("_rows")
    )
    passthrough_aggs = [
        F.max(quoted(name)).alias(name) for name in aggregated_df.columns[len(keys) :]
    ]
    quantile_aggs = [
        _interpolate_quantile(quantile_index).alias(name)
        for quantile_index, name in enumerate(quantiles)
    ]
    combined_df = aggregated_df.unionByName(bounds_df, allowMissingColumns=True)
    return combined_df.groupBy(*keys).agg(*passthrough_aggs, *quantile_aggs)


def _search_quantiles(
    values_df: DataFrame, keys: list[str], quantile_specs: list[tuple[int, float]]
) -> DataFrame:
    """Return two rows per group and quantile, with the values just below and above it in ``_low``."""
    searches_df = stage(
        _find_initial_cells(values_df, keys, quantile_specs), "quantile-cells"
    )
    if not can_broadcast(searches_df):
        grouped_values = values_df.groupBy(*keys, "_series", "_cell", "_value")
        values_df = stage(
            grouped_values.agg(F.expr("count(1) AS _weight")), "distinct-values"
        )
    while not searches_df.filter(f"_low < _high AND _size > {SORT_LIMIT}").isEmpty():
        narrowed_df = _narrow_searches(
            values_df, searches_df, keys, fine_cell_sql("_value", "_low", "_high")
        )
        searches_df = stage(narrowed_df, "quantile-cells")
    return _narrow_searches(values_df, searches_df, keys, "_value")


def _find_initial_cells(
    values_df: DataFrame, keys: list[str], quantile_specs: list[tuple[int, float]]
) -> DataFrame:
    target_structs = array(
        f"struct({quantile_index}, {series_index}, {double(probability)}, {is_upper})"
        for quantile_index, (series_index, probability) in enumerate(quantile_specs)
        for is_upper in ("false", "true")
    )
    series_keys = [*keys, "_series"]
    return (
        _count_by_cell(values_df, series_keys, F.col("_cell"))
        .withColumn("_count", F.sum("_size").over(Window.partitionBy(*series_keys)))
        .selectExpr(
            "*",
            f"inline({target_structs}) AS (_quantile, _of_series, _probability, _above)",
        )
        .filter("_series = _of_series")
        .selectExpr("*", "_probability * (_count - 1) AS _position")
        .selectExpr("*", "IF(_above, ceil(_position), floor(_position)) AS _offset")
        .transform(_keep_cell_at_offset, keys)
    )


def _narrow_searches(
    values_df: DataFrame, searches_df: DataFrame, keys: list[str], subcell_sql: str
) -> DataFrame:
    """Split each unresolved search's cell by ``subcell_sql`` and keep the subcell containing the target rank."""
    unresolved_df = searches_df.filter("_low < _high")
    join_keys = [*keys, "_series", "_cell"]
    in_range_df = join_lookup(
        values_df, unresolved_df, join_keys, ["_value"], "inner", match_nulls=True
    ).filter("_value >= _low AND _value <= _high")
    subcells_df = _count_by_cell(
        in_range_df,
        [*join_keys, "_quantile", "_above", "_position", "_offset"],
        F.expr(subcell_sql),
    )
    return _keep_cell_at_offset(subcells_df, keys).unionByName(
        searches_df.filter("_low = _high")
    )


def _count_by_cell(
    values_df: DataFrame, partition_keys: list[str], cell_expr: Column
) -> DataFrame:
    cells_df = values_df.groupBy(*partition_keys, cell_expr).agg(
        F.expr("min(_value) AS _low"),
        F.expr("max(_value) AS _high"),
        F.expr("sum(_weight) AS _size"),
    )
    cumulative_size = F.sum("_size").over(
        Window.partitionBy(*partition_keys).orderBy("_low")
    )
    return cells_df.withColumn("_before", cumulative_size - F.col("_size"))


def _keep_cell_at_offset(cells: DataFrame, keys: list[str]) -> DataFrame:
    return cells.filter("_offset >= _before AND _offset < _before + _size").selectExpr(
        *map(quoted, keys),
        *(
            "_series",
            "_cell",
            "_quantile",
            "_above",
            "_position",
            "_low",
            "_high",
            "_size",
        ),
        "_offset - _before AS _offset",
    )


def _interpolate_quantile(quantile_index: int) -> Column:
    lower_sql = f"max(_low) FILTER (WHERE _quantile = {quantile_index} AND NOT _above)"
    upper_sql = f"max(_low) FILTER (WHERE _quantile = {quantile_index} AND _above)"
    fraction_sql = (
        f"max(_position - floor(_position)) FILTER (WHERE _quantile = {quantile_index})"
    )
    return F.expr(f"{lower_sql} + ({upper_sql} - {lower_sql}) * {fraction_sql}")
