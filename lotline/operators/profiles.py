"""Column profiling: summary statistics, modes and distinct counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.frames import (
    create_local_df,
    aggregate_per_column,
    require_columns,
    append_null_row,
)
from lotline.functions.aggregates import mean, stable_dispersion
from lotline.functions.sql import array, quoted, text
from lotline.operators.quantiles import exact_quantiles

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_SHARDS = 512


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    quantiles = exact_quantiles(df, columns, [0, 0.25, 0.5, 0.75, 1])
    quantiles_df = create_local_df(
        df.sparkSession,
        [(column, *quantiles[column]) for column in columns],
        "column_name string, min_value double, q1 double, median_value double, q3 double, "
        "max_value double",
    )
    agg_exprs = {
        "n": "count({0})",
        "mean_value": mean("{0}"),
        "std_value": stable_dispersion("stddev_samp", "{0}"),
    }
    return aggregate_per_column(df, columns, agg_exprs).join(
        F.broadcast(quantiles_df), "column_name"
    )


def compute_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's mode (the smallest if tied), its frequency and the number of tied values.

    The columns must have the same data type. Unlike Spark's ``mode``, no single task holds all distinct
    values: they are counted and then grouped by count, and n rows have at most about sqrt(2n)
    different counts.
    """
    require_columns(df, columns)
    values_df = append_null_row(df).selectExpr(
        f"posexplode({array(map(quoted, columns))}) AS (position, value)"
    )
    counts_df = values_df.groupBy("position", "value").agg(
        F.expr("count(value) AS mode_count")
    )
    frequencies_df = counts_df.groupBy("position", "mode_count").agg(
        F.expr("min(value) AS mode_value"), F.expr("count(value) AS tied_values")
    )
    modes_df = frequencies_df.groupBy("position").agg(
        F.expr("sum(mode_count * tied_values) AS n"),
        F.expr("max_by(mode_value, mode_count) AS mode_value"),
        F.expr("max(mode_count) AS mode_count"),
        F.expr("max_by(tied_values, mode_count) AS tied_values"),
    )
    column_name_sql = f"{array(map(text, columns))}[position] AS column_name"
    return modes_df.selectExpr(
        column_name_sql, "n", "mode_value", "mode_count", "tied_values"
    )


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null count and approximate distinct count of each integer or string column.

    Per-task sketches are merged in two stages, since a large scan produces too many for a single task.
    """
    shard_id = F.pmod(F.spark_partition_id(), F.lit(_SKETCH_SHARDS))
    agg_exprs = {"n": "count({0})", "sketch": f"hll_sketch_agg({{0}}, {_SKETCH_BITS})"}
    sketches_df = aggregate_per_column(
        append_null_row(df).withColumn("_shard", shard_id),
        columns,
        agg_exprs,
        by=["_shard"],
    )
    return sketches_df.groupBy("column_name").agg(
        F.sum("n").alias("n"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("level_estimate"),
    )
