"""Histograms, including 2D histograms that serve as a scalable alternative to scatter plots."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.frames import collect_column_stats, create_local_df
from lotline.functions.sql import array, double, quoted
from lotline.operators.correlation import pair_name_exprs

Extent = tuple[float | None, float | None]


def _compute_extents(df: DataFrame, columns: Sequence[str]) -> dict[str, Extent]:
    min_values, max_values = collect_column_stats(df, columns, "min({0})", "max({0})")
    return {column: (min_values[column], max_values[column]) for column in columns}


def _bin_index_sql(column: str, extent: Extent, bins: int) -> str:
    """Return SQL for a value's equal-width bin index.

    The maximum falls in the last bin, and a constant column falls in the first.
    """
    low, high = extent
    span = 1.0 if low == high else high - low
    index_sql = f"floor({bins} * ({quoted(column)} - {double(low)}) / {double(span)})"
    return f"IF({quoted(column)} IS NULL, NULL, int(least({bins - 1}, {index_sql})))"


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 20
) -> DataFrame:
    """Return bin edges and row counts per column, including empty bins. All-null columns are skipped."""
    extents = _compute_extents(df, columns)
    bin_indices_sql = array(
        _bin_index_sql(column, extent, bins) for column, extent in extents.items()
    )
    counts_df = (
        df.selectExpr(f"posexplode({bin_indices_sql}) AS (position, bin)")
        .groupBy("position", "bin")
        .count()
    )
    edges_df = create_local_df(
        df.sparkSession,
        [
            (
                position,
                column,
                bin_index,
                *(low + n * (high - low) / bins for n in (bin_index, bin_index + 1)),
            )
            for position, (column, (low, high)) in enumerate(extents.items())
            if low is not None
            for bin_index in range(bins)
        ],
        "position int, column_name string, bin int, lower_edge double, upper_edge double",
    )
    return edges_df.join(
        F.broadcast(counts_df), ["position", "bin"], "left"
    ).selectExpr(
        "column_name",
        "bin",
        "lower_edge",
        "upper_edge",
        "coalesce(count, 0) AS row_count",
    )


def compute_pair_histograms(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), bins: int = 20
) -> DataFrame:
    """Return the row count of each non-empty 2D bin per column pair. All groups share the same bin edges."""
    # Grouping by one integer that encodes the pair and cell is several times cheaper than grouping by
    # three nullable keys. To allow this, nulls go to an extra bin that is filtered out at the end.
    grid_size = bins + 1
    bin_exprs = [
        f"coalesce({_bin_index_sql(column, extent, bins)}, {bins}) AS {quoted(column)}"
        for column, extent in _compute_extents(df, columns).items()
    ]
    pairs = list(combinations(columns, 2))
    cells_sql = array(f"{quoted(x)} * {grid_size} + {quoted(y)}" for x, y in pairs)
    return (
        df.selectExpr(*by, *bin_exprs)
        .selectExpr(*by, f"posexplode({cells_sql}) AS (pair, cell)")
        .groupBy(*by, F.expr(f"pair * {grid_size * grid_size} + cell AS key"))
        .count()
        .selectExpr("*", f"int(key DIV {grid_size * grid_size}) AS pair")
        .selectExpr(
            *by,
            *pair_name_exprs(pairs),
            f"int(key DIV {grid_size} % {grid_size}) AS bin_x",
            f"key % {grid_size} AS bin_y",
            "count AS row_count",
        )
        .filter(f"bin_x < {bins} AND bin_y < {bins}")
    )
