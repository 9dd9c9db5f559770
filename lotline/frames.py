"""Helpers for validating and building DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotline.functions.sql import array, quoted, text

ColumnStats = dict[str, float | None]


class SchemaError(ValueError):
    """Raised when a table does not have the columns or types that a job requires."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the input"
) -> None:
    """Raise a :class:`SchemaError` listing any ``columns`` that are missing from ``df``."""
    existing = set(df.columns)
    missing = [column for column in columns if column not in existing]
    if missing:
        raise SchemaError(f"{table_name} lacks the column(s) {', '.join(missing)}")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that unpivoting an empty table still yields one row per column."""
    null_row_df = df.sparkSession.range(0, 1, 1, numPartitions=1).select()
    return df.unionByName(null_row_df, allowMissingColumns=True)


def checksum(df: DataFrame) -> str:
    """Compute an order-independent checksum of the rows, including duplicates."""
    return df.selectExpr(
        "concat_ws(':', count(1), sum(CAST(xxhash64(*) AS DECIMAL(38))))"
    ).first()[0]


def collect_column_stats(
    df: DataFrame, columns: Sequence[str], *aggregates: str
) -> list[ColumnStats]:
    """Return a column-to-value dict for each SQL aggregate, where ``{0}`` is the column placeholder."""
    require_columns(df, columns)
    cast_exprs = [f"CAST({quoted(column)} AS DOUBLE)" for column in columns]
    stats = iter(
        df.selectExpr(
            *(template.format(expr) for template in aggregates for expr in cast_exprs)
        ).first()
    )
    return [{column: next(stats) for column in columns} for _ in aggregates]


def compute_centering_offsets(df: DataFrame, columns: Sequence[str]) -> list[float]:
    """Return each column's mean, or 0 if undefined. Centering keeps sums of products numerically stable."""
    (means,) = collect_column_stats(df, columns, "coalesce(avg(nanvl({0}, NULL)), 0)")
    return [means[column] for column in columns]


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply the same aggregates to each column, returning one row per group and column.

    ``aggregates`` maps output names to SQL aggregates, where ``{0}`` is the column placeholder. All
    columns are aggregated in a single scan; only the aggregated result is unpivoted.
    """
    require_columns(df, [*by, *columns])
    struct_exprs = [
        "named_struct('column_name', {}, {})".format(
            text(column),
            ", ".join(
                f"{text(name)}, {template.format(quoted(column))}"
                for name, template in aggregates.items()
            ),
        )
        for column in columns
    ]
    stats_array = F.expr(array(struct_exprs)).alias("_figures")
    return df.groupBy(*by).agg(stats_array).select(*by, F.inline("_figures"))
