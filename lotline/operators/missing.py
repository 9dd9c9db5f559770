"""Missing value profiling, and removal of sparse columns and rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.frames import aggregate_per_column, require_columns
from lotline.functions.sql import quoted
from lotline.operators.fitted import Fitted
from lotline.sources.storage import stage

_FLAGS_PER_WORD = 63
_FLAGS_METADATA_KEY = "presence_flags_of"


def empty_text_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null. Whitespace and strings such as ``None`` are left unchanged."""
    string_columns = {
        name: quoted(name) for name, dtype in df.dtypes if dtype == "string"
    }
    return df.withColumns(
        {name: F.expr(f"IF({c} = '', NULL, {c})") for name, c in string_columns.items()}
    )


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, which is how the operators expect missing numbers to be represented."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {
            name: F.when(~F.isnan(quoted(name)), F.col(quoted(name)))
            for name in float_columns
        }
    )


def _presence_bitmask_sql(columns: Sequence[str]) -> str:
    """Return SQL for a bitmask with one bit set per non-null column, for up to 63 columns."""
    return " | ".join(
        f"IF({quoted(c)} IS NULL, 0L, {1 << bit}L)" for bit, c in enumerate(columns)
    )


def count_non_null(columns: Sequence[str]) -> Column:
    """Return an expression for the number of non-null ``columns`` in each row."""
    count_exprs = [
        f"bit_count({_presence_bitmask_sql(batch)})"
        for batch in batched(columns, _FLAGS_PER_WORD)
    ]
    return F.expr(" + ".join(count_exprs) or "0")


def missing_by_column(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the null count and null fraction (0 to 1) for each group and column."""
    agg_exprs = {
        "row_count": "count(1)",
        "number_missing_rows": "count(1) - count({0})",
        "percent_rows_missing": "try_divide(count(1) - count({0}), count(1))",
    }
    return aggregate_per_column(
        df, [name for name in df.columns if name not in by], agg_exprs, by
    )


def missing_by_row(df: DataFrame) -> DataFrame:
    """Count rows by their number of null columns, also given as a percentage (0 to 100) of all columns."""
    num_columns = len(df.columns)
    counts_df = df.groupBy(
        (num_columns - count_non_null(df.columns)).alias("num_cols_missing")
    ).count()
    return counts_df.selectExpr(
        "num_cols_missing",
        f"100 * num_cols_missing / {num_columns} AS pct_cols_missing",
        "count AS num_rows",
    )


def required_count(share: float, total: int) -> int:
    """Return ``share`` of ``total`` as an integer. Rounds half to even, unlike Spark's ``round``."""
    return round(share * total)


@dataclass(frozen=True)
class Coverage:
    """The row count of a table and the non-null count of each column."""

    rows: int
    present: dict[str, int]

    def dense_columns(self, share: float) -> list[str]:
        """Return the columns that are non-null in at least ``share`` of the rows, in schema order."""
        min_count = required_count(share, self.rows)
        return [column for column, count in self.present.items() if count >= min_count]


def measure_coverage(df: DataFrame) -> Coverage:
    """Compute the row count and each column's non-null count in a single scan."""
    row_count, *non_null_counts = df.selectExpr(
        "count(1)", *(f"count({quoted(c)})" for c in df.columns)
    ).first()
    return Coverage(row_count, dict(zip(df.columns, non_null_counts)))


@dataclass(frozen=True)
class FilledRows(Fitted):
    """Filter that keeps rows with ``at_least`` or more non-null values in ``columns``."""

    columns: list[str]
    at_least: int

    @property
    def condition(self) -> Column:
        return count_non_null(self.columns) >= self.at_least

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.columns)
        return df.filter(self.condition)


def keep_filled_rows(df: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """Return the rows that are non-null in at least ``share`` of ``columns``."""
    return FilledRows(list(columns), required_count(share, len(columns))).transform(df)


def drop_sparse(
    df: DataFrame, column_share: float = 0.55, row_share: float = 0.7
) -> DataFrame:
    """Drop sparse columns, then drop rows that are sparse in the remaining columns."""
    dense_columns = measure_coverage(df).dense_columns(column_share)
    return keep_filled_rows(df, dense_columns, row_share).select(
        *map(quoted, dense_columns)
    )


def with_presence_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add bitmasks that record which ``columns`` are non-null, for :func:`materialize_dense_rows`.

    The sparse row filter depends on every column. Evaluating it on the bitmasks instead lets Spark
    prune the original columns before a join.
    """
    bitmask_exprs = [
        F.expr(_presence_bitmask_sql(batch)).alias(
            f"_flags_from_{batch[0]}", metadata={_FLAGS_METADATA_KEY: list(batch)}
        )
        for batch in batched(columns, _FLAGS_PER_WORD)
    ]
    return df.select("*", *bitmask_exprs)


def materialize_dense_rows(
    flagged_df: DataFrame,
    output_columns: Sequence[str],
    column_share: float,
    row_share: float,
) -> tuple[DataFrame, list[str]]:
    """Return ``output_columns`` for the rows that :func:`drop_sparse` would keep, and the dense column names.

    Both are determined from the presence flags. ``flagged_df`` is evaluated only once, and the
    returned DataFrame is cheap to rescan.
    """
    return filter_dense_rows_by_flags(
        stage(select_with_flags(flagged_df, output_columns), "flagged"),
        column_share,
        row_share,
    )


def select_with_flags(flagged_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` along with the presence flag columns."""
    return flagged_df.selectExpr(
        *map(quoted, [*columns, *_get_flag_columns(flagged_df)])
    )


def unpack_presence_flags(flagged_df: DataFrame) -> DataFrame:
    """Unpack each presence flag into a true-or-null column, which is sufficient for missing value profiling."""
    return flagged_df.selectExpr(
        *(
            f"IF({bit_sql} = 1, true, NULL) AS {quoted(c)}"
            for c, bit_sql in _flag_bit_exprs(flagged_df).items()
        )
    )


def filter_dense_rows_by_flags(
    flagged_df: DataFrame, column_share: float, row_share: float
) -> tuple[DataFrame, list[str]]:
    """Apply the filter of :func:`materialize_dense_rows` to a DataFrame that is already cheap to scan."""
    flag_columns = _get_flag_columns(flagged_df)
    bit_exprs = _flag_bit_exprs(flagged_df)
    row_count, *non_null_counts = flagged_df.selectExpr(
        "count(1)", *(f"coalesce(sum({bit_sql}), 0)" for bit_sql in bit_exprs.values())
    ).first()
    dense_columns = Coverage(
        row_count, dict(zip(bit_exprs, non_null_counts))
    ).dense_columns(column_share)

    masks = {
        flag_column: sum(
            1 << bit for bit, column in enumerate(columns) if column in dense_columns
        )
        for flag_column, columns in flag_columns.items()
    }
    non_null_count_sql = " + ".join(
        f"bit_count({quoted(flag_column)} & {mask}L)"
        for flag_column, mask in masks.items()
    )
    return (
        flagged_df.filter(
            f"{non_null_count_sql} >= {required_count(row_share, len(dense_columns))}"
        ).drop(*flag_columns),
        dense_columns,
    )


def _get_flag_columns(flagged_df: DataFrame) -> dict[str, list[str]]:
    return {
        field.name: field.metadata[_FLAGS_METADATA_KEY]
        for field in flagged_df.schema
        if _FLAGS_METADATA_KEY in field.metadata
    }


def _flag_bit_exprs(flagged_df: DataFrame) -> dict[str, str]:
    """Map each flagged column to the SQL that extracts its presence bit."""
    return {
        column: f"(shiftright({quoted(flag_column)}, {bit}) & 1)"
        for flag_column, columns in _get_flag_columns(flagged_df).items()
        for bit, column in enumerate(columns)
    }
