"""Helpers for selecting, dropping and converting columns, and splitting rows by a flag."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.frames import require_columns


def drop_columns(
    df: DataFrame, columns: Sequence[str], missing_ok: bool = False
) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise on a missing column unless ``missing_ok``."""
    if not missing_ok:
        require_columns(df, columns)
    return df.drop(*columns)


def select_features_and_target(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Select keys, features and target together, since Spark has no row order to align them by."""
    if target in features:
        raise ValueError(f"the target {target} cannot also be a feature")
    require_columns(df, [*keys, *features, target])
    return df.select(*keys, *features, target)


def split_by_flag(df: DataFrame, flag_col: str) -> tuple[DataFrame, DataFrame]:
    """Return the rows where ``flag_col`` is 1 and those where it is 0. Other rows are dropped."""
    require_columns(df, [flag_col])
    return df.filter(F.col(flag_col) == 1), df.filter(F.col(flag_col) == 0)


def convert_columns(
    df: DataFrame,
    converters: Mapping[str, Callable[[str], Column]],
    failure_count_col: str,
) -> DataFrame:
    """Convert columns in place, counting each row's newly null values in ``failure_count_col``."""
    require_columns(df, converters)
    converted_cols = {column: convert(column) for column, convert in converters.items()}
    failure_count = F.lit(0)
    for column, value in converted_cols.items():
        failure_count += (F.isnotnull(column) & value.isNull()).cast("int")
    return df.withColumns({failure_count_col: failure_count, **converted_cols})
