"""Deduplicate records.

Both operators use aggregations rather than window functions. Partial aggregation collapses
duplicates before the shuffle, so a heavily duplicated record does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.frames import require_columns
from lotline.functions.sql import quoted


def deduplicate_records(
    df: DataFrame, id_column: str, count_column: str = "copies"
) -> DataFrame:
    """Deduplicate on all columns except ``id_column``, keeping the lowest ID and adding a row count."""
    require_columns(df, [id_column])
    dedup_keys = [quoted(name) for name in df.columns if name != id_column]
    deduplicated_df = df.groupBy(*dedup_keys).agg(
        F.min(id_column).alias(id_column), F.count("*").alias(count_column)
    )
    return deduplicated_df.select(*map(quoted, df.columns), count_column)


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count: str | None = None,
) -> DataFrame:
    """Return the latest row for each key by ``order_by``, with nulls sorting lowest.

    ``count`` is an optional output column for the number of input rows per key.
    """
    require_columns(df, [*keys, *order_by])
    other_columns = [name for name in df.columns if name not in {*keys, *order_by}]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_latest"),
        F.count("*").alias("_rows"),
    )
    count_columns = [F.col("_rows").alias(count)] if count else []
    return latest_df.select(*keys, "_latest.*", "_rows").select(
        *df.columns, *count_columns
    )
