"""Round-trip-safe CSV reading and writing, type inference, and a read-through CSV cache."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotline.frames import append_null_row
from lotline.functions.sql import array, quoted, text
from lotline.sources import versions

# RFC 4180 quoting. Spark's defaults would trim surrounding whitespace, treat backslashes and NUL
# characters as escapes, and rewrite carriage returns inside a value.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable across tasks, so cap the number of rows per file.
_ROWS_PER_FILE = 250_000
_DECIMAL_PATTERN = r"^[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INTEGER_PATTERN = r"^[+-]?+[0-9]{1,18}+\z"
_CACHE_TABLE = "rows.csv"


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. Nulls and empty strings become empty fields."""
    df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with every column as a string. Only empty fields are read as null."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV, validating the header against ``schema`` if given, or else inferring types from all rows."""
    if schema is not None:
        reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
        return reader.csv(path, schema, mode="FAILFAST")
    raw_df = read_csv_text(spark, path)
    inferred_types = {
        row.column_name: row.inferred_type for row in infer_types(raw_df).collect()
    }
    return raw_df.selectExpr(
        *(
            f"CAST({quoted(name)} AS {inferred_types[name]}) AS {quoted(name)}"
            for name in raw_df.columns
        )
    )


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Return one row per string column with its inferred type, counts, and numeric min and max.

    Spark's built-in inference also parses ``NaN``, ``1,5`` and codes such as ``010D`` as numbers, which
    would silently change them. Here only plain decimal notation is treated as numeric.
    """
    exploded_df = append_null_row(raw_df.withColumn("_is_row", F.lit(True))).selectExpr(
        "_is_row",
        f"posexplode({array(map(quoted, raw_df.columns))}) AS (position, field)",
    )
    field = F.col("field")
    parsed_df = exploded_df.withColumn(
        "number", F.when(field.rlike(_DECIMAL_PATTERN), field.try_cast("double"))
    )
    column_stats = parsed_df.groupBy("position").agg(
        F.count("_is_row").alias("row_count"),
        F.count("field").alias("non_null_count"),
        F.count("number").alias("numbers"),
        F.count_if(field.rlike(_INTEGER_PATTERN)).alias("integers"),
        F.min("number").alias("lowest"),
        F.max("number").alias("highest"),
    )
    is_numeric = "numbers > 0 AND numbers = non_null_count"
    return column_stats.selectExpr(
        f"{array(map(text, raw_df.columns))}[position] AS column_name",
        "position",
        "row_count",
        "non_null_count",
        f"{is_numeric} AS is_numeric",
        f"IF({is_numeric}, lowest, NULL) AS min_value",
        f"IF({is_numeric}, highest, NULL) AS max_value",
        f"IF({is_numeric}, IF(integers = numbers, 'bigint', 'double'), 'string') AS inferred_type",
    )


class CacheResult(NamedTuple):
    """The cached rows, and whether the read was a cache hit."""

    rows: DataFrame
    from_cache: bool


def read_through_cache(
    spark: SparkSession,
    folder: str | None,
    schema: StructType,
    load: Callable[[], DataFrame],
    use_cache: bool = True,
) -> CacheResult:
    """Read rows from the CSV cache in ``folder``, calling ``load`` only to populate it.

    The cache is rebuilt, replacing the previous version, when no committed version exists or
    ``use_cache`` is false. A committed version is not revalidated. Rows are always read back from
    the cache, so hits and misses return the same values and types.
    """
    version = (
        versions.find_current_version(spark, folder) if folder and use_cache else None
    )
    from_cache = version is not None
    if not from_cache:
        with versions.publish(spark, folder) as version:
            write_csv(load().select(*schema.names), version.path_of(_CACHE_TABLE))
    return CacheResult(
        read_csv(spark, version.path_of(_CACHE_TABLE), schema), from_cache
    )
