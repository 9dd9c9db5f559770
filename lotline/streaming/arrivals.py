"""Parquet file stream readers for the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotline.sources.tables import Table, enforce_schema

# One sentinel per declared type, chosen so that it never occurs in real data.
_MISSING_COLUMN_SENTINELS = {
    "int": "-2147483641",
    "bigint": "-9223372036854775801L",
    "double": "-1.7976931348623E308D",
    "string": "'(column absent from file)'",
}


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream ``table`` from the files that land in ``input_dir``, enforcing its declared schema.

    If a file is missing a column that the job reads, the job fails with an error naming the file and
    column. Spark would silently fill the column with nulls, so a sentinel default is used to detect it.
    """
    schema = StructType.fromDDL(table.ddl)
    for field in schema:
        field.metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[table.columns[field.name]]
        }
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    check_sql = "IF({0} = {1}, raise_error(_metadata.file_path || ' lacks the column {0}'), {0}) AS {0}"
    check_exprs = (
        check_sql.format(name, _MISSING_COLUMN_SENTINELS[dtype])
        for name, dtype in table.columns.items()
    )
    return enforce_schema(reader.parquet(input_dir).selectExpr(*check_exprs), table)
