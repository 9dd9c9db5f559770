"""Declared schemas of the nine source tables, and readers that enforce them."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType

from lotline.frames import SchemaError, checksum
from lotline.session import run_concurrently
from lotline.sources.database import Database
from lotline.sources.storage import join_path, stage

Source = str | Database


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and the SQL types of its columns. The first column is the primary key."""

    name: str
    columns: dict[str, str]

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


class Lookup(Table):
    """A small lookup table that maps the codes in one property column to descriptions."""

    def __init__(self, name: str, description: str):
        super().__init__(name, {f"{name}id": "bigint", description: "string"})

    @property
    def description(self) -> str:
        return list(self.columns)[1]


PROPERTIES = Table(
    "properties_2017",
    {
        "id": "bigint",
        "parcelid": "bigint",
        "airconditioningtypeid": "bigint",
        "architecturalstyletypeid": "bigint",
        "bathroomcnt": "double",
        "bedroomcnt": "double",
        "buildingclasstypeid": "bigint",
        "buildingqualitytypeid": "int",
        "calculatedbathnbr": "double",
        "calculatedfinishedsquarefeet": "double",
        "finishedsquarefeet12": "double",
        "fips": "int",
        "fullbathcnt": "double",
        "heatingorsystemtypeid": "bigint",
        "latitude": "double",
        "longitude": "double",
        "lotsizesquarefeet": "double",
        "propertycountylandusecode": "string",
        "propertylandusetypeid": "bigint",
        "propertyzoningdesc": "string",
        "rawcensustractandblock": "double",
        "regionidcity": "bigint",
        "regionidcounty": "bigint",
        "regionidzip": "bigint",
        "roomcnt": "double",
        "storytypeid": "bigint",
        "typeconstructiontypeid": "bigint",
        "unitcnt": "double",
        "yearbuilt": "double",
        "structuretaxvaluedollarcnt": "double",
        "taxvaluedollarcnt": "double",
        "assessmentyear": "int",
        "landtaxvaluedollarcnt": "double",
        "taxamount": "double",
        "censustractandblock": "bigint",
    },
)
SALES = Table(
    "predictions_2017",
    {
        "id": "bigint",
        "parcelid": "bigint",
        "logerror": "double",
        "transactiondate": "string",
    },
)
HEATING = Lookup("heatingorsystemtype", "heatingorsystemdesc")
LAND_USE = Lookup("propertylandusetype", "propertylandusedesc")
LOOKUPS = (
    Lookup("airconditioningtype", "airconditioningdesc"),
    Lookup("architecturalstyletype", "architecturalstyledesc"),
    Lookup("buildingclasstype", "buildingclassdesc"),
    HEATING,
    LAND_USE,
    Lookup("storytype", "storydesc"),
    Lookup("typeconstructiontype", "typeconstructiondesc"),
)
ALL_TABLES = (PROPERTIES, SALES, *LOOKUPS)

# Maps each declared type to the narrower source types that can be losslessly upcast to it.
_UPCASTABLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "string": {"date"},
}


def _can_upcast(actual_type: DataType, declared_type: str) -> bool:
    if isinstance(actual_type, DecimalType):
        return declared_type == "double" or (
            declared_type != "string" and actual_type.scale == 0
        )
    return actual_type.simpleString() in {
        declared_type,
        *_UPCASTABLE_TYPES[declared_type],
    }


def enforce_schema(df: DataFrame, table: Table, where: str | None = None) -> DataFrame:
    """Validate ``df`` against the declared schema and return exactly those columns and types.

    NaN is converted to null here, once for all jobs: it means "missing" in the sources, whereas Spark
    would count it as a value and sort it above every number.

    ``where`` must be a predicate that rejects nulls. It is applied before the casts as well as after,
    because Spark can only push a predicate on the raw columns down to the files or the database.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = [
        f"{name} is missing" for name in table.columns if name not in actual_types
    ] + [
        f"{name} is {actual_types[name].simpleString()}, not {declared_type}"
        for name, declared_type in table.columns.items()
        if name in actual_types and not _can_upcast(actual_types[name], declared_type)
    ]
    if errors:
        raise SchemaError(
            f"{table.name} does not match its declared schema: {'; '.join(errors)}"
        )

    def cast_column(name: str, declared_type: str) -> str:
        cast_sql = f"CAST({name} AS {declared_type})"
        return f"nanvl({cast_sql}, NULL)" if declared_type == "double" else cast_sql

    columns = [
        f"{cast_column(name, declared_type)} AS {name}"
        for name, declared_type in table.columns.items()
    ]
    return (
        df.filter(where).selectExpr(*columns).filter(where)
        if where
        else df.selectExpr(*columns)
    )


def read_table(
    spark: SparkSession, source: Source, table: Table, where: str | None = None
) -> DataFrame:
    """Read ``<source>/<table>.parquet``, or the table of that name in a database.

    A database table is staged to scratch storage first. Jobs scan their input several times, so
    staging ensures that the database is read once and every scan or task retry sees the same rows.
    """
    if isinstance(source, Database):
        split_by = None if isinstance(table, Lookup) else table.key
        return stage(
            enforce_schema(source.read(spark, table.name, split_by), table, where),
            table.name,
        )
    return enforce_schema(
        spark.read.parquet(join_path(source, f"{table.name}.parquet")), table, where
    )


def read_named_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table by name: declared tables via :func:`read_table`, others without schema enforcement."""
    if declared_table := next(
        (table for table in ALL_TABLES if table.name == name), None
    ):
        return read_table(spark, source, declared_table)
    if isinstance(source, Database):
        return stage(source.read(spark, name, None), "table")
    return spark.read.parquet(join_path(source, f"{name}.parquet"))


def source_fingerprint(spark: SparkSession, source: Source, *tables: Table) -> str:
    """Return a checksum of the tables' file metadata. A database source gets a new random value on every call."""
    if isinstance(source, Database):
        return uuid.uuid4().hex
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(
        [join_path(source, f"{table.name}.parquet") for table in tables]
    )
    return checksum(files.select("path", "length", "modificationTime"))


def read_tables(
    spark: SparkSession,
    source: Source,
    *tables: Table,
    where: Mapping[Table, str] | None = None,
) -> dict[Table, DataFrame]:
    """Read several tables concurrently, with an optional filter predicate per table."""
    read_tasks = (
        partial(read_table, spark, source, t, (where or {}).get(t)) for t in tables
    )
    return dict(zip(tables, run_concurrently(spark, *read_tasks), strict=True))
