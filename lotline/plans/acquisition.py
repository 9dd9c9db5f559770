"""Validate the source tables and join them into a single homes table."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotline.functions.scalars import iso_date, whole_number
from lotline.operators.imputation import Fills
from lotline.operators.joins import join_lookup
from lotline.operators.missing import empty_text_as_null, with_presence_flags
from lotline.operators.selection import convert_columns
from lotline.plans.homes import (
    AREA,
    ERROR,
    HOME_KEY,
    LOT,
    VALUE,
    join_with_sales,
    read_properties,
    read_sold_properties,
    with_descriptions,
)
from lotline.sources import csv
from lotline.sources.keyed_table import ARRIVAL, KeyedTable
from lotline.sources.tables import (
    ALL_TABLES,
    LOOKUPS,
    PROPERTIES,
    SALES,
    Source,
    Table,
    enforce_schema,
    read_tables,
)
from lotline.sources.versions import publish

_log = logging.getLogger(__name__)

HOME_COLUMNS = {
    **dict.fromkeys(HOME_KEY, "bigint"),
    **{
        name: dtype
        for name, dtype in (PROPERTIES.columns | SALES.columns).items()
        if name != "id"
    },
    **{lookup.description: "string" for lookup in LOOKUPS},
}
HAS_COORDINATES = "latitude IS NOT NULL AND longitude IS NOT NULL"

# Maps source column names to the names used in the data dictionary.
COLUMN_ALIASES = {
    "bedroomcnt": "bedroom",
    "bathroomcnt": "bathroom",
    AREA: "square_ft",
    LOT: "lot_size",
    VALUE: "tax_value",
    "yearbuilt": "year_built",
    "transactiondate": "transaction_date",
}


def home_schema() -> StructType:
    """Return the schema of the joined homes, used to read the CSV cache."""
    return StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in HOME_COLUMNS.items())
    )


def join_homes(tables: dict[Table, DataFrame], bucketed: bool = False) -> DataFrame:
    """Join properties that have coordinates to their sales and lookup descriptions.

    Rows are not deduplicated: a parcel with two records and three sales produces six rows.
    See :func:`join_with_sales` for ``bucketed``.
    """
    geocoded = tables[PROPERTIES].filter(HAS_COORDINATES)
    homes = with_descriptions(
        join_with_sales(geocoded, tables[SALES], bucketed), tables, *HOME_KEY
    )
    return empty_text_as_null(homes.selectExpr(*HOME_COLUMNS))


def load_homes(spark: SparkSession, source: Source) -> DataFrame:
    """Load the joined homes directly from the source files or database."""
    return join_homes(
        read_tables(spark, source, *ALL_TABLES, where={PROPERTIES: HAS_COORDINATES})
    )


def load_flagged_homes(
    spark: SparkSession,
    source: Source,
    where: str = "true",
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Load homes whose property matches ``where``, fill nulls from ``defaults`` and add presence flags.

    The flags are computed before the join to avoid shuffling columns that are only checked for null.
    """

    def fill_and_flag(df: DataFrame, columns: list[str]) -> DataFrame:
        imputer = Fills(
            {name: value for name, value in (defaults or {}).items() if name in columns}
        )
        return with_presence_flags(imputer.transform(empty_text_as_null(df)), columns)

    tables = read_tables(
        spark, source, *ALL_TABLES, where={PROPERTIES: f"{HAS_COORDINATES} AND {where}"}
    )
    properties = tables[PROPERTIES].withColumnRenamed("id", "property_id")
    sales = tables[SALES].withColumnRenamed("id", "prediction_id")
    joined = join_with_sales(
        fill_and_flag(properties, properties.columns),
        fill_and_flag(sales, [name for name in sales.columns if name != "parcelid"]),
    )
    return fill_and_flag(
        with_descriptions(joined, tables, *HOME_KEY),
        [lookup.description for lookup in LOOKUPS],
    )


def acquire_homes(
    spark: SparkSession,
    source: Source,
    cache: str | None = None,
    use_cache: bool = True,
) -> DataFrame:
    """Join properties to their sales and seven lookup tables, and cache the result as CSV.

    A fully written copy in ``cache`` is reused. Set ``use_cache=False`` to rebuild it.
    """
    load = partial(load_homes, spark, source)
    homes, from_cache = csv.read_through_cache(
        spark, cache, home_schema(), load, use_cache
    )
    _log.info(
        "Serving the joined homes from the %s", "cache" if from_cache else "source"
    )
    return homes


def open_homes_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of joined homes maintained by :func:`upsert_homes`."""
    return KeyedTable(spark, path, HOME_KEY, _keep_latest_delivery)


def upsert_homes(
    homes_table: KeyedTable, tables: dict[Table, DataFrame], delivery: int
) -> None:
    """Upsert the homes from one numbered sales delivery, ``tables[SALES]``, into ``homes_table``.

    Deliveries may overlap, repeat or arrive out of order. Each home keeps the values from the
    highest-numbered delivery that contained it, with ties resolved by latest arrival, and records
    its ``first_delivery`` and ``last_delivery``.
    """
    delivery_col = F.lit(delivery).cast("int")
    homes_table.upsert(
        join_homes(tables).withColumns(
            {"first_delivery": delivery_col, "last_delivery": delivery_col}
        )
    )


def merge_delivery(
    spark: SparkSession, source: Source, sales: str, delivery: int, output: str
) -> DataFrame:
    """Upsert the Parquet sales delivery at ``sales`` into the joined homes stored in ``output``."""
    tables = read_tables(
        spark, source, PROPERTIES, *LOOKUPS, where={PROPERTIES: HAS_COORDINATES}
    )
    homes_table = open_homes_table(spark, output)
    upsert_homes(
        homes_table,
        {**tables, SALES: enforce_schema(spark.read.parquet(sales), SALES)},
        delivery,
    )
    return homes_table.read()


def _keep_latest_delivery(homes: DataFrame) -> DataFrame:
    # A key occurs at most once per delivery, so the window partitions stay small.
    latest_first = Window.partitionBy(*HOME_KEY).orderBy(
        F.desc("last_delivery"), F.desc(ARRIVAL)
    )
    full_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = homes.withColumns(
        {
            "_place": F.row_number().over(latest_first),
            "first_delivery": F.min("first_delivery").over(full_window),
        }
    )
    return ranked.filter("_place = 1").drop("_place")


def validate_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Count the source rows that the join would drop, duplicate or leave without a lookup match.

    Reading the tables also validates their columns and types against the declared schemas.
    """
    tables = read_tables(spark, source, *ALL_TABLES)
    properties = tables[PROPERTIES]
    for lookup in LOOKUPS:
        known_codes = tables[lookup].selectExpr(
            lookup.key, f"true AS known_{lookup.key}"
        )
        properties = join_lookup(properties, known_codes, [lookup.key], ["id"])
    has_unknown_code = " OR ".join(
        f"{t.key} IS NOT NULL AND known_{t.key} IS NULL" for t in LOOKUPS
    )

    # Union both tables so that a single per-parcel aggregation finds duplicates and orphan rows.
    records = properties.selectExpr(
        "parcelid",
        "true AS properties",
        "latitude IS NULL OR longitude IS NULL AS unlocated",
        f"{has_unknown_code} AS undescribed",
    ).unionByName(
        tables[SALES].select(
            "parcelid",
            F.lit(True).alias("sales"),
            F.isnull(ERROR).alias("unscored"),
            iso_date("transactiondate").isNull().alias("undated"),
        ),
        allowMissingColumns=True,
    )
    parcel_counts = records.groupBy("parcelid").agg(
        *(F.count_if(c).alias(c) for c in records.columns[1:])
    )
    checks = {
        "property_null_parcel": ("properties", "IF(parcelid IS NULL, properties, 0)"),
        "property_repeated_parcel": (
            "properties",
            "IF(parcelid IS NOT NULL AND properties > 1, properties, 0)",
        ),
        "property_no_coordinates": ("properties", "unlocated"),
        "property_unknown_code": ("properties", "undescribed"),
        "prediction_no_property": (
            "sales",
            "IF(parcelid IS NULL OR properties = 0, sales, 0)",
        ),
        "prediction_repeated_parcel": (
            "sales",
            "IF(parcelid IS NOT NULL AND sales > 1, sales, 0)",
        ),
        "prediction_null_logerror": ("sales", "unscored"),
        "prediction_bad_date": ("sales", "undated"),
    }
    result_structs = ", ".join(
        f"struct('{name}', coalesce(sum({checked}), 0), coalesce(sum({failed}), 0))"
        for name, (checked, failed) in checks.items()
    )
    return parcel_counts.selectExpr(f"array({result_structs}) AS results").selectExpr(
        "inline(results) AS (check_name, rows_checked, rows_failed)"
    )


def csv_inferred_types(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the properties as CSV and report the results of schema inference on the export."""
    with publish(spark, output) as version:
        path = version.path_of("properties.csv")
        csv.write_csv(read_properties(spark, source), path)
    return csv.infer_types(csv.read_csv_text(spark, path)).drop("inferred_type")


def convert_types(spark: SparkSession, source: Source) -> DataFrame:
    """Cast and rename sold property columns to match the data dictionary, counting failed conversions."""
    conversions = dict.fromkeys(
        ["bedroomcnt", AREA, LOT, VALUE, "yearbuilt"], whole_number
    )
    sold = read_sold_properties(spark, source, *HOME_KEY, *COLUMN_ALIASES)
    converted = convert_columns(
        sold, {**conversions, "transactiondate": iso_date}, "failed_count"
    )
    return converted.withColumnsRenamed(COLUMN_ALIASES)
