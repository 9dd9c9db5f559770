"""Column groups, derived features and readers shared by the housing jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.frames import require_columns
from lotline.functions.scalars import map_codes_to_labels, safe_divide, years_since
from lotline.operators.binning import Intervals, fit_intervals
from lotline.operators.joins import join_lookup, join_many_to_many
from lotline.operators.splits import SPLIT, TEST, TRAIN, VALIDATE
from lotline.sources.tables import (
    PROPERTIES,
    SALES,
    Lookup,
    Source,
    Table,
    read_table,
    read_tables,
)

# Default random seed, reference year for computing age, and upper bounds of the building era bins.
SEED = 123
AS_OF_YEAR = 2017
ERA_BOUNDARIES = (1970.0, 2000.0)

# County names by FIPS code. Unmapped and null codes default to OTHER_COUNTY.
COUNTY_BY_FIPS = {6037: "Los_Angeles", 6059: "Orange"}
OTHER_COUNTY = "Ventura"
COUNTIES = (*COUNTY_BY_FIPS.values(), OTHER_COUNTY)
COUNTY_GROUPS = ("los_angeles", "other")

# Composite key of a home: a property record joined with one sale of its parcel.
HOME_KEY = ("property_id", "prediction_id")

AREA = "calculatedfinishedsquarefeet"
LOT = "lotsizesquarefeet"
VALUE = "taxvaluedollarcnt"
LAND_VALUE = "landtaxvaluedollarcnt"
BUILDING_VALUE = "structuretaxvaluedollarcnt"
ERROR = "logerror"
ABS_ERROR = "abs_logerror"

# Missing codes are imputed with the mode, missing tax and area values with the median.
LOCATION_CODES = ("regionidzip", "regionidcity", "censustractandblock")
TAX_AND_AREA = ("taxamount", VALUE, LAND_VALUE, BUILDING_VALUE, AREA, LOT)
LOCATION_AND_AGE = ("latitude", "longitude", "age")
# Numeric columns filtered for outliers, in the order the filters are applied.
OUTLIER_MEASURES = ("bathroomcnt", "bedroomcnt", AREA, VALUE, LAND_VALUE, "taxamount")
# Numeric columns scaled for modelling.
MODEL_MEASURES = (
    "bathroomcnt",
    "bedroomcnt",
    AREA,
    "dollars_per_sqft",
    "latitude",
    "longitude",
    BUILDING_VALUE,
    VALUE,
    LAND_VALUE,
    "taxamount",
    "age",
    "taxrate",
)
# Features analysed individually against the log error.
EXPLORED_FEATURES = (
    "bathroomcnt",
    "bedroomcnt",
    AREA,
    "dollars_per_sqft",
    "latitude",
    "longitude",
    VALUE,
    "taxamount",
    "age",
    "taxrate",
)

# Outlier thresholds: the allowed distance beyond the quartiles, as a multiple of the IQR.
MILD_IQR_MULTIPLIER = 1.5
LENIENT_IQR_MULTIPLIER = 3.0


def _county() -> Column:
    return map_codes_to_labels("fips", COUNTY_BY_FIPS, OTHER_COUNTY)


_DERIVED_FEATURES: dict[str, Callable[[], Column]] = {
    "county": _county,
    "side": lambda: F.when(_county() == "Los_Angeles", COUNTY_GROUPS[0]).otherwise(
        COUNTY_GROUPS[1]
    ),
    "age": lambda: years_since("yearbuilt", AS_OF_YEAR),
    "taxrate": lambda: safe_divide("taxamount", VALUE),
    "dollars_per_sqft": lambda: safe_divide(VALUE, AREA),
    ABS_ERROR: lambda: F.abs(ERROR),
}


def with_derived_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the row-level derived features listed in ``names``, ignoring any other names."""
    return df.withColumns(
        {name: _DERIVED_FEATURES[name]() for name in names if name in _DERIVED_FEATURES}
    )


def fit_era_bins(df: DataFrame) -> Intervals:
    """Fit the ``age_bin`` intervals on year built: up to 1970, up to 2000, and later."""
    return fit_intervals(df, "yearbuilt", ERA_BOUNDARIES, "age_bin")


def with_id_split(df: DataFrame, id_column: str) -> DataFrame:
    """Add a deterministic 56/24/20 split that other tools can reproduce from the row id alone."""
    remainder = F.pmod(id_column, F.lit(25))
    return df.withColumn(
        SPLIT,
        F.when(remainder < 14, TRAIN).when(remainder < 20, VALIDATE).otherwise(TEST),
    )


def read_properties(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Read all properties with the given stored or derived columns (default: all stored columns)."""
    properties = with_derived_features(read_table(spark, source, PROPERTIES), columns)
    require_columns(properties, columns, PROPERTIES.name)
    return properties.select(*columns) if columns else properties


def join_with_sales(
    properties: DataFrame, sales: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Join properties to sales many-to-many on ``parcelid``. The result is keyed by ``HOME_KEY``.

    Set ``bucketed`` if the properties are stored bucketed by parcel, so the join can use the buckets.
    """
    property_id, sale_id = HOME_KEY
    return join_many_to_many(
        properties.withColumnRenamed("id", property_id),
        sales.withColumnRenamed("id", sale_id),
        "parcelid",
        property_id,
        sale_id,
        bucketed,
    )


def read_sold_properties(
    spark: SparkSession, source: Source, *columns: str
) -> DataFrame:
    """Read properties joined with their sales, selecting columns as in :func:`read_properties`."""
    tables = read_tables(spark, source, PROPERTIES, SALES)
    joined = join_with_sales(tables[PROPERTIES], tables[SALES])
    return (
        with_derived_features(joined, columns).select(*columns) if columns else joined
    )


def with_descriptions(
    df: DataFrame, tables: dict[Table, DataFrame], *id_columns: str
) -> DataFrame:
    """Join the description from each lookup table in ``tables``. Unmatched and null codes yield null."""
    for table, lookup in tables.items():
        if isinstance(table, Lookup):
            df = join_lookup(df, lookup, [table.key], id_columns)
    return df
