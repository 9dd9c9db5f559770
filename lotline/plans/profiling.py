"""Profile the raw and joined records to decide which columns to impute, drop and encode."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.frames import create_local_df, aggregate_per_column
from lotline.operators.joins import join_lookup
from lotline.operators.missing import (
    empty_text_as_null,
    missing_by_column,
    missing_by_row,
    unpack_presence_flags,
)
from lotline.operators.profiles import (
    describe_numeric_columns,
    estimate_distinct_counts,
    compute_modes,
)
from lotline.operators.quantiles import approx_quantiles
from lotline.plans.acquisition import load_flagged_homes
from lotline.plans.homes import (
    BUILDING_VALUE,
    LOT,
    LOCATION_CODES,
    OUTLIER_MEASURES,
    TAX_AND_AREA,
    read_properties,
    with_derived_features,
)
from lotline.sources.tables import LOOKUPS, PROPERTIES, Source, read_tables

MEASURES = (
    *OUTLIER_MEASURES,
    BUILDING_VALUE,
    LOT,
    "yearbuilt",
    "latitude",
    "longitude",
)
CODE_COLUMNS = (
    "fips",
    *LOCATION_CODES,
    "propertylandusetypeid",
    "propertycountylandusecode",
    "propertyzoningdesc",
)
QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_RANK_ERROR = 0.0005


def null_profile_by_column(spark: SparkSession, source: Source) -> DataFrame:
    """Report the count and fraction of missing values in each column of the joined homes."""
    return missing_by_column(
        unpack_presence_flags(load_flagged_homes(spark, source))
    ).drop("row_count")


def null_profile_by_row(spark: SparkSession, source: Source) -> DataFrame:
    """Report the distribution of missing values per row in the joined homes."""
    return missing_by_row(unpack_presence_flags(load_flagged_homes(spark, source)))


def null_profile_by_county(spark: SparkSession, source: Source) -> DataFrame:
    """Report the missing values in each property column, grouped by county."""
    properties = empty_text_as_null(read_properties(spark, source))
    return missing_by_column(
        with_derived_features(properties, ["county"]), by=["county"]
    )


def numeric_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of ``MEASURES``."""
    return describe_numeric_columns(read_properties(spark, source), MEASURES)


def code_modes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mode of each code column and the number of values tied for it."""
    codes = (*LOCATION_CODES, "propertylandusetypeid", "heatingorsystemtypeid")
    return compute_modes(read_properties(spark, source, *codes), codes)


def category_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Build an indexed encoding vocabulary from the lookup descriptions that occur in the properties.

    Codes are aggregated before the join, so only their counts are joined to the lookup tables.
    """
    tables = read_tables(spark, source, PROPERTIES, *LOOKUPS)
    codes = tables[PROPERTIES].selectExpr(
        *(f"{t.key} AS {t.description}" for t in LOOKUPS)
    )
    counts = (
        codes.unpivot([], None, "column_name", "code")
        .groupBy("column_name", "code")
        .count()
    )
    lookup_dfs = [
        tables[t].toDF("code", "level").withColumn("column_name", F.lit(t.description))
        for t in LOOKUPS
    ]
    levels = reduce(DataFrame.unionByName, lookup_dfs).dropna()
    level_counts = join_lookup(
        counts, levels, ["column_name", "code"], ["code"], "inner"
    )
    index = F.row_number().over(Window.partitionBy("column_name").orderBy("level")) - 1
    return (
        level_counts.groupBy("column_name", "level")
        .agg(F.sum("count").alias("row_count"))
        .select("column_name", "level", index.alias("level_index"), "row_count")
    )


def approx_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the quartiles of the tax and area columns, with a rank error of at most 0.05%."""
    properties = read_properties(spark, source, *TAX_AND_AREA)
    estimates = approx_quantiles(
        properties, TAX_AND_AREA, QUARTILES, QUARTILE_RANK_ERROR
    )
    quartiles = create_local_df(
        spark,
        [
            (c, p, estimate)
            for c in TAX_AND_AREA
            for p, estimate in zip(QUARTILES, estimates[c])
        ],
        "column_name string, probability double, estimate double",
    )
    counts = aggregate_per_column(properties, TAX_AND_AREA, {"n": "count({0})"})
    return counts.join(F.broadcast(quartiles), "column_name").select(
        "column_name", "probability", "n", "estimate"
    )


def approx_level_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the cardinality of each code column to identify candidates for one-hot encoding."""
    codes = empty_text_as_null(read_properties(spark, source, *CODE_COLUMNS))
    return estimate_distinct_counts(codes, CODE_COLUMNS)
