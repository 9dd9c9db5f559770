"""Analyses of property tax value by location, size and room count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.correlation import pair_statistics
from lotline.operators.group_summary import summarise_groups
from lotline.operators.ranks import rank_correlations
from lotline.operators.significance import correlation_tests, one_way_anova
from lotline.plans.homes import AREA, LOT, VALUE, read_properties
from lotline.sources.tables import Source

ROOM_COUNTS = ("bedroomcnt", "bathroomcnt")
SIZES = (AREA, LOT, *ROOM_COUNTS)


def value_by_location_anova(spark: SparkSession, source: Source) -> DataFrame:
    """Run a one-way ANOVA of tax value for each of county, city and ZIP code."""
    factors = ("county", "regionidcity", "regionidzip")
    anova_results = one_way_anova(
        read_properties(spark, source, *factors, VALUE), factors, VALUE
    )
    return anova_results.withColumnRenamed("levels", "group_count")


def value_correlation_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Test whether finished area, lot size, bedrooms and bathrooms each correlate with tax value."""
    return correlation_tests(
        read_properties(spark, source, *SIZES, VALUE), SIZES, VALUE
    )


def value_rank_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute rank correlations of sizes and room counts with tax value, for robustness to outliers."""
    return rank_correlations(read_properties(spark, source), SIZES, VALUE, "id")


def value_by_room_count(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the distribution of tax value by bedroom count and by bathroom count."""
    properties = read_properties(spark, source, *ROOM_COUNTS, VALUE)
    return summarise_groups(
        properties.unpivot(VALUE, list(ROOM_COUNTS), "feature", "room_count").dropna(),
        ["feature", "room_count"],
        F.count("*").alias("n"),
        F.avg(VALUE).alias("mean_value"),
        q1=(VALUE, 0.25),
        median_value=(VALUE, 0.5),
        q3=(VALUE, 0.75),
    )


def value_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the median tax value, price per square foot and tax rate for each city."""
    return summarise_groups(
        read_properties(
            spark, source, "regionidcity", VALUE, "dollars_per_sqft", "taxrate"
        ),
        ["regionidcity"],
        F.count("*").alias("row_count"),
        median_value=(VALUE, 0.5),
        median_dollars_per_sqft=("dollars_per_sqft", 0.5),
        median_taxrate=("taxrate", 0.5),
    )


def regression_lines_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Regress tax value on finished area in each city to estimate the marginal value of floor space."""
    properties = read_properties(spark, source, "regionidcity", AREA, VALUE)
    regressions = pair_statistics(
        properties.dropna(subset=[AREA, VALUE]), [(AREA, VALUE)], ["regionidcity"]
    )
    return regressions.select("regionidcity", "n", "slope", "intercept", "r_squared")
