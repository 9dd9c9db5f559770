"""Individual cleaning steps for the raw records: deduplication, sparse data, outliers and derived features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.frames import create_local_df
from lotline.functions.scalars import iso_date
from lotline.operators.duplicates import deduplicate_records, get_latest_per_key
from lotline.operators.missing import (
    count_non_null,
    empty_text_as_null,
    keep_filled_rows,
    measure_coverage,
    required_count,
)
from lotline.operators.outliers import estimate_fences, fit_fences, remove_outliers
from lotline.plans.cleaning import MIN_COLUMN_COMPLETENESS, OUTLIER_COLUMNS
from lotline.plans.homes import (
    ERROR,
    LENIENT_IQR_MULTIPLIER,
    MILD_IQR_MULTIPLIER,
    OUTLIER_MEASURES,
    fit_era_bins,
    read_properties,
    read_sold_properties,
)
from lotline.session import run_concurrently
from lotline.sources.storage import stage
from lotline.sources.tables import SALES, Source, read_table
from lotline.sources.versions import publish_table

MIN_COMPLETENESS = 0.9
FENCE_RANK_ERROR = 0.0005


def remove_duplicates(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deduplicate property records that differ only in their id, and publish the result."""
    deduplicated = publish_table(
        deduplicate_records(read_properties(spark, source), "id"), output, "properties"
    )
    return deduplicated.select(
        "id", "parcelid", "assessmentyear", "taxamount", "copies"
    )


def parse_sale_dates(sales: DataFrame) -> DataFrame:
    """Drop sales with a null parcel id and parse the transaction date. Invalid dates become null."""
    return sales.filter("parcelid IS NOT NULL").select(
        "parcelid",
        F.col("id").alias("prediction_id"),
        iso_date("transactiondate").alias("transaction_date"),
        ERROR,
    )


def latest_sales(dated: DataFrame, count: str | None = None) -> DataFrame:
    """Return the latest sale per parcel. Same-day ties go to the last row loaded, treated as a correction."""
    return get_latest_per_key(
        dated, ["parcelid"], ["transaction_date", "prediction_id"], count
    )


def latest_prediction_per_parcel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the estimate error of each parcel's latest sale, so that resold homes count once."""
    return latest_sales(
        parse_sale_dates(read_table(spark, source, SALES)), "prediction_count"
    )


def drop_sparse_columns(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the properties without their sparse columns, and return a per-column completeness report."""
    properties = read_properties(spark, source)
    coverage = measure_coverage(empty_text_as_null(properties))
    dense_columns = coverage.dense_columns(MIN_COLUMN_COMPLETENESS)
    publish_table(properties.select(*dense_columns), output, "properties")
    threshold = required_count(MIN_COLUMN_COMPLETENESS, coverage.rows)
    return create_local_df(
        spark,
        [
            (column, count, threshold, column in dense_columns)
            for column, count in coverage.present.items()
        ],
        "column_name string, non_null_count bigint, threshold bigint, kept boolean",
    )


def drop_sparse_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Keep the property records that are at least 90% complete across the non-sparse columns."""
    properties = empty_text_as_null(read_properties(spark, source))
    dense_columns = measure_coverage(properties).dense_columns(MIN_COLUMN_COMPLETENESS)
    return keep_filled_rows(properties, dense_columns, MIN_COMPLETENESS).select(
        "id",
        "parcelid",
        count_non_null(dense_columns).alias("non_null_count"),
        F.lit(len(dense_columns)).alias("kept_columns"),
    )


def remove_mild_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Remove properties outside the 1.5 * IQR fences, filtering the columns sequentially."""
    properties = read_properties(spark, source, "id", *OUTLIER_MEASURES)
    return remove_outliers(properties, OUTLIER_MEASURES, MILD_IQR_MULTIPLIER)


def outlier_fences(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the fences and dropped row counts of the mild and lenient outlier filters on sold properties."""
    sold_properties = stage(
        read_sold_properties(spark, source, *OUTLIER_COLUMNS), "sold"
    )

    def build_report(strength: str, iqr_multiplier: float) -> DataFrame:
        filter_stats = fit_fences(
            sold_properties, OUTLIER_COLUMNS, iqr_multiplier
        ).losses(sold_properties)
        return filter_stats.select(F.lit(strength).alias("strength"), "*")

    mild_report, lenient_report = run_concurrently(
        spark,
        partial(build_report, "mild", MILD_IQR_MULTIPLIER),
        partial(build_report, "lenient", LENIENT_IQR_MULTIPLIER),
    )
    return mild_report.unionByName(lenient_report)


def approx_outlier_filter(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the properties within lenient fences based on approximate quartiles, and report each filter step."""
    properties = read_properties(spark, source)
    fences = estimate_fences(
        properties, OUTLIER_MEASURES, LENIENT_IQR_MULTIPLIER, FENCE_RANK_ERROR
    )
    publish_table(fences.transform(properties), output, "properties")
    return fences.losses(properties).select(
        "step", "column_name", "q1", "q3", "rows_in", "rows_kept"
    )


def derive_home_features(spark: SparkSession, source: Source) -> DataFrame:
    """Derive county, age, tax rate, price per square foot and building era for every property."""
    features = read_properties(
        spark, source, "id", "county", "age", "taxrate", "dollars_per_sqft", "yearbuilt"
    )
    return fit_era_bins(features).transform(features).drop("yearbuilt")
