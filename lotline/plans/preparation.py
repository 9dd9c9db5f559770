"""Standalone preprocessing jobs on the raw records: splitting, imputing, scaling and encoding.

Jobs that fit on a training set use the splits from :func:`homes.with_id_split`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.sql import quoted
from lotline.operators.encoding import fit_indicators
from lotline.operators.imputation import fit_median_fills, fit_mode_fills
from lotline.operators.scaling import (
    MIN_MAX,
    Scaler,
    fit_min_max,
    fit_scaler,
    fit_standard,
)
from lotline.operators.scoring import with_median_baseline
from lotline.operators.selection import select_features_and_target
from lotline.operators.splits import (
    SPLIT_NAMES,
    SPLIT,
    TRAIN,
    VALIDATE,
    filter_split,
    split_exact,
    split_by_hash,
)
from lotline.plans.homes import (
    AREA,
    ERROR,
    HOME_KEY,
    LOT,
    MODEL_MEASURES,
    LOCATION_CODES,
    SEED,
    COUNTY_GROUPS,
    TAX_AND_AREA,
    VALUE,
    read_properties,
    read_sold_properties,
    with_derived_features,
    with_descriptions,
    with_id_split,
)
from lotline.sources.tables import (
    HEATING,
    LAND_USE,
    PROPERTIES,
    SALES,
    Source,
    read_table,
    read_tables,
)
from lotline.sources.versions import Version, publish


def _read_properties_with_split(
    spark: SparkSession, source: Source, *columns: str
) -> DataFrame:
    properties = read_properties(spark, source, "id", *columns)
    return with_id_split(properties, "id").select("id", SPLIT, *columns)


def split_three_way(
    spark: SparkSession, source: Source, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Randomly split the properties in exact 56/24/20 proportions, and publish the splits."""
    with_split = split_exact(read_properties(spark, source), ["id"], seed)
    with publish(spark, output) as version:
        return version.write_parts("properties", with_split, SPLIT, SPLIT_NAMES).select(
            "id", "parcelid", SPLIT
        )


def split_stratified(
    spark: SparkSession, source: Source, seed: int = SEED
) -> DataFrame:
    """Split the properties 56/24/20, stratified by city."""
    properties = read_properties(spark, source, "id", "regionidcity")
    return split_exact(properties, ["id"], seed, stratify="regionidcity")


def approx_split(spark: SparkSession, source: Source, seed: int = SEED) -> DataFrame:
    """Split the sales approximately 56/24/20 by hash, so assignments are stable as the table grows."""
    return split_by_hash(
        read_table(spark, source, SALES).select("id", "parcelid"), ["id"], seed
    )


def split_by_parcel(spark: SparkSession, source: Source, seed: int = SEED) -> DataFrame:
    """Assign all sales of a parcel to the same split, to prevent leakage between splits.

    Parcels are split approximately 56/24/20. A sale with a null ``parcelid`` is assigned by its own id.
    """
    sales = read_table(spark, source, SALES).selectExpr(
        "id", "parcelid", "coalesce(parcelid, id) AS unit"
    )
    return split_by_hash(sales, ["unit"], seed).drop("unit")


def impute_codes_with_mode(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing ZIP, city and census block codes with the training mode."""
    properties = _read_properties_with_split(spark, source, *LOCATION_CODES)
    imputer = fit_mode_fills(filter_split(properties, TRAIN), LOCATION_CODES)
    return imputer.transform(properties, count="filled_count")


def impute_measures_with_median(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing tax and area values with the training median."""
    properties = _read_properties_with_split(spark, source, *TAX_AND_AREA)
    imputer = fit_median_fills(filter_split(properties, TRAIN), TAX_AND_AREA)
    return imputer.transform(properties, count="filled_count")


def median_baseline(spark: SparkSession, source: Source) -> DataFrame:
    """Add a log error baseline: the training median for training rows, else the validation median."""
    sales = with_id_split(read_table(spark, source, SALES), "id").select(
        "id", SPLIT, ERROR
    )
    return with_median_baseline(sales, ERROR, held_out_from=VALIDATE)


def scale_min_max(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Min-max scale six numeric property columns to [0, 1], and publish the scaler."""
    measures = ("bathroomcnt", "bedroomcnt", AREA, "latitude", "longitude", VALUE)
    properties = read_properties(spark, source, "id", *measures)
    scaler = fit_min_max(properties, measures)
    scaler.publish(spark, output)
    return scaler.transform(properties)


def scale_standard(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Standardise five numeric property columns to zero mean and unit variance, and publish the scaler."""
    measures = ("bathroomcnt", AREA, LOT, VALUE, "taxamount")
    properties = read_properties(spark, source, "id", *measures)
    scaler = fit_standard(properties, measures)
    scaler.publish(spark, output)
    return scaler.transform(properties)


def scale_from_train(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    features: Sequence[str] = MODEL_MEASURES,
    scaler: str = MIN_MAX,
) -> DataFrame:
    """Fit a ``min_max`` or ``standard`` scaler on the training set, publish it, and scale all splits."""
    properties = _read_properties_with_split(spark, source, *features)
    fitted_scaler = fit_scaler(scaler, filter_split(properties, TRAIN), features)
    fitted_scaler.publish(spark, output)
    return fitted_scaler.transform(properties)


def inverse_scale(version: Version) -> DataFrame:
    """Restore a published ``scaled`` table to its original units using the scaler saved with it."""
    return Scaler.load(version).invert(version.read("scaled"))


def inverse_scaling(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish scaled coordinates and lot sizes with their scaler, then reload and inverse-transform them."""
    measures = ("latitude", "longitude", LOT)
    properties = read_properties(spark, source, "id", *measures)
    scaler = fit_min_max(properties, measures, suffix="_scaled")
    with publish(spark, output) as version:
        version.write("scaled", scaler.transform(properties).drop(*measures))
        scaler.save(version)
    return inverse_scale(version)


def one_hot_descriptions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """One-hot encode heating and land use with the training set's levels, and publish the splits.

    The published splits keep all other columns. Because the number of indicator columns depends on
    the data, the returned DataFrame concatenates each row's indicators into bit strings.
    """
    tables = read_tables(spark, source, PROPERTIES, HEATING, LAND_USE)
    output_names = {
        HEATING.description: "heating_indicators",
        LAND_USE.description: "land_use_indicators",
    }
    properties = with_descriptions(
        with_id_split(tables[PROPERTIES], "id"), tables, "id"
    )
    encoder = fit_indicators(filter_split(properties, TRAIN), list(output_names))
    with publish(spark, output) as version:
        encoded = version.write_parts(
            "encoded", encoder.transform(properties), SPLIT, SPLIT_NAMES
        )
        encoder.save(version)
    bit_strings = [
        F.concat_ws("", *map(quoted, encoder.levels[column])).alias(name)
        for column, name in output_names.items()
    ]
    return encoded.select("id", SPLIT, *bit_strings)


def features_and_target(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    features: Sequence[str] = (
        "bathroomcnt",
        "bedroomcnt",
        AREA,
        "latitude",
        "longitude",
    ),
    target: str = ERROR,
) -> DataFrame:
    """Publish the selected features and target of every sold property, partitioned by split."""
    sold = with_id_split(
        with_derived_features(read_sold_properties(spark, source), [*features, target]),
        "prediction_id",
    )
    examples = select_features_and_target(sold, [*HOME_KEY, SPLIT], features, target)
    with publish(spark, output) as version:
        return version.write_parts("examples", examples, SPLIT, SPLIT_NAMES)


def partition_by_location(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the properties in two partitions: Los Angeles county and everywhere else."""
    properties = with_derived_features(
        read_properties(spark, source), ["side"]
    ).withColumn("county_Los_Angeles", (F.col("side") == COUNTY_GROUPS[0]).cast("int"))
    with publish(spark, output) as version:
        published = version.write_parts("properties", properties, "side", COUNTY_GROUPS)
    return published.select(
        "id", "side", "county_Los_Angeles", "fips", "regionidcity", VALUE
    )
