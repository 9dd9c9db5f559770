"""Build model-ready training, validation and test sets from the source tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from lotline.frames import require_columns
from lotline.operators.encoding import Indicators, fit_indicators
from lotline.operators.fitted import Chain
from lotline.operators.missing import nan_as_null
from lotline.operators.recipe import PreprocessingRecipe
from lotline.operators.scaling import MIN_MAX, STANDARD
from lotline.operators.selection import drop_columns
from lotline.operators.splits import (
    SPLIT_NAMES,
    SPLIT,
    TRAIN,
    filter_split,
    split_exact,
    split_by_hash,
)
from lotline.plans.acquisition import acquire_homes
from lotline.plans.cleaning import (
    CleaningResult,
    clean,
    clean_sources,
    read_clean_homes,
)
from lotline.plans.homes import (
    AREA,
    COUNTIES,
    COUNTY_BY_FIPS,
    HOME_KEY,
    LOCATION_AND_AGE,
    LOT,
    MODEL_MEASURES,
    LOCATION_CODES,
    SEED,
    TAX_AND_AREA,
    VALUE,
    read_properties,
    with_derived_features,
    with_id_split,
)
from lotline.sources.storage import new_scratch_path, scratch_scope
from lotline.sources.tables import PROPERTIES, Source, read_named_table
from lotline.sources.versions import Version, get_current_version, publish

CLUSTER = "lat_long_age_cluster"
CLUSTER_COUNT = 4
HOME_RECIPE = PreprocessingRecipe(
    LOCATION_CODES,
    TAX_AND_AREA,
    MODEL_MEASURES,
    MIN_MAX,
    LOCATION_AND_AGE,
    CLUSTER_COUNT,
    SEED,
    CLUSTER,
)
SIZE_AND_YEAR = ("bathroomcnt", "bedroomcnt", AREA, LOT, "yearbuilt")
# Ventura, the middle building era and cluster 0 are the reference levels and have no indicator column.
COUNTY_INDICATORS = {f"county_{county}": county for county in COUNTY_BY_FIPS.values()}
CLUSTER_INDICATORS = {
    f"{CLUSTER}_{cluster_id}": cluster_id for cluster_id in range(1, CLUSTER_COUNT)
}
# Descriptive columns that are neither scaled nor encoded.
UNUSED_BY_MODELS = (
    "censustractandblock",
    "heatingorsystemdesc",
    LOT,
    "propertylandusedesc",
    "regionidcity",
    "regionidcounty",
    "regionidzip",
    "transactiondate",
    "unitcnt",
    "yearbuilt",
)


def prepare_model_data(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cache: str | None = None,
    use_cache: bool = True,
    seed: int = SEED,
    keep_unused: bool = True,
    scaler: str = MIN_MAX,
) -> DataFrame:
    """Clean and split the homes, then impute, scale, cluster and encode, fitting on the training set only.

    Publishes the three splits as ``homes/split=<set>`` together with the fitted pipeline.
    If ``cache`` is set, the joined homes are read from or written to that acquisition cache.
    ``keep_unused=False`` drops ``UNUSED_BY_MODELS``. ``scaler`` is ``min_max`` or ``standard``.

    Outliers, including those in the target, are removed before the split. Validation and test errors
    therefore apply to typical homes and understate the error on all sales.
    """
    with publish(spark, output) as version, scratch_scope():
        cleaned = (
            clean(acquire_homes(spark, source, cache, use_cache))
            if cache
            else clean_sources(spark, source)
        )
        return write_model_data(
            cleaned,
            version,
            replace(HOME_RECIPE, seed=seed, scaler=scaler),
            keep_unused,
        )


def write_model_data(
    cleaned: CleaningResult,
    version: Version,
    recipe: PreprocessingRecipe,
    keep_unused: bool = True,
) -> DataFrame:
    """Split and preprocess the cleaned homes, and write the splits and fitted pipeline to ``version``."""
    homes = split_exact(cleaned.homes, HOME_KEY, recipe.seed)
    oldest_era, _, newest_era = cleaned.eras.labels
    indicators = Indicators(
        {
            "age_bin": {
                "built_before_1970": oldest_era,
                "built_after_2000": newest_era,
            },
            "county": COUNTY_INDICATORS,
            CLUSTER: CLUSTER_INDICATORS,
        }
    )
    pipeline = Chain([*recipe.fit(filter_split(homes, TRAIN)).steps, indicators])
    pipeline.save(version)
    prepared = drop_columns(
        pipeline.transform(homes), () if keep_unused else UNUSED_BY_MODELS
    )
    return version.write_parts("homes", prepared, SPLIT, SPLIT_NAMES)


def prepare_from_settings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    table: str = PROPERTIES.name,
    key: str = PROPERTIES.key,
    codes: Sequence[str] = ("regionidzip",),
    measures: Sequence[str] = SIZE_AND_YEAR,
    scaled: Sequence[str] = SIZE_AND_YEAR,
    scaler: str = STANDARD,
    cluster_on: Sequence[str] = SIZE_AND_YEAR,
    k: int = 6,
    seed: int = SEED,
    label: str = "home_type",
    encoded: Sequence[str] = ("county",),
) -> DataFrame:
    """Split any source table, then impute, scale, cluster and encode the specified columns.

    ``codes`` are imputed with the mode and ``measures`` with the median. Each step is fitted on the
    training output of the previous step. Steps with no columns are skipped, and all other columns pass
    through. Rows are split by modulo for an integer ``key``, and by hash otherwise. Publishes the splits
    as ``rows/split=<set>``, together with the fill values, scaler, cluster centres and category levels.
    """
    df = nan_as_null(read_named_table(spark, source, table))
    input_columns = [
        *codes,
        *measures,
        *scaled,
        *cluster_on,
        *(column for column in encoded if column != label),
    ]
    known_levels = {}
    if table == PROPERTIES.name:
        df = with_derived_features(df, input_columns)
        known_levels = {"county": COUNTIES}
    require_columns(df, dict.fromkeys([key, *input_columns]), table)
    has_integer_key = isinstance(df.schema[key].dataType, IntegralType)
    df = with_id_split(df, key) if has_integer_key else split_by_hash(df, [key], seed)

    train = filter_split(df, TRAIN)
    preprocessor = PreprocessingRecipe(
        codes, measures, scaled, scaler, cluster_on, k, seed, label, "squared_distance"
    ).fit(train)
    pipeline = Chain(
        [
            *preprocessor.steps,
            fit_indicators(
                preprocessor.transform(train), encoded, expected=known_levels
            ),
        ]
    )
    with publish(spark, output) as version:
        pipeline.save(version)
        return version.write_parts("rows", pipeline.transform(df), SPLIT, SPLIT_NAMES)


def prepare_properties(properties: DataFrame, saved: Version) -> DataFrame:
    """Apply a saved preprocessing pipeline to raw property records without refitting it."""
    require_columns(properties, ["fips", "yearbuilt"], "the properties")
    return Chain.load(saved).transform(
        with_derived_features(properties, ["county", "age"])
    )


def apply_saved_preparation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    saved: str | None = None,
) -> DataFrame:
    """Impute, scale, cluster and encode every property, sold or not, as fitted on the cleaned homes.

    Uses the pipeline published at ``saved``. If ``saved`` is not set, fits the pipeline first and
    publishes it to ``output``.
    """
    codes = ["regionidzip"]
    measures = [LOT, AREA, VALUE]
    scaled = [AREA, VALUE, *LOCATION_AND_AGE]
    columns = [*codes, LOT, *scaled]
    if not saved:
        saved = output or new_scratch_path(spark, "preparation")
        homes = read_clean_homes(spark, source, *columns)
        preprocessor = replace(
            HOME_RECIPE, codes=codes, measures=measures, scaled=scaled
        ).fit(homes)
        Chain([*preprocessor.steps, Indicators({"county": COUNTY_INDICATORS})]).publish(
            spark, saved
        )
    prepared = prepare_properties(
        read_properties(spark, source), get_current_version(spark, saved)
    )
    return prepared.select("id", *columns, *COUNTY_INDICATORS, CLUSTER)
