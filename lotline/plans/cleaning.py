"""Clean the joined homes into the single-family homes table used for analysis."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from lotline.frames import create_local_df, require_columns
from lotline.operators.binning import Intervals
from lotline.operators.imputation import Fills
from lotline.operators.missing import (
    empty_text_as_null,
    filter_dense_rows_by_flags,
    select_with_flags,
    materialize_dense_rows,
    with_presence_flags,
)
from lotline.operators.outliers import Fences, fit_fences
from lotline.plans.acquisition import HOME_COLUMNS, load_flagged_homes
from lotline.plans.homes import (
    AREA,
    BUILDING_VALUE,
    ERROR,
    ABS_ERROR,
    HOME_KEY,
    LAND_VALUE,
    LENIENT_IQR_MULTIPLIER,
    LOT,
    OUTLIER_MEASURES,
    VALUE,
    fit_era_bins,
    with_derived_features,
)
from lotline.sources.storage import scratch_scope, stage
from lotline.sources.tables import Source
from lotline.sources.versions import find_current_version, publish

_log = logging.getLogger(__name__)

# Land-use codes of single-family homes.
SINGLE_FAMILY_USES = (260, 261, 262, 263, 264, 265, 266, 268, 273, 275, 276, 279)
IS_SINGLE_FAMILY = f"propertylandusetypeid IN {SINGLE_FAMILY_USES}"
# Plausible ranges for room counts, year built and finished area.
IS_IN_RANGE = (
    f"bedroomcnt < 8 AND bathroomcnt < 7 AND yearbuilt >= 1920 AND {AREA} > 800"
)
_IS_CANDIDATE = f"{IS_SINGLE_FAMILY} AND {IS_IN_RANGE}"

# A null unit count means one unit; a null heating system means no heating.
FILL_DEFAULTS = {"unitcnt": 1.0, "heatingorsystemdesc": "None"}
MIN_COLUMN_COMPLETENESS = 0.55
MIN_ROW_COMPLETENESS = 0.7
OUTLIER_COLUMNS = (*OUTLIER_MEASURES, ERROR)

# Columns that duplicate another column or carry no information about a home.
REDUNDANT_COLUMNS = (
    "assessmentyear",
    "buildingqualitytypeid",
    "calculatedbathnbr",
    "finishedsquarefeet12",
    "fips",
    "fullbathcnt",
    "heatingorsystemtypeid",
    "parcelid",
    "propertycountylandusecode",
    "propertylandusetypeid",
    "propertyzoningdesc",
    "rawcensustractandblock",
    "roomcnt",
)
DERIVED_COLUMNS = ("county", "age", "taxrate", "dollars_per_sqft", "age_bin", ABS_ERROR)
# Columns that downstream jobs can rely on, however sparse they are in a given delivery.
CLEAN_COLUMNS = (
    *HOME_KEY,
    "bathroomcnt",
    "bedroomcnt",
    AREA,
    "latitude",
    "longitude",
    LOT,
    "regionidcity",
    "regionidcounty",
    "regionidzip",
    "unitcnt",
    "yearbuilt",
    BUILDING_VALUE,
    VALUE,
    LAND_VALUE,
    "taxamount",
    "censustractandblock",
    ERROR,
    "transactiondate",
    "heatingorsystemdesc",
    "propertylandusedesc",
    *DERIVED_COLUMNS,
)
_CLEAN_METADATA = {"holds": "clean homes"}


@dataclass(frozen=True)
class CleaningResult:
    """The clean ``homes`` and the parameters fitted during cleaning."""

    homes: DataFrame
    dense_columns: list[str]
    fences: Fences
    eras: Intervals | None


def clean(homes: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS) -> CleaningResult:
    """Clean the joined homes and select the given stored or derived ``columns``.

    The order of the steps matters: filter to single-family homes of a plausible size and age, fill
    nulls with defaults, drop rows with too many nulls in the dense columns, then remove outliers
    one column at a time.
    """
    require_columns(homes, HOME_COLUMNS, "the joined homes")
    candidates = Fills(FILL_DEFAULTS).transform(
        empty_text_as_null(homes.filter(_IS_CANDIDATE))
    )
    return _filter_homes(with_presence_flags(candidates, list(HOME_COLUMNS)), columns)


def clean_sources(
    spark: SparkSession,
    source: Source,
    columns: Sequence[str] = CLEAN_COLUMNS,
    where: str = "true",
) -> CleaningResult:
    """Compute ``clean(load_homes(...).where(where))``, shuffling only the required columns in the join."""
    return _filter_homes(
        load_flagged_homes(spark, source, _IS_CANDIDATE, FILL_DEFAULTS).filter(where),
        columns,
    )


def _filter_homes(flagged: DataFrame, columns: Sequence[str]) -> CleaningResult:
    require_columns(
        with_derived_features(flagged, columns),
        [c for c in columns if c != "age_bin"],
        "the clean homes",
    )
    required_columns = {*columns, *OUTLIER_COLUMNS, "fips", "yearbuilt"}
    dense_rows, dense_columns = materialize_dense_rows(
        flagged,
        [c for c in HOME_COLUMNS if c in required_columns],
        MIN_COLUMN_COMPLETENESS,
        MIN_ROW_COMPLETENESS,
    )
    _log.info("Sparse columns: %s", [c for c in HOME_COLUMNS if c not in dense_columns])
    fences = fit_fences(dense_rows, OUTLIER_COLUMNS, LENIENT_IQR_MULTIPLIER)
    inliers = with_derived_features(fences.transform(dense_rows), columns)
    era_bins = fit_era_bins(inliers) if "age_bin" in columns else None
    inliers = era_bins.transform(inliers) if era_bins else inliers
    return CleaningResult(inliers.selectExpr(*columns), dense_columns, fences, era_bins)


def read_clean_homes(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Return the given columns of the clean homes.

    They are computed from the source tables, unless ``source`` is the output directory of
    :func:`clean_homes`. This lets multiple reports reuse a single cleaning run.
    """
    columns = list(dict.fromkeys(columns))
    published = find_current_version(spark, source) if isinstance(source, str) else None
    if published is None or published.notes() != _CLEAN_METADATA:
        return clean_sources(spark, source, columns).homes
    homes = published.read("homes")
    require_columns(homes, columns, "the published clean table")
    return homes.select(*columns)


def clean_homes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the clean table of single-family homes from the source tables.

    The published ``homes`` table contains the dense, non-redundant columns, both IDs and the derived
    features. The returned DataFrame always has ``CLEAN_COLUMNS``.
    """
    selected_columns = [
        column for column in HOME_COLUMNS if column not in REDUNDANT_COLUMNS
    ]
    result = clean_sources(spark, source, [*selected_columns, *DERIVED_COLUMNS])
    dense_columns = [
        column for column in selected_columns if column in result.dense_columns
    ]
    with publish(spark, output, **_CLEAN_METADATA) as version:
        version.write(
            "homes", result.homes.selectExpr(*dense_columns, *DERIVED_COLUMNS)
        )
    return result.homes.selectExpr(*CLEAN_COLUMNS)


def cleaning_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Report the number of rows removed and remaining at each cleaning stage."""
    flagged = load_flagged_homes(spark, source, defaults=FILL_DEFAULTS)
    filter_inputs = select_with_flags(
        flagged, ["propertylandusetypeid", "yearbuilt", *OUTLIER_COLUMNS]
    )
    with scratch_scope():
        homes = stage(filter_inputs, "funnel")
        initial_counts = homes.selectExpr(
            "count(1) AS acquired",
            f"count_if({IS_SINGLE_FAMILY}) AS land_use",
            f"count_if({_IS_CANDIDATE}) AS ranges",
        ).first()
        dense_rows, _ = filter_dense_rows_by_flags(
            homes.filter(_IS_CANDIDATE), MIN_COLUMN_COMPLETENESS, MIN_ROW_COMPLETENESS
        )
        outlier_steps = sorted(
            fit_fences(dense_rows, OUTLIER_COLUMNS, LENIENT_IQR_MULTIPLIER)
            .losses(dense_rows)
            .collect()
        )
    remaining = {
        **initial_counts.asDict(),
        "sparse_rows": outlier_steps[0].rows_in,
        **{step.column_name: step.rows_kept for step in outlier_steps},
    }
    removed = [0, *(before - after for before, after in pairwise(remaining.values()))]
    return create_local_df(
        spark,
        zip(range(len(remaining)), remaining, remaining.values(), removed),
        "step int, stage string, rows_left bigint, rows_removed bigint",
    )
