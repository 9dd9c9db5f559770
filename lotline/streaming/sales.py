"""Streaming jobs for sales.

Each ``start_*`` function takes the stream from :func:`lotline.streaming.arrivals.read_file_stream`, and
has a matching ``read_*`` function that returns the stored result. No job uses a watermark: sales can
arrive months late and must still be processed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotline.functions.scalars import iso_date
from lotline.operators.outliers import Fence, fit_fences
from lotline.plans.acquisition import HAS_COORDINATES, join_homes
from lotline.plans.homes import ERROR, LENIENT_IQR_MULTIPLIER, read_properties
from lotline.plans.records import parse_sale_dates, latest_sales
from lotline.session import session_defaults
from lotline.sources.bucketed import get_or_create_bucketed_table
from lotline.sources.key_filter import split_by_key_bitmap
from lotline.sources.keyed_table import KeyedTable
from lotline.sources.storage import join_path
from lotline.sources.tables import (
    LOOKUPS,
    PROPERTIES,
    SALES,
    Source,
    read_table,
    read_tables,
    source_fingerprint,
)
from lotline.sources.versions import Version, get_current_version, find_current_version
from lotline.streaming.sinks import (
    METRICS_TABLE,
    AVAILABLE_NOW,
    Trigger,
    append_tables,
    start_idempotent_sink,
    read_appended,
    replace_figures,
)

# Number of salt values used in the first deduplication stage.
_DEDUP_SHARDS = 256
# Use RocksDB to keep unbounded state on executor disk rather than on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_acquiring(
    sales: DataFrame, source: Source, output: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Join incoming sales to the properties and lookups in ``source``, and append them to ``homes``.

    Properties with coordinates are materialised once in ``output``, bucketed by parcel. Each batch
    reads only the buckets it needs and uses a bucketed join, which avoids shuffling the properties for
    every batch. The bucketed table is rebuilt on startup if the source files have changed.
    """
    spark = sales.sparkSession
    lookups = read_tables(spark, source, *LOOKUPS)
    fingerprint = source_fingerprint(spark, source, PROPERTIES)
    load = partial(read_table, spark, source, PROPERTIES, HAS_COORDINATES)
    properties = get_or_create_bucketed_table(
        spark, join_path(output, "properties"), fingerprint, load, "parcelid"
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> Version:
        homes = join_homes(
            {**lookups, PROPERTIES: properties.rows_for(batch_df), SALES: batch_df},
            bucketed=True,
        )
        return append_tables(output, batch_id, homes=homes)

    return start_idempotent_sink(sales, output, trigger, append_batch)


def read_joined_homes(spark: SparkSession, output: str) -> DataFrame:
    """Return the homes joined so far."""
    return read_appended(spark, output, "homes")


def save_error_fence(spark: SparkSession, source: Source, saved: str) -> None:
    """Fit a lenient IQR fence on the errors in the static sales table, and publish it to ``saved`` for screening."""
    (fence,) = fit_fences(
        read_table(spark, source, SALES), [ERROR], LENIENT_IQR_MULTIPLIER
    ).steps
    fence.publish(spark, saved)


def start_screening(
    sales: DataFrame, saved: str, output: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Route incoming sales to the ``kept`` or ``rejected`` table using the outlier fence in ``saved``."""
    screened = sales.withColumn(
        "verdict", Fence.load(get_current_version(sales.sparkSession, saved)).verdict()
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> Version:
        is_kept = F.col("verdict") == "kept"
        return append_tables(
            output,
            batch_id,
            kept=batch_df.filter(is_kept),
            rejected=batch_df.filter(~is_kept),
        )

    return start_idempotent_sink(screened, output, trigger, append_batch)


def read_screened_sales(spark: SparkSession, output: str) -> DataFrame:
    """Return the union of kept and rejected sales, each with its ``verdict``."""
    return read_appended(spark, output, "kept").unionByName(
        read_appended(spark, output, "rejected")
    )


def start_deduplicating(
    sales: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append the first occurrence of each sale, dropping duplicates regardless of their id or lateness.

    A single ``dropDuplicates`` would shuffle all duplicates of a sale to one task, so a first stage
    deduplicates with a salt derived from the id. Only the state store determines whether a sale is new.
    """
    dedup_columns = [column for column in SALES.columns if column != SALES.key]
    salt = F.pmod(F.xxhash64(SALES.key), F.lit(_DEDUP_SHARDS))
    # Adding 0 normalises -0.0 to 0.0; the state store would treat them as different keys.
    salted = sales.withColumns({ERROR: F.col(ERROR) + 0.0, SALES.key: salt})
    deduplicated = salted.dropDuplicates().select(*dedup_columns).dropDuplicates()

    def append_batch(batch_df: DataFrame, batch_id: int) -> Version:
        return append_tables(output, batch_id, sales=batch_df)

    with session_defaults(sales.sparkSession, _ROCKSDB_STATE_CONF):
        return start_idempotent_sink(deduplicated, output, trigger, append_batch)


def read_deduplicated_sales(spark: SparkSession, output: str) -> DataFrame:
    """Return the distinct sales seen so far."""
    return read_appended(spark, output, "sales")


def start_tracking_latest(
    sales: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the latest sale for each parcel. An older sale never overwrites a newer one."""
    table = KeyedTable(sales.sparkSession, output, ["parcelid"], latest_sales)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> Version:
        return table.upsert(latest_sales(batch_df), batch=batch_id)

    return start_idempotent_sink(parse_sale_dates(sales), output, trigger, upsert_batch)


def read_latest_sales(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest sale seen so far for each parcel."""
    return KeyedTable(spark, output, ["parcelid"], latest_sales).read()


def start_monthly_errors(
    sales: DataFrame, source: Source, output: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain running totals of the estimate error by county and sale month.

    Properties and sales are both pre-aggregated by parcel, so a skewed parcel contributes only a few
    rows to the join. The property counts are stored in a bucketed table, as in :func:`start_acquiring`.
    """
    spark = sales.sparkSession

    def count_records() -> DataFrame:
        properties = read_properties(spark, source, "parcelid", "county")
        return properties.groupBy("parcelid", "county").agg(
            F.expr("count(1) AS records")
        )

    fingerprint = source_fingerprint(spark, source, PROPERTIES)
    parcels = get_or_create_bucketed_table(
        spark, join_path(output, "parcels"), fingerprint, count_records, "parcelid"
    )
    month = F.date_format(iso_date("transactiondate"), "yyyy-MM").alias("sale_month")
    sum_exprs = {"n": "1", "error_sum": ERROR, "size_sum": f"abs({ERROR})"}

    def update_totals(batch_df: DataFrame, batch_id: int) -> Version:
        by_parcel = batch_df.groupBy("parcelid", month).agg(
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items())
        )
        record_counts, _ = split_by_key_bitmap(
            parcels.rows_for(batch_df), batch_df, ["parcelid"]
        )
        totals = record_counts.join(by_parcel, "parcelid").selectExpr(
            "county",
            "sale_month",
            *(f"records * {name} AS {name}" for name in sum_exprs),
        )
        if previous := find_current_version(spark, output):
            totals = totals.unionByName(
                previous.read(METRICS_TABLE).select(*totals.columns)
            )
        merged_totals = totals.groupBy("county", "sale_month").agg(
            *(F.sum(name).alias(name) for name in sum_exprs)
        )
        mean_exprs = (
            "error_sum / n AS mean_logerror",
            "size_sum / n AS mean_abs_logerror",
        )
        return replace_figures(
            merged_totals.selectExpr("*", *mean_exprs), batch_id, output
        )

    return start_idempotent_sink(
        sales.dropna(subset=["parcelid", ERROR]), output, trigger, update_totals
    )


def read_monthly_errors(spark: SparkSession, output: str) -> DataFrame:
    """Return the running count, mean error and mean absolute error. Invalid dates yield a null month."""
    return (
        get_current_version(spark, output)
        .read(METRICS_TABLE)
        .drop("error_sum", "size_sum")
    )
