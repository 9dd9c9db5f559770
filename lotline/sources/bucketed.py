"""Bucketed copies of large tables, for joining to batches without a shuffle or full scan of the table."""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.sql import quoted, text
from lotline.sources.storage import qualify_path, read_json, write_json
from lotline.sources.versions import Version, publish_once

ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 65_536
_BUCKET = "bucket"
_LAYOUT = "layout.json"
_PARENT_FOLDER_SQL = (
    "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
)


@dataclass(frozen=True)
class BucketedTable:
    """A table of ``rows`` hashed on ``key`` into ``buckets`` buckets, with one directory per bucket.

    Spark has the bucketing metadata, so a join on ``key`` shuffles only the other side.
    """

    rows: DataFrame
    key: str
    buckets: int

    def rows_for(self, batch: DataFrame) -> DataFrame:
        """Return the rows in the buckets that the keys of ``batch`` hash to. All other files are pruned."""
        if self.buckets == 1:
            return self.rows
        bucket_ids = batch.select(
            _bucket_id(
                F.col(self.key).cast(self.rows.schema[self.key].dataType), self.buckets
            )
        )
        bucket_dirs = [
            f"{_BUCKET}={bucket_id}" for (bucket_id,) in bucket_ids.distinct().collect()
        ]
        if len(bucket_dirs) == self.buckets:
            return self.rows
        return self.rows.filter(
            f"{_PARENT_FOLDER_SQL} IN ({', '.join(map(text, ['', *bucket_dirs]))})"
        )


def get_or_create_bucketed_table(
    spark: SparkSession,
    folder: str,
    fingerprint: str,
    load: Callable[[], DataFrame],
    key: str,
) -> BucketedTable:
    """Bucket the rows from ``load`` with a non-null ``key`` into ``folder``, or reuse a copy with this ``fingerprint``."""

    def write_buckets(version: Version) -> None:
        df = load().filter(F.isnotnull(key))
        buckets = min(max(math.ceil(df.count() / ROWS_PER_BUCKET), 1), MAX_BUCKETS)
        # Unlike a plain repartition, a rebalance splits partitions that are skewed by a hot key.
        rebalanced_df = df.withColumn(_BUCKET, _bucket_id(F.col(key), buckets)).hint(
            "rebalance", _BUCKET
        )
        writer = rebalanced_df.write.partitionBy(_BUCKET).bucketBy(buckets, key)
        with _temp_table_name(spark) as table_name:
            writer.saveAsTable(table_name, "parquet", path=version.path_of("rows"))
        write_json(
            spark,
            version.path_of(_LAYOUT),
            {"buckets": buckets, "columns": df.schema.toNullable().toDDL()},
        )

    # Qualify the path, as the catalog would resolve a relative one against the warehouse directory.
    version = publish_once(
        spark,
        qualify_path(spark, folder),
        {"stamp": fingerprint, "bucketed_by": key},
        write_buckets,
    )
    layout = read_json(spark, version.path_of(_LAYOUT))
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({layout['columns']}) USING parquet OPTIONS (recursiveFileLookup true)"
            f" CLUSTERED BY ({quoted(key)}) INTO {layout['buckets']} BUCKETS LOCATION :path",
            {"path": version.path_of("rows")},
        )
        return BucketedTable(spark.table(table_name), key, layout["buckets"])


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, as Spark supports bucketing only through its catalog.

    The table is dropped on exit. Its data files remain, and DataFrames read from it stay valid.
    """
    table_name = f"spark_catalog.default.lotline_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _bucket_id(key: Column, buckets: int) -> Column:
    # Use the same hash as bucketBy, so that each directory holds the files of exactly one bucket.
    return F.pmod(F.hash(key), F.lit(buckets))
