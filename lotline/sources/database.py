"""JDBC source for reading tables from a SQL database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

_FETCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """Caller-supplied JDBC settings. The URL and options are held in memory only and omitted from ``repr``.

    ``options`` are Spark JDBC options, such as ``user`` and ``password``. ``connections`` is the number
    of partitions a large table is read in, and therefore the number of concurrent database queries.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a full table, range-partitioned on the integer column ``split_by`` if given.

        The first and last ranges are open-ended, so the bounds only balance partitions and never filter rows.
        """
        reader = self._reader(spark).option("dbtable", table)
        if split_by is None:
            return reader.load()
        bounds_query = (
            f"SELECT MIN({split_by}) AS lowest, MAX({split_by}) AS highest FROM {table}"
        )
        ((lower_bound, upper_bound),) = (
            self._reader(spark).option("query", bounds_query).load().collect()
        )
        if lower_bound is None:
            return reader.load()
        return reader.load(
            partitionColumn=split_by,
            lowerBound=int(lower_bound),
            upperBound=int(upper_bound),
            numPartitions=self.connections,
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {"fetchsize": _FETCH_SIZE, **self.options, "url": self.url}
        return spark.read.format("jdbc").options(**options)
