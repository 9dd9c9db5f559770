import pytest
from pyspark.sql import SparkSession

from lotline.frames import create_local_df
from tests import awkward_tables
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows. Single-column rows may be scalars."""

    def create_df(schema, rows):
        return create_local_df(
            spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )

    return create_df


@pytest.fixture(scope="session")
def small():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    """Disable broadcast joins and lower the row threshold for treating a join key as skewed."""
    monkeypatch.setattr("lotline.operators.joins.TINY_LOOKUP_BYTES", -1)
    monkeypatch.setattr("lotline.operators.joins.MIN_ROWS_PER_PIECE", 100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
