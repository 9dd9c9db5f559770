import math
import os
import uuid

import pytest

from lotline.frames import SchemaError
from lotline.sources.database import Database
from lotline.sources.tables import SALES, enforce_schema, read_table
from tests.support import assert_same_table, physical_plan, collect_sorted_tuples


def test_enforce_schema_reports_all_mismatches(frame):
    with pytest.raises(SchemaError) as exc_info:
        enforce_schema(frame("id bigint, parcelid double, logerror string", []), SALES)
    assert str(exc_info.value) == (
        "predictions_2017 does not match its declared schema: transactiondate is missing; "
        "parcelid is double, not bigint; logerror is string, not double"
    )


def test_enforce_schema_widens_types_and_converts_nan_to_null(frame):
    source_schema = (
        "extra int, TRANSACTIONDATE date, logerror float, parcelid smallint, id int"
    )
    sales = enforce_schema(frame(source_schema, [(0, None, math.nan, 2, 1)]), SALES)
    assert dict(sales.dtypes) == SALES.columns
    assert collect_sorted_tuples(sales) == [(1, 2, None, None)]


def test_predicate_is_pushed_down_and_excludes_nan(spark, awkward):
    filtered_df = read_table(spark, awkward, SALES, where="logerror > 0")
    assert "GreaterThan(logerror,0.0)" in physical_plan(filtered_df)
    assert_same_table(
        filtered_df, read_table(spark, awkward, SALES).filter("logerror > 0")
    )


@pytest.fixture
def database(spark):
    """Return an in-memory Derby database that runs in the test JVM and uses dummy credentials."""
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return Database(
        url, {"user": "analyst", "password": "made-up-secret"}, connections=5
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_partitioned_jdbc_read_returns_each_row_exactly_once(
    spark, database, tables, request
):
    sales = read_table(spark, request.getfixturevalue(tables), SALES)
    uppercase_df = sales.toDF(*(name.upper() for name in sales.columns))
    uppercase_df.write.jdbc(database.url, SALES.name, properties=dict(database.options))
    assert_same_table(read_table(spark, database, SALES), sales)

    partitioned_df = database.read(spark, SALES.name, split_by="id")
    assert partitioned_df.rdd.getNumPartitions() == (5 if tables == "awkward" else 1)
    assert "made-up-secret" not in repr(database) + physical_plan(partitioned_df)
