"""Shared test helpers."""

import math
import os
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lotline.plans.sql import definition


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            if file.stem in sql:
                connection.read_parquet(str(file)).create(file.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Return a job's expected result by running its SQL definition against the source tables in ``data_dir``."""
    return run_sql(definition(name), data_dir)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of the columns that pass through a hash-partitioned shuffle."""
    inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning",
        physical_plan(df),
    )
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted with nulls first."""
    return _sort_nulls_first(map(tuple, df.collect()))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match in any order, within floating-point tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    # Sort by non-float columns first so that rounding errors cannot change the row order.
    cols = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        _sort_nulls_first(zip(*(t[c].to_pylist() for c in cols)))
        for t in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        differences = {
            c: (a, b)
            for c, a, b in zip(cols, actual_row, expected_row)
            if not _values_close(a, b)
        }
        assert not differences, f"{differences} in {dict(zip(cols, actual_row))}"


def _values_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-13)
    return a == b


def _sort_nulls_first(rows: Iterable[Sequence]) -> list:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
