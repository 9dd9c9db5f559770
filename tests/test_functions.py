import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotline.functions.distributions import f_upper_tail, t_two_sided_tail
from lotline.functions.draws import poisson_count, uniform_draw
from lotline.functions.scalars import (
    iso_date,
    map_codes_to_labels,
    safe_divide,
    whole_number,
)
from lotline.functions.sql import double, quoted, text
from tests.awkward_tables import BAD_DATES, EDGE_CASE_TEXTS


def values(df, column):
    return [value for (value,) in df.select(column).collect()]


def test_sql_literals_round_trip(spark):
    numbers = [0.1, -1e-05, 5e-324, 1.7976931348623157e308, -math.inf, None]
    row = (
        spark.range(1)
        .selectExpr(*map(double, numbers), *map(text, EDGE_CASE_TEXTS))
        .first()
    )
    assert list(row) == [*numbers, *EDGE_CASE_TEXTS]


def test_quoted_identifiers_support_special_characters(spark):
    col_name = "a.b `c`"
    assert spark.range(1).toDF(col_name).selectExpr(quoted(col_name)).columns == [
        col_name
    ]


def test_unknown_and_null_codes_map_to_default_label(frame):
    codes_df = frame("code int", [1, 2, 9, None])
    assert values(codes_df, map_codes_to_labels("code", {1: "a", 2: "b"}, "z")) == [
        "a",
        "b",
        "z",
        "z",
    ]


def test_safe_divide_returns_null_for_zero_divisor_or_null_input(frame):
    df = frame("a double, b double", [(1.0, 4.0), (1.0, 0.0), (0.0, 0.0), (None, 2.0)])
    assert values(df, safe_divide("a", "b")) == [0.25, None, None, None]


def test_iso_date_parses_only_valid_dates_in_strict_format(frame):
    parsed = values(
        frame("day string", ["2016-02-29", None, *BAD_DATES]), iso_date("day")
    )
    assert parsed == [datetime.date(2016, 2, 29)] + [None] * (1 + len(BAD_DATES))


def test_whole_number_returns_null_for_lossy_casts(frame):
    df = frame("x double", [3.0, -0.0, -(2.0**63), 2.5, 2.0**63, 1e300, None])
    assert values(df, whole_number("x")) == [3, 0, -(2**63), None, None, None, None]


def test_poisson_counts_have_unit_mean_and_variance(spark):
    draws_df = spark.range(200_000).select(uniform_draw(["id"], seed=1).alias("draw"))
    counts = np.array(values(draws_df, poisson_count("draw")))
    assert (counts.mean(), counts.var()) == pytest.approx((1, 1), abs=0.02)


@pytest.mark.parametrize(
    ("t", "degrees", "expected"),
    [
        (1.0, 1.0, 0.5),
        (-3.0, 2.0, 1 - 3 / math.sqrt(11)),
        (2.228138851986, 10.0, 0.05),
        (2.0, 1e9, math.erfc(math.sqrt(2))),
        (0.0, 5.0, 1.0),
        (40.0, 100.0, 1e-9),
        (None, 5.0, None),
    ],
)
def test_student_t_two_sided_p_value(frame, t, degrees, expected):
    df = frame("t double, degrees double", [(t, degrees)])
    assert values(df, t_two_sided_tail(F.col("t"), F.col("degrees"))) == [
        pytest.approx(expected)
    ]


def test_f_upper_tail_matches_closed_form_for_two_numerator_dof(frame):
    p_value = f_upper_tail(F.col("f"), F.lit(2), F.lit(12))
    assert values(frame("f double", [3.5]), p_value) == [
        pytest.approx((1 + 2 * 3.5 / 12) ** -6)
    ]
