from itertools import product

import pytest

from lotline.sources.csv import read_csv, read_through_cache, write_csv
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import collect_sorted_tuples


def test_round_trip_preserves_special_characters(spark, frame, tmp_path):
    # Synthetic strings: every combination of up to three characters that CSV parsers treat specially.
    chars = [
        "",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "'",
        "a",
        "\x00",
        "\ufeff",
        "\u2028",
    ]
    texts = [*EDGE_CASE_TEXTS, *map("".join, product(chars, repeat=3)), None]
    df = frame(
        "first string, id int, last string", [(t, n, t) for n, t in enumerate(texts)]
    )
    write_csv(df, str(tmp_path / "t"))
    rows = read_csv(spark, str(tmp_path / "t"), df.schema).collect()
    actual = {row.id: (row.first, row.last) for row in rows}
    assert actual == {n: (text or None, text or None) for n, text in enumerate(texts)}


def test_round_trip_preserves_numeric_precision(spark, frame, tmp_path):
    df = frame(
        "id bigint, x double", [(2**63 - 1, 0.1 + 0.2), (-(2**63), 5e-324), (0, None)]
    )
    write_csv(df, str(tmp_path / "t"))
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "t"), df.schema)
    ) == collect_sorted_tuples(df)


def test_only_decimal_notation_is_inferred_as_numeric(spark, frame, tmp_path):
    columns = {
        "zeros": ("0100", "bigint"),
        "exponent": ("02E3", "double"),
        "suffix": ("010D", "string"),
        "word": ("NaN", "string"),
        "grouped": ("1,000", "string"),
        "padded": (" 1", "string"),
    }
    rows = [
        ("7",) * len(columns),
        (None,) * len(columns),
        tuple(v for v, _ in columns.values()),
    ]
    write_csv(
        frame(", ".join(f"{name} string" for name in columns), rows),
        str(tmp_path / "t"),
    )
    inferred = read_csv(spark, str(tmp_path / "t"))
    assert inferred.dtypes == [(name, dtype) for name, (_, dtype) in columns.items()]
    assert collect_sorted_tuples(inferred)[-1] == (
        100,
        2000.0,
        "010D",
        "NaN",
        "1,000",
        " 1",
    )


def test_header_schema_mismatch_raises(spark, frame, tmp_path):
    write_csv(frame("a int, b int", [(1, 2)]), str(tmp_path / "t"))
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path / "t"), frame("b int, a int", []).schema).collect()


def test_cache_is_rebuilt_only_when_missing_incomplete_or_disabled(spark, tmp_path):
    def read_cached(build_df, use_cache=True):
        result = read_through_cache(
            spark, str(tmp_path), spark.range(0).schema, build_df, use_cache
        )
        return result.from_cache, result.rows.count()

    write_csv(spark.range(99), str(tmp_path / "v00000001-0" / "rows.csv"))
    assert read_cached(lambda: spark.range(1)) == (False, 1)
    assert read_cached(lambda: pytest.fail("a hit must not read the source")) == (
        True,
        1,
    )
    assert read_cached(lambda: spark.range(2), use_cache=False) == (False, 2)
    assert read_cached(lambda: spark.range(3)) == (True, 2)
