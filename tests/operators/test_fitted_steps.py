import subprocess
import sys
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

import pytest

from lotline import operators
from lotline.frames import SchemaError
from lotline.operators.centres import Centres
from lotline.operators.encoding import fit_indicators
from lotline.operators.fitted import Chain, Fitted
from lotline.operators.imputation import Fills, fit_median_fills, fit_mode_fills
from lotline.operators.scaling import Scaler, fit_min_max, fit_standard
from lotline.operators.scoring import with_median_baseline
from lotline.sources.versions import get_current_version
from tests.support import assert_same_table, collect_sorted_tuples


def test_mode_imputation_preserves_column_types(frame):
    train_df = frame(
        "code bigint, name string",
        [(5, "b"), (5, "a"), (2, "b"), (2, None), (None, None)],
    )
    assert fit_mode_fills(train_df, ["code", "name"]) == Fills({"code": 2, "name": "b"})


def test_imputed_median_is_not_truncated_to_column_type(frame):
    train_df = frame("x int, y double", [(x, None) for x in (1, 2, 3, 10, None)])
    imputed_df = fit_median_fills(train_df, ["x", "y"]).transform(
        frame("x int, y double", [(100, None), (None, None)]), count="filled"
    )
    assert collect_sorted_tuples(imputed_df) == [(2.5, None, 1), (100.0, None, 0)]


def test_min_max_scaling_does_not_clip(frame):
    schema = "x double, constant double, unseen double"
    train_df = frame(schema, [(0.0, 3.0, None), (10.0, 3.0, None)])
    scaler = fit_min_max(train_df, train_df.columns)
    test_df = frame(schema, [(-5.0, 5.0, 1.0), (20.0, 3.0, 1.0), (None, 3.0, 1.0)])
    assert collect_sorted_tuples(scaler.transform(test_df)) == [
        (None, 0.0, None),
        (-0.5, 2.0, None),
        (2.0, 0.0, None),
    ]


def test_standard_scaling_uses_population_stddev(frame):
    df = frame(
        "x double, shifted double, constant double",
        [(x, 1e9 + x, 0.1) for x in (1.0, 2.0, 3.0)],
    )
    scaled = collect_sorted_tuples(fit_standard(df, df.columns).transform(df))
    assert scaled == [
        pytest.approx((z, z, 0), rel=1e-6, abs=0) for z in (-1.224745, 0, 1.224745)
    ]


@pytest.mark.parametrize("fit", [fit_min_max, fit_standard])
def test_scaling_is_invertible_for_all_columns(frame, fit):
    df = frame("a double, b double", [(1.0, -7.5), (4.0, None), (9.0, 1e6)])
    scaler = fit(df, ["a", "b"])
    assert_same_table(scaler.invert(scaler.transform(df)), df)


def test_one_hot_encoding_uses_only_training_categories(frame):
    encoder = fit_indicators(
        frame("kind string", ["b", "a", "c"]), ["kind"], omit={"kind": "c"}
    )
    encoded_df = encoder.transform(
        frame("kind string, id int", [("a", 1), ("z", 2), (None, 3)])
    )
    assert encoded_df.columns == ["id", "kind_a", "kind_b"]
    assert collect_sorted_tuples(encoded_df) == [(1, 1, 0), (2, 0, 0), (3, 0, 0)]


def test_categories_differing_only_in_case_get_distinct_columns(frame):
    df = frame("kind string", ["gas", "Gas", "v1.5"])
    encoded_df = fit_indicators(df, ["kind"]).transform(df)
    assert encoded_df.columns == ["kind_Gas", "kind_gas_2", "kind_v1.5"]
    assert collect_sorted_tuples(encoded_df) == [(0, 0, 1), (0, 1, 0), (1, 0, 0)]


def test_exceeding_max_levels_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 5 levels"):
        fit_indicators(spark.range(6), ["id"], max_levels=5)


@pytest.mark.parametrize(("source", "held_out"), [("train", 2.0), ("validate", 15.0)])
def test_median_baseline_does_not_leak_test_data(frame, source, held_out):
    targets = {
        "train": [1.0, 2.0, 3.0],
        "validate": [10.0, 20.0, None],
        "test": [100.0],
    }
    df = frame(
        "split string, y double",
        [(split, y) for split in targets for y in targets[split]],
    )
    baselines_df = (
        with_median_baseline(df, "y", source).select("split", "baseline").distinct()
    )
    assert collect_sorted_tuples(baselines_df) == [
        ("test", held_out),
        ("train", 2.0),
        ("validate", held_out),
    ]


def test_saved_chain_round_trips_and_validates_input_schema(spark, frame, tmp_path):
    df = frame("x double, kind string", [(0.1, "é"), (1 / 3, None)])
    steps = [
        Fills({"kind": "a"}),
        fit_min_max(df, ["x"]),
        Centres(["x"], [[0.0], [1.0]]),
    ]
    chain = Chain([*steps, fit_indicators(df, ["kind"])])
    chain.publish(spark, str(tmp_path))

    version = get_current_version(spark, str(tmp_path))
    assert Fitted.load(version) == chain
    with pytest.raises(TypeError, match="holds a Chain"):
        Scaler.load(version)
    with pytest.raises(SchemaError, match="x"):
        Chain.load(version).transform(df.drop("x"))


def test_all_step_types_are_registered_in_new_process():
    for module in iter_modules(operators.__path__):
        import_module(f"{operators.__name__}.{module.name}")
    script = "from lotline.operators.fitted import Fitted; print(*Fitted._kinds)"
    root = Path(operators.__file__).parents[2]
    registered_types = subprocess.check_output(
        [sys.executable, "-c", script], cwd=root, text=True
    )
    assert set(registered_types.split()) == set(Fitted._kinds)
