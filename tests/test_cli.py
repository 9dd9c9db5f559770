import json
import shutil

import pytest

from lotline import cli
from lotline.frames import SchemaError
from lotline.plans.acquisition import open_homes_table
from lotline.sources.database import Database
from lotline.sources.versions import iter_committed_versions, get_current_version
from lotline.streaming.sales import read_latest_sales
from tests.support import assert_same_table, run_reference_sql


def test_report_is_published_under_its_name(spark, small, tmp_path):
    cli.main(["code_modes", "--source", small, "--result", str(tmp_path)])
    assert_same_table(
        get_current_version(spark, str(tmp_path)).read("code_modes"),
        run_reference_sql("code_modes", small),
    )


def test_cache_is_reused_unless_no_use_cache_is_set(spark, small, tmp_path, capsys):
    command = ["acquire_homes", "--source", small, "--cache", str(tmp_path)]
    for flags, expected_version_count in [([], 1), ([], 1), (["--no-use-cache"], 2)]:
        cli.main(command + flags)
        assert (
            len(list(iter_committed_versions(spark, str(tmp_path))))
            == expected_version_count
        )
    assert "property_id" in capsys.readouterr().out


def test_merge_delivery_writes_homes_with_delivery_number(spark, small, tmp_path):
    delivery_args = ["--sales", f"{small}/predictions_2017.parquet", "--delivery", "3"]
    cli.main(
        ["merge_delivery", "--source", small, "--output", str(tmp_path), *delivery_args]
    )
    homes_df = open_homes_table(spark, str(tmp_path)).read()
    assert homes_df.filter("last_delivery = 3").count() == len(
        run_reference_sql("acquire_homes", small)
    )


def test_stream_processes_available_files_and_stops(spark, small, tmp_path):
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{small}/predictions_2017.parquet", tmp_path / "landing")
    output_dir = str(tmp_path / "output")
    cli.main(
        [
            "start_tracking_latest",
            "--landing",
            str(tmp_path / "landing"),
            "--output",
            output_dir,
        ]
    )
    assert read_latest_sales(spark, output_dir).count() == len(
        run_reference_sql("latest_prediction_per_parcel", small)
    )


def test_database_config_is_loaded_from_file(tmp_path):
    # The URL and password are dummy test values.
    db_config = {"url": "jdbc:mysql://db.example/homes", "password": "made-up"}
    (tmp_path / "db.json").write_text(json.dumps(db_config))
    args = cli.build_parser().parse_args(
        ["clean_homes", "--database", str(tmp_path / "db.json")]
    )
    assert args.source == Database(db_config["url"], {"password": "made-up"})


def test_unknown_feature_is_reported_in_schema_error(spark, small):
    with pytest.raises(SchemaError, match="lacks the column.s. bedrooms$"):
        cli.main(
            ["features_and_target", "--source", small, "--features", "age", "bedrooms"]
        )


def test_source_is_required(capsys):
    with pytest.raises(SystemExit):
        cli.main(["clean_homes"])
    assert "--source" in capsys.readouterr().err
