import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lotline.operators.duplicates import get_latest_per_key
from lotline.sources import storage
from lotline.sources.bucketed import get_or_create_bucketed_table
from lotline.sources.keyed_table import KeyedTable
from lotline.sources.versions import (
    get_current_version,
    find_current_version,
    publish,
    publish_table,
    list_superseded_paths,
)
from tests.support import shuffled_columns, collect_sorted_tuples


def test_staged_tables_are_written_under_checkpoint_dir(spark):
    staged = storage.stage(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert collect_sorted_tuples(staged) == [(0,), (1,), (2,)]
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in staged.inputFiles()
    )


def test_clear_scratch_preserves_checkpoint_dir(spark):
    table_dir = Path(
        storage.stage(spark.range(1), "numbers").inputFiles()[0].removeprefix("file://")
    ).parent
    storage.clear_scratch(spark)
    assert (table_dir.parent.exists(), table_dir.parent.parent.exists()) == (
        False,
        True,
    )
    assert storage.stage(spark.range(2), "numbers").count() == 2


def test_stage_result_keeps_result_and_deletes_intermediate_tables(spark):
    intermediates = []

    def build():
        intermediates.append(storage.stage(spark.range(3), "step"))
        return intermediates[0].filter("id > 0")

    assert collect_sorted_tuples(storage.stage_result(spark, build, "result")) == [
        (1,),
        (2,),
    ]
    assert not any(
        storage.exists(spark, path) for path in intermediates[0].inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "table"
        )


def test_rerun_publishes_new_version_without_deleting_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not ours")
    first = publish_table(spark.range(1), str(tmp_path), "numbers")
    publish_table(spark.range(2), str(tmp_path), "numbers")
    assert get_current_version(spark, str(tmp_path)).read("numbers").count() == 2
    assert first.count() == 1
    assert unrelated_file.exists()


@pytest.mark.parametrize(
    ("stop", "folders"), [(RuntimeError, 1), (KeyboardInterrupt, 2)]
)
def test_aborted_publish_keeps_previous_version_current(spark, tmp_path, stop, folders):
    publish_table(spark.range(1), str(tmp_path), "numbers")
    with pytest.raises(stop), publish(spark, str(tmp_path)) as version:
        version.write("numbers", spark.range(5))
        raise stop
    assert get_current_version(spark, str(tmp_path)).read("numbers").count() == 1
    assert len(list(tmp_path.iterdir())) == folders


def test_dependencies_of_current_version_are_not_superseded(spark, tmp_path):
    output_dir = str(tmp_path / "a folder, oddly named")

    def publish_version(**metadata):
        with publish(spark, output_dir, **metadata) as version:
            return version

    first = publish_version()
    second = publish_version()
    publish_version(builds_on=[second.name])
    assert list_superseded_paths(spark, output_dir) == [first.path]


def test_no_current_version_without_committed_output(spark, tmp_path):
    assert find_current_version(spark, str(tmp_path / "absent")) is None
    with pytest.raises(FileNotFoundError, match="no finished output"):
        get_current_version(spark, str(tmp_path))


def test_each_partition_is_readable_even_if_empty(spark, frame, tmp_path):
    with publish(spark, str(tmp_path)) as version:
        stored = version.write_parts(
            "t", frame("part string, x int", [("a", 1)]), "part", ["a", "b"]
        )
    assert collect_sorted_tuples(stored) == [("a", 1)]
    assert collect_sorted_tuples(version.read("t/part=a")) == [(1,)]
    assert version.read("t/part=b").dtypes == [("x", "int")]


def newest(rows):
    return get_latest_per_key(rows, ["key"], ["day"])


@pytest.mark.parametrize(("pending_share", "parts"), [(0, 1), (100, 2)])
def test_upsert_result_is_independent_of_compaction_timing(
    spark, frame, tmp_path, pending_share, parts
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        newest,
        max_pending=3,
        pending_share=pending_share,
    )
    batches = [[(1, 5), (2, 5)], [(2, 9), (3, 1)], [(2, 9), (3, 1)], [(1, 2)], [(3, 4)]]
    for rows in batches:
        table.upsert(frame("key int, day int", rows))
    assert collect_sorted_tuples(table.read()) == [(1, 5), (2, 9), (3, 4)]
    assert len({Path(path).parent for path in table.read().inputFiles()}) == parts


def test_read_shuffles_only_rows_with_upserted_keys(spark, frame, tmp_path):
    resolver_inputs = []

    def resolve(rows):
        resolver_inputs.append(rows)
        return newest(rows)

    table = KeyedTable(spark, str(tmp_path), ["key"], resolve)
    table.upsert(spark.range(50_000).selectExpr("id AS key", "1 AS day"))
    table.upsert(frame("key long, day int", [(7, 2), (-1, 2)]))
    assert collect_sorted_tuples(table.read().groupBy("day").count()) == [
        (1, 49_999),
        (2, 2),
    ]
    assert collect_sorted_tuples(resolver_inputs[-1].select("key", "day")) == [
        (-1, 2),
        (7, 1),
        (7, 2),
    ]
    assert "day" not in shuffled_columns(
        KeyedTable(spark, str(tmp_path), ["key"], lambda rows: rows).read()
    )


def test_bucketed_table_is_reused_and_lookups_prune_buckets(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr("lotline.sources.bucketed.ROWS_PER_BUCKET", 100)
    get_or_create_bucketed_table(
        spark, str(tmp_path), "monday", lambda: spark.range(2000), "id"
    )
    rows = get_or_create_bucketed_table(
        spark, str(tmp_path), "monday", pytest.fail, "id"
    ).rows_for(frame("id int", [5, 1500]))
    assert collect_sorted_tuples(rows.filter("id IN (5, 1500)")) == [(5,), (1500,)]
    assert rows.select(F.input_file_name()).distinct().count() == 2
    assert (
        get_or_create_bucketed_table(
            spark, str(tmp_path), "tuesday", lambda: spark.range(0), "id"
        ).rows.count()
        == 0
    )


def test_bucketed_table_uses_given_path_and_leaves_catalog_unchanged(spark, tmp_path):
    output_dir = tmp_path / "a folder's 100% odd name"
    tables_before = spark.catalog.listTables()
    bucketed_table = get_or_create_bucketed_table(
        spark, os.path.relpath(output_dir), "monday", lambda: spark.range(2), "id"
    )
    assert collect_sorted_tuples(bucketed_table.rows) == [(0,), (1,)]
    assert len(list(output_dir.rglob("*.parquet"))) == 1
    assert spark.catalog.listTables() == tables_before


def test_bucketed_table_is_rebuilt_on_layout_mismatch(spark, tmp_path):
    with publish(spark, str(tmp_path), task="monday") as version:
        version.write("rows", spark.range(1))
    assert collect_sorted_tuples(
        get_or_create_bucketed_table(
            spark, str(tmp_path), "monday", lambda: spark.range(2), "id"
        ).rows
    ) == [(0,), (1,)]


def test_failed_upsert_leaves_table_unchanged(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], newest)
    table.upsert(frame("key int, day int", [(1, 5)]))
    failing_df = spark.range(8).selectExpr(
        "int(id) AS key", "IF(id < 7, 9, raise_error('lost')) AS day"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    assert collect_sorted_tuples(table.read()) == [(1, 5)]
    table.upsert(frame("key int, day int", [(1, 9)]))
    assert collect_sorted_tuples(table.read()) == [(1, 9)]
