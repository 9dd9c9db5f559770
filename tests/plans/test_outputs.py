"""Test the outputs that jobs publish in addition to the DataFrames they return."""

import pytest

from lotline.frames import SchemaError
from lotline.operators.scaling import MinMaxScaler
from lotline.operators.splits import SPLIT_NAMES
from lotline.plans import acquisition, cleaning, estimate_error, preparation, records
from lotline.plans.homes import MODEL_MEASURES
from lotline.sources.tables import ALL_TABLES, PROPERTIES, SALES, read_tables
from lotline.sources.versions import get_current_version
from tests import awkward_tables
from tests.support import assert_same_table, run_reference_sql, collect_sorted_tuples


def test_published_clean_table_selects_dense_columns_from_input(spark, tmp_path):
    tables = awkward_tables.build_tables()
    for row in tables[PROPERTIES]:
        row |= {"lotsizesquarefeet": None, "storytypeid": 1}
    source = awkward_tables.write(tmp_path / "source", tables)
    output = str(tmp_path / "output")

    returned = cleaning.clean_homes(spark, source, output)
    stored = get_current_version(spark, output).read("homes")
    assert_same_table(returned, run_reference_sql("clean_homes", source))
    assert set(stored.columns) ^ set(returned.columns) == {
        "lotsizesquarefeet",
        "storytypeid",
        "storydesc",
    }
    assert stored.count() == returned.count()


def test_reports_can_reuse_published_clean_table(spark, awkward, tmp_path):
    cleaning.clean_homes(spark, awkward, str(tmp_path))
    for report in (
        estimate_error.error_by_county_and_era,
        estimate_error.rank_error_drivers,
    ):
        assert_same_table(
            report(spark, str(tmp_path)), run_reference_sql(report.__name__, awkward)
        )


def test_cleaning_reports_missing_column(spark, awkward):
    with pytest.raises(SchemaError, match="roomcnt"):
        cleaning.clean(acquisition.load_homes(spark, awkward).drop("roomcnt"))


def test_cache_hit_does_not_read_source(spark, awkward, tmp_path):
    first_result = acquisition.acquire_homes(spark, awkward, str(tmp_path))
    assert_same_table(
        acquisition.acquire_homes(spark, str(tmp_path / "gone"), str(tmp_path)),
        first_result,
    )


def test_upsert_handles_overlapping_late_and_replayed_batches(spark, awkward, tmp_path):
    tables = read_tables(spark, awkward, *ALL_TABLES)
    sales = tables[SALES]
    stale_batch = sales.where("id < 500").selectExpr(
        "id", "parcelid", "IF(id < 300, logerror, 9) AS logerror", "transactiondate"
    )
    homes_table = acquisition.open_homes_table(spark, str(tmp_path))
    second_batch = sales.where("id >= 300")
    incorrect_batch = second_batch.withColumn("logerror", -second_batch.logerror)
    for batch_id, batch in [
        (1, stale_batch),
        (2, incorrect_batch),
        (2, second_batch),
        (1, stale_batch),
    ]:
        acquisition.upsert_homes(homes_table, {**tables, SALES: batch}, batch_id)

    audit_cols = ["first_delivery", "last_delivery"]
    assert_same_table(
        homes_table.read().drop(*audit_cols),
        run_reference_sql("acquire_homes", awkward),
    )
    assert collect_sorted_tuples(homes_table.read().select(*audit_cols).distinct()) == [
        (1, 1),
        (1, 2),
        (2, 2),
    ]


def test_three_way_split_preserves_all_rows_and_columns(spark, awkward, tmp_path):
    preparation.split_three_way(spark, awkward, str(tmp_path))
    train, validation, test = (
        get_current_version(spark, str(tmp_path)).read(f"properties/split={s}")
        for s in SPLIT_NAMES
    )
    assert [split_df.count() for split_df in (train, validation, test)] == [
        411,
        177,
        147,
    ]
    assert_same_table(
        train.union(validation).union(test), run_reference_sql("properties", awkward)
    )


def test_parcels_do_not_leak_across_splits(spark, awkward):
    sales = preparation.split_by_parcel(spark, awkward).toPandas()
    assert len(sales) == len(run_reference_sql("sales", awkward))
    assert sales.groupby("parcelid").split.nunique().max() == 1
    assert set(sales.split[sales.parcelid.isna()]) == set(SPLIT_NAMES)


def test_rerun_replaces_both_location_partitions(spark, awkward, empty, tmp_path):
    for source in (awkward, empty):
        preparation.partition_by_location(spark, source, str(tmp_path))
    for side in ("los_angeles", "other"):
        table = get_current_version(spark, str(tmp_path)).read(
            f"properties/side={side}"
        )
        assert (table.columns, table.count()) == (
            [*PROPERTIES.columns, "county_Los_Angeles"],
            0,
        )


def test_drop_sparse_columns_preserves_column_order(spark, awkward, tmp_path):
    decisions = records.drop_sparse_columns(spark, awkward, str(tmp_path)).collect()
    dense_cols = {row.column_name for row in decisions if row.kept}
    stored = get_current_version(spark, str(tmp_path)).read("properties")
    assert stored.columns == [name for name in PROPERTIES.columns if name in dense_cols]


def test_published_scaler_includes_all_model_measures(spark, awkward, tmp_path):
    preparation.scale_from_train(spark, awkward, str(tmp_path))
    assert (
        tuple(MinMaxScaler.load(get_current_version(spark, str(tmp_path))).maximum)
        == MODEL_MEASURES
    )
