"""Every streaming job must match the batch result over the same rows, even after a crash and restart."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lotline.plans.sql import expand_sql
from lotline.session import session_defaults
from lotline.sources import storage
from lotline.sources.tables import PROPERTIES, SALES
from lotline.sources.versions import iter_committed_versions, publish, publish_table
from lotline.streaming import properties, sales
from lotline.streaming.arrivals import read_file_stream
from lotline.streaming.sinks import (
    RetentionPolicy,
    append_tables,
    read_appended,
    replace_figures,
)
from tests.support import (
    assert_same_table,
    run_reference_sql,
    run_sql,
    shuffled_columns,
    collect_sorted_tuples,
)


@pytest.fixture
def stream(spark, awkward, tmp_path, monkeypatch):
    """Run a streaming job over three input files: process two, crash, then restart with the third.

    The crash occurs after the second micro-batch is published but before Spark commits it to the
    checkpoint, so the restarted query replays that batch.
    """
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    original_write_json = storage.write_json

    def write_then_crash(session, path, value):
        original_write_json(session, path, value)
        if value.get("batch") == 1:
            raise OSError("simulated crash")

    def run_stream(table, start_query, crash=True, **options):
        rows = pq.read_table(f"{awkward}/{table.name}.parquet")

        def write_files_and_run(*file_indices):
            for file_index in file_indices:
                pq.write_table(
                    rows[file_index::3], landing_dir / f"{file_index}.parquet"
                )
            stream_df = read_file_stream(
                spark, str(landing_dir), table, files_per_batch=1
            )
            start_query(stream_df, output=output_dir, **options).awaitTermination()

        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="crash"
            ):
                patch.setattr(storage, "write_json", write_then_crash)
                write_files_and_run(0, 1)
        else:
            write_files_and_run(0, 1)
        write_files_and_run(2)
        return output_dir

    return run_stream


def test_streaming_sales_join_matches_batch_result(spark, awkward, stream):
    output_dir = stream(SALES, sales.start_acquiring, source=awkward)
    assert_same_table(
        sales.read_joined_homes(spark, output_dir),
        run_reference_sql("acquire_homes", awkward),
    )
    assert len(list(iter_committed_versions(spark, f"{output_dir}/properties"))) == 1


@pytest.fixture
def large_batches(spark, monkeypatch):
    """Simulate large batches by disabling auto-broadcast, and split bucketed tables into several buckets."""
    monkeypatch.setattr("lotline.sources.bucketed.ROWS_PER_BUCKET", 50)
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.usefixtures("large_batches")
def test_large_batch_join_does_not_shuffle_properties(
    spark, awkward, stream, monkeypatch
):
    shuffled_cols = set()

    def spy_append_tables(output, batch_id, homes):
        shuffled_cols.update(shuffled_columns(homes))
        return append_tables(output, batch_id, homes=homes)

    monkeypatch.setattr(sales, "append_tables", spy_append_tables)
    output_dir = stream(SALES, sales.start_acquiring, source=awkward)
    assert shuffled_cols == {"prediction_id", "parcelid", "logerror", "transactiondate"}
    assert_same_table(
        sales.read_joined_homes(spark, output_dir),
        run_reference_sql("acquire_homes", awkward),
    )


@pytest.mark.usefixtures("large_batches")
def test_large_batch_aggregation_does_not_shuffle_parcels(awkward, stream, monkeypatch):
    shuffled_cols = set()

    def spy_replace_figures(aggregates_df, batch_id, output):
        shuffled_cols.update(shuffled_columns(aggregates_df))
        return replace_figures(aggregates_df, batch_id, output)

    monkeypatch.setattr(sales, "replace_figures", spy_replace_figures)
    stream(SALES, sales.start_monthly_errors, crash=False, source=awkward)
    assert "sale_month" in shuffled_cols
    assert "records" not in shuffled_cols


def test_screening_rejects_logerror_outliers(spark, awkward, stream, tmp_path):
    sales.save_error_fence(spark, awkward, str(tmp_path / "fence"))
    output_dir = stream(SALES, sales.start_screening, saved=str(tmp_path / "fence"))
    errors = run_reference_sql("sales", awkward).to_pandas().set_index("id").logerror
    q1, q3 = errors.quantile([0.25, 0.75])
    in_bounds = errors.between(
        q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1), inclusive="neither"
    )
    for table, expected in {
        "kept": errors[in_bounds],
        "rejected": errors[~in_bounds],
    }.items():
        assert sorted(read_appended(spark, output_dir, table).toPandas().id) == sorted(
            expected.index
        )


def test_deduplicates_across_batches(spark, awkward, stream):
    output_dir = stream(SALES, sales.start_deduplicating)
    distinct_sql = expand_sql(
        "SELECT DISTINCT parcelid, logerror, transactiondate FROM ${sales}"
    )
    assert_same_table(
        sales.read_deduplicated_sales(spark, output_dir), run_sql(distinct_sql, awkward)
    )


def test_deduplication_uses_state_not_processing_time(spark, frame, tmp_path, capsys):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "output")
    for logerror in (0.0, -0.0):
        frame(SALES.ddl, [(i, 7, logerror, None) for i in range(500)]).write.mode(
            "append"
        ).parquet(landing_dir)
        query = sales.start_deduplicating(
            read_file_stream(spark, landing_dir, SALES), output_dir
        )
        query.awaitTermination()
    query.explain(extended=True)
    assert "timestamp" not in capsys.readouterr().out.lower()
    assert collect_sorted_tuples(sales.read_deduplicated_sales(spark, output_dir)) == [
        (7, 0.0, None)
    ]


def test_keeps_latest_sale_regardless_of_arrival_order(spark, awkward, stream):
    output_dir = stream(SALES, sales.start_tracking_latest)
    expected = run_reference_sql("latest_prediction_per_parcel", awkward).drop_columns(
        "prediction_count"
    )
    assert_same_table(sales.read_latest_sales(spark, output_dir), expected)


def test_late_sales_are_aggregated_by_transaction_month(spark, awkward, stream):
    output_dir = stream(SALES, sales.start_monthly_errors, source=awkward)
    monthly_sql = expand_sql("""
        SELECT county, strftime(transaction_date, '%Y-%m') AS sale_month, count(*) AS n,
            avg(logerror) AS mean_logerror, avg(abs(logerror)) AS mean_abs_logerror
        FROM ${sold_properties} WHERE logerror IS NOT NULL GROUP BY ALL
    """)
    assert_same_table(
        sales.read_monthly_errors(spark, output_dir), run_sql(monthly_sql, awkward)
    )


def test_streaming_cluster_labels_match_batch_result(spark, awkward, stream, tmp_path):
    labeller_path = str(tmp_path / "labeller")
    properties.save_labeller(spark, awkward, labeller_path)
    output_dir = stream(
        PROPERTIES, properties.start_labelling, crash=False, saved=labeller_path
    )
    expected = run_reference_sql("nearest_centroid", awkward).select(["id", "cluster"])
    assert_same_table(
        properties.read_labelled_properties(spark, output_dir).select("id", "cluster"),
        expected,
    )


def test_profile_counts_each_record_exactly_once(spark, awkward, stream):
    output_dir = stream(PROPERTIES, properties.start_profiling)
    properties_pdf = run_reference_sql("properties", awkward).to_pandas()
    profile_rows = properties.read_profile(spark, output_dir).collect()
    assert len(profile_rows) == 10
    for col_name, *stats in profile_rows:
        col = properties_pdf[col_name]
        assert stats == pytest.approx(
            [
                len(col),
                col.isna().sum(),
                col.min(),
                col.max(),
                col.mean(),
                col.std(ddof=0),
            ]
        )


def test_rejects_output_written_by_another_stream(spark, stream, tmp_path):
    with publish(spark, str(tmp_path / "output"), batch=7):
        pass
    with pytest.raises(StreamingQueryException, match="holds batch 7"):
        stream(SALES, sales.start_tracking_latest, crash=False)


def test_retention_deletes_only_old_versions_from_current_run(spark, tmp_path):
    publish_table(spark.range(1), str(tmp_path), "figures")
    retention = RetentionPolicy(keep=2)
    for batch_id in range(4):
        retention.add(replace_figures(spark.range(1), batch_id, str(tmp_path)))
    retained_metadata = [
        version.notes() for version in iter_committed_versions(spark, str(tmp_path))
    ]
    assert retained_metadata == [{"batch": 3}, {"batch": 2}, {}]


def test_append_compacts_parts_without_losing_or_duplicating_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lotline.streaming.sinks.PARTS_PER_MERGE", 3)
    retention = RetentionPolicy(keep=1)
    for batch_id in range(13):
        retention.add(
            append_tables(
                str(tmp_path),
                batch_id,
                numbers=spark.range(batch_id, batch_id + 1, 1, 1),
            )
        )
    assert collect_sorted_tuples(read_appended(spark, str(tmp_path), "numbers")) == [
        (i,) for i in range(13)
    ]
    assert [
        version.read("numbers").count()
        for version in iter_committed_versions(spark, str(tmp_path))
    ] == [1, 3, 9]


def test_file_with_missing_column_fails_query(spark, awkward, tmp_path):
    (landing := tmp_path / "landing").mkdir()
    pq.write_table(
        pq.read_table(f"{awkward}/{SALES.name}.parquet").drop_columns("logerror"),
        landing / "late.parquet",
    )
    query = sales.start_tracking_latest(
        read_file_stream(spark, str(landing), SALES), str(tmp_path / "output")
    )
    with pytest.raises(
        StreamingQueryException, match="late.parquet lacks the column logerror"
    ):
        query.awaitTermination()
