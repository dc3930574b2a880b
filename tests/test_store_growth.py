"""Tests that store jobs avoid unnecessary reads, writes and shuffles. All test data is synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

from podiumcast.jobs import maintenance
from podiumcast.operators import relational
from podiumcast.schemas import LABELS, RACE_KEYS
from podiumcast.sources import csv_partitions, dataset
from podiumcast.sources.dataset import Dataset
from podiumcast.sources.store import CsvStore
from tests.building import list_data_files, make_df, append_input_file, records
from tests.comparison import assert_same_rows
from tests.test_growth import write_store_tables
from tests.test_scaling import NO_BROADCASTS, configured, get_query_plan
from tests.test_store_jobs import list_season_files, write_race_inputs
from tests.work_done import work_done


def test_adding_races_to_new_store_avoids_sort_merge_join(
    spark, output_dir, monkeypatch, capsys
):
    saved_dfs = []
    save = Dataset._save
    store = CsvStore(spark, output_dir)
    monkeypatch.setattr(
        Dataset,
        "_save",
        lambda self, df, mode: saved_dfs.append(df) or save(self, df, mode),
    )
    initial_df, added_df = (
        make_df(spark, LABELS, [{"round_number": round_number}] * 2)
        for round_number in (1, 2)
    )
    with configured(spark, NO_BROADCASTS):
        store.add_races("labels", added_df, initial_df)
        assert len(saved_dfs) == 3 and not any(
            "SortMergeJoin" in get_query_plan(df, capsys) for df in saved_dfs
        )
    assert_same_rows(store.seasons("labels").read(), initial_df.union(added_df))


@pytest.mark.parametrize("limit", [0, 100])
def test_replace_races_result_is_independent_of_broadcast_limit(
    spark, output_dir, monkeypatch, limit
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", limit)
    store = CsvStore(spark, output_dir)
    columns = "round_number points"
    initial_df = make_df(
        spark, LABELS, records(columns, (1, 1.0), (1, 1.0), (2, 2.0), (None, 3.0))
    )
    store.replace_races(
        "labels",
        make_df(spark, LABELS, records(columns, (2, 4.0), (None, 5.0))),
        initial_df,
    )
    expected = [(1, 1.0), (1, 1.0), (2, 4.0), (None, 3.0), (None, 5.0)]
    for table in (store.seasons("labels"), store.combined("labels")):
        assert_same_rows(table.read().select(*columns.split()), expected)


def test_export_does_not_commit_live_season_partitions_on_driver(
    spark, data_dir, output_dir, monkeypatch
):
    layouts, commit = [], Dataset._commit
    monkeypatch.setattr(
        Dataset,
        "_commit",
        lambda *args: layouts.append(args[0].layout) or commit(*args),
    )
    write_store_tables(data_dir)
    exported_df = maintenance.export_season_folders(spark, data_dir, output_dir)
    assert_same_rows(exported_df.select("season"), [(2025,), (2025,), (2026,)])
    assert layouts and not any(layouts)


def test_export_counts_rows_without_extra_scan(spark, data_dir, output_dir):
    rows = [{"season": 2017 + n % 10, "driver_number": str(n)} for n in range(1000)]
    for table_name in ("stored_features", "stored_labels"):
        append_input_file(data_dir, table_name, rows)
    with work_done(spark) as metrics:
        exported_df = maintenance.export_season_folders(spark, data_dir, output_dir)
    assert exported_df.count() == len(rows)
    # Each of the two writes scans a table three times, and the second also rescans its season a few times.
    assert 0 < metrics["rows_read"] < 7 * 2 * len(rows)


def test_store_can_be_exported_in_place(spark, data_dir):
    append_input_file(data_dir, "stored_labels", [{"points": 1.0}])
    store = CsvStore(spark, data_dir)
    df = make_df(spark, LABELS, [{"season": 2025}, {"points": 2.0}] * 2)
    store.replace_seasons("labels", df)
    maintenance.export_season_folders(spark, data_dir, data_dir)
    for table in (store.seasons("labels"), store.combined("labels")):
        assert_same_rows(table.read(), df)


@pytest.mark.parametrize("limit", [0, 100])
def test_race_index_tracks_updates_with_duplicate_and_null_keys(
    spark, output_dir, monkeypatch, limit
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", limit)
    store = CsvStore(spark, output_dir)
    null_keys = [(None, 1), (2025, None)]
    updates = [
        (
            store.replace_seasons,
            [(2025, 1), (2025, 1), (2026, 1), (2026, 2), *null_keys],
            6,
        ),
        (store.replace_seasons, [(2026, 3), (2026, 3), (None, 1)], 7),
        (store.replace_races, [(2025, 1), *null_keys], 8),
        (store.replace_seasons, [], 8),
    ]
    for apply_update, keys, expected_count in updates:
        apply_update(
            "labels", make_df(spark, LABELS, records("season round_number", *keys))
        )
        stored_df = store.read("labels")
        assert stored_df.count() == expected_count
        assert_same_rows(
            store.races("labels"),
            relational.aggregate_by(stored_df, RACE_KEYS, size="count(*)"),
        )


def test_overwriting_files_from_earlier_run_falls_back_to_spark_writer(
    spark, output_dir, monkeypatch
):
    seasons = CsvStore(spark, output_dir).seasons("labels")
    seasons.write(make_df(spark, LABELS, [{"points": 1.0}]))
    monkeypatch.setattr(csv_partitions, "_OWN_ENDING", "-later.csv")
    seasons.write(
        make_df(spark, LABELS, [{"points": 2.0}, {"series_id": 2, "points": 3.0}])
    )
    assert_same_rows(seasons.read().select("points"), [(2.0,), (3.0,)])
    assert [
        path.name.endswith("-later.csv") for path in sorted(list_data_files(output_dir))
    ] == [False, True]


def test_partition_discovery_caps_task_count_for_many_series(spark, output_dir):
    sc = spark.sparkContext
    seasons = CsvStore(spark, output_dir).seasons("labels")
    num_series = 33 + 4 * sc.defaultParallelism
    tracker = sc.statusTracker()
    seasons.write(
        make_df(
            spark, LABELS, [{"series_id": series_id} for series_id in range(num_series)]
        )
    )
    sc.setLocalProperty("spark.jobGroup.id", output_dir)
    try:
        df = seasons.read()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert df.count() == num_series
    (job_id,) = tracker.getJobIdsForGroup(output_dir)
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == 4 * sc.defaultParallelism


def test_season_is_fully_overwritten_when_file_count_changes(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(dataset, "_MAX_ROWS_PER_TASK", 3)
    seasons = CsvStore(spark, output_dir).seasons("labels")
    for num_rows in (2, 9, 1, 3):
        season_rows = [
            {"series_id": None, "round_number": round_number}
            for round_number in range(num_rows)
        ]
        df = make_df(spark, LABELS, [*season_rows, {"points": float(num_rows)}])
        seasons.write(df)
        assert_same_rows(seasons.read(), df)
        assert (len(list_data_files(output_dir)) > 2) == (num_rows > 3)


@pytest.mark.parametrize("job", [maintenance.upsert_race_labels])
def test_unaffected_files_are_not_rewritten_in_place(spark, data_dir, output_dir, job):
    def stat_unaffected_files():
        files = list_season_files(output_dir, 2025) | list_data_files(
            f"{output_dir}/labels/series_id=2"
        )
        return {(path, path.stat().st_ino, path.stat().st_mtime_ns) for path in files}

    store = CsvStore(spark, output_dir)
    store.replace_seasons(
        "labels", make_df(spark, LABELS, [{}, {"season": 2025}, {"series_id": 2}])
    )
    stats_before = stat_unaffected_files()
    write_race_inputs(data_dir, 2026, 2)
    job(spark, data_dir, output_dir)
    assert len(stats_before) == 2 and stat_unaffected_files() == stats_before
    assert store.seasons("labels").read().filter("round_number = 2").count() == 1


def test_label_upsert_adds_origin_column_without_shuffle(
    spark, data_dir, output_dir, capsys
):
    events = (1, "C"), (2, "B"), (2, "A"), (2, None)
    append_input_file(
        data_dir, "stored_labels", records("round_number event_name", *events)
    )
    append_input_file(data_dir, "race_results", [{"round_number": 2}] * 2)
    with configured(spark, NO_BROADCASTS):
        merged_df = maintenance.upsert_race_labels(spark, data_dir, output_dir)
        assert "hashpartitioning" not in get_query_plan(merged_df, capsys)
    assert_same_rows(
        merged_df.select("round_number", "origin"),
        [(1, "store"), (2, "feed"), (2, "feed")],
    )
    written_df = CsvStore(spark, output_dir).read("labels")
    assert_same_rows(written_df.select("event_name"), [("C",), ("A",), ("A",)])


def test_winner_flag_repair_materializes_labels_once(
    spark, data_dir, output_dir, monkeypatch
):
    write_store_tables(data_dir)
    df_class = type(spark.range(0))
    materialized_columns = []
    checkpoint = df_class.checkpoint
    parquet = DataFrameWriter.parquet

    def record_parquet_write(writer, *args, **kwargs):
        materialized_columns.append(writer._df.columns)
        parquet(writer, *args, **kwargs)

    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: materialized_columns.append(df.columns) or checkpoint(df),
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", record_parquet_write)
    assert maintenance.repair_winner_flag(spark, data_dir, output_dir).count() == 3
    assert sum("points" in columns for columns in materialized_columns) == 1
