"""Tests for reading tables and folders and for writing datasets. The edge-case strings are synthetic."""

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from podiumcast.plans.folders import discover_season_folders
from podiumcast.schemas import FEATURES, LABELS, RACE_KEYS, SCHEDULE
from podiumcast.sources import dataset
from podiumcast.sources.dataset import (
    BY_SEASON_AND_BLOCK,
    BY_SERIES_AND_SEASON,
    Dataset,
)
from podiumcast.sources.store import CsvStore, read_store
from podiumcast.sources.tables import read_table
from tests.building import list_data_files, make_df, records
from tests.comparison import assert_same_rows

EDGE_CASE_TEXTS = [
    *("", " ", " a ", "\t", "a\nb", "a\r\nb", "a\r", "\0"),
    *("#x", 'a,"b"', '"', "\\", '\\"', "null", "NaN", "007"),
]


def write(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def labels(spark, *rows):
    return make_df(spark, LABELS, records("season round_number driver_number", *rows))


def test_csv_round_trip_preserves_edge_case_values(spark, output_dir):
    rows = [
        {"driver_number": text, "event_name": text}
        for text in [*EDGE_CASE_TEXTS, "É\U0001f3c1", "\ufeffx"]
    ]
    rows += [
        {"q_best_lap_s": value} for value in (0.1 + 0.2, 1e-300, math.inf, -math.inf)
    ]
    features_df = make_df(
        spark, FEATURES, rows + [{"q_quicklaps": 2**62 + 1, "series_id": -(2**40)}]
    )
    store = CsvStore(spark, output_dir)
    store.replace_seasons("features", features_df)
    for csv_dataset in (store.seasons("features"), store.combined("features")):
        assert_same_rows(csv_dataset.read(), features_df, tolerance=0)


def test_csv_round_trip_preserves_schedule_dates_and_timestamps(
    spark, awkward, output_dir
):
    schedule_df = read_table(spark, awkward, "event_schedule")
    csv_dataset = CsvStore(spark, output_dir).seasons("schedule")
    csv_dataset.write(schedule_df)
    assert dict(csv_dataset.read().dtypes) == SCHEDULE
    assert_same_rows(csv_dataset.read(), schedule_df)


def test_csv_columns_resolve_by_name_and_missing_columns_are_null(spark, tmp_path):
    write(
        tmp_path / "race_results.csv",
        "\ufeffpoints,extra,driver_number,season\r\nNaN,x,07,2026\r\n1.5,y,8,2025\r\n",
    )
    results_df = read_table(spark, str(tmp_path), "race_results")
    assert_same_rows(
        results_df.select("season", "driver_number", "points", "grid_position"),
        [(2026, "07", None, None), (2025, "8", 1.5, None)],
    )


def test_large_csv_feed_is_read_in_multiple_partitions(spark, tmp_path):
    write(
        tmp_path / "car_telemetry.csv",
        "driver_number,speed,note\n" + f"7,300.5,{'x' * 90}\n" * 150_000,
    )
    samples_df = read_table(spark, str(tmp_path), "car_telemetry").filter(
        "speed = 300.5"
    )
    rows_per_partition = dict(
        samples_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert len(rows_per_partition) > 1 and sum(rows_per_partition.values()) == 150_000


def test_missing_table_raises_unless_optional(spark, data_dir):
    assert read_table(spark, data_dir, "quali_laps", optional=True).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_table(spark, data_dir, "quali_laps")
    with pytest.raises(FileNotFoundError):
        read_store(spark, data_dir)


@pytest.mark.parametrize(("prefix", "series"), [("", 0), ("series_12/", 12)])
def test_season_folders_are_read_from_disk(spark, tmp_path, prefix, series):
    write(
        tmp_path / f"{prefix}season_2026/features_Q_pre_race.csv",
        "Round,DriverNumber,Season\n3,44,2026",
    )
    write(tmp_path / f"{prefix}season_2026/labels_R.csv", "Position\n")
    write(tmp_path / f"{prefix}season_2026/schedule.csv", "")
    write(
        tmp_path / f"{prefix}season_2025/labels_R.csv",
        "\ufeffPosition,EventName\r\n1.0,Ölberg\r\n",
    )
    write(tmp_path / f"{prefix}season_2025 (copy)/labels_R.csv", "Position\n2.0\n")
    write(tmp_path / f"{prefix}season_a+50%/labels_R.csv", "")
    write(tmp_path / f"{prefix}season_a+50%/schedule.csv", "RoundNumber\n1\n")
    assert_same_rows(
        discover_season_folders(spark, str(tmp_path)),
        [
            (series, "season_2026", 2026, 1, 0, 0, "complete"),
            (series, "season_2025", 2025, None, 1, None, "incomplete"),
            (series, "season_2025 (copy)", None, None, 1, None, "misnamed"),
            (series, "season_a+50%", None, None, 0, 1, "misnamed"),
        ],
    )
    store = read_store(spark, str(tmp_path))
    assert_same_rows(
        store.features.select(*RACE_KEYS, "driver_number"), [(series, 2026, 3, "44")]
    )
    assert_same_rows(
        store.labels.select("classified_position", "event_name", "winner"),
        [("1", "Ölberg", 1)],
    )


def test_season_is_written_as_one_file_unless_oversized(spark, output_dir, monkeypatch):
    df = labels(
        spark, *((2026, round_number, "a") for round_number in range(2000))
    ).repartition(4)
    seasons = CsvStore(spark, output_dir).seasons("labels")
    seasons.write(df)
    assert len(list_data_files(output_dir)) == 1
    monkeypatch.setattr(dataset, "_MAX_ROWS_PER_TASK", 200)
    seasons.write(df)
    assert len(list_data_files(output_dir)) == 10
    assert_same_rows(seasons.read(), df)


def test_dataset_does_not_overwrite_unmanaged_files(spark, tmp_path):
    write(tmp_path / "labels/mine.txt", "keep")
    with pytest.raises(FileExistsError):
        Dataset(spark, str(tmp_path), "labels", LABELS).write(
            labels(spark, (2026, 1, "a"))
        )
    assert (tmp_path / "labels/mine.txt").read_text() == "keep"


@pytest.fixture(
    params=[(BY_SEASON_AND_BLOCK, "parquet"), (BY_SERIES_AND_SEASON, "csv")],
    ids=["parquet", "csv"],
)
def table(request, spark, output_dir):
    labels_dataset = Dataset(spark, output_dir, "labels", LABELS, *request.param)
    labels_dataset.write(
        labels(spark, (2025, 1, "a"), (2026, 1, "b"), (2026, 2, "c"), (2026, 2, "d"))
    )
    return labels_dataset


def test_write_overwrites_only_seasons_present_in_input(spark, table):
    table.write(labels(spark, (2026, 3, "e")))
    table.write(labels(spark))
    assert_same_rows(table.read().select("driver_number"), ["a", "e"])


@pytest.mark.parametrize("named_partitions", [0, 100])
def test_upsert_replaces_all_rows_for_matching_keys_and_preserves_other_seasons(
    spark, table, monkeypatch, named_partitions
):
    monkeypatch.setattr(dataset, "_MAX_NAMED_PARTITIONS", named_partitions)
    other_season_files = {
        path for path in list_data_files(table.path) if "season=2025" in path.parts
    }
    table.upsert(labels(spark, (2026, 2, "e"), (2026, 2, "e")), RACE_KEYS)
    assert_same_rows(table.read().select("driver_number"), ["a", "b", "e", "e"])
    assert other_season_files and other_season_files < list_data_files(table.path)
    assert not list_data_files(f"{table.path}/_staged")


def test_key_lookup_prunes_partitions(spark, table):
    matched_df = table.rows_of(labels(spark, (2026, 2, "any")), RACE_KEYS)
    assert_same_rows(matched_df.select("driver_number"), ["c", "d"])
    assert {"season=2026" in file for file in matched_df.inputFiles()} == {True}


def test_upsert_interrupted_during_overwrite_is_recovered_on_next_read(
    spark, table, monkeypatch
):
    def truncate_season_and_interrupt(self, df):
        for path in list_data_files(self.path):
            if "season=2026" in path.parts:
                path.write_bytes(b"")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Dataset, "_overwrite", truncate_season_and_interrupt)
        table.upsert(labels(spark, (2026, 2, "e")), RACE_KEYS)
    assert_same_rows(table.read().select("driver_number"), ["a", "b", "e"])

    table.upsert(labels(spark, (2026, 2, "f")), RACE_KEYS)
    assert_same_rows(table.read().select("driver_number"), ["a", "b", "f"])
