"""Tests for exporting season folders in the library's CSV layout. The edge-case strings are synthetic."""

import csv
import io
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from podiumcast.jobs.maintenance import write_season_folders
from podiumcast.sources.store import read_store
from tests.building import append_input_file, records
from tests.comparison import assert_same_rows
from tests.work_done import work_done

LABEL_HEADER = "DriverNumber,GridPosition,Position,ClassifiedPosition,Status,Points,Round,Season,EventName,Winner"


def test_writes_expected_file_names_headers_row_order_and_values(
    spark, data_dir, tmp_path
):
    export_dir = tmp_path / "with space é"
    event_names = [" a ", 'b,"c"', "d\ne\u0301", "", None]
    labels = [
        {"round_number": 12 - n, "event_name": name, "points": float("nan")}
        for n, name in enumerate(event_names)
    ]
    append_input_file(
        data_dir, "stored_labels", [*labels, {"season": 2025, "points": 0.1 + 0.2}]
    )
    schedule_row = {
        "event_date": date(2026, 3, 1),
        "session1_date_utc": datetime(2026, 2, 27, 1, 30),
        "api_support": True,
    }
    append_input_file(data_dir, "stored_schedule", [schedule_row])
    files = {
        row[1:3]: row
        for row in write_season_folders(spark, data_dir, str(export_dir)).collect()
    }

    assert {path_parts: row.records for path_parts, row in files.items()} == {
        ("season_2026", "schedule.csv"): 1,
        ("season_2026", "labels_R.csv"): 5,
        ("season_2025", "labels_R.csv"): 1,
        ("", "labels_R_all.csv"): 6,
    }
    assert all(
        Path(export_dir, "series_1", *path_parts).read_bytes() == row.csv_text.encode()
        for path_parts, row in files.items()
    )
    combined_file = files["", "labels_R_all.csv"]
    assert combined_file.header == LABEL_HEADER
    csv_rows = list(csv.reader(io.StringIO(combined_file.csv_text)))[1:]
    assert csv_rows[0] == ["1", "", "", "", "", repr(0.1 + 0.2), "1", "2025", "", "0"]
    assert [record[8] for record in csv_rows[:0:-1]] == [
        name or "" for name in event_names
    ]
    (event,) = csv.DictReader(
        io.StringIO(files["season_2026", "schedule.csv"].csv_text)
    )
    assert len(event) == 25
    headers = ("EventDate", "Session1DateUtc", "ApiSupport")
    assert [event[name] for name in headers] == list(map(str, schedule_row.values()))


def test_rerun_overwrites_only_seasons_in_its_input(spark, tmp_path, output_dir):
    append_input_file(
        tmp_path / "first",
        "stored_labels",
        records("season points", (2025, 1.0), (2026, 2.0)),
    )
    append_input_file(tmp_path / "second", "stored_labels", [{"points": 3.0}])
    for name in ("first", "second"):
        write_season_folders(spark, str(tmp_path / name), output_dir)
    assert_same_rows(
        read_store(spark, output_dir).labels.select("season", "points"),
        [(2025, 1.0), (2026, 3.0)],
    )
    with pytest.raises(FileExistsError):
        write_season_folders(spark, str(tmp_path / "first"), str(tmp_path / "second"))


def test_shuffles_each_record_once_for_season_and_combined_files(
    spark, data_dir, output_dir
):
    rows = [{"season": 2025 + n % 2, "round_number": n} for n in range(200)]
    for table in ("stored_features", "stored_labels"):
        append_input_file(data_dir, table, rows)
    with work_done(spark) as metrics:
        files = write_season_folders(spark, data_dir, output_dir).collect()
    assert sorted(file.records for file in files) == [100] * 4 + [200] * 2
    assert metrics["rows_read"] < 500 and 400 <= metrics["rows_shuffled"] < 500


def test_combined_file_contains_only_latest_run_and_sorts_edge_case_keys(
    spark, tmp_path, output_dir
):
    keys = [(None, 1), (999, None), (999, 2), (999, 2), (2026, 1), (10_000, 1)]
    append_input_file(tmp_path / "first", "stored_labels", [{"season": 2020}])
    append_input_file(
        tmp_path / "second",
        "stored_labels",
        records("season round_number", *reversed(keys)),
    )
    for name in ("first", "second"):
        files_df = write_season_folders(spark, str(tmp_path / name), output_dir)
    (combined_file,) = files_df.filter("folder_name = ''").collect()
    written_keys = [
        (row["Season"], row["Round"])
        for row in csv.DictReader(io.StringIO(combined_file.csv_text))
    ]
    assert written_keys == [
        (str(season or ""), str(round_number or "")) for season, round_number in keys
    ]


def test_empty_store_writes_no_files(spark, data_dir, output_dir):
    append_input_file(data_dir, "stored_labels", [])
    assert write_season_folders(spark, data_dir, output_dir).collect() == []
