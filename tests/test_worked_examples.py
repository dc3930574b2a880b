"""End-to-end tests of reports and streams on small datasets with hand-calculated results."""

from datetime import date, datetime
from pathlib import Path

import pytest
from podiumcast.plans import baselines, feeds, folders, model_inputs, rosters
from podiumcast.schemas import FORM, RACE_KEYS
from podiumcast.streaming import learning, qualifying, results
from tests.building import after_noon, append_input_file, records
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def store(tmp_path_factory) -> str:
    """Alpha runs in both seasons, Beta only in 2025. Driver 2 leaves, 3 joins and 1 changes teams."""
    input_dir = tmp_path_factory.mktemp("store")
    features = records(
        "season round_number event_name driver_number full_name team_name q_best_lap_s",
        (2025, 1, "Alpha", "1", "Ana", "Red", 80.0),
        (2025, 2, "Beta", "1", "Ana", "Red", 90.0),
        (2025, 2, "Beta", "2", "Bo", "Blue", None),
        (2026, 1, "Alpha", "1", "Ana", "Green", -1.0),
        (2026, 1, "Alpha", "3", "Cy", "Red", 82.0),
    )
    labels = records(
        "season round_number event_name driver_number grid_position finish_position points",
        (2025, 1, "Alpha", "1", 2.0, 1.0, 25.0),
        (2025, 2, "Beta", "1", 7.0, 4.0, 12.0),
        (2025, 2, "Beta", "2", None, 6.0, 8.0),
        (2026, 1, "Alpha", "1", 3.0, 1.0, 25.0),
        (2026, 2, "Gamma", "1", 9.0, 5.0, 10.0),
    )
    append_input_file(input_dir, "stored_features", features)
    append_input_file(input_dir, "stored_labels", labels)
    return str(input_dir)


@pytest.fixture(scope="module")
def weekend(tmp_path_factory) -> str:
    """Round 1 has every feed and a corrected result, round 2 has no entry list, and round 3 is upcoming."""
    input_dir = tmp_path_factory.mktemp("weekend")
    start = after_noon(0)
    end = after_noon(200)
    tables = {
        "event_schedule": records(
            "round_number event_name event_date",
            (1, "Alpha", date(2026, 5, 3)),
            (2, None, date(2026, 6, 30)),
            (3, "Gamma", date(2026, 7, 1)),
        ),
        "quali_laps": records(
            "round_number driver_number lap_time lap_start_at lap_end_at",
            (1, "1", "00:01:40", start, end),
            (1, "2", "00:01:47", start, end),
            (2, "1", "00:01:30.5", None, None),
        ),
        "car_telemetry": records(
            "driver_number sampled_at speed",
            *[("1", after_noon(10), 390.0)] * 2,
            ("1", after_noon(20), 390.0),
            ("2", end, 300.0),
            ("2", after_noon(299), 380.0),
            ("2", after_noon(300), 381.0),
        ),
        "quali_results": records(
            "driver_number team_name",
            ("1", "Red"),
            ("1", "Red"),
            ("2", "Blue"),
            ("2", None),
        ),
        "race_results": records(
            "round_number driver_number finish_position points published_at",
            (1, "2", 1.0, 25.0, start),
            (1, "1", 2.0, 18.0, start),
            (1, "1", 1.0, 25.0, end),
            (2, "1", 4.0, 12.0, end),
        ),
        "stored_features": [{}],
        "stored_labels": records("round_number", (1,), (2,)),
    }
    for name, rows in tables.items():
        append_input_file(input_dir, name, rows)
    return str(input_dir)


def make_timestamp(minute: int, second: int) -> datetime:
    return datetime(2026, 5, 2, 12, minute, second)


def test_feed_coverage_and_pending_races(spark, weekend):
    expected = [
        (1, 2026, 1, 2, 6, 4, 3, 1, 1, True),
        (1, 2026, 2, 1, 0, 0, 1, 0, 1, False),
    ]
    assert_same_rows(feeds.feed_coverage(spark, weekend), expected)
    assert_same_rows(
        feeds.pending_races(spark, weekend),
        [(1, 2026, 2, "Round 2", date(2026, 6, 30), True, False)],
    )


def test_driver_identities_deduplicates_and_reports_conflicts(spark, weekend):
    identities_df = feeds.driver_identities(spark, weekend).select(
        "driver_number", "team_name", "identities"
    )
    assert_same_rows(identities_df, [("1", "Red", 1), ("2", "Blue", 2), ("2", None, 2)])


def test_form_from_feeds_uses_corrected_result(spark, weekend):
    expected = [
        (1, 2026, 1, "1", 100.0, 0, 0, 0, 0, 0),
        (1, 2026, 2, "1", 90.5, 1, 25.0, 1.0, 0.5, 0.5),
    ]
    assert_same_rows(feeds.form_from_feeds(spark, weekend), expected)


def test_stream_top_speeds_uses_only_on_track_samples(spark, weekend):
    speeds_df = qualifying.stream_top_speeds(spark, weekend).drop(*RACE_KEYS)
    assert_same_rows(
        speeds_df,
        [("1", 390.0, make_timestamp(0, 10)), ("2", 300.0, make_timestamp(3, 20))],
    )


def test_stream_speed_violations_deduplicates_without_state_store(
    spark, weekend, output_dir
):
    windows_df = qualifying.stream_speed_violations(spark, weekend, output_dir).drop(
        *RACE_KEYS
    )
    assert_same_rows(
        windows_df,
        [
            (make_timestamp(0, 0), 4, 2, 1, 390.0),
            (make_timestamp(5, 0), 1, 1, 1, 381.0),
        ],
    )
    checkpoint_entries = {
        path.name for path in Path(output_dir, "speed_violations_progress").iterdir()
    }
    assert "offsets" in checkpoint_entries and "state" not in checkpoint_entries


def test_stream_race_labels_keeps_latest_published_results(spark, weekend):
    labels_df = results.stream_race_labels(spark, weekend).select(
        "round_number", "driver_number", "points", "winner"
    )
    assert_same_rows(labels_df, [(1, "1", 25.0, 1), (2, "1", 12.0, 0)])


def test_stream_join_features_labels_excludes_unmatched_rows(spark, store):
    joined_df = learning.stream_join_features_labels(spark, store).select(
        "team_name", "finish_position"
    )
    assert_same_rows(
        joined_df, [("Red", 1.0), ("Red", 4.0), ("Blue", 6.0), ("Green", 1.0)]
    )


def test_entry_list_turnover(spark, store):
    assert_same_rows(
        rosters.entry_list_turnover(spark, store),
        [
            (1, "1", "kept", "Ana", "Ana", "Red", "Green", False, True),
            (1, "2", "departed", "Bo", None, "Blue", None, False, False),
            (1, "3", "new", None, "Cy", None, "Red", False, False),
        ],
    )


def test_fallback_entry_lists_and_inference_features(spark, store):
    entries_df = model_inputs.race_entry_lists(spark, store).select(
        "event_name", "team_name", *FORM
    )
    assert_same_rows(
        entries_df,
        [("Beta", "Red", 2, 35.0, 3.0, 0.5, 0.5), ("Beta", "Blue", 0, 0, 0, 0, 0)],
    )
    # The panel's mean finish and median grid position are both 3; smoothing adds 20 pseudo-observations at the mean.
    matrix_df = model_inputs.inference_matrix(spark, store)
    assert_same_rows(
        matrix_df.select(
            "driver_number",
            "event_enc",
            "team_enc",
            "q_best_lap_s",
            "grid_position",
            "grid_missing",
        ),
        [("1", 70 / 22, 65 / 22, 90.0, 7.0, 1), ("2", 70 / 22, 66 / 21, 90.0, 3.0, 1)],
    )


def test_baseline_regression_metrics(spark, store):
    expected = [
        ("grid", 2, 2.0, 5**0.5),
        ("form", 1, 3.0, 3.0),
        ("mean", 3, 2.0, (14 / 3) ** 0.5),
    ]
    assert_same_rows(baselines.baseline_regression_metrics(spark, store), expected)


def test_load_schedule_files_detects_round_column(spark, data_dir):
    # The invalid date is synthetic test data.
    csv_by_folder = {
        "season_2025": "Round,index,EventDate\n7,2.0,2025-02-30\n",
        "season_2026": "No,EventName\r\n4, A\r\nx,",
    }
    files = [(name, "schedule.csv", text) for name, text in csv_by_folder.items()]
    append_input_file(
        data_dir, "season_files", records("folder_name file_name csv_text", *files)
    )
    assert_same_rows(
        folders.load_schedule_files(spark, data_dir).select(
            "round_number", "round_source", "event_name", "event_date"
        ),
        [
            (2, "index", "Round 2", None),
            (4, "No", " A", None),
            (None, "No", None, None),
        ],
    )


def test_season_folder_statistics_infer_numeric_columns(spark, data_dir):
    join_keys = "DriverNumber,Season,Round"
    features = f"{join_keys},A,Text,A\n1,5,1,0,1,x\n1,5,1,0,1,x\n2,5,1,10,2,x\nnan,5,1,99,1e3,x\n"
    labels = f"{join_keys},A,Empty\n1,5,1,7,\n2,5,1,-3,nan\nnan,5,1,99,\n"
    files = [
        ("season_2025", "features_Q_pre_race.csv", features),
        ("season_2025", "labels_R.csv", labels),
    ]
    append_input_file(
        data_dir, "season_files", records("folder_name file_name csv_text", *files)
    )
    assert_same_rows(
        folders.season_folder_histograms(spark, data_dir)
        .filter("row_count > 0")
        .drop("series_id", "season"),
        [
            ("A_x", 1, 0, 10, 2),
            ("A_x", 25, 0, 10, 1),
            ("A_y", 1, -3, 7, 1),
            ("A_y", 25, -3, 7, 2),
        ],
    )
    assert_same_rows(
        folders.season_folder_correlations(spark, data_dir)
        .filter("column_a = 'A_x'")
        .drop("series_id", "season"),
        [("A_x", "A_x", 3, 1.0), ("A_x", "A_y", 3, -1.0), ("A_x", "Empty", 0, None)],
    )
