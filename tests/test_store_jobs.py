"""Tests for the on-disk output of the ingest, maintenance and profiling jobs, including reruns."""

from datetime import date
from itertools import permutations

import pytest

from podiumcast.jobs import lookups, maintenance
from podiumcast.model.features import Lookups
from podiumcast.model.settings import FULL
from podiumcast.plans.model_inputs import stored_history, training_matrix
from podiumcast.schemas import LABELS
from podiumcast.sources.store import CsvStore, read_store
from tests.building import (
    after_noon,
    list_data_files,
    make_df,
    append_input_file,
    records,
)
from tests.comparison import assert_same_rows


def write_race_inputs(data_dir, season, round_number, event_name="Alpha"):
    race = {"season": season, "round_number": round_number}
    lap = {
        "lap_time": "00:01:30",
        "lap_start_at": after_noon(0),
        "lap_end_at": after_noon(90),
    }
    append_input_file(
        data_dir,
        "event_schedule",
        [race | {"event_name": event_name, "event_date": date(season, 3, 1)}],
    )
    append_input_file(data_dir, "quali_laps", [race | lap | {"abbreviation": "AAA"}])
    append_input_file(
        data_dir,
        "car_telemetry",
        [race | {"sampled_at": after_noon(5), "speed": 321.0}],
    )
    append_input_file(data_dir, "quali_results", [race | {"abbreviation": "AAA"}])
    append_input_file(
        data_dir, "race_results", [race | {"finish_position": 1.0, "points": 25.0}]
    )


def stop(*args):
    raise KeyboardInterrupt


def list_season_files(folder, season):
    return {
        path for path in list_data_files(folder) if f"season={season}" in path.parts
    }


def test_label_upsert_preserves_files_of_other_series(spark, data_dir, output_dir):
    CsvStore(spark, output_dir).replace_seasons(
        "labels", make_df(spark, LABELS, [{}, {"series_id": 2}])
    )
    other_series_files = list_data_files(f"{output_dir}/labels/series_id=2")
    append_input_file(data_dir, "race_results", [{"points": 18.0}])
    maintenance.upsert_race_labels(spark, data_dir, output_dir)
    assert (
        other_series_files
        and list_data_files(f"{output_dir}/labels/series_id=2") == other_series_files
    )


@pytest.mark.parametrize(
    "order", list(permutations(["provisional", "corrected"])), ids="-".join
)
def test_label_upsert_is_independent_of_batch_order(spark, tmp_path, output_dir, order):
    columns = "driver_number classified_position published_at"
    batches = {
        "provisional": records(
            columns, ("a", "1", after_noon(0)), ("b", "2", after_noon(0))
        ),
        "corrected": records(columns, ("b", "1", after_noon(60))),
    }
    for name, rows in batches.items():
        append_input_file(tmp_path / name, "race_results", rows)
        append_input_file(
            tmp_path / name,
            "stored_labels",
            records("season event_name", (2025, "Old"), (2026, "Alpha")),
        )
    maintenance.upsert_race_labels(spark, str(tmp_path / order[0]), output_dir)
    other_season_files = list_season_files(output_dir, 2025)
    for name in reversed(order):
        merged_df = maintenance.upsert_race_labels(
            spark, str(tmp_path / name), output_dir
        )
        assert_same_rows(
            merged_df.select("season", "driver_number", "origin"),
            [(2025, "1", "store"), (2026, "b", "feed")],
        )
    assert list_season_files(output_dir, 2025) == other_season_files
    written_df = read_store(spark, output_dir).labels
    assert_same_rows(
        written_df.select("event_name", "winner"), [("Old", 0), ("Alpha", 1)]
    )


def test_repair_changes_only_winner_flag(spark, awkward, output_dir):
    changes_df = maintenance.repair_winner_flag(spark, awkward, output_dir)
    original_df = read_store(spark, awkward).labels.drop("winner")
    repaired_df = read_store(spark, output_dir).labels
    assert_same_rows(repaired_df.select(original_df.columns), original_df)
    assert (
        repaired_df.filter("winner = 1").count()
        == changes_df.filter("changed").count()
        > 0
    )


def test_export_writes_all_rows_to_per_season_and_combined_datasets(
    spark, sample, output_dir
):
    maintenance.export_season_folders(spark, sample, output_dir)
    exported_store = CsvStore(spark, output_dir)
    for table_name, df in read_store(spark, sample)._asdict().items():
        assert_same_rows(exported_store.seasons(table_name).read(), df)
        assert_same_rows(exported_store.combined(table_name).read(), df)


def test_imported_folders_are_readable_as_store(spark, awkward, output_dir):
    features_df = maintenance.load_feature_files(spark, awkward, output_dir)
    labels_df = maintenance.load_label_files(spark, awkward, output_dir)
    store = read_store(spark, output_dir)
    assert_same_rows(store.features, features_df)
    assert_same_rows(store.labels, labels_df)


def test_saved_lookups_reproduce_the_training_matrix(spark, awkward, output_dir):
    lookups.grid_statistics(spark, awkward, output_dir)
    lookups.fit_target_encodings(spark, awkward, output_dir)
    saved_lookups = Lookups(
        lookups.load_grid_history(spark, output_dir),
        lookups.load_encodings(spark, output_dir),
    )
    expected_df = training_matrix(spark, awkward)
    actual_df = saved_lookups.apply(stored_history(spark, awkward)).select(
        "*", FULL.sample_weight()
    )
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)


def test_label_encoded_features_decode_to_original_categories(
    spark, awkward, output_dir
):
    mappings_df = lookups.label_encode_categories(spark, awkward, output_dir)
    categories = {
        (row.encoder, row.code): row.category for row in mappings_df.collect()
    }
    encoded_rows = spark.read.parquet(f"{output_dir}/coded_features").collect()
    assert_same_rows(
        [
            (
                categories.get(("event", row.event_code)),
                categories.get(("team", row.team_code)),
            )
            for row in encoded_rows
        ],
        read_store(spark, awkward).features.select("event_name", "team_name"),
    )
