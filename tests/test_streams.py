"""Streaming output is independent of arrival order, batch boundaries, failures and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from podiumcast.sources.dataset import Dataset
from podiumcast.streaming import final_tables_sql, learning, qualifying, results
from tests.awkward_data import generate_edge_case_tables
from tests.building import after_noon, append_input_file, records
from tests.comparison import assert_matches_sql, assert_same_rows

STREAMS = [
    (qualifying.stream_top_speeds, ["car_telemetry"]),
    (qualifying.stream_speed_violations, ["car_telemetry"]),
    (qualifying.stream_qualifying_bests, ["quali_laps"]),
    (results.stream_race_labels, ["race_results"]),
    (results.stream_season_form, ["race_results"]),
    (learning.stream_join_features_labels, ["stored_features", "stored_labels"]),
]


def fail_after_first_upsert(patch):
    """Fail a micro-batch after its first upsert, before it is committed to the checkpoint."""
    original_upsert = Dataset.upsert

    def upsert_and_fail(table, rows, keys):
        original_upsert(table, rows, keys)
        raise RuntimeError("stopped")

    patch.setattr(Dataset, "upsert", upsert_and_fail)


@pytest.mark.parametrize(
    ("stream", "sources"), STREAMS, ids=[stream.__name__ for stream, _ in STREAMS]
)
def test_stream_handles_out_of_order_rows_across_restarts(
    spark, data_dir, output_dir, monkeypatch, stream, sources
):
    reference_sql = getattr(final_tables_sql, stream.__name__.upper())
    tables = generate_edge_case_tables(seed=11)
    for name, rows in tables.items():
        random.Random(name).shuffle(rows)
        append_input_file(data_dir, name, rows[::3] if name in sources else rows)
    assert_matches_sql(stream(spark, data_dir, output_dir), reference_sql, data_dir)

    for name in sources:
        append_input_file(data_dir, name, tables[name][1::3])
        append_input_file(data_dir, name, tables[name][2::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        fail_after_first_upsert(patch)
        stream(spark, data_dir, output_dir, files_per_batch=1)
    assert_matches_sql(
        stream(spark, data_dir, output_dir, files_per_batch=1), reference_sql, data_dir
    )


def test_faster_lap_removes_drivers_and_can_empty_table(spark, data_dir, output_dir):
    for driver, lap_time, expected in [
        ("a", "00:01:47", ["a"]),
        ("b", "00:01:40", ["b"]),
        ("c", "00:00:00", []),
    ]:
        append_input_file(
            data_dir, "quali_laps", [{"driver_number": driver, "lap_time": lap_time}]
        )
        best_laps_df = qualifying.stream_qualifying_bests(spark, data_dir, output_dir)
        assert_same_rows(best_laps_df.select("driver_number"), expected)


def test_season_form_initializes_from_stored_labels_and_retracts_superseded_results(
    spark, data_dir, output_dir
):
    append_input_file(
        data_dir, "stored_labels", [{"driver_number": "stored", "points": 1.0}]
    )
    for rows, expected in [
        ([], [("stored", 1.0)]),
        ([("a", 25.0, after_noon(0))], [("a", 25.0)]),
        ([("b", 18.0, after_noon(60))], [("b", 18.0)]),
    ]:
        append_input_file(
            data_dir,
            "race_results",
            records("driver_number points published_at", *rows),
        )
        form_df = results.stream_season_form(spark, data_dir, output_dir)
        assert_same_rows(form_df.select("driver_number", "points_so_far"), expected)
