"""Tests for data quality statistics, approximate aggregates and forecast metrics."""

import bisect
import math

import numpy as np
import pytest

from podiumcast.operators import profiling
from podiumcast.plans import feeds, quality, quality_sql
from podiumcast.schemas import LABELS, RACE_KEYS
from tests.building import PANEL, make_df, records
from tests.comparison import assert_same_rows, run_sql


def test_histograms_include_max_in_last_bin_and_centre_constant_columns(spark):
    values = [0.0, 1.0, 24.0, 25.0, math.inf, None]
    df = make_df(
        spark, LABELS, [{"points": value, "grid_position": 7.0} for value in values]
    )
    bins_df = profiling.histograms(
        profiling.unpivot_numeric_columns(
            df, [], ["points", "grid_position", "finish_position"]
        ),
        [],
    )
    assert bins_df.count() == 50
    assert_same_rows(
        bins_df.where("row_count > 0"),
        [
            ("points", 1, 0.0, 25.0, 1),
            ("points", 2, 0.0, 25.0, 1),
            ("points", 25, 0.0, 25.0, 2),
            ("grid_position", 13, 6.5, 7.5, 6),
        ],
    )


def test_rules_allow_boundary_values_and_nulls_and_skip_missing_columns(spark):
    rows = records(
        "q_best_lap_s q_top_speed_kmh", (0.0, 380.0), (0.001, 380.1), (None, math.nan)
    )
    violations_df = profiling.count_rule_violations(
        make_df(spark, PANEL, rows).drop("grid_position"), []
    )
    assert_same_rows(violations_df, [("invalid_lap", 2, 1), ("excess_speed", 2, 1)])


def assert_close_in_rank(estimates, values):
    sorted_values = sorted(values)
    for name, estimate in estimates.asDict().items():
        if name[0] == "p" and name[1:].isdigit():
            min_rank = bisect.bisect_left(sorted_values, estimate) + 1
            max_rank = bisect.bisect_right(sorted_values, estimate)
            target_rank = int(name[1:]) / 100 * len(sorted_values)
            tolerance = 0.005 * len(sorted_values) + 1
            assert min_rank <= max_rank, f"{estimate} is not one of the values"
            assert min_rank - tolerance <= target_rank <= max_rank + tolerance


@pytest.mark.parametrize("tables", ["larger_sample", "awkward"])
def test_feature_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    panel_pdf = run_sql(quality_sql.JOIN_FEATURES_LABELS, data_dir).to_pandas()
    estimates = quality.approx_feature_quantiles(spark, data_dir).collect()
    numeric_pdf = panel_pdf.drop(
        columns=["series_id", "round_number", "winner"]
    ).select_dtypes(np.number)
    assert len(estimates) == (numeric_pdf.groupby("season").count() > 0).sum().sum()
    for row in estimates:
        values = panel_pdf.loc[panel_pdf.season == row.season, row.column_name].dropna()
        assert row.value_count == len(values)
        assert_close_in_rank(row, values)


@pytest.mark.parametrize("tables", ["larger_sample", "awkward"])
def test_speed_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    samples_pdf = run_sql(
        "SELECT * FROM car_telemetry WHERE NOT isnan(speed)", data_dir
    ).to_pandas()
    speeds_by_race = samples_pdf.groupby(list(RACE_KEYS)).speed
    estimates = feeds.approx_speed_quantiles(spark, data_dir).collect()
    assert len(estimates) == speeds_by_race.ngroups
    for row in estimates:
        speeds = speeds_by_race.get_group(row[:3])
        assert (row.samples, row.max_speed_kmh) == (len(speeds), speeds.max())
        assert_close_in_rank(row, speeds)


def test_approx_distinct_participants_is_exact_at_low_cardinality(spark, awkward):
    exact_query = """
        SELECT coalesce(season::VARCHAR, 'all'), count(*), count(DISTINCT series_id || '/' || driver_number),
               count(DISTINCT series_id || '/' || team_name), count(DISTINCT series_id || '/' || event_name)
        FROM stored_features GROUP BY ROLLUP (season)"""
    assert_same_rows(
        quality.approx_distinct_participants(spark, awkward),
        run_sql(exact_query, awkward),
    )


def test_approx_distinct_counts_are_accurate_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    df = spark.range(200_000).selectExpr(
        "id div 8 AS series_id", "id % 2 AS season", "string(id div 2) AS name"
    )
    estimates = (
        profiling.approx_distinct_counts(df, {"names": "name"})
        .drop("row_count")
        .collect()
    )
    assert [row.names for row in estimates] == [pytest.approx(100_000, rel=0.05)] * 3
    estimates_with_duplicates = profiling.approx_distinct_counts(
        df.union(df).repartition(5), {"names": "name"}
    )
    assert_same_rows(estimates_with_duplicates.drop("row_count"), estimates)
