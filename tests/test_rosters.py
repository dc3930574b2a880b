"""Tests for team lineages, connected components, and driver and team effect estimation."""

import random

import numpy as np
import pandas as pd
import pytest

from podiumcast.operators.components import connected_components
from podiumcast.operators.effects import driver_and_team_strength
from podiumcast.operators.rosters import resolve_team_lineages, compute_team_stints
from podiumcast.plans import quality_sql, rosters
from podiumcast.schemas import FEATURES
from tests.building import PANEL, make_arrow_table, make_df, records
from tests.comparison import assert_same_rows, run_sql


def test_returning_to_a_team_starts_a_new_stint(spark):
    career = [
        (2025, 9, "A"),
        (2026, 1, None),
        (2026, 2, "A"),
        (2026, 3, "B"),
        (2026, 10, "A"),
    ]
    rows = records("season round_number team_name", *career)
    assert_same_rows(
        compute_team_stints(make_df(spark, FEATURES, rows)).drop(
            "series_id", "driver_number"
        ),
        [
            (1, "A", 2025, 9, 2026, 2, 2),
            (2, "B", 2026, 3, 2026, 3, 1),
            (3, "A", 2026, 10, 2026, 10, 1),
        ],
    )


def test_lineages_link_renamed_teams_and_spelling_variants(spark):
    lineups = [
        (2022, "Old", "12"),
        (2023, "Mid", "123"),
        (2025, "MID ", "45"),
        (2026, "New", "45"),
        (2024, "Own", "39"),
    ]
    rows = [
        {"season": season, "team_name": team, "driver_number": driver_number}
        for season, team, driver_numbers in lineups
        for driver_number in driver_numbers
    ]
    lineages_df = resolve_team_lineages(make_df(spark, FEATURES, rows)).select(
        "team_name", "lineage", "lineage_size"
    )
    assert_same_rows(
        lineages_df,
        [(team, "MID ", 4) for team in ("Old", "Mid", "MID ", "New")]
        + [("Own", "Own", 1)],
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(3).sample(range(60), 60)
    edges = [(1, a, b) for a, b in zip(path_nodes, path_nodes[1:])] + [
        (2, 50, node) for node in range(40, 51)
    ]
    schema = dict.fromkeys(["graph", "a", "b"], "int")
    assert_same_rows(
        connected_components(
            make_df(spark, schema, records("graph a b", *edges)), ["graph"]
        ),
        [(1, node, 0) for node in range(1, 60)]
        + [(2, node, 40) for node in range(41, 51)],
    )


def solve_dense_reference(panel_pdf: pd.DataFrame) -> list[tuple]:
    valid_pdf = panel_pdf.dropna(subset=["finish_position", "team_name"])
    global_mean = valid_pdf.finish_position.mean()
    solution = []
    for series_id, series_pdf in valid_pdf.groupby("series_id"):
        dummies = {
            "driver": pd.get_dummies(series_pdf.driver_number),
            "team": pd.get_dummies(series_pdf.team_name),
        }
        design = pd.concat(dummies, axis=1).astype(float)
        normal_matrix = design.T @ design + 20 * np.eye(design.shape[1])
        effects = np.linalg.solve(
            normal_matrix, design.T @ (series_pdf.finish_position - global_mean)
        )
        solution += [
            (series_id, *column, design[column].sum(), global_mean + effect)
            for column, effect in zip(design, effects)
        ]
    return solution


@pytest.mark.parametrize("tables", ["larger_sample", "awkward"])
def test_strengths_match_dense_ridge_regression(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    panel_pdf = run_sql(quality_sql.JOIN_FEATURES_LABELS, data_dir).to_pandas()
    assert_same_rows(
        rosters.driver_team_strength(spark, data_dir), solve_dense_reference(panel_pdf)
    )


def test_strengths_match_reference_when_series_exceeds_task_limit(spark):
    rows = records(
        "series_id driver_number team_name finish_position",
        *[
            (1, "1", "A", 1.0),
            (1, "1", "B", 6.0),
            (1, "2", "B", 12.0),
            (1, "A", "A", 3.0),
        ]
        * 30,
        (1, "2", None, 20.0),
        (2, "1", "A", 9.0),
    )
    strengths_df = driver_and_team_strength(
        make_df(spark, PANEL, rows), max_cells_per_task=2
    )
    assert_same_rows(
        strengths_df, solve_dense_reference(make_arrow_table(PANEL, rows).to_pandas())
    )
