"""Baseline forecasts and their evaluation metrics, used to benchmark trained models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from podiumcast.execution import materialize
from podiumcast.operators.encoding import mean_position, with_mean_position
from podiumcast.operators.form import current_form, form_before_race
from podiumcast.operators.metrics import compare_podiums, error_measures, race_metrics
from podiumcast.operators.panel import build_weighted_panel
from podiumcast.operators.profiling import summarize_by_subject
from podiumcast.operators.ranking import (
    lowest_per_driver,
    podium,
    ranked_field,
    with_both_ranks,
)
from podiumcast.operators.relational import skew_aware_join
from podiumcast.operators.upcoming import get_prior_season_entries, filter_seasons
from podiumcast.schemas import (
    DRIVER_KEYS,
    ENTRY_KEYS,
    EVENT_KEYS,
    RACE_KEYS,
    SERIES_KEYS,
)
from podiumcast.settings import CURRENT_SEASON, EVALUATION_SEASONS
from podiumcast.sources.store import Store, read_store


def _get_matched_entries(store: Store) -> DataFrame:
    """Return one row per entry present in both tables, with its best lap, grid position and finish."""
    best_laps = lowest_per_driver(store.features, RACE_KEYS, "q_best_lap_s")
    best_positions = lowest_per_driver(
        store.labels, RACE_KEYS, "grid_position", "finish_position"
    )
    return best_laps.join(best_positions, list(ENTRY_KEYS))


def rank_within_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the entries in each race by best qualifying lap and by actual result."""
    entries = _get_matched_entries(read_store(spark, data_dir)).withColumnRenamed(
        "q_best_lap_s", "score"
    )
    return with_both_ranks(entries, RACE_KEYS, "score")


def podium_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each race's podium with the top three on its starting grid."""
    podiums = compare_podiums(
        read_store(spark, data_dir).labels, RACE_KEYS, "grid_position"
    )
    return podiums.withColumnRenamed("podium_overlap", "overlap")


def form_podium_lines(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Return a printable podium forecast for each remaining event, ranked by mean position this season."""
    store = read_store(spark, data_dir)
    form = current_form(filter_seasons(store.labels, season)).filter(
        "avg_position_so_far IS NOT NULL"
    )
    drivers = skew_aware_join(
        lowest_per_driver(
            get_prior_season_entries(*store, season), EVENT_KEYS, "full_name"
        ),
        form.selectExpr(*DRIVER_KEYS, "avg_position_so_far AS expected_position"),
        DRIVER_KEYS,
        "inner",
    )
    return podium(ranked_field(drivers, EVENT_KEYS)).select(
        *EVENT_KEYS,
        "podium_rank",
        "driver_number",
        "full_name",
        "expected_position",
        "line",
    )


def baseline_regression_metrics(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] = EVALUATION_SEASONS
) -> DataFrame:
    """Compute MAE and RMSE for the grid position, season-to-date mean and overall mean baselines."""
    label_columns = ("grid_position", "finish_position", "points")
    results = materialize(
        build_weighted_panel(*read_store(spark, data_dir), *label_columns).select(
            *ENTRY_KEYS, *label_columns, "copies"
        )
    )
    eval_df = filter_seasons(results, *seasons)
    forecasts = with_mean_position(
        skew_aware_join(eval_df, form_before_race(eval_df), ENTRY_KEYS),
        mean_position(results),
    )
    forecast_cols = {
        "grid": "grid_position",
        "form": "avg_position_so_far",
        "mean": "mean_position",
    }
    measures = {
        predictor: error_measures(column) for predictor, column in forecast_cols.items()
    }
    return summarize_by_subject(forecasts, [], "predictor", measures)


def baseline_race_metrics(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] = EVALUATION_SEASONS
) -> DataFrame:
    """Compute winner and podium accuracy per championship for the grid and qualifying order baselines."""
    forecasts = filter_seasons(
        _get_matched_entries(read_store(spark, data_dir)), *seasons
    ).selectExpr(
        *ENTRY_KEYS,
        "finish_position",
        "stack(2, 'grid', grid_position, 'qualifying', q_best_lap_s) AS (predictor, score)",
    )
    return race_metrics(
        compare_podiums(forecasts, [*RACE_KEYS, "predictor"], "score"),
        [*SERIES_KEYS, "predictor"],
    )
