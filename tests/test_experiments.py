"""Tests for held-out model accuracy and for target leakage from a race into its own forecast."""

from dataclasses import replace

import numpy as np
import pytest

from podiumcast.jobs import experiments
from podiumcast.model.chances import with_outcome_probabilities
from podiumcast.model.features import MODEL_FEATURES
from podiumcast.model.settings import COMPACT
from podiumcast.plans import quality_sql
from podiumcast.schemas import ENTRY_KEYS, RACE_KEYS
from tests.building import append_input_file
from tests.comparison import assert_same_rows, run_sql

TINY_CONFIG = replace(COMPACT, trees=6, max_depth=3, learning_rate=0.4)


def load_labeled_panel(data_dir):
    return (
        run_sql(quality_sql.JOIN_FEATURES_LABELS, data_dir)
        .to_pandas()
        .dropna(subset="finish_position")
    )


def mae(pdf, prediction_col):
    assert np.isfinite(pdf[prediction_col]).all()
    return (pdf[prediction_col] - pdf.finish_position).abs().mean()


def copy_store(source_dir, target_dir, from_round, **overrides):
    """Copy the store in reverse row order, applying ``overrides`` from round ``from_round`` of 2026 onward."""
    for table in ("stored_features", "stored_labels"):
        rows = run_sql(f"FROM {table}", source_dir).to_pylist()[::-1]
        override_mask = [
            (row["season"], row["round_number"]) >= (2026, from_round) for row in rows
        ]
        append_input_file(
            target_dir,
            table,
            [
                row | overrides if should_override else row
                for row, should_override in zip(rows, override_mask)
            ],
        )


def test_model_beats_mean_baseline_on_holdout_season(spark, larger_sample, output_dir):
    scored_pdf = experiments.holdout_season_evaluation(
        spark, larger_sample, output_dir
    ).toPandas()
    panel = load_labeled_panel(larger_sample)
    outcome_cols = [*ENTRY_KEYS, "finish_position"]
    assert_same_rows(
        scored_pdf[outcome_cols].values,
        panel.query("season == 2026")[outcome_cols].values,
    )
    assert np.allclose(
        scored_pdf.baseline_position,
        panel.query("season < 2026").finish_position.mean(),
    )
    assert mae(scored_pdf, "predicted_position") <= 0.9 * mae(
        scored_pdf, "baseline_position"
    )
    assert spark.read.parquet(f"{output_dir}/metrics").first().mae == pytest.approx(
        mae(scored_pdf, "predicted_position")
    )


@pytest.mark.parametrize(
    "study",
    [experiments.holdout_season_evaluation, experiments.walk_forward_retraining],
)
def test_labels_do_not_leak_into_same_or_earlier_round_forecasts(
    spark, sample, data_dir, study
):
    copy_store(sample, data_dir, 2, finish_position=19.0, points=3.0)
    original_df, modified_df = (
        study(spark, input_dir, settings=TINY_CONFIG)
        .where("round_number <= 2")
        .select(*ENTRY_KEYS, "predicted_position")
        for input_dir in (sample, data_dir)
    )
    assert_same_rows(modified_df, original_df)


def test_reloaded_model_produces_identical_scores(spark, larger_sample):
    scored_pdf = experiments.score_with_saved_bundle(spark, larger_sample).toPandas()
    expected_keys = run_sql(
        f"SELECT {', '.join(ENTRY_KEYS)} FROM stored_features WHERE season = 2026",
        larger_sample,
    )
    assert_same_rows(scored_pdf[list(ENTRY_KEYS)].values, expected_keys)
    assert (scored_pdf.score_before == scored_pdf.score_after).all()
    panel = load_labeled_panel(larger_sample)
    joined_pdf = scored_pdf.merge(panel, on=ENTRY_KEYS).assign(
        usual=panel.query("season < 2026").finish_position.mean()
    )
    assert mae(joined_pdf, "score_after") < mae(joined_pdf, "usual")


def test_qualifying_features_reduce_error_and_do_not_leak_into_earlier_forecast(
    spark, larger_sample, data_dir, output_dir
):
    scored_df = experiments.before_after_qualifying(
        spark, larger_sample, output_dir, settings=TINY_CONFIG
    )
    scored_pdf = scored_df.toPandas()
    assert (
        mae(scored_pdf, "predicted_after")
        < mae(scored_pdf, "predicted_before")
        < mae(scored_pdf, "baseline_position")
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/metrics").select("forecast", "mae"),
        [
            (name, mae(scored_pdf, name))
            for name in ("predicted_before", "predicted_after")
        ],
    )

    copy_store(
        larger_sample,
        data_dir,
        1,
        grid_position=1.0,
        q_best_lap_s=60.0,
        q_top_speed_kmh=None,
    )
    modified_df = experiments.before_after_qualifying(
        spark, data_dir, settings=TINY_CONFIG
    )
    assert_same_rows(
        modified_df.drop("predicted_after"), scored_df.drop("predicted_after")
    )


def test_tuning_selects_and_saves_settings_with_lowest_validation_error(
    spark, sample, output_dir
):
    results = experiments.tune_position_model(
        spark, sample, output_dir, settings=TINY_CONFIG
    ).toPandas()
    results = results.sort_values(["mae", "max_depth", "rate_percent"])
    assert list(results.chosen) == [True, False, False, False]
    best = results.iloc[0]
    panel = load_labeled_panel(sample)
    assert (best.train_rows, best.validation_rows) == (
        (panel.season < 2025).sum(),
        (panel.season == 2025).sum(),
    )
    assert best.mae <= 0.9 * best.baseline_mae
    expected = replace(
        TINY_CONFIG, max_depth=best.max_depth, learning_rate=best.rate_percent / 100
    )
    assert experiments.load_tuned_settings(spark, output_dir) == expected


def test_learning_curve_ends_at_full_model_error(spark, sample):
    curve = (
        experiments.boosting_learning_curve(spark, sample)
        .toPandas()
        .sort_values("tenth")
    )
    assert list(curve.trees) == [COMPACT.trees * tenth // 10 for tenth in range(1, 11)]
    assert curve.train_rmse.iloc[-1] < curve.train_rmse.iloc[0]
    scored_pdf = experiments.holdout_season_evaluation(spark, sample).toPandas()
    assert tuple(
        curve.iloc[-1][["holdout_rows", "baseline_mae", "holdout_mae"]]
    ) == pytest.approx(
        (
            len(scored_pdf),
            mae(scored_pdf, "baseline_position"),
            mae(scored_pdf, "predicted_position"),
        )
    )


def test_importance_is_high_for_grid_position_and_zero_for_constant_feature(
    spark, sample, data_dir
):
    for table in ("stored_features", "stored_labels"):
        append_input_file(
            data_dir,
            table,
            [
                row | {"q_quicklaps": 3}
                for row in run_sql(f"FROM {table}", sample).to_pylist()
            ],
        )
    importances = (
        experiments.feature_importance(spark, data_dir).toPandas().set_index("feature")
    )
    assert set(importances.index) == set(MODEL_FEATURES)
    assert (importances.train_rows == len(load_labeled_panel(sample))).all()
    assert importances.sort_values(
        "importance_rank"
    ).mae_increase.is_monotonic_decreasing
    assert (
        importances.mae_increase.grid_position > 0
        and importances.importance_rank.grid_position <= 3
    )
    assert importances.mae_increase.q_quicklaps == 0


def test_prediction_intervals_have_80_percent_coverage_and_are_narrower_than_baseline(
    spark, larger_sample
):
    intervals = experiments.prediction_intervals(spark, larger_sample).toPandas()
    assert intervals.predicted_position.between(
        intervals.lower_position, intervals.upper_position
    ).all()
    coverage = intervals.finish_position.between(
        intervals.lower_position, intervals.upper_position
    ).mean()
    assert coverage == pytest.approx(0.8, abs=0.05 + 1.5 / np.sqrt(len(intervals)))
    p10, p90 = (
        load_labeled_panel(larger_sample)
        .query("season < 2026")
        .finish_position.quantile([0.1, 0.9])
    )
    assert (intervals.upper_position - intervals.lower_position).mean() < p90 - p10


def test_probabilities_are_normalized_per_race_and_beat_uniform_baseline(
    spark, larger_sample
):
    scored_pdf = experiments.race_outcome_probabilities(spark, larger_sample).toPandas()
    panel_sql = quality_sql.JOIN_FEATURES_LABELS
    entries_sql = f"SELECT DISTINCT {', '.join(ENTRY_KEYS)} FROM ({panel_sql}) WHERE season = 2026"
    assert_same_rows(
        scored_pdf[list(ENTRY_KEYS)].values, run_sql(entries_sql, larger_sample)
    )
    assert scored_pdf.win_probability.between(0, scored_pdf.podium_probability).all()
    for probability_col, top_k, max_brier_ratio in [
        ("win_probability", 1, 1.0),
        ("podium_probability", 3, 0.9),
    ]:
        expected_total = np.minimum(top_k, scored_pdf.field_size)
        in_top_k = scored_pdf.actual_rank <= top_k
        assert np.allclose(
            scored_pdf.groupby(list(RACE_KEYS))[probability_col].transform("sum"),
            expected_total,
            atol=1e-9,
            rtol=0,
        )
        assert (
            (scored_pdf[probability_col] - in_top_k) ** 2
        ).mean() < max_brier_ratio * (
            (expected_total / scored_pdf.field_size - in_top_k) ** 2
        ).mean()


def test_probabilities_for_small_tied_and_skewed_fields(spark):
    race_predictions = [[-3.0], [1.0, 2.0, 2.0], [5.0] * 6, [1.0, 1e6, 1e6, 1e6]]
    entries = [
        (1, 2026, race, position)
        for race, positions in enumerate(race_predictions)
        for position in positions
    ]
    probabilities_df = with_outcome_probabilities(
        spark.createDataFrame(entries, [*RACE_KEYS, "predicted_position"]),
        sharpness=6.0,
    )
    expected = [
        (1, 1),
        (64 / 66, 1),
        *[(1 / 66, 1)] * 2,
        *[(1 / 6, 0.5)] * 6,
        (1, 1),
        *[(1e-12, 2 / 3)] * 3,
    ]
    assert_same_rows(
        probabilities_df.select("win_probability", "podium_probability"), expected
    )
