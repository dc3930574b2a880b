"""Model experiments. Metrics are computed on held-out races unless stated otherwise."""

import json
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podiumcast.execution import (
    run_concurrently,
    materialize,
    new_output_path,
    releasing_shuffles,
    scratch_tables,
)
from podiumcast.jobs.evaluate import score_outcomes
from podiumcast.model.boosting import (
    build_examples,
    fit_examples,
    fit_trees,
    materialize_examples,
    score,
)
from podiumcast.model.chances import fit_sharpness, with_outcome_probabilities
from podiumcast.model.diagnostics import (
    permutation_importance,
    staged_errors,
    with_intervals,
)
from podiumcast.model.features import (
    Lookups,
    prepare_post_qualifying_features,
    filter_finished,
)
from podiumcast.model.position import PositionModel
from podiumcast.model.settings import COMPACT, ModelSettings
from podiumcast.operators.encoding import with_mean_position
from podiumcast.operators.imputation import with_expected_qualifying, without_grid
from podiumcast.operators.metrics import (
    error_measures,
    forecast_quality,
    position_errors,
)
from podiumcast.operators.profiling import summarize_by_subject
from podiumcast.operators.ranking import with_both_ranks
from podiumcast.operators.relational import aggregate_by
from podiumcast.operators.upcoming import filter_seasons
from podiumcast.plans.model_inputs import stored_history
from podiumcast.schemas import ENTRY_KEYS, ENTRY_KEY_SCHEMA, RACE_KEYS
from podiumcast.settings import CURRENT_SEASON
from podiumcast.sources.dataset import Dataset, save_table
from podiumcast.sources.store import read_store
from podiumcast.sources.tables import create_empty_df

_ROUND_PREDICTIONS = {
    **ENTRY_KEY_SCHEMA,
    "train_rows": "bigint",
    "finish_position": "double",
    "baseline_position": "double",
    "predicted_position": "double",
}
# Training rows that saturate one core. Beyond this, more concurrent fits only increase disk usage.
_ROWS_AT_ONCE_PER_CORE = 400_000


def _split_by_season(
    spark: SparkSession, data_dir: str, season: int
) -> tuple[DataFrame, DataFrame]:
    """Split the race history into rows before ``season`` and rows in ``season``."""
    history_df = stored_history(spark, data_dir, last_season=season)
    return history_df.filter(F.col("season") < season), filter_seasons(
        history_df, season
    )


def holdout_season_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = CURRENT_SEASON,
    settings: ModelSettings = COMPACT,
) -> DataFrame:
    """Train on earlier seasons, predict ``season``, write the metrics and return the predictions."""
    train_df, holdout_df = _split_by_season(spark, data_dir, season)
    scored_df = materialize(
        score_outcomes(PositionModel.fit(train_df, settings), holdout_df)
    )
    metrics_df = forecast_quality(scored_df, ["season"], "predicted_position")
    save_table(metrics_df, output_dir or new_output_path(spark, "holdout"), "metrics")
    return scored_df


def score_with_saved_bundle(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    season: int = CURRENT_SEASON,
    settings: ModelSettings = COMPACT,
) -> DataFrame:
    """Score a season's qualifying rows before and after a model save/load round trip. Scores must match."""
    model_dir = model_dir or new_output_path(spark, "model")
    model = PositionModel.fit(
        stored_history(spark, data_dir, last_season=season - 1), settings
    )
    model.save(spark, model_dir)
    loaded_model = PositionModel.load(spark, model_dir)

    df = prepare_post_qualifying_features(
        *(filter_seasons(table, season) for table in read_store(spark, data_dir))
    )
    scored_df = without_grid(
        model.predict(df, "score_before").select(*df.columns, "score_before")
    )
    return loaded_model.predict(scored_df, "score_after").select(
        *ENTRY_KEYS, "score_before", "score_after"
    )


def walk_forward_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = CURRENT_SEASON,
    settings: ModelSettings = COMPACT,
    rounds_at_once: int = 6,
) -> DataFrame:
    """Backtest a season by predicting each round with a model trained on all preceding races.

    Each round's model and predictions are saved in their own directory. Rounds are independent, so
    up to ``rounds_at_once`` are fitted concurrently if there are spare cores, and a restart skips
    completed rounds. Intermediate files are deleted as each round finishes.
    """
    output_path = output_dir or new_output_path(spark, "walk-forward")
    history_df, season_df = _split_by_season(spark, data_dir, season)
    row_counts = dict(
        aggregate_by(
            filter_finished(season_df), ["round_number"], size="count(*)"
        ).collect()
    )
    history_count = filter_finished(history_df).count()

    def backtest_round(round_number: int) -> DataFrame:
        predictions = Dataset(
            spark,
            f"{output_path}/round_{round_number}",
            "predictions",
            _ROUND_PREDICTIONS,
        )
        if not predictions.is_written():
            train_df = history_df.unionByName(
                season_df.filter(F.col("round_number") < round_number)
            )
            train_count = history_count + sum(
                count for number, count in row_counts.items() if number < round_number
            )
            with scratch_tables(spark) as materializer:
                model = PositionModel.fit(train_df, settings, materializer)
                model.save(spark, f"{predictions.folder}/model")
                scored_df = score_outcomes(
                    model, season_df.filter(F.col("round_number") == round_number)
                )
                predictions.write(
                    scored_df.withColumn(
                        "train_rows", F.lit(train_count).cast("bigint")
                    )
                )
        return predictions.read()

    row_budget = spark.sparkContext.defaultParallelism * _ROWS_AT_ONCE_PER_CORE
    concurrency = min(
        rounds_at_once,
        max(1, row_budget // max(1, history_count + sum(row_counts.values()))),
    )
    with releasing_shuffles(spark):
        round_dfs = run_concurrently(
            spark, [partial(backtest_round, n) for n in sorted(row_counts)], concurrency
        )
    return reduce(
        DataFrame.unionByName, round_dfs, create_empty_df(spark, _ROUND_PREDICTIONS)
    )


def before_after_qualifying(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = CURRENT_SEASON,
    settings: ModelSettings = COMPACT,
) -> DataFrame:
    """Predict each race with and without its qualifying and grid data, and write metrics for both.

    The pre-qualifying forecast imputes both from earlier seasons for that driver and event.
    """
    train_df, holdout_df = _split_by_season(spark, data_dir, season)
    model = PositionModel.fit(train_df, settings)
    post_quali_df = materialize(
        model.predict(holdout_df, "predicted_after").select(
            *holdout_df.columns, "predicted_after"
        )
    )
    pre_quali_df = without_grid(
        with_expected_qualifying(post_quali_df, train_df, RACE_KEYS)
    )
    id_cols = [*ENTRY_KEYS, "finish_position", "baseline_position"]
    score_cols = ["predicted_before", "predicted_after"]
    scored_df = materialize(
        model.with_baseline(
            model.predict(filter_finished(pre_quali_df), "predicted_before")
        ).select(*id_cols, *score_cols)
    )
    metrics_df = forecast_quality(
        scored_df.unpivot(id_cols, score_cols, "forecast", "score"),
        ["forecast"],
        "score",
    )
    save_table(
        metrics_df, output_dir or new_output_path(spark, "before-after"), "metrics"
    )
    return scored_df


def tune_position_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = CURRENT_SEASON - 1,
    settings: ModelSettings = COMPACT,
    depths: Sequence[int] = (3, 6),
    rate_percents: Sequence[int] = (3, 10),
) -> DataFrame:
    """Grid-search tree depth and learning rate, validating on ``season``, and save the best settings.

    Later seasons are excluded so that they remain an unbiased test set.
    """
    train_df, validation_df = _split_by_season(spark, data_dir, season)
    lookups = Lookups.fit(train_df).materialized()
    features_df = materialize(lookups.apply(filter_finished(train_df)))
    param_grid = {
        (depth, rate_percent): replace(
            settings, max_depth=depth, learning_rate=rate_percent / 100
        )
        for depth, rate_percent in product(depths, rate_percents)
    }
    models = run_concurrently(
        spark,
        [partial(fit_trees, features_df, params) for params in param_grid.values()],
    )

    scored_df = with_mean_position(
        lookups.apply(filter_finished(validation_df)), lookups.encodings.prior
    )
    common_exprs = {
        "train_rows": f"{features_df.count()}L",
        "validation_rows": "count(*)",
        "baseline_mae": error_measures("mean_position")["mae"],
    }
    metric_exprs = {}
    for (depth, rate_percent), model in zip(param_grid, models):
        score_col = f"depth_{depth}_rate_{rate_percent}"
        scored_df = score(model, scored_df, score_col)
        param_exprs = {"max_depth": str(depth), "rate_percent": str(rate_percent)}
        metric_exprs[score_col] = {
            **param_exprs,
            **common_exprs,
            "mae": error_measures(score_col)["mae"],
        }
    results_df = materialize(
        summarize_by_subject(scored_df, [], "candidate", metric_exprs).drop("candidate")
    )

    best_row = results_df.orderBy(
        F.asc_nulls_last("mae"), "max_depth", "rate_percent"
    ).first()
    is_best = (F.col("max_depth") == best_row.max_depth) & (
        F.col("rate_percent") == best_row.rate_percent
    )
    settings_json = json.dumps(
        asdict(param_grid[best_row.max_depth, best_row.rate_percent])
    )
    best_df = results_df.filter(is_best).withColumn("settings", F.lit(settings_json))
    save_table(
        best_df, output_dir or new_output_path(spark, "tuning"), "chosen_settings"
    )
    return results_df.withColumn("chosen", is_best)


def load_tuned_settings(spark: SparkSession, tuning_dir: str) -> ModelSettings:
    """Load the best settings saved by ``tune_position_model`` from ``tuning_dir``."""
    best_row = spark.read.parquet(f"{tuning_dir}/chosen_settings").first()
    return ModelSettings(**json.loads(best_row.settings))


def boosting_learning_curve(
    spark: SparkSession,
    data_dir: str,
    season: int = CURRENT_SEASON,
    settings: ModelSettings = COMPACT,
) -> DataFrame:
    """Compute training and holdout error after each tenth of the trees, to help choose the tree count."""
    if settings.trees % 10:
        raise ValueError(
            "A learning curve needs a number of trees that is a multiple of 10"
        )
    train_df, holdout_df = _split_by_season(spark, data_dir, season)
    step = settings.trees // 10
    tree_counts = range(step, settings.trees + 1, step)
    lookups = Lookups.fit(train_df).materialized()
    with scratch_tables(spark) as materializer:
        train_examples = materialize_examples(
            lookups.apply(train_df), settings, materializer
        )
        model = PositionModel(fit_examples(train_examples, settings), lookups, settings)
        train_errors_df = materialize(
            staged_errors(model.forest, train_examples, tree_counts)
        )
    holdout_errors_df = staged_errors(
        model.forest, build_examples(lookups.apply(holdout_df), settings), tree_counts
    )
    baseline_df = position_errors(
        model.with_baseline(holdout_df), [], "baseline_position"
    )
    return (
        baseline_df.selectExpr(
            "*", "explode(sequence(1, 10)) AS tenth", "scored_rows AS holdout_rows"
        )
        .withColumn("trees", F.col("tenth") * step)
        .join(train_errors_df.selectExpr("trees", "rmse AS train_rmse"), "trees")
        .join(
            holdout_errors_df.selectExpr("trees", "mae AS holdout_mae"), "trees", "left"
        )
        .select(
            "tenth",
            "trees",
            "holdout_rows",
            "baseline_mae",
            "train_rmse",
            "holdout_mae",
        )
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: ModelSettings = COMPACT
) -> DataFrame:
    """Train on all seasons and rank the 15 features by permutation importance on the training data."""
    history_df = stored_history(spark, data_dir)
    features_df = materialize(
        Lookups.fit(history_df).apply(filter_finished(history_df))
    )
    importance_df = permutation_importance(
        fit_trees(features_df, settings), features_df, settings
    )
    # An unpartitioned window is safe here because there is only one row per feature.
    rank_window = Window.orderBy(F.desc("mae_increase"), "feature")
    return importance_df.withColumn("importance_rank", F.row_number().over(rank_window))


def prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    season: int = CURRENT_SEASON,
    settings: ModelSettings = COMPACT,
) -> DataFrame:
    """Train on earlier seasons and predict positions in ``season`` with 80% prediction intervals.

    Intervals are calibrated on residuals from a backtest of the last training season.
    """
    train_df, holdout_df = _split_by_season(spark, data_dir, season)
    model, calibration_df = _fit_with_calibration(train_df, settings)
    return with_intervals(score_outcomes(model, holdout_df), calibration_df).drop(
        "baseline_position"
    )


def race_outcome_probabilities(
    spark: SparkSession,
    data_dir: str,
    season: int = CURRENT_SEASON,
    settings: ModelSettings = COMPACT,
) -> DataFrame:
    """Train on earlier seasons and estimate each entry's win and podium probabilities in ``season``.

    The sharpness that maps expected positions to probabilities is fitted on a backtest of the last training season.
    """
    train_df, holdout_df = _split_by_season(spark, data_dir, season)
    model, calibration_df = _fit_with_calibration(train_df, settings)
    sharpness = fit_sharpness(
        with_both_ranks(calibration_df, RACE_KEYS, "predicted_position")
    )
    ranked_df = materialize(
        with_both_ranks(model.predict(holdout_df), RACE_KEYS, "predicted_position")
    )
    return with_outcome_probabilities(ranked_df, sharpness).select(
        *ENTRY_KEYS,
        "field_size",
        "actual_rank",
        "win_probability",
        "podium_probability",
    )


def _fit_with_calibration(
    df: DataFrame, settings: ModelSettings
) -> tuple[PositionModel, DataFrame]:
    """Return a model trained on all of ``df`` and out-of-sample predictions for its last season.

    Falls back to in-sample predictions if there is only one season.
    """
    first_season, last_season = (
        filter_finished(df).selectExpr("min(season)", "max(season)").first()
    )
    train_dfs = (
        [df]
        if first_season == last_season
        else [df, df.filter(F.col("season") < last_season)]
    )
    fit_actions = [
        partial(PositionModel.fit, train_df, settings) for train_df in train_dfs
    ]
    models = run_concurrently(df.sparkSession, fit_actions)
    return models[0], score_outcomes(models[-1], filter_seasons(df, last_season))
