"""Wrappers that train and save a model, then run a job with it in a single call.

To reuse a model, call ``train_model`` once and then call the jobs directly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from podiumcast.jobs.evaluate import evaluate_model
from podiumcast.jobs.forecast import forecast_podiums, forecast_race, menu_number
from podiumcast.jobs.train import train_model
from podiumcast.model.settings import COMPACT, FULL, ModelSettings
from podiumcast.settings import EVALUATION_SEASONS
from podiumcast.streaming.learning import stream_forecasts


def evaluate_position_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    seasons: Sequence[int] = EVALUATION_SEASONS,
    settings: ModelSettings = FULL,
) -> DataFrame:
    """Train on all stored data and return per-race evaluation metrics for ``seasons``."""
    model_dir = train_model(spark, data_dir, model_dir, settings)
    return evaluate_model(spark, data_dir, model_dir, output_dir, seasons)["races"]


def evaluation_headlines(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    seasons: Sequence[int] = EVALUATION_SEASONS,
    settings: ModelSettings = FULL,
) -> DataFrame:
    """Train on all stored data and return one row of overall evaluation metrics for ``seasons``."""
    model_dir = train_model(spark, data_dir, model_dir, settings)
    return evaluate_model(spark, data_dir, model_dir, output_dir, seasons)[
        "overall"
    ].drop("sample")


def forecast_remaining_podiums(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    settings: ModelSettings = FULL,
) -> DataFrame:
    """Train on all stored data and forecast the podium for each remaining event of the current season."""
    model_dir = train_model(spark, data_dir, model_dir, settings)
    return forecast_podiums(
        spark, data_dir, model_dir, output_dir, settings.current_season
    )


def forecast_chosen_race(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    choice: int | str = 1,
    settings: ModelSettings = FULL,
) -> DataFrame:
    """Train on all stored data and rank the drivers in each championship's selected upcoming event."""
    event_choice = menu_number(choice)
    model_dir = train_model(spark, data_dir, model_dir, settings)
    return forecast_race(
        spark, data_dir, model_dir, event_choice, output_dir, settings.current_season
    )["field"]


def stream_score_qualifying(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    settings: ModelSettings = COMPACT,
) -> DataFrame:
    """Train on earlier seasons and stream forecasts for the current season."""
    season = settings.current_season
    model_dir = train_model(
        spark, data_dir, model_dir, settings, last_season=season - 1
    )
    return stream_forecasts(spark, data_dir, model_dir, output_dir, season=season)
