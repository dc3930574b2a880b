"""Feature matrices and their intermediate steps, for inspection or use with other models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.execution import materialize
from podiumcast.model.features import (
    MODEL_FEATURES,
    Lookups,
    prepare_pre_weekend_features,
    build_race_history,
)
from podiumcast.model.settings import FULL, ModelSettings
from podiumcast.operators.encoding import apply_encodings, fit_encodings, mean_position
from podiumcast.operators.form import (
    current_form,
    fill_cold_start,
    panel_form,
    with_current_form,
)
from podiumcast.operators.imputation import fill_grid, fill_qualifying, fit_grid_history
from podiumcast.operators.panel import build_weighted_panel, build_panel
from podiumcast.operators.upcoming import (
    get_prior_season_entries,
    list_remaining_events,
    filter_seasons,
)
from podiumcast.schemas import (
    DRIVER_KEYS,
    ENTRY_KEYS,
    FORM,
    QUALIFYING,
    RACE_KEYS,
    SERIES_KEYS,
)
from podiumcast.settings import CURRENT_SEASON
from podiumcast.sources.store import read_store

_UPCOMING_ENTRY = (*SERIES_KEYS, "round_number", "event_name", "driver_number")


def season_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's form before each race, using only the season's prior rounds."""
    return fill_cold_start(panel_form(*read_store(spark, data_dir)))


def form_snapshot(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Compute each driver's form over all completed rounds of a season."""
    return current_form(filter_seasons(read_store(spark, data_dir).labels, season))


def impute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel row's grid position, imputing missing values from historical data."""
    grid_positions = materialize(
        build_panel(*read_store(spark, data_dir)).select(
            *ENTRY_KEYS, "event_name", "grid_position"
        )
    )
    return fill_grid(grid_positions, fit_grid_history(grid_positions)).drop(
        "event_name"
    )


def fill_qualifying_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature row's qualifying values, imputing nulls from the race or driver's historical mean."""
    qualifying = read_store(spark, data_dir).features.select(*ENTRY_KEYS, *QUALIFYING)
    return fill_qualifying(qualifying, qualifying, RACE_KEYS)


def apply_target_encodings(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Target-encode a season's events and teams, using only results from prior seasons."""
    features, labels = read_store(spark, data_dir)
    prior_labels = labels.filter(F.col("season") < season)
    results = build_weighted_panel(features, prior_labels, "finish_position")
    encodings = fit_encodings(
        materialize(
            results.select(
                *SERIES_KEYS, "event_name", "team_name", "finish_position", "copies"
            )
        )
    )
    encoded = apply_encodings(
        filter_seasons(features, season), encodings, mean_position(prior_labels)
    )
    return encoded.select(
        *ENTRY_KEYS, "event_enc", "team_enc", "event_unseen", "team_unseen"
    )


def stored_history(
    spark: SparkSession, data_dir: str, last_season: int | None = None
) -> DataFrame:
    """Return the panel with form features, up to and including ``last_season`` if given."""
    season_filter = (
        F.lit(True) if last_season is None else F.col("season") <= last_season
    )
    return build_race_history(
        *(table.filter(season_filter) for table in read_store(spark, data_dir))
    )


def training_matrix(
    spark: SparkSession, data_dir: str, settings: ModelSettings = FULL
) -> DataFrame:
    """Return the 15 features, the target and the recency weight for each panel row."""
    history = stored_history(spark, data_dir)
    matrix = Lookups.fit(history).apply(history)
    return matrix.select(
        *ENTRY_KEYS, *MODEL_FEATURES, "finish_position", settings.sample_weight()
    )


def remaining_events(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Return a numbered list of the prior season's events that have not yet been held in ``season``."""
    return list_remaining_events(*read_store(spark, data_dir), season)


def race_entry_lists(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Return the prior season's entry list for each remaining event, with each driver's current form."""
    store = read_store(spark, data_dir)
    entries = with_current_form(
        get_prior_season_entries(*store, season), filter_seasons(store.labels, season)
    )
    return entries.select(*_UPCOMING_ENTRY, "full_name", "team_name", *FORM)


def inference_matrix(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Return the 15 features for each driver in each remaining event."""
    store = read_store(spark, data_dir)
    position_cols = ("grid_position", "finish_position")
    results = build_weighted_panel(*store, *position_cols).select(
        *DRIVER_KEYS, "event_name", "team_name", *position_cols, "copies"
    )
    entries = prepare_pre_weekend_features(
        get_prior_season_entries(*store, season), *store, season
    )
    matrix = Lookups.fit(materialize(results)).apply(
        entries, mean_position(store.labels)
    )
    return matrix.select(*_UPCOMING_ENTRY, *MODEL_FEATURES)
