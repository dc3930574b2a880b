"""Derive a season's remaining events and their expected entries.

Neither is available from results yet, so both are taken from the prior season. Events are matched by
name because their round numbers change from year to year.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podiumcast.operators.relational import anti_join
from podiumcast.schemas import EVENT_KEYS, SERIES_KEYS


def filter_seasons(df: DataFrame, *seasons: int) -> DataFrame:
    """Filter rows to the given seasons."""
    return df.filter(F.col("season").isin(*seasons))


def get_season_calendar(features: DataFrame, season: int) -> DataFrame:
    """Return the distinct rounds and non-null event names in a season's features."""
    season_features = filter_seasons(features, season).filter("event_name IS NOT NULL")
    return season_features.select(*SERIES_KEYS, "round_number", "event_name").distinct()


def list_remaining_events(
    features: DataFrame, labels: DataFrame, season: int
) -> DataFrame:
    """Return the prior season's events with no result in ``season``, numbered from 1 per championship."""
    remaining_events = anti_join(
        get_season_calendar(features, season - 1),
        filter_seasons(labels, season),
        EVENT_KEYS,
    )
    calendar_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        "round_number", "event_name"
    )
    return remaining_events.select(
        *SERIES_KEYS,
        F.row_number().over(calendar_window).alias("menu_number"),
        "round_number",
        "event_name"
    )


def get_prior_season_entries(
    features: DataFrame, labels: DataFrame, season: int
) -> DataFrame:
    """Return the prior season's feature rows for every remaining event.

    The rows include drivers who have since left, omit newcomers, and show the prior season's teams.
    """
    prior_features = filter_seasons(features, season - 1).filter(
        "event_name IS NOT NULL"
    )
    return anti_join(prior_features, filter_seasons(labels, season), EVENT_KEYS)
