"""Motor-racing domain rules shared by batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from podiumcast.settings import (
    CURRENT_SEASON,
    OTHER_SEASON_WEIGHT,
    RECENT_SEASON_WEIGHTS,
)


def winner_flag() -> Column:
    """Return 1 for the car classified first, else 0. The classification is a string: a position, R, W or D."""
    return F.expr("tinyint(if(classified_position IN ('1', '1.0'), 1, 0))")


def classification(has_classification: Column) -> Column:
    """Return ``classified_position``, or the integer finishing position if the source has no classification."""
    fallback_position = F.expr("string(try_cast(finish_position AS bigint))")
    return F.when(has_classification, F.col("classified_position")).otherwise(
        fallback_position
    )


def event_name_or_default() -> Column:
    """Return ``event_name``, defaulting to ``Round <n>`` when it is null."""
    return F.expr("coalesce(event_name, concat('Round ', round_number))")


def season_weight(
    current_season: int = CURRENT_SEASON,
    recent_weights: Sequence[float] = RECENT_SEASON_WEIGHTS,
    default_weight: float = OTHER_SEASON_WEIGHT,
) -> Column:
    """Return a row's training weight by season, since recent seasons better represent current cars."""
    cases = [
        F.when(F.col("season") == current_season - age, weight)
        for age, weight in enumerate(recent_weights)
    ]
    return F.coalesce(*cases, F.lit(default_weight)).cast("double")


def format_podium_line() -> Column:
    """Format one line of a predicted podium for display, using half-even rounding."""
    return F.expr("""
        format_string('P%d: %s (Expected position: %.2f)',
                      podium_rank, coalesce(full_name, driver_number), bround(expected_position, 2))
    """)
