"""Reports on drivers and teams across seasons."""

from pyspark.sql import DataFrame, SparkSession

from podiumcast.operators.effects import driver_and_team_strength
from podiumcast.operators.panel import build_weighted_panel
from podiumcast.operators.rosters import (
    resolve_team_lineages,
    compute_team_stints,
    compute_roster_turnover,
)
from podiumcast.settings import CURRENT_SEASON
from podiumcast.sources.store import read_store


def driver_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver number's stints of consecutive entries under the same team name."""
    return compute_team_stints(read_store(spark, data_dir).features)


def entry_list_turnover(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Compare entry lists with the previous season to find departures, new drivers and team changes."""
    return compute_roster_turnover(read_store(spark, data_dir).features, season)


def team_name_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group team names into lineages, linking spelling variants and renames."""
    return resolve_team_lineages(read_store(spark, data_dir).features)


def driver_team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate finish position for each driver in an average car and each team with an average driver."""
    return driver_and_team_strength(
        build_weighted_panel(*read_store(spark, data_dir), "finish_position")
    )
