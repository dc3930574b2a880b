"""Data-quality reports on the stored features and labels."""

from pyspark.sql import DataFrame, SparkSession

from podiumcast.execution import ensure_min_partitions
from podiumcast.operators import correlation, profiling
from podiumcast.operators.panel import (
    build_weighted_panel,
    find_misaligned_entries,
    build_panel,
)
from podiumcast.schemas import RESULT, SEASON_KEYS
from podiumcast.sources.store import read_store

_NUMERIC_LABELS = ("grid_position", "finish_position", "points", "winner")


def join_features_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel by joining each entry's pre-race features to its labels."""
    return build_panel(*read_store(spark, data_dir))


def entry_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries that the feature-label join silently drops or duplicates."""
    return find_misaligned_entries(*read_store(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, row count and null count per season and panel column."""
    panel = build_weighted_panel(*read_store(spark, data_dir), *RESULT, "winner")
    return profiling.profile_columns(panel, SEASON_KEYS)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per season and panel column."""
    return column_profile(spark, data_dir).drop("column_type")


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range lap times, top speeds and grid positions per season."""
    panel = build_weighted_panel(*read_store(spark, data_dir), "grid_position")
    return profiling.count_rule_violations(panel, SEASON_KEYS)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each numeric column per season, across all series."""
    features, labels = read_store(spark, data_dir)
    panel = build_weighted_panel(
        ensure_min_partitions(features), labels, *_NUMERIC_LABELS
    )
    unpivoted = profiling.unpivot_numeric_columns(
        panel, ["season"], profiling.numeric_columns(panel)
    )
    return profiling.histograms(unpivoted, ["season"])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between numeric columns per season, across all series."""
    features, labels = read_store(spark, data_dir)
    panel = build_weighted_panel(
        ensure_min_partitions(features), labels, *_NUMERIC_LABELS
    )
    return correlation.correlation_matrix(
        panel, ["season"], profiling.numeric_columns(panel)
    )


def driver_appearances(
    spark: SparkSession, data_dir: str, top: int = profiling.TOP_DRIVERS
) -> DataFrame:
    """Return the most frequent drivers per season to help detect missing or duplicate entries."""
    panel = build_weighted_panel(*read_store(spark, data_dir))
    top_drivers = profiling.rank_value_counts(panel, SEASON_KEYS, "abbreviation", top)
    return top_drivers.select(
        *SEASON_KEYS, "appearance_rank", "abbreviation", "appearances"
    )


def team_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count panel rows per season and team name. Rare names are usually misspellings."""
    return profiling.rank_value_counts(
        build_weighted_panel(*read_store(spark, data_dir)), SEASON_KEYS, "team_name"
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each numeric measure per season to detect outliers and drift."""
    features, labels = read_store(spark, data_dir)
    panel = build_weighted_panel(
        ensure_min_partitions(features),
        labels,
        "grid_position",
        "finish_position",
        "points",
    )
    unpivoted = profiling.unpivot_numeric_columns(
        panel, ["season"], profiling.numeric_columns(panel)
    )
    return profiling.approx_weighted_quantiles(
        unpivoted, ["season", "column_name"], "value", [1, 25, 50, 75, 99]
    )


def approx_distinct_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct driver, team and event counts per season and overall."""
    columns_by_alias = {
        "drivers": "driver_number",
        "teams": "team_name",
        "event_names": "event_name",
    }
    estimates = profiling.approx_distinct_counts(
        read_store(spark, data_dir).features, columns_by_alias
    )
    return estimates.withColumnRenamed("row_count", "feature_rows")
