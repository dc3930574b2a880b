"""Fit and save individual lookup tables for scoring outside a model bundle."""

from pyspark.sql import DataFrame, SparkSession

from podiumcast.execution import materialize, new_output_path
from podiumcast.operators.encoding import (
    TargetEncodings,
    apply_codes,
    fit_codes,
    fit_encodings,
)
from podiumcast.operators.imputation import (
    GridHistory,
    fit_grid_history,
    with_fallback_grids,
)
from podiumcast.operators.panel import build_weighted_panel
from podiumcast.schemas import DRIVER_KEYS, SERIES_KEYS
from podiumcast.sources.dataset import save_table, save_tables
from podiumcast.sources.store import read_store


def grid_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save grid position statistics at three fallback levels and return them joined per driver and event."""
    panel_df = build_weighted_panel(*read_store(spark, data_dir), "grid_position")
    stats = fit_grid_history(
        materialize(
            panel_df.select(*DRIVER_KEYS, "event_name", "grid_position", "copies")
        )
    )
    saved_stats = GridHistory(
        **save_tables(stats._asdict(), output_dir or new_output_path(spark, "grids"))
    )
    return with_fallback_grids(saved_stats.driver_event, saved_stats)


def load_grid_history(spark: SparkSession, folder: str) -> GridHistory:
    """Load the tables saved by ``grid_statistics`` for use with ``fill_grid``."""
    return GridHistory(
        *(spark.read.parquet(f"{folder}/{name}") for name in GridHistory._fields)
    )


def fit_target_encodings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the smoothed mean finishing position of every event and team."""
    panel_df = build_weighted_panel(*read_store(spark, data_dir), "finish_position")
    encodings = fit_encodings(
        materialize(
            panel_df.select(
                *SERIES_KEYS, "event_name", "team_name", "finish_position", "copies"
            )
        )
    )
    return save_tables(
        encodings._asdict(), output_dir or new_output_path(spark, "encodings")
    )["names"]


def load_encodings(spark: SparkSession, folder: str) -> TargetEncodings:
    """Load the tables saved by ``fit_target_encodings`` for use with ``apply_encodings``."""
    return TargetEncodings(
        *(spark.read.parquet(f"{folder}/{name}") for name in TargetEncodings._fields)
    )


def label_encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return ordinal codes for event and team names, and write the encoded features."""
    folder = output_dir or new_output_path(spark, "codes")
    features_df = read_store(spark, data_dir).features
    codes_df = save_table(fit_codes(features_df), folder, "dictionaries")
    save_table(apply_codes(features_df, codes_df), folder, "coded_features")
    return codes_df
