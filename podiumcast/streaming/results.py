"""Streaming jobs for results: each race's latest classification and the driver form derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.functions.racing import winner_flag
from podiumcast.operators.form import (
    fill_cold_start,
    form_from_totals,
    aggregate_results,
)
from podiumcast.operators.results import latest_classification, latest_delivery
from podiumcast.operators.upcoming import filter_seasons
from podiumcast.schemas import ENTRY_KEYS, RACE_KEYS, RESULTS, SEASON_KEYS
from podiumcast.settings import CURRENT_SEASON
from podiumcast.sources.tables import conform_to_schema, read_table, stream_table
from podiumcast.streaming.runner import (
    FILES_PER_BATCH,
    apply_change_stream,
    open_streaming_table,
)


def stream_race_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the deduplicated rows of each race's latest delivery, which may span several batches.

    The output table doubles as state: each batch is merged with the existing rows for the same races.
    """
    table = open_streaming_table(
        spark, output_dir, "race_labels", RESULTS | {"winner": "tinyint"}
    )
    fallback_winner_flag = F.expr(
        "tinyint(NOT is_classified AND finish_position <=> 1)"
    )

    def process_batch(batch_df: DataFrame) -> None:
        merged_df = (
            table.rows_of(batch_df, RACE_KEYS).drop("winner").unionByName(batch_df)
        )
        latest_df = latest_classification(merged_df).distinct()
        table.upsert(
            latest_df.withColumn(
                "winner", F.greatest(winner_flag(), fallback_winner_flag)
            ),
            RACE_KEYS,
        )

    return apply_change_stream(
        table,
        stream_table(spark, data_dir, "race_results", files_per_batch),
        process_batch,
    )


def stream_season_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Maintain a table of each driver's form in ``season``, seeded from the stored labels.

    The stream aggregates results per delivery and car. Each batch then sums the latest deliveries of
    the affected series, so a correction retracts the results it supersedes.
    """
    delivery_keys = [*ENTRY_KEYS, "published_at"]
    results = filter_seasons(
        stream_table(spark, data_dir, "race_results", files_per_batch), season
    )
    changes = aggregate_results(results, delivery_keys)
    schema = dict(changes.dtypes)
    stored_totals = conform_to_schema(
        aggregate_results(
            filter_seasons(read_table(spark, data_dir, "stored_labels"), season),
            ENTRY_KEYS,
        ),
        schema,
    )

    def compute_form(totals: DataFrame) -> DataFrame:
        return fill_cold_start(form_from_totals(totals)).withColumn(
            "season", F.lit(season)
        )

    initial_form = compute_form(stored_totals)
    table = open_streaming_table(
        spark, output_dir, "season_form", dict(initial_form.dtypes), initial_form
    )
    state_table = open_streaming_table(
        spark, table.folder, "delivery_tallies", schema, stored_totals
    )

    def process_batch(batch_df: DataFrame) -> None:
        state_table.upsert(batch_df, delivery_keys)
        table.upsert(
            compute_form(latest_delivery(state_table.rows_of(batch_df, SEASON_KEYS))),
            SEASON_KEYS,
        )

    return apply_change_stream(table, changes, process_batch).drop("season")
