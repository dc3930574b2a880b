"""Streaming jobs that build training rows and post-qualifying forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.execution import materialize, new_output_path
from podiumcast.model.features import prepare_post_qualifying_features, filter_finished
from podiumcast.model.position import PositionModel
from podiumcast.operators.ranking import lowest_per_driver, ranked_field
from podiumcast.operators.relational import semi_join, many_to_many_join
from podiumcast.operators.upcoming import filter_seasons
from podiumcast.schemas import (
    ENTRY_KEYS,
    ENTRY_KEY_SCHEMA,
    QUALIFYING,
    RACE_KEYS,
    SERIES_KEYS,
)
from podiumcast.settings import CURRENT_SEASON
from podiumcast.sources.dataset import Dataset
from podiumcast.sources.tables import read_table, stream_table
from podiumcast.streaming.runner import (
    FILES_PER_BATCH,
    apply_change_stream_with_batch_id,
    apply_change_stream,
    open_streaming_table,
)

_FORECASTS = {
    **ENTRY_KEY_SCHEMA,
    "field_size": "bigint",
    "expected_position": "double",
    "predicted_rank": "int",
}


def stream_join_features_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join feature rows to finished label rows, appending each match to a table exactly once.

    Either side may arrive arbitrarily late, so all rows are buffered in a state table with their batch
    ID. A match is written to the partition of the batch that completes it, which a replayed batch
    overwrites. Unlike in a stream-stream join, a skewed join key is spread across many tasks.
    """
    features = stream_table(spark, data_dir, "stored_features", files_per_batch)
    features = features.select(*ENTRY_KEYS, *QUALIFYING, "team_name", "event_name")
    labels = filter_finished(
        stream_table(spark, data_dir, "stored_labels", files_per_batch)
    )
    labels = labels.select(*ENTRY_KEYS, "grid_position", "finish_position", "points")
    input_stream = features.unionByName(labels, allowMissingColumns=True)
    schema = dict(input_stream.dtypes) | {"batch": "bigint"}
    state_table = open_streaming_table(
        spark,
        output_dir or new_output_path(spark, "training_rows"),
        "arrived_rows",
        schema,
    )
    table = Dataset(
        spark, state_table.folder, "training_rows", schema, {"batch": "batch"}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = materialize(
            state_table.rows_of(batch_df, ENTRY_KEYS)
            .filter(F.col("batch") < batch_id)
            .drop("batch")
        )
        state_table.upsert(
            batch_df.withColumn("batch", F.lit(batch_id).cast("long")),
            [*RACE_KEYS, "batch"],
        )
        joined_df = join_labels(
            batch_df, batch_df.unionByName(previous_df)
        ).unionByName(join_labels(previous_df, batch_df))
        table.write(joined_df.withColumn("batch", F.lit(batch_id).cast("long")))

    def join_labels(feature_source: DataFrame, label_source: DataFrame) -> DataFrame:
        is_label = F.col("finish_position").isNotNull()
        feature_rows = feature_source.filter(~is_label).select(features.columns)
        return many_to_many_join(
            feature_rows,
            label_source.filter(is_label).select(labels.columns),
            ENTRY_KEYS,
        )

    return apply_change_stream_with_batch_id(table, input_stream, process_batch).drop(
        "batch"
    )


def stream_forecasts(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Score a season's feature rows with a saved model as they arrive, and re-rank each affected race.

    A row's score depends only on the row, the model and the stored results of earlier rounds.
    Duplicate rows for an entry resolve to the lowest score.
    """
    model = PositionModel.load(spark, model_dir)
    results = filter_seasons(read_table(spark, data_dir, "stored_labels"), season)
    table = open_streaming_table(spark, output_dir, "forecasts", _FORECASTS)

    def process_batch(batch_df: DataFrame) -> None:
        model_input = prepare_post_qualifying_features(
            batch_df, semi_join(results, batch_df, SERIES_KEYS)
        )
        scores = model.predict(model_input, "expected_position").select(
            *ENTRY_KEYS, "expected_position"
        )
        existing_scores = table.rows_of(batch_df, RACE_KEYS).select(*scores.columns)
        driver_scores = lowest_per_driver(
            existing_scores.unionByName(scores), RACE_KEYS, "expected_position"
        )
        table.upsert(ranked_field(driver_scores, RACE_KEYS), RACE_KEYS)

    features = stream_table(spark, data_dir, "stored_features", files_per_batch)
    return apply_change_stream(table, filter_seasons(features, season), process_batch)
