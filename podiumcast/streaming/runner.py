"""Run a streaming query over all available input, with its checkpoint stored next to its table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from podiumcast.execution import materialize, new_output_path
from podiumcast.schemas import Schema
from podiumcast.sources.dataset import BY_SEASON_AND_BLOCK, Dataset
from podiumcast.sources.tables import create_empty_df

FILES_PER_BATCH = 1000


def open_streaming_table(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    schema: Schema,
    initial: DataFrame | None = None,
) -> Dataset:
    """Open a table partitioned for frequent upserts, in a new directory if none is given."""
    output_dir = output_dir or new_output_path(spark, name)
    return Dataset(
        spark, output_dir, name, schema, BY_SEASON_AND_BLOCK, initial=initial
    )


def run_available_now(writer: DataStreamWriter, table_path: str) -> None:
    """Process all files added since the last checkpoint, then stop."""
    writer = writer.option("checkpointLocation", f"{table_path}_progress").trigger(
        availableNow=True
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def apply_change_stream(
    table: Dataset, changes: DataFrame, process_batch: Callable[[DataFrame], object]
) -> DataFrame:
    """Update ``table`` by calling ``process_batch`` on each micro-batch of ``changes``, and return its rows.

    Spark replays the last batch after an interruption, so ``process_batch`` must be idempotent.
    """
    return apply_change_stream_with_batch_id(
        table, changes, lambda batch_df, _batch_id: process_batch(batch_df)
    )


def apply_change_stream_with_batch_id(
    table: Dataset,
    changes: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
) -> DataFrame:
    """Like ``apply_change_stream``, but also pass the batch ID, which is stable across replays."""

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The streaming session has adaptive query execution disabled. Building the plan from the
        # table's session restores skew handling for all downstream operations on the batch.
        df = create_empty_df(table.spark, dict(batch_df.dtypes)).unionByName(
            materialize(batch_df)
        )
        process_batch(df, batch_id)

    run_available_now(
        changes.writeStream.outputMode("update").foreachBatch(apply_batch), table.path
    )
    if not table.is_written():
        table.write(table.read())
    return table.read()
