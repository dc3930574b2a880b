"""Streaming jobs for qualifying: best times, top speeds and speeding alerts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.execution import run_concurrently, materialize
from podiumcast.operators.laps import best_times, lap_spans, timed_laps, with_pace
from podiumcast.operators.relational import (
    anti_join,
    skew_aware_join,
    broadcast_if_small,
    aggregate_by,
)
from podiumcast.operators.telemetry import (
    IS_SPEEDING,
    dealt_out,
    samples_on_track,
    speed_records,
    speeding_windows,
    windowed_speeds,
)
from podiumcast.schemas import ENTRY_KEYS, ENTRY_KEY_SCHEMA, LAP_BESTS, RACE_KEYS
from podiumcast.sources.tables import read_table, stream_table
from podiumcast.streaming.runner import (
    FILES_PER_BATCH,
    apply_change_stream,
    open_streaming_table,
)


def stream_top_speeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of each car's top speed during its laps and when it was reached.

    The laps are read once at startup, so they must arrive no later than their telemetry.
    """
    spans = materialize(lap_spans(read_table(spark, data_dir, "quali_laps")))
    telemetry = stream_table(spark, data_dir, "car_telemetry", files_per_batch)
    top_speeds = speed_records(samples_on_track(telemetry, spans))
    table = open_streaming_table(
        spark, output_dir, "top_speeds", dict(top_speeds.dtypes)
    )
    return apply_change_stream(
        table, top_speeds, partial(table.upsert, keys=ENTRY_KEYS)
    )


def stream_speed_violations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of the five-minute windows in which a car exceeded the speed limit.

    The query is stateless. Each batch is appended to a samples table, from which the affected flagged
    windows are recomputed. Samples are deduplicated, so replaying a batch does not change the result.
    """
    window_keys = [*RACE_KEYS, "window_start"]
    speeds = windowed_speeds(
        stream_table(spark, data_dir, "car_telemetry", files_per_batch)
    )
    table = open_streaming_table(
        spark, output_dir, "speed_violations", dict(speeding_windows(speeds).dtypes)
    )
    samples_table = open_streaming_table(
        spark, table.folder, "speed_samples", dict(speeds.dtypes)
    )

    def process_batch(batch_df: DataFrame) -> None:
        samples_table.append(batch_df)
        batch_windows = materialize(
            aggregate_by(batch_df, window_keys, is_speeding=f"bool_or({IS_SPEEDING})")
        )
        existing_windows = table.rows_of(batch_windows, window_keys).select(window_keys)
        flagged_windows = materialize(
            batch_windows.filter("is_speeding")
            .select(window_keys)
            .union(existing_windows)
        )
        # Filter by time range so that the scan skips files from other sessions.
        time_bounds = flagged_windows.selectExpr(
            "unix_micros(min(window_start))", "unix_micros(max(window_start))"
        ).first()
        in_range = F.col("window_start").between(
            *(F.timestamp_micros(F.lit(bound)) for bound in time_bounds)
        )
        candidates = (
            samples_table.partitions_of(flagged_windows)
            .filter(in_range)
            .select(*samples_table.schema)
        )
        # There are far fewer windows than samples, so use a hash join to avoid sorting the samples.
        broadcast_df = broadcast_if_small(flagged_windows)
        samples = skew_aware_join(
            candidates,
            (
                flagged_windows.hint("shuffle_hash")
                if broadcast_df is None
                else broadcast_df
            ),
            window_keys,
            "left_semi",
        )
        table.upsert(
            speeding_windows(
                dealt_out(samples, candidates.count(), *ENTRY_KEYS, "sampled_at")
            ),
            window_keys,
        )

    return apply_change_stream(table, speeds, process_batch)


def stream_qualifying_bests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of each entry's best times as faster laps lower the 107% cutoff.

    The cutoff never increases, so laps that miss it are discarded. The rest are stored in a state
    table, from which each batch recomputes the affected races. A race that loses all its entries
    remains in the written table as a single tombstone row with a null ``driver_number``.
    """
    laps = stream_table(spark, data_dir, "quali_laps", files_per_batch).drop(
        "received_at"
    )
    table = open_streaming_table(
        spark, output_dir, "qualifying_bests", ENTRY_KEY_SCHEMA | LAP_BESTS
    )
    state_table = open_streaming_table(
        spark, table.folder, "contending_laps", dict(laps.dtypes)
    )

    def process_batch(batch_df: DataFrame) -> None:
        existing_laps = materialize(state_table.rows_of(batch_df, RACE_KEYS))
        laps_with_pace = with_pace(timed_laps(existing_laps.unionByName(batch_df)))
        candidate_laps = materialize(
            laps_with_pace.filter("is_quick OR lap_micros = fastest_micros").distinct()
        )
        best_times_df = best_times(candidate_laps.filter("is_quick"))
        tombstones = anti_join(
            existing_laps.select(*RACE_KEYS).distinct(),
            candidate_laps.filter("is_quick"),
            RACE_KEYS,
        )
        updates = best_times_df.unionByName(tombstones, allowMissingColumns=True)
        run_concurrently(
            spark,
            [
                partial(table.upsert, updates, RACE_KEYS),
                partial(state_table.upsert, candidate_laps, RACE_KEYS),
            ],
        )

    return apply_change_stream(table, laps, process_batch).filter(
        "driver_number IS NOT NULL"
    )
