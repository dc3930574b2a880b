"""Maintenance jobs that correct, export and import stored features and labels."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.execution import (
    run_concurrently,
    materialize,
    new_output_path,
    stage_as_parquet,
)
from podiumcast.functions.racing import event_name_or_default, winner_flag
from podiumcast.operators.relational import (
    KEY_WIDTH,
    skew_aware_join,
    join_lookup,
    aggregate_by,
)
from podiumcast.operators.results import latest_delivery
from podiumcast.operators.upcoming import filter_seasons
from podiumcast.schemas import ENTRY_KEYS, RACE_KEYS, RACE_KEY_SCHEMA, RESULT
from podiumcast.settings import CURRENT_SEASON
from podiumcast.sources.dataset import BY_SEASON, Dataset, save_table
from podiumcast.sources.folder_export import write_folders
from podiumcast.sources.season_folders import (
    parse_feature_records,
    parse_label_records,
    read_season_files,
)
from podiumcast.sources.store import CsvStore, is_parquet_table, read_store
from podiumcast.sources.tables import read_table

# Delivery log schema. `held_since` is the publish time of the delivery applied to a race.
_DELIVERIES = {**RACE_KEY_SCHEMA, "held_since": "timestamp"}


def upsert_race_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected classifications into the store in ``output_dir`` and return its labels.

    A new store is initialized from the stored labels. A delivery replaces all rows of its race unless
    a newer one has been applied, so the upsert is idempotent and handles out-of-order deliveries.
    Files are not rewritten for any series and season without a delivery.
    """
    store = CsvStore(spark, output_dir or new_output_path(spark, "labels"))
    initial_labels = read_table(spark, data_dir, "stored_labels", optional=True)
    delivery_log = Dataset(spark, store.folder, "labels_deliveries", _DELIVERIES)

    def read_watermarks() -> DataFrame:
        return aggregate_by(
            delivery_log.read(), RACE_KEYS, held_since="max(held_since)"
        )

    deliveries = skew_aware_join(
        latest_delivery(read_table(spark, data_dir, "race_results")),
        read_watermarks(),
        RACE_KEYS,
    )
    updates = materialize(
        deliveries.filter("held_since IS NULL OR held_since <= published_at")
    )
    # Write the log first so that, after a failure, an older delivery cannot be applied before this one is retried.
    delivery_log.append(
        aggregate_by(updates, RACE_KEYS, held_since="max(published_at)")
    )
    # min() on strings forces a sort-based aggregate, so deduplicate the event names and use array_min instead.
    distinct_names = (
        store.read("labels", initial_labels).select(*RACE_KEYS, "event_name").distinct()
    )
    event_names = aggregate_by(
        distinct_names, RACE_KEYS, event_name="array_min(collect_list(event_name))"
    )
    labels = skew_aware_join(updates, event_names, RACE_KEYS).withColumns(
        {"event_name": event_name_or_default(), "winner": winner_flag()}
    )
    store.replace_races("labels", labels, initial_labels)
    feed_races = materialize(
        read_watermarks().filter("held_since IS NOT NULL").select(*RACE_KEYS)
    ).withColumn("is_fed", F.lit(True))
    merged = join_lookup(store.read("labels"), feed_races, RACE_KEYS, width=KEY_WIDTH)
    return merged.selectExpr(
        *ENTRY_KEYS, *RESULT, "if(is_fed, 'feed', 'store') AS origin"
    )


def repair_winner_flag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the winner flag, write the labels to the store in ``output_dir`` and return a change report.

    ``output_dir`` may equal ``data_dir``. Use ``race_winners`` to find races with zero or multiple winners.
    """
    labels = read_store(spark, data_dir).labels
    repaired = stage_as_parquet(
        labels.withColumns({"old_winner": F.col("winner"), "winner": winner_flag()})
    )
    store = CsvStore(spark, output_dir or new_output_path(spark, "labels"))
    store.replace_seasons("labels", repaired, is_staged=True)
    winner_counts = aggregate_by(
        repaired.filter("winner = 1"),
        RACE_KEYS,
        winners="count(DISTINCT driver_number)",
    )
    return skew_aware_join(repaired, winner_counts, RACE_KEYS).selectExpr(
        *ENTRY_KEYS,
        "classified_position",
        "old_winner",
        "winner",
        "NOT winner <=> old_winner AS changed",
        "coalesce(winners, 0) AS race_winners",
    )


def export_season_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live_season: int = CURRENT_SEASON,
) -> DataFrame:
    """Export the store as per-season and combined CSV datasets and return the exported features.

    ``live_season`` is rewritten at the end with ``export_season``, as in later incremental exports.
    """
    export_store = CsvStore(spark, output_dir or new_output_path(spark, "export"))
    tables = _load_for_export(spark, data_dir)
    write_tasks = [
        partial(
            export_store.replace_seasons,
            name,
            df,
            is_staged=is_parquet_table(spark, data_dir, name),
        )
        for name, df in tables.items()
    ]
    run_concurrently(spark, write_tasks)
    export_season(spark, data_dir, export_store.folder, live_season)
    return export_store.seasons("features").read()


def export_season(
    spark: SparkSession, data_dir: str, output_dir: str, season: int
) -> None:
    """Overwrite one season in an export, leaving the other seasons' files unchanged."""
    export_store = CsvStore(spark, output_dir)
    write_tasks = [
        partial(export_store.replace_seasons, name, filter_seasons(df, season))
        for name, df in _load_for_export(spark, data_dir).items()
    ]
    run_concurrently(spark, write_tasks)


def _load_for_export(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the store's tables with empty strings as null, since most CSV readers cannot distinguish them."""
    return {
        name: df.replace("", None)
        for name, df in read_store(spark, data_dir)._asdict().items()
    }


def write_season_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the store in the manually maintained season folder layout, then read back and return every file.

    ``profile_season_folders`` and ``train_from_season_folders`` can read the output directly.
    """
    initial_schedule = read_table(spark, data_dir, "stored_schedule", optional=True)
    schedule = CsvStore(spark, data_dir).seasons("schedule", initial_schedule).read()
    return write_folders(
        schedule,
        *read_store(spark, data_dir),
        output_dir or new_output_path(spark, "folders"),
    )


def load_feature_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import every season folder's features into one typed table, and return it."""
    features = parse_feature_records(read_season_files(spark, data_dir))
    target_dir = output_dir or new_output_path(spark, "import")
    return save_table(features, target_dir, "stored_features.parquet", BY_SEASON)


def load_label_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import every season folder's labels into one typed table, and return it."""
    labels = parse_label_records(read_season_files(spark, data_dir))
    target_dir = output_dir or new_output_path(spark, "import")
    return save_table(labels, target_dir, "stored_labels.parquet", BY_SEASON)
