"""Storage for the features and labels that all jobs downstream of ingest read."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from podiumcast.execution import (
    Materializer,
    run_concurrently,
    materialize,
    scratch_tables,
)
from podiumcast.operators.relational import (
    KEY_WIDTH,
    anti_join,
    broadcast_if_small,
    aggregate_by,
)
from podiumcast.schemas import (
    FEATURES,
    LABELS,
    RACE_KEYS,
    RACE_KEY_SCHEMA,
    SCHEDULE,
    SEASON_KEYS,
)
from podiumcast.sources.dataset import BY_SERIES_AND_SEASON, Dataset
from podiumcast.sources.filesystem import Location, TempDirectory
from podiumcast.sources.season_folders import (
    parse_feature_records,
    parse_label_records,
    read_season_files,
)
from podiumcast.sources.tables import has_table, read_table

_SCHEMAS = {"schedule": SCHEDULE, "features": FEATURES, "labels": LABELS}
_UP_TO_DATE_MARKER = "_CAUGHT_UP"


class Store(NamedTuple):
    """Pre-race features and race result labels."""

    features: DataFrame
    labels: DataFrame


@dataclass(frozen=True)
class CsvStore:
    """The ``schedule``, ``features`` and ``labels`` CSV datasets that ingest maintains in a directory.

    The season partitions are the source of truth. Features and labels also have a combined dataset and
    a race index, which every write updates without reading unaffected season partitions. Each write
    first creates an in-progress marker. If it is interrupted, readers fall back to the season
    partitions, and the next write or refresh rebuilds the derived datasets from them.
    """

    spark: SparkSession
    folder: str

    def seasons(self, name: str, initial: DataFrame | None = None) -> Dataset:
        """Return the dataset partitioned by series and season."""
        return Dataset(
            self.spark,
            self.folder,
            name,
            _SCHEMAS[name],
            BY_SERIES_AND_SEASON,
            "csv",
            initial,
        )

    def combined(self, name: str) -> Dataset:
        """Return the dataset that combines the rows of all seasons."""
        return Dataset(
            self.spark, self.folder, f"{name}_all", _SCHEMAS[name], file_format="csv"
        )

    def read(self, name: str, initial: DataFrame | None = None) -> DataFrame:
        """Read all rows, using the combined dataset if it is up to date, since it has far fewer files."""
        return (
            self.combined(name)
            if self._is_current(name)
            else self.seasons(name, initial)
        ).read()

    def races(self, name: str, initial: DataFrame | None = None) -> DataFrame:
        """Return every stored race with its row count as ``size``."""
        return (
            self._index(name).read()
            if self._is_current(name)
            else _sizes(self.read(name, initial))
        )

    def replace_seasons(
        self, name: str, df: DataFrame, is_staged: bool = False
    ) -> None:
        """Overwrite the seasons present in ``df``.

        ``df`` may read from this store, so it is materialized first unless the caller has staged it.
        """
        with scratch_tables(self.spark) as stage:
            df = df.select(*_SCHEMAS[name])
            df = df if is_staged else stage(df)
            self._replace(
                name,
                df,
                SEASON_KEYS,
                partial(self.seasons(name).write_counted, df),
                stage,
            )

    def replace_races(
        self, name: str, df: DataFrame, initial: DataFrame | None = None
    ) -> None:
        """Upsert the races in ``df``. A new store is seeded with the ``initial`` rows."""
        with scratch_tables(self.spark) as stage:
            df = stage(df.select(*_SCHEMAS[name]))
            self._replace(
                name,
                df,
                RACE_KEYS,
                lambda _: self.seasons(name).upsert(df, RACE_KEYS),
                stage,
                initial,
            )

    def add_races(
        self, name: str, df: DataFrame, initial: DataFrame | None = None
    ) -> None:
        """Like ``replace_races``, but for races not yet stored, so cost scales with the new races only."""
        if not self._is_current(name):
            self.replace_races(name, df, initial)
            return
        df = materialize(df.select(*_SCHEMAS[name]))
        seasons = self.seasons(name)
        if not df.isEmpty():
            with self._change(name):
                seasons.upsert(df, RACE_KEYS)
                self.combined(name).append(df)
                self._index(name).append(_sizes(seasons.rows_of(df, RACE_KEYS)))

    def _replace(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        update_seasons: Callable[[DataFrame], object],
        keep: Materializer,
        initial: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by ``keys``, computing per-race row counts once and passing them to ``update_seasons``."""
        if self._is_current(name) and df.isEmpty():
            return
        seasons = self.seasons(name)
        is_new = not seasons.is_written()
        if is_new and initial is None:
            merged_df = df
            index_df = row_counts = keep(_sizes(df))
        else:
            race_changes = keep(
                _summarize_race_changes(self.races(name, initial), df, keys)
            )
            merged_df = self._merged(
                name,
                df,
                race_changes.filter("is_replaced").select(*keys),
                keep,
                initial,
            )
            index_df = race_changes.selectExpr(
                *RACE_KEYS, "added + if(is_replaced, 0, held) AS size"
            ).filter("size > 0")
            row_counts = race_changes.selectExpr(*RACE_KEYS, "added AS size").filter(
                "size > 0"
            )
        write_seasons = (
            partial(seasons.write_counted, merged_df, index_df)
            if is_new
            else partial(update_seasons, row_counts)
        )
        derived_writes = [
            partial(self.combined(name).write, merged_df),
            partial(self._index(name).write, index_df),
        ]
        with self._change(name):
            run_concurrently(self.spark, [write_seasons, *derived_writes])

    def _merged(
        self,
        name: str,
        df: DataFrame,
        replaced_keys: DataFrame,
        keep: Materializer,
        initial: DataFrame | None,
    ) -> DataFrame:
        """Merge ``df`` with the stored rows into a result that is cheap to scan and reads no overwritten files.

        The stored rows are shuffled only if ``replaced_keys`` is too large to broadcast.
        """
        stored_df = self.read(name, initial)
        keys = replaced_keys.columns
        if (
            broadcast_keys := broadcast_if_small(replaced_keys.distinct(), KEY_WIDTH)
        ) is None:
            return keep(anti_join(stored_df, replaced_keys, keys)).unionByName(df)
        unchanged_df = stored_df.join(broadcast_keys, keys, "left_anti")
        return (
            keep(unchanged_df) if self.seasons(name).is_written() else unchanged_df
        ).unionByName(df)

    @contextmanager
    def _change(self, name: str) -> Iterator[None]:
        """Mark a write as in progress. On success, also resolve markers left by interrupted runs."""
        stale_markers = self._open_changes(name)
        marker = TempDirectory(self.spark, self._changes_folder(name))
        (marker / "_BEGUN").touch()
        yield
        for stale_marker in stale_markers:
            (stale_marker / _UP_TO_DATE_MARKER).touch()
        marker.discard()

    def _changes_folder(self, name: str) -> str:
        return f"{self.folder}/_changes/{name}"

    def _open_changes(self, name: str) -> list[Location]:
        changes_dir = Location(self.spark, self._changes_folder(name))
        return [
            changes_dir / marker
            for marker in changes_dir.listing()
            if not (changes_dir / marker / _UP_TO_DATE_MARKER).exists()
        ]

    def _is_current(self, name: str) -> bool:
        return self._index(name).is_written() and not self._open_changes(name)

    def _index(self, name: str) -> Dataset:
        return Dataset(
            self.spark,
            self.folder,
            f"{name}_races",
            {**RACE_KEY_SCHEMA, "size": "bigint"},
        )


def _sizes(df: DataFrame) -> DataFrame:
    return aggregate_by(df, RACE_KEYS, size="count(*)")


def _summarize_race_changes(
    stored_sizes: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count stored (``held``) and incoming (``added``) rows per race, and flag races that ``df`` replaces.

    As in a join, a null key never matches, so it replaces nothing.
    """
    stored_counts = stored_sizes.selectExpr(*RACE_KEYS, "size AS held", "0L AS added")
    all_counts = stored_counts.unionByName(
        df.selectExpr(*RACE_KEYS, "0L AS held", "1L AS added")
    )
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    has_incoming_rows = f"max(added) OVER (PARTITION BY {', '.join(keys)}) > 0"
    race_counts = aggregate_by(
        all_counts, RACE_KEYS, held="sum(held)", added="sum(added)"
    )
    return race_counts.selectExpr(
        "*", f"held > 0 AND {keys_not_null} AND {has_incoming_rows} AS is_replaced"
    )


def is_parquet_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether ``read_store`` reads ``name`` from a Parquet table, which needs no staging."""
    is_ingested = CsvStore(spark, data_dir).seasons(name).is_written()
    return (
        not is_ingested
        and Location(spark, f"{data_dir}/stored_{name}.parquet").exists()
    )


def read_store(spark: SparkSession, data_dir: str) -> Store:
    """Read the store from the ingest output, falling back to input tables and then to season folders."""
    csv_store = CsvStore(spark, data_dir)

    def read_dataset(name: str) -> DataFrame:
        if csv_store.seasons(name).is_written():
            return csv_store.read(name)
        return read_table(spark, data_dir, f"stored_{name}", optional=True)

    for name in Store._fields:
        if (
            has_table(spark, data_dir, f"stored_{name}")
            or csv_store.seasons(name).is_written()
        ):
            return Store(*map(read_dataset, Store._fields))
    season_files = read_season_files(spark, data_dir)
    return Store(parse_feature_records(season_files), parse_label_records(season_files))
