"""Train and apply a separate finishing position model for each championship.

Features and lookups for all championships are built in one query plan, and all use the same learner.
A championship that fits in one block needs no cross-task aggregation, so it is trained in a single
task. Larger ones are trained together in distributed passes. Both paths produce identical trees.
"""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.execution import ensure_importable_on_workers, materialize
from podiumcast.model.boosting import (
    FOREST_SCHEMA,
    Binning,
    Forest,
    compute_binnings,
    build_examples,
)
from podiumcast.model.bundle import Bundle, BundleError, load_bundle, save_bundle
from podiumcast.model.features import Lookups, feature_array
from podiumcast.model.settings import PER_SERIES, ModelSettings
from podiumcast.model.trees import Block, Saplings, Trees
from podiumcast.operators.relational import skew_aware_join, aggregate_by
from podiumcast.schemas import SERIES_KEYS, to_ddl

ROWS_PER_BLOCK = 100_000

_FORESTS = f"series_id bigint, {FOREST_SCHEMA}"


@dataclass(frozen=True)
class SeriesModels:
    """Feature lookups and trained ``forests``, keyed by championship."""

    lookups: Lookups
    forests: DataFrame
    settings: ModelSettings

    @classmethod
    def fit(
        cls,
        history_df: DataFrame,
        settings: ModelSettings = PER_SERIES,
        rows_per_block: int = ROWS_PER_BLOCK,
    ) -> "SeriesModels":
        """Fit one model per championship on the output of ``build_race_history``."""
        lookups = Lookups.fit(history_df, SERIES_KEYS).materialized()
        train_df = materialize(
            build_examples(lookups.apply(history_df), settings, *SERIES_KEYS)
        )
        binnings_df = materialize(
            compute_binnings(train_df, SERIES_KEYS, settings.max_bins)
        )
        small_df = binnings_df.filter(f"size <= {rows_per_block}")
        large_df = binnings_df.filter(f"size > {rows_per_block}")
        forests_df = _fit_in_tasks(train_df, small_df, settings, rows_per_block)
        if not large_df.isEmpty():
            forests_df = forests_df.union(
                _fit_across_tasks(train_df, large_df, settings, rows_per_block)
            )
        return cls(lookups, materialize(forests_df), settings)

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, series_id: int | None = None
    ) -> "SeriesModels":
        """Load the latest saved models, optionally filtered to one championship."""
        tables, metadata = load_bundle(spark, model_dir)
        if "forests" not in tables:
            raise BundleError(f"{model_dir} holds one model for all championships")
        if series_id is not None:
            tables = {
                name: table.filter(F.col("series_id") == series_id)
                for name, table in tables.items()
            }
            if tables["forests"].isEmpty():
                raise BundleError(f"{model_dir} holds no model of series {series_id}")
        return cls(
            Lookups.from_tables(tables), tables["forests"], ModelSettings(**metadata)
        )

    def save(self, spark: SparkSession, model_dir: str) -> str:
        """Save all models to shared files, sorted by championship for fast filtered reads."""
        tables = {**self.lookups.tables(), "forests": self.forests}
        sorted_tables = {
            name: table.sortWithinPartitions(*SERIES_KEYS)
            for name, table in tables.items()
        }
        return save_bundle(
            spark, Bundle(sorted_tables, asdict(self.settings)), model_dir
        )

    def predict(self, df: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
        """Add ``predicted_position`` and ``baseline_position`` (the weighted training mean).

        Rows from championships without a model are dropped.
        """

        def predict_block(block: pa.Table, model_row: dict) -> pa.Table:
            forest = Forest.from_row(model_row)
            predictions = forest.predict(block["inputs"].combine_chunks())
            return (
                block.drop_columns("inputs")
                .append_column(
                    "baseline_position", pa.repeat(forest.baseline_position, len(block))
                )
                .append_column("predicted_position", pa.array(predictions))
            )

        features_df = materialize(self.lookups.apply(df))
        models_df = aggregate_by(features_df, SERIES_KEYS, size="count(*)").join(
            self.forests, list(SERIES_KEYS)
        )
        schema = f"{to_ddl(dict(features_df.dtypes))}, baseline_position double, predicted_position double"
        inputs_df = features_df.withColumn("inputs", feature_array())
        return _map_blocks(inputs_df, models_df, rows_per_block, predict_block, schema)


class _Growth(NamedTuple):
    """Training state of one championship's model between passes."""

    binning: Binning
    grown: tuple[Trees, ...]
    waiting: tuple[Saplings, ...]

    @classmethod
    def start(cls, row: dict, settings: ModelSettings) -> "_Growth":
        return cls(
            Binning.from_row(row, settings.max_bins),
            (),
            tuple(Saplings.batches(settings)),
        )

    def measure(self, block: Block) -> np.ndarray:
        """Compute this pass's partial sums for a binned block that still has its initial residuals."""
        for trees in self.grown:
            block = trees.taken_from(block)
        tree_batch = self.waiting[0]
        return (
            tree_batch.leaf_sums(block)
            if tree_batch.has_all_levels
            else tree_batch.histograms(block)
        )

    def after(self, sums: np.ndarray) -> "_Growth":
        tree_batch = self.waiting[0]
        remaining = self.waiting[1:]
        if tree_batch.has_all_levels:
            return self._replace(
                grown=(*self.grown, tree_batch.with_leaves(sums)), waiting=remaining
            )
        return self._replace(waiting=(tree_batch.with_level(sums), *remaining))

    def as_table(self, series_id: int) -> pa.Table:
        return (
            self.binning.forest(self.grown)
            .as_table()
            .add_column(0, "series_id", [[series_id]])
        )


def _map_blocks(
    df: DataFrame,
    series_df: DataFrame,
    size: int,
    func: Callable[[pa.Table, dict], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to blocks of about ``size`` materialized rows, each with its ``series_df`` row."""
    series_df = series_df.withColumn("blocks", F.ceil(F.col("size") / size))
    # Salt by checkpoint position, which is stable across task retries and differs between duplicate rows.
    hashed_df = df.withColumn("place", F.xxhash64(F.monotonically_increasing_id()))
    salted_df = skew_aware_join(
        hashed_df, series_df.select(*SERIES_KEYS, "blocks"), SERIES_KEYS, "inner"
    )
    salted_df = salted_df.select(*df.columns, F.pmod("place", "blocks").alias("block"))
    replicated_df = series_df.withColumnRenamed("series_id", "owner").selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS copy"
    )

    def process_block(block: pa.Table, series_table: pa.Table) -> pa.Table:
        return (
            func(block.drop_columns("block"), series_table.to_pylist()[0])
            if len(block)
            else pa.table({})
        )

    ensure_importable_on_workers(df.sparkSession)
    cogrouped = salted_df.groupBy(*SERIES_KEYS, "block").cogroup(
        replicated_df.groupBy("owner", "copy")
    )
    return cogrouped.applyInArrow(process_block, schema)


def _fit_in_tasks(
    df: DataFrame, starts: DataFrame, settings: ModelSettings, size: int
) -> DataFrame:
    def fit_series(examples: pa.Table, binning_row: dict) -> pa.Table:
        state = _Growth.start(binning_row, settings)
        block = state.binning.block(examples)
        fitted_trees = []
        for tree_batch in state.waiting:
            if fitted_trees:
                block = fitted_trees[-1].taken_from(block)
            while not tree_batch.has_all_levels:
                tree_batch = tree_batch.with_level(tree_batch.histograms(block))
            fitted_trees.append(tree_batch.with_leaves(tree_batch.leaf_sums(block)))
        return _Growth(state.binning, tuple(fitted_trees), ()).as_table(
            binning_row["owner"]
        )

    return _map_blocks(df, starts, size, fit_series, _FORESTS)


def _fit_across_tasks(
    df: DataFrame, starts: DataFrame, settings: ModelSettings, size: int
) -> DataFrame:
    """Train championships together, with one state row each and one join and aggregation per pass."""

    def init_block(examples: pa.Table, binning_row: dict) -> pa.Table:
        state = _Growth.start(binning_row, settings)
        return pa.table(
            _pickle_row(
                binning_row["owner"], growth=state, block=state.binning.block(examples)
            )
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        states, sums = {}, {}
        for series_id, state, block in _unpickle_rows(batches, "growth", "block"):
            states[series_id], sums[series_id] = state, sums.get(
                series_id, 0
            ) + state.measure(block)
        for series_id, state in states.items():
            yield pa.record_batch(
                _pickle_row(series_id, growth=state, sums=sums[series_id])
            )

    def update_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _unpickle_rows(batches, "growth", "sums")
        series_id, state, first_sums = next(rows)
        yield pa.record_batch(
            _pickle_row(
                series_id, growth=state.after(sum((row[2] for row in rows), first_sums))
            )
        )

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for series_id, state in _unpickle_rows(batches, "growth"):
            yield from state.as_table(series_id).to_batches()

    state_schema = "series_id bigint, growth binary"
    blocks_df = materialize(
        _map_blocks(df, starts, size, init_block, f"{state_schema}, block binary")
    )
    states_df = aggregate_by(blocks_df, SERIES_KEYS, growth="any_value(growth)")
    for _ in range(len(list(Saplings.batches(settings))) * (settings.max_depth + 1)):
        partials_df = skew_aware_join(
            blocks_df.drop("growth"), states_df, SERIES_KEYS
        ).mapInArrow(compute_partial_sums, f"{state_schema}, sums binary")
        states_df = materialize(
            partials_df.groupBy(*SERIES_KEYS).applyInArrow(update_state, state_schema)
        )
    return states_df.mapInArrow(build_forests, _FORESTS)


def _pickle_row(series_id: int, **values: object) -> dict[str, list]:
    return {
        "series_id": [series_id],
        **{name: [pickle.dumps(value)] for name, value in values.items()},
    }


def _unpickle_rows(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["series_id"], *(pickle.loads(row[name]) for name in names)
