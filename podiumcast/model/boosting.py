"""Distributed training of gradient-boosted trees.

Rows are binned once and are not shuffled between passes. Each pass maps every block of rows to an array
of partial sums, whose size is fixed by the settings, and combines them with a tree aggregation. The
default model takes 224 passes, compared with 4,800 when training one tree at a time.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podiumcast.execution import (
    Materializer,
    ensure_importable_on_workers,
    scratch_tables,
    choose_partition_count,
)
from podiumcast.functions.numbers import finite_or_null
from podiumcast.model.features import MODEL_FEATURES, feature_array
from podiumcast.model.settings import ModelSettings
from podiumcast.model.trees import Block, Saplings, Trees
from podiumcast.operators.relational import skew_aware_join, aggregate_by

FOREST_SCHEMA = """
    baseline_position double, features array<array<bigint>>, cuts array<array<double>>,
    leaves array<array<double>>"""

# Below the minimum, task overhead exceeds compute time; above the maximum, retries are slow.
_MIN_ROWS_PER_TASK = 12_000
_MAX_ROWS_PER_TASK = 2_000_000
# Binned rows are shuffled to tasks in small chunks, and each task holds one block in memory at a time.
_ROWS_PER_PIECE = 1_000
_ROWS_PER_BLOCK = 200_000
_BATCHES_PER_CHECKPOINT = 4
# Bin edges are quantized to this many significant bits, which bounds the number of distinct values to count.
_EDGE_BITS = 12
# Each pass collects one array of sums to the Spark driver, or several with at most this many values in total.
_MAX_NUMBERS_COLLECTED = 1_000_000
_TABLES_PER_MERGE = 32


class Forest(NamedTuple):
    """A fitted model: the weighted mean position, and trees that split on raw feature values."""

    baseline_position: float
    trees: Trees

    @classmethod
    def from_row(cls, row: Mapping) -> "Forest":
        return cls(
            row["baseline_position"],
            Trees(*(np.array(row[name]) for name in Trees._fields)),
        )

    def as_table(self) -> pa.Table:
        """Return the model as a single-row table in ``FOREST_SCHEMA``."""
        arrays = {name: [list(values)] for name, values in self.trees._asdict().items()}
        return pa.table({"baseline_position": [self.baseline_position], **arrays})

    def predict(self, inputs: pa.ListArray) -> np.ndarray:
        return self.baseline_position + self.trees.total(to_feature_major(inputs))


class Binning(NamedTuple):
    """The initial boosting state: the weighted mean position, and a row of upper bin edges per feature."""

    baseline_position: float
    edges: np.ndarray

    @classmethod
    def from_row(cls, row: Mapping, max_bins: int) -> "Binning":
        edges = [
            [*feature_edges, *[np.inf] * max_bins][: max_bins - 1] + [np.inf]
            for feature_edges in row["edges"]
        ]
        return cls(row["baseline_position"], np.array(edges))

    def block(self, examples: pa.Table) -> Block:
        """Bin a batch of rows from ``build_examples``."""
        values = to_feature_major(examples["inputs"].combine_chunks())
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(self.edges, values)], np.uint8
        )
        label, weight, row_hash = (
            examples[name].to_numpy() for name in ("label", "weight", "draw")
        )
        return Block(
            bins, label - self.baseline_position, weight, row_hash.view(np.uint64)
        )

    def forest(self, grown: Sequence[Trees]) -> Forest:
        """Build the model by converting split thresholds from bin indices to feature values."""
        trees = Trees.joined(grown)
        return Forest(
            self.baseline_position,
            trees._replace(cuts=self.edges[trees.features, trees.cuts]),
        )


def to_feature_major(inputs: pa.ListArray) -> np.ndarray:
    """Transpose feature vectors into an array with one row per feature."""
    return np.ascontiguousarray(inputs.flatten().to_numpy().reshape(len(inputs), -1).T)


def build_examples(matrix: DataFrame, settings: ModelSettings, *keep: str) -> DataFrame:
    """Convert rows with a finite label to training examples: ``inputs``, ``label``, ``weight``, ``draw``."""
    examples = matrix.filter(finite_or_null("finish_position").isNotNull()).select(
        *keep,
        feature_array().alias("inputs"),
        F.col("finish_position").alias("label"),
        settings.sample_weight().alias("weight"),
    )
    # Hash in single precision to ignore rounding differences caused by summation order.
    return examples.withColumn(
        "draw", F.xxhash64(F.col("inputs").cast("array<float>"), "label", "weight")
    )


def compute_binnings(
    examples: DataFrame, scope: Sequence[str], max_bins: int
) -> DataFrame:
    """Compute the row count (``size``) and ``Binning`` columns for each ``scope`` group of ``examples``.

    The edges are exact quantiles of the quantized values, so unlike a sketch they do not depend on
    row order. The lowest value, which may be the missing-value sentinel, gets its own bin.
    """
    step = f"pow(2, floor(log2(greatest(abs(value), 1e-9))) - {_EDGE_BITS})"
    feature_values = examples.selectExpr(
        *scope, "posexplode(inputs) AS (feature, value)"
    )
    quantized = feature_values.withColumn(
        "value", F.expr(f"ceil(value / {step}) * {step}")
    )
    feature_window = Window.partitionBy(*scope, "feature")
    value_counts = aggregate_by(
        quantized, [*scope, "feature", "value"], own="count(*)"
    ).withColumns(
        {
            "up_to": F.sum("own").over(feature_window.orderBy("value")),
            "total": F.sum("own").over(feature_window),
            "kinds": F.count("*").over(feature_window),
        }
    )
    crosses_quantile = f"ceil(up_to * {max_bins - 1} / total) > ceil((up_to - own) * {max_bins - 1} / total)"
    edge_values = value_counts.filter(f"kinds <= {max_bins} OR {crosses_quantile}")
    per_feature = aggregate_by(
        edge_values, [*scope, "feature"], edges="sort_array(collect_list(value))"
    )
    edges = aggregate_by(
        per_feature,
        scope,
        edges="sort_array(collect_list(struct(feature, edges))).edges",
    )
    mean = "coalesce(round(try_divide(sum(label * weight), sum(weight)), 9), 0)"
    return skew_aware_join(
        aggregate_by(examples, scope, size="count(*)", baseline_position=mean),
        edges,
        scope,
        "inner",
    )


def materialize_examples(
    matrix: DataFrame, settings: ModelSettings, keep: Materializer
) -> DataFrame:
    """Build examples for reuse, materializing one column per feature because that compresses far better."""
    return build_examples(
        keep(matrix.select(*MODEL_FEATURES, "finish_position", "season")), settings
    )


def fit_trees(matrix: DataFrame, settings: ModelSettings) -> Forest:
    """Fit weighted gradient-boosted trees to predict ``finish_position``, using all labelled rows."""
    with scratch_tables(matrix.sparkSession) as materializer:
        return fit_examples(
            materialize_examples(matrix, settings, materializer), settings
        )


def fit_examples(examples: DataFrame, settings: ModelSettings) -> Forest:
    """Fit the same model as ``fit_trees`` on the output of ``materialize_examples``."""
    spark = examples.sparkSession
    binning_row = compute_binnings(examples, [], settings.max_bins).first()
    if not binning_row["size"]:
        raise ValueError("There are no rows with a finishing position to learn from")
    binning = Binning.from_row(binning_row, settings.max_bins)
    num_partitions = choose_partition_count(
        spark, binning_row["size"], _MIN_ROWS_PER_TASK, _MAX_ROWS_PER_TASK
    )
    # Every pass waits for its last wave of tasks, so round up to fill that wave.
    num_partitions += -num_partitions % min(
        num_partitions, spark.sparkContext.defaultParallelism
    )

    # A lost executor's blocks are recomputed from the last checkpoint and the trees fitted since.
    block_rdds = [_build_block_rdd(examples, binning, num_partitions)]
    tree_batches = []
    try:
        for builder in Saplings.batches(settings):
            blocks = block_rdds[-1].persist(StorageLevel.MEMORY_AND_DISK)
            if tree_batches and len(tree_batches) % _BATCHES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            for _ in range(settings.max_depth):
                builder = builder.with_level(
                    _aggregate_blocks(blocks, Saplings.histograms, builder)
                )
            tree_batches.append(
                builder.with_leaves(
                    _aggregate_blocks(blocks, Saplings.leaf_sums, builder)
                )
            )
            if len(block_rdds) > 1:
                block_rdds.pop(0).unpersist()
            block_rdds.append(blocks.map(tree_batches[-1].taken_from))
    finally:
        for blocks in block_rdds:
            blocks.unpersist()
    return binning.forest(tree_batches)


def score(
    forest: Forest, df: DataFrame, output_col: str, inputs: Column | None = None
) -> DataFrame:
    """Add the unrounded, unclipped prediction, computed from ``inputs`` if given or else the feature columns."""

    @F.arrow_udf("double")
    def predict(features: pa.Array) -> pa.Array:
        return pa.array(forest.predict(features))

    ensure_importable_on_workers(df.sparkSession)
    return df.withColumn(
        output_col, predict(feature_array() if inputs is None else inputs)
    )


def _build_block_rdd(examples: DataFrame, binning: Binning, num_partitions: int) -> RDD:
    """Bin examples into bounded blocks, using an RDD because query planning takes longer than most passes."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = (
                pa.table(batch.slice(offset, chunk_size))
                for offset in range(0, len(batch), chunk_size)
            )
            yield pa.record_batch(
                {"piece": [pickle.dumps(binning.block(chunk)) for chunk in chunks]}
            )

    def merge_chunks(rows: Iterable[Mapping]) -> Iterator[Block]:
        chunks = (pickle.loads(row["piece"]) for row in rows)
        return map(Block.joined, batched(chunks, chunks_per_block))

    chunk_size = _ROWS_PER_PIECE
    chunks_per_block = _ROWS_PER_BLOCK // _ROWS_PER_PIECE
    ensure_importable_on_workers(examples.sparkSession)
    return (
        examples.mapInArrow(bin_batches, "piece binary")
        .repartition(num_partitions)
        .rdd.mapPartitions(merge_chunks)
    )


def _aggregate_blocks(
    blocks: RDD, stats_fn: Callable[[Saplings, Block], np.ndarray], builder: Saplings
) -> np.ndarray:
    """Sum ``stats_fn`` over all blocks, merging on executors until few enough partial sums remain to collect."""
    splits = builder._replace(above=None)
    sums = blocks.map(lambda block: _Sums(stats_fn(splits, block))).mapPartitions(
        _sum_partials
    )
    max_partitions = max(
        1, _MAX_NUMBERS_COLLECTED // builder.table_size(len(MODEL_FEATURES))
    )
    while sums.getNumPartitions() > max_partitions:
        keyed_sums = sums.mapPartitionsWithIndex(
            lambda index, partition: ((index, part) for part in partition)
        )
        num_reducers = math.ceil(sums.getNumPartitions() / _TABLES_PER_MERGE)
        sums = (
            keyed_sums.partitionBy(num_reducers, int)
            .values()
            .mapPartitions(_sum_partials)
        )
    return next(_sum_partials(sums.collect())).table


def _sum_partials(parts: Iterable["_Sums"]) -> Iterator["_Sums"]:
    """Yield the total of the partial sums, if there are any. Each is released before the next is computed."""
    total = None
    for part in parts:
        total = (
            part.table.copy() if total is None else np.add(total, part.table, out=total)
        )
        del part
    if total is not None:
        yield _Sums(total)


class _Sums:
    """An array of partial sums that is compressed when pickled, since it is mostly zeros."""

    def __init__(self, table: np.ndarray):
        self.table = table

    def __getstate__(self) -> tuple:
        return self.table.shape, pa.compress(self.table, "lz4", asbytes=True)

    def __setstate__(self, state: tuple) -> None:
        shape, compressed = state
        self.table = np.frombuffer(
            pa.decompress(compressed, 8 * math.prod(shape), "lz4")
        ).reshape(shape)
