"""Connect all 64-bit fingerprints within a given Hamming distance using two vantage-point trees.

Each node computes every fingerprint's distance ``d`` to its vantage point and picks a radius. The outer
branch takes ``d > radius`` and the inner branch ``d <= radius + reach``, where ``reach`` is the overlap
margin. By the triangle inequality, two fingerprints that share no branch are more than ``reach`` apart,
so branches can be searched independently without missing a pair.

Branch overlap dominates the cost, so the margin is kept small. A close pair has at most half of its
differing bits in one of the two fingerprint halves, so one tree is built per half. A node computes
distances on its tree's half with half the margin, or on all bits if that gives a better split. Branches
then overlap by a seventh, and the work on n unrelated fingerprints grows as n^1.25.

Spark builds the top of the trees level by level, until each leaf is a shard small enough for one task.
Each task builds its shard's subtree depth first and compares full fingerprints in the leaves.
"""

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podiumcast.execution import (
    ensure_importable_on_workers,
    materialize,
    stage_as_parquet,
)
from podiumcast.operators.relational import join_lookup

MAX_SHARD_ROWS = 1_000_000
# Fingerprint bitmasks, as signed integers.
ALL_BITS = -1
HALF_MASKS = (2**32 - 1, -(2**32))

_LEAF_ROWS = 256
_VANTAGE_TRIALS = 4
_DISTANCE_BATCH_SIZE = 2**20
_MIN_ROWS_TO_DISTRIBUTE = 4096


class _Split(NamedTuple):
    """Boolean masks for a node's two branches, and their combined number of candidate pairs."""

    pairs: int
    inner: np.ndarray
    outer: np.ndarray


def find_spanning_edges(
    points: DataFrame, max_distance: int, max_shard_rows: int = MAX_SHARD_ROWS
) -> DataFrame:
    """Return edges ``(a, b)`` between ids that give the same connected components as all close pairs.

    ``points`` must be materialized and have one ``id`` per distinct ``fingerprint``. Each shard emits
    one edge from each component member to its root, rather than every pair in the component.
    """

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        fingerprints = shard["fingerprint"].to_numpy().view(np.uint64)
        roots = ids[
            find_component_roots(fingerprints, max_distance, shard["half"][0].as_py())
        ]
        return pa.table({"a": ids[roots != ids], "b": roots[roots != ids]})

    ensure_importable_on_workers(points.sparkSession)
    return (
        assign_shards(points, max_distance, max_shard_rows)
        .groupBy("node")
        .applyInArrow(find_shard_edges, "a long, b long")
    )


def assign_shards(
    points: DataFrame, max_distance: int, max_shard_rows: int
) -> DataFrame:
    """Replicate each point to every shard (``node``) it belongs to in the tree for each ``half``.

    Each distributed level duplicates some points, whereas levels built inside a task are not stored.
    Spark therefore builds just enough levels to give each core two shards, and after that splits only
    nodes larger than ``max_shard_rows``.
    """
    levels_for_all_cores = math.ceil(
        math.log2(points.sparkSession.sparkContext.defaultParallelism)
    )
    # Any 64-bit value is a valid vantage point, so each node uses its own hashed id.
    assigned = points.select(
        F.explode(F.lit(list(HALF_MASKS))).alias("half"), "id", "fingerprint"
    )
    assigned = assigned.withColumn("node", F.xxhash64("half"))
    for level in count():
        assigned = stage_as_parquet(assigned)
        max_rows = (
            min(max_shard_rows, _MIN_ROWS_TO_DISTRIBUTE)
            if level < levels_for_all_cores
            else max_shard_rows
        )
        splits = materialize(_find_best_splits(assigned, max_distance, max_rows))
        if splits.isEmpty():
            break
        assigned = _route_to_children(join_lookup(assigned, splits, ["node"]))
    return assigned


def _hamming_distance() -> Column:
    return F.expr("bit_count((fingerprint ^ node) & bits)")


def _route_to_children(points: DataFrame) -> DataFrame:
    """Route each point to one or both child nodes, or leave it in place if its node has no ``radius``."""
    radius = F.col("radius")
    branches = F.array(
        F.when(radius.isNull(), F.col("node")),
        F.when(
            _hamming_distance() <= radius + F.col("reach"),
            F.xxhash64("node", F.lit("inner")),
        ),
        F.when(_hamming_distance() > radius, F.xxhash64("node", F.lit("outer"))),
    )
    routed = points.select(
        "half", "id", "fingerprint", F.explode(branches).alias("node")
    )
    return routed.filter("node IS NOT NULL")


def _find_best_splits(
    assigned: DataFrame, max_distance: int, max_rows: int
) -> DataFrame:
    """Find the ``bits``, ``reach`` and ``radius`` that minimize the larger branch of nodes above ``max_rows``."""
    metrics = F.array(
        F.struct(F.col("half").alias("bits"), F.lit(max_distance // 2).alias("reach")),
        F.struct(
            F.lit(ALL_BITS).cast("long").alias("bits"),
            F.lit(max_distance).alias("reach"),
        ),
    )
    per_metric = assigned.select("node", "fingerprint", F.inline(metrics))
    histogram = per_metric.groupBy(
        "node", "bits", "reach", _hamming_distance().alias("radius")
    ).count()
    radius_window = Window.partitionBy("node", "bits").orderBy("radius")

    def count_in_range(low: int, high: int) -> Column:
        return F.sum("count").over(radius_window.rangeBetween(low, high))

    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    all_bits_inner_size = F.when(
        F.col("bits") == ALL_BITS, count_in_range(first, max_distance)
    )
    inner_size = all_bits_inner_size.otherwise(count_in_range(first, max_distance // 2))
    larger_size = F.greatest(inner_size, count_in_range(1, last))
    splits = histogram.withColumns(
        {"size": count_in_range(first, last), "larger": larger_size}
    )
    eligible_splits = splits.filter(
        (F.col("size") > max_rows) & (F.col("larger") < 0.9 * F.col("size"))
    )
    best = F.min(F.struct("larger", "bits", "reach", "radius")).alias("best")
    return (
        eligible_splits.groupBy("node")
        .agg(best)
        .select("node", "best.bits", "best.reach", "best.radius")
    )


def find_close_pairs(
    fingerprints: np.ndarray, max_distance: int, mask: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of fingerprints within ``max_distance`` in bounded batches, possibly with duplicates.

    Every such pair that differs in at most ``max_distance // 2`` of the bits in ``mask`` is included.
    """
    metrics = [
        (np.uint64(mask % 2**64), max_distance // 2),
        (np.uint64(ALL_BITS % 2**64), max_distance),
    ]
    rng = np.random.default_rng(0)
    stack = [np.arange(len(fingerprints))]
    while stack:
        indices = stack.pop()
        points = fingerprints[indices]
        if len(indices) > _LEAF_ROWS and (split := _choose_split(points, metrics, rng)):
            stack += [indices[split.inner], indices[split.outer]]
            continue
        step = max(1, _DISTANCE_BATCH_SIZE // max(1, len(points)))
        for start in range(0, len(points), step):
            is_close = (
                np.bitwise_count(points[start : start + step, None] ^ points[start:])
                <= max_distance
            )
            left, right = np.divmod(np.flatnonzero(is_close), is_close.shape[1])
            if (upper_triangle := left < right).any():
                yield indices[start + left[upper_triangle]], indices[
                    start + right[upper_triangle]
                ]


def _choose_split(
    fingerprints: np.ndarray,
    metrics: list[tuple[np.uint64, int]],
    rng: np.random.Generator,
) -> _Split | None:
    """Return a split that is cheaper than comparing all pairs, or None if no trial finds one."""
    for _ in range(_VANTAGE_TRIALS):
        differences = fingerprints ^ fingerprints[rng.integers(len(fingerprints))]
        splits = (
            _split_by_radius(np.bitwise_count(differences & mask), margin)
            for mask, margin in metrics
        )
        best = min(splits, key=lambda split: split.pairs)
        if best.pairs < 0.95 * len(fingerprints) ** 2:
            return best
    return None


def _split_by_radius(distances: np.ndarray, margin: int) -> _Split:
    cumulative_counts = np.bincount(distances, minlength=65 + margin).cumsum()
    pair_counts = (
        cumulative_counts[margin:] ** 2 + (len(distances) - cumulative_counts[:65]) ** 2
    )
    radius = int(pair_counts.argmin())
    return _Split(pair_counts[radius], distances <= radius + margin, distances > radius)


def find_component_roots(
    fingerprints: np.ndarray, max_distance: int, mask: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's component, using union-find over ``find_close_pairs``."""
    parent = np.arange(len(fingerprints))

    def find(nodes: np.ndarray) -> np.ndarray:
        roots = parent[nodes]
        while ((ancestors := parent[roots]) != roots).any():
            parent[nodes] = roots = ancestors
        return roots

    for left, right in find_close_pairs(fingerprints, max_distance, mask):
        while len(left):
            left, right = find(left), find(right)
            disjoint = left != right
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
    return find(np.arange(len(fingerprints)))
