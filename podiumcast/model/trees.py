"""Histogram-based boosting: compute per-block statistics and fit splits and leaves from their totals.

Trees are trained in batches. Each level's splits come from one histogram pass, with every tree using
its own row and feature subsample. A final pass computes the overlap between the trees' leaves, so each
leaf is fitted to the exact residual of all earlier trees, including those in the same batch.

Every summand is quantized to a multiple of 2^-16, so sums are exact and independent of how rows are
partitioned into blocks. The same rows produce the same trees in a single task or on any cluster.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from podiumcast.model.settings import ModelSettings

_RESOLUTION = 2.0**16
_MIN_LEAF_WEIGHT = 1.0
# The leaf overlap table grows quadratically with the number of leaves in a batch.
_MAX_LEAVES_AT_ONCE = 2048
# Up to this many (row, tree) pairs, NumPy call overhead dominates, so vectorize across trees.
_MAX_VISITS_AT_ONCE = 50_000
# Up to this depth, per-node row bitmasks are cheaper than looking up each row's split.
_LEVELS_BY_BITS = 7
# Chunk sizes that keep feature-pair and single-feature histogram updates, respectively, in the CPU cache.
_ROWS_IN_CACHE = 8_192
_FEW_ROWS = 1_024


class Block(NamedTuple):
    """A block of training rows. ``bins`` has one row per feature; ``draw`` hashes each training row's values."""

    bins: np.ndarray
    residual: np.ndarray
    weight: np.ndarray
    draw: np.ndarray

    @classmethod
    def joined(cls, blocks: Sequence["Block"]) -> "Block":
        return cls(*map(np.hstack, zip(*blocks)))

    def summands(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's weighted residual and weight, both quantized."""
        scaled_weight = np.rint(self.weight * _RESOLUTION)
        return (
            np.rint(self.residual * scaled_weight) / _RESOLUTION,
            scaled_weight / _RESOLUTION,
        )


class Trees(NamedTuple):
    """Complete binary trees, one per array row, stored in level order. Values above a threshold go right."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def joined(cls, batches: Sequence["Trees"]) -> "Trees":
        return cls(*map(np.concatenate, zip(*batches)))

    def steps(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Return each tree's contribution to the prediction. ``values`` has one row per feature."""
        return map(np.take, self.leaves, _descend(values, self.features, self.cuts))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``steps``, accumulated in place in tree order."""
        total = np.zeros(values.shape[1])
        for leaves, nodes in zip(
            self.leaves, _descend(values, self.features, self.cuts)
        ):
            for start in range(0, len(total), 2 * _ROWS_IN_CACHE):
                chunk = slice(start, start + 2 * _ROWS_IN_CACHE)
                total[chunk] += leaves.take(nodes[chunk], mode="clip")
        return total

    def taken_from(self, block: Block) -> Block:
        """Return the block with these trees' predictions subtracted from its residuals."""
        return block._replace(residual=block.residual - self.total(block.bins))


class Saplings(NamedTuple):
    """A batch of trees being trained together, starting at tree index ``first`` in the model.

    For each split in the deepest level, only the ``lighter`` child's histogram is computed. Its
    sibling's is derived by subtraction from the parent histograms in ``above``.
    """

    settings: ModelSettings
    first: int
    features: np.ndarray
    cuts: np.ndarray
    lighter: np.ndarray
    above: np.ndarray | None = None

    @classmethod
    def batches(cls, settings: ModelSettings) -> Iterator["Saplings"]:
        """Yield all of a model's trees in batches, initialized without splits."""
        batch_size = max(
            1, min(settings.trees_at_once, _MAX_LEAVES_AT_ONCE >> settings.max_depth)
        )
        for start in range(0, settings.trees, batch_size):
            empty_splits = np.empty(
                (min(batch_size, settings.trees - start), 0), np.intp
            )
            yield cls(
                settings,
                start,
                empty_splits,
                empty_splits,
                np.zeros((len(empty_splits), 1), bool),
            )

    @property
    def has_all_levels(self) -> bool:
        return self.features.shape[1] == 2**self.settings.max_depth - 1

    def table_size(self, width: int) -> int:
        """Return the number of sums the next pass produces for ``width`` features."""
        num_trees = len(self.features)
        num_leaves = self.features.shape[1] + 1
        if self.has_all_levels:
            return (2 * num_trees + math.comb(num_trees, 2) * num_leaves) * num_leaves
        return 2 * self.lighter.size * width * self.settings.max_bins

    def histograms(self, block: Block) -> np.ndarray:
        """Sum weighted residuals and weights by tree, lighter child, feature and bin."""
        multipliers, excluded = _draw_subsamples(
            self.settings, self.first, len(self.features), len(block.bins)
        )
        is_small = len(block.draw) * len(multipliers) <= _MAX_VISITS_AT_ONCE
        sums = (self._sums_at_once if is_small else self._sums_by_node)(
            block, multipliers
        )
        sums.swapaxes(1, 2)[excluded] = 0
        return np.stack([sums.real, sums.imag])

    def with_level(self, histograms: np.ndarray) -> "Saplings":
        """Add a level using each leaf's best split. Nodes with no gain send all rows left."""
        if self.above is not None:
            left_histograms = np.where(
                self.lighter[..., None, None], self.above - histograms, histograms
            )
            histograms = left_histograms.repeat(2, axis=2)
            histograms[:, :, 1::2] = self.above - left_histograms
        cumulative = histograms.cumsum(axis=-1)
        left, right = (
            side.reshape(*side.shape[:3], -1)
            for side in (cumulative, cumulative[..., -1:] - cumulative)
        )
        gains = self._gain(*left) + self._gain(*right) - self._gain(*(left + right))
        gains[np.minimum(left[1], right[1]) < _MIN_LEAF_WEIGHT] = 0

        best = gains.argmax(axis=-1)
        features, cuts = np.divmod(best, self.settings.max_bins)
        no_gain = ~(gains.max(axis=-1) > 1e-9)
        cuts[no_gain] = self.settings.max_bins - 1
        return self._replace(
            features=np.hstack([self.features, features]),
            cuts=np.hstack([self.cuts, cuts]),
            lighter=no_gain
            | np.take_along_axis(left[1] > right[1], best[..., None], -1)[..., 0],
            above=histograms,
        )

    def leaf_sums(self, block: Block) -> np.ndarray:
        """Return weighted residual and weight sums per leaf, then leaf overlap weights per tree pair."""
        nodes, summands = self._nodes(block), block.summands()
        if _share_routes(nodes):
            nodes, route_ids = _routes(nodes)
            summands = [np.bincount(route_ids, summand) for summand in summands]
        num_trees = len(nodes)
        num_leaves = self.features.shape[1] + 1
        sums = np.empty(
            (2 * num_trees + math.comb(num_trees, 2) * num_leaves, num_leaves)
        )
        overlaps = iter(sums[2 * num_trees :].reshape(-1, num_leaves**2))
        indices = np.empty(nodes.shape[1], np.intp)
        for tree, leaf_ids in enumerate(nodes):
            indices[:], offsets = (
                leaf_ids,
                leaf_ids.astype(np.min_scalar_type(num_leaves**2)) * num_leaves,
            )
            sums[tree], sums[num_trees + tree] = (
                np.bincount(indices, summand, num_leaves) for summand in summands
            )
            for later_leaf_ids, overlap in zip(nodes[tree + 1 :], overlaps):
                indices[:] = offsets + later_leaf_ids
                overlap[:] = np.bincount(indices, summands[1], num_leaves**2)
        return sums

    def with_leaves(self, leaf_sums: np.ndarray) -> Trees:
        """Compute leaf values in tree order, subtracting each tree's predictions from later trees' residuals."""
        num_trees = len(self.features)
        num_leaves = leaf_sums.shape[1]
        residual_sums = leaf_sums[:num_trees].copy()
        weights = leaf_sums[num_trees : 2 * num_trees]
        overlaps = iter(leaf_sums[2 * num_trees :].reshape(-1, num_leaves, num_leaves))
        leaves = np.empty((num_trees, num_leaves))
        for tree in range(num_trees):
            newton_step = self._shrunk(residual_sums[tree]) / self._damped(
                weights[tree]
            )
            leaves[tree] = self.settings.learning_rate * newton_step
            for later_tree in range(tree + 1, num_trees):
                residual_sums[later_tree] -= (
                    leaves[tree, :, None] * next(overlaps)
                ).sum(axis=0)
        return Trees(self.features, self.cuts, leaves)

    def _sums_at_once(self, block: Block, multipliers: np.ndarray) -> np.ndarray:
        nodes = self._nodes(block)
        max_bins = self.settings.max_bins
        in_lighter_child = (nodes & 1) == np.take_along_axis(
            self.lighter, nodes >> 1, 1
        )
        trees, rows = np.nonzero(
            in_lighter_child & self._is_drawn(block.draw, multipliers[:, None])
        )
        sums = np.zeros((*self.lighter.shape, len(block.bins), max_bins), complex)
        offsets = (trees * self.lighter.shape[1] + (nodes[trees, rows] >> 1)) * sums[
            0, 0
        ].size
        summands = _pack_summands(block).take(rows)
        for feature, bins in enumerate(block.bins):
            np.add.at(
                sums.reshape(-1)[feature * max_bins :],
                offsets + bins.take(rows),
                summands,
            )
        return sums

    def _sums_by_node(self, block: Block, multipliers: np.ndarray) -> np.ndarray:
        """Build histograms per node. When cheaper, compute shared nodes once and subtract out-of-bag rows."""
        find_rows = self._finder(block)
        build_histogram = _make_histogram_builder(block, self.settings.max_bins)
        sums = np.zeros(
            (*self.lighter.shape, len(block.bins), self.settings.max_bins), complex
        )
        for equivalent_nodes in self._twin_children():
            rows = find_rows(*equivalent_nodes[0])
            use_subtraction = (
                len(equivalent_nodes) * (2 * self.settings.row_sampling - 1) > 1
            )
            row_hashes = block.draw.take(rows)
            total_sums = build_histogram(rows) if use_subtraction else None
            for tree, child in equivalent_nodes:
                subset_sums = build_histogram(
                    rows.compress(
                        self._is_drawn(row_hashes, multipliers[tree]) != use_subtraction
                    )
                )
                sums[tree, child >> 1] = (
                    total_sums - subset_sums if use_subtraction else subset_sums
                )
        return sums

    def _finder(self, block: Block) -> Callable[[int, int], np.ndarray]:
        """Return a function that finds the indices of the rows reaching a given leaf of a tree."""
        split_masks, mask_ids = _compute_split_masks(
            block.bins, self.features, self.cuts
        )
        root_mask = np.packbits(np.ones(len(block.draw), bool))

        def find_rows(tree: int, child: int) -> np.ndarray:
            node = self.features.shape[1] + child
            row_mask = root_mask.copy()
            while node:
                node, is_right = divmod(node - 1, 2)
                split_mask = split_masks[mask_ids[tree, node]]
                row_mask &= split_mask if is_right else ~split_mask
            return _set_bit_indices(row_mask)

        return find_rows

    def _twin_children(self) -> Iterable[list[tuple[int, int]]]:
        """Group the (tree, child) indices of the lighter children by the split conditions on their paths."""
        nodes_by_path = defaultdict(list)
        for tree, lighter in enumerate(self.lighter.tolist()):
            paths = [frozenset()]
            for node, split in enumerate(
                zip(self.features[tree].tolist(), self.cuts[tree].tolist())
            ):
                paths += [paths[node] | {(split, side)} for side in (0, 1)]
            for child in (2 * parent + side for parent, side in enumerate(lighter)):
                nodes_by_path[paths[self.features.shape[1] + child]].append(
                    (tree, child)
                )
        return nodes_by_path.values()

    def _is_drawn(self, row_hashes: np.ndarray, multiplier: np.ndarray) -> np.ndarray:
        return (
            row_hashes * multiplier
            < math.ceil(self.settings.row_sampling * 2**32) << 32
        )

    def _nodes(self, block: Block) -> np.ndarray:
        return np.array(list(_descend(block.bins, self.features, self.cuts)))

    def _shrunk(self, pull: np.ndarray) -> np.ndarray:
        return pull - pull.clip(-self.settings.l1_penalty, self.settings.l1_penalty)

    def _damped(self, weight: np.ndarray) -> np.ndarray:
        return weight + max(self.settings.l2_penalty, 1e-12)

    def _gain(self, pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return self._shrunk(pull) ** 2 / self._damped(weight)


@lru_cache(maxsize=64)
def _draw_subsamples(
    settings: ModelSettings, first: int, count: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tree's hash multiplier for row sampling and its mask of excluded features."""
    multipliers = np.empty(count, np.uint64)
    excluded = np.ones((count, width), bool)
    for tree in range(count):
        rng = np.random.default_rng([settings.seed % 2**64, first + tree])
        multipliers[tree] = rng.integers(2**64, dtype=np.uint64) | 1
        excluded[
            tree,
            rng.permutation(width)[: max(1, round(settings.column_sampling * width))],
        ] = False
    return multipliers, excluded


def _pack_summands(block: Block) -> np.ndarray:
    """Pack each weighted residual and weight into a complex number so one addition accumulates both."""
    return np.column_stack(block.summands()).view(complex)[:, 0]


def _make_histogram_builder(
    block: Block, max_bins: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes packed sums by feature and bin for the given row indices.

    Large inputs use a joint histogram for every two features, whose marginals give the per-feature sums.
    """
    num_features = len(block.bins)
    summands = _pack_summands(block)
    row_bins = np.zeros((len(summands), num_features + num_features % 2), np.uint8)
    for start in range(0, len(row_bins), _ROWS_IN_CACHE):
        for feature, bins in enumerate(block.bins[:, start : start + _ROWS_IN_CACHE]):
            row_bins[start : start + _ROWS_IN_CACHE, feature] = bins
    offsets = np.tile(np.arange(row_bins.shape[1]) * max_bins, _FEW_ROWS)

    def build_histogram(rows: np.ndarray) -> np.ndarray:
        if len(rows) < max_bins**2:
            sums = np.zeros(row_bins.shape[1] * max_bins, complex)
            for start in range(0, len(rows), _FEW_ROWS):
                chunk = rows[start : start + _FEW_ROWS]
                bin_ids = row_bins.take(chunk, axis=0).ravel()
                np.add.at(
                    sums,
                    offsets[: len(bin_ids)] + bin_ids,
                    summands.take(chunk).repeat(row_bins.shape[1]),
                )
            return sums.reshape(-1, max_bins)[:num_features]
        joint_histograms = np.zeros((row_bins.shape[1] // 2, max_bins**2), complex)
        for start in range(0, len(rows), _ROWS_IN_CACHE):
            chunk = rows[start : start + _ROWS_IN_CACHE]
            chunk_summands = summands.take(chunk)
            bin_pairs = row_bins.take(chunk, axis=0).view("<u2")
            bin_pairs -= (bin_pairs >> 8) * (256 - max_bins)
            for histogram, bin_ids in zip(
                joint_histograms, bin_pairs.T.astype(np.intp, order="C")
            ):
                np.add.at(histogram, bin_ids, chunk_summands)
        joint_histograms = joint_histograms.reshape(-1, max_bins, max_bins)
        return np.hstack(
            [joint_histograms.sum(axis=1), joint_histograms.sum(axis=2)]
        ).reshape(-1, max_bins)[:num_features]

    return build_histogram


def _set_bit_indices(packed: np.ndarray) -> np.ndarray:
    """Return the indices of set bits. For sparse masks, only nonzero bytes are unpacked."""
    if 3 * np.count_nonzero(packed) > len(packed):
        return np.unpackbits(packed).view(bool).nonzero()[0]
    byte_indices = (packed != 0).nonzero()[0]
    bit_indices = np.unpackbits(packed.take(byte_indices)).view(bool).nonzero()[0]
    return byte_indices.take(bit_indices >> 3) << 3 | bit_indices & 7


def _share_routes(nodes: np.ndarray) -> bool:
    """Check whether the first rows have enough duplicate routes to make pre-aggregating by route faster."""
    unique_routes, route_ids = _routes(nodes[:, :_ROWS_IN_CACHE])
    return unique_routes.shape[1] < 0.9 * len(route_ids)


def _routes(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct leaf combinations (routes), shaped (trees, routes), and each row's route index."""
    nodes_by_row = np.ascontiguousarray(nodes.T)
    binary_type = pa.binary(nodes_by_row.itemsize * len(nodes))
    encoded = pa.Array.from_buffers(
        binary_type, len(nodes_by_row), [None, pa.py_buffer(nodes_by_row)]
    ).dictionary_encode()
    route_ids = encoded.indices.to_numpy()
    representative_rows = np.empty(len(encoded.dictionary), np.intp)
    representative_rows[route_ids] = np.arange(len(route_ids))
    return nodes.take(representative_rows, axis=1), route_ids


def _compute_split_masks(
    values: np.ndarray, features: np.ndarray, cuts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bitmask of the rows that go right for each distinct split, and each node's mask index."""
    thresholds, ranks = np.unique(cuts, return_inverse=True)
    splits, mask_ids = np.unique(
        ranks.reshape(cuts.shape) * len(values) + features, return_inverse=True
    )
    split_masks = np.empty((len(splits), math.ceil(values.shape[1] / 8)), np.uint8)
    for mask, feature, threshold in zip(
        split_masks, splits % len(values), thresholds[splits // len(values)].tolist()
    ):
        mask[:] = np.packbits(values[feature] > threshold)
    return split_masks, mask_ids.reshape(cuts.shape)


def _descend(
    values: np.ndarray, features: np.ndarray, cuts: np.ndarray
) -> Iterator[np.ndarray]:
    """Traverse each tree and yield the leaf index of every row, with leaves numbered left to right."""
    num_rows = values.shape[1]
    num_splits = features.shape[1]
    split_masks, mask_ids = _compute_split_masks(
        values, *(array[:, : 2**_LEVELS_BY_BITS - 1] for array in (features, cuts))
    )
    batch_size = max(1, _MAX_VISITS_AT_ONCE // max(1, num_rows))
    # At each level, left children reuse their parents' buffer slots and right children are stored after them.
    node_orders = [np.zeros(1, np.intp)]
    for _ in range(min(num_splits.bit_length(), _LEVELS_BY_BITS)):
        node_orders.append(
            np.concatenate([2 * node_orders[-1] + 1, 2 * node_orders[-1] + 2])
        )
    buffer = np.empty(
        (len(node_orders[-1]), min(batch_size, len(features)), split_masks.shape[1]),
        np.uint8,
    )
    for start in range(0, len(features), batch_size):
        trees = np.arange(start, min(start + batch_size, len(features)))[:, None]
        nodes = np.zeros((len(trees), num_rows), np.min_scalar_type(num_splits))
        row_masks = buffer[:, : len(trees)]
        row_masks[0] = 255
        for level in range(num_splits.bit_length()):
            if level < _LEVELS_BY_BITS:
                left = row_masks[: 1 << level]
                right = row_masks[1 << level : 2 << level]
                split_masks.take(
                    mask_ids[trees, node_orders[level]].T,
                    axis=0,
                    out=right,
                    mode="clip",
                )
                right &= left
                goes_right = np.unpackbits(
                    np.bitwise_or.reduce(right), axis=1, count=num_rows
                )
                if level + 1 < num_splits.bit_length():
                    left ^= right
            else:
                node_index = trees, nodes + (2**level - 1)
                goes_right = (
                    values[features[node_index], np.arange(num_rows)] > cuts[node_index]
                )
            nodes += nodes
            nodes += goes_right
        yield from nodes
