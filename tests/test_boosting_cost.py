"""Tests that boosting optimizations save compute and memory without changing results. All data is synthetic."""

import tracemalloc
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from podiumcast.model import boosting, trees
from podiumcast.model.settings import FULL
from tests.test_growth import make_random_block


@pytest.mark.parametrize("max_bins", [2, 32, 100, 256])
def test_histograms_avoid_full_tree_traversal(monkeypatch, max_bins):
    block = make_random_block(70_001)
    block = block._replace(
        bins=(block.bins.astype(int) * (max_bins - 1) // 31).astype(np.uint8)
    )
    tree_batch = next(trees.Saplings.batches(replace(FULL, trees=3, max_bins=max_bins)))
    while not tree_batch.has_all_levels:
        with monkeypatch.context() as patch:
            patch.setattr(trees, "_MAX_VISITS_AT_ONCE", 10**9)
            expected = tree_batch.histograms(block)
        with monkeypatch.context() as patch:
            patch.delattr(trees, "_descend")
            assert np.array_equal(tree_batch.histograms(block), expected)
        tree_batch = tree_batch.with_level(expected)


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def grow_trees_on_block(block: trees.Block) -> trees.Saplings:
    tree_batch = next(trees.Saplings.batches(FULL))
    while not tree_batch.has_all_levels:
        tree_batch = tree_batch.with_level(tree_batch.histograms(block))
    return tree_batch


def test_skips_grouping_when_rows_have_distinct_decision_paths(monkeypatch):
    block = make_random_block(20_000)
    row_counts = []
    original_routes = trees._routes
    features, thresholds = np.random.default_rng(1).integers(
        0, 15, (2, FULL.trees_at_once, 63)
    )
    tree_batch = next(trees.Saplings.batches(FULL))._replace(
        features=features, cuts=thresholds + 8
    )
    monkeypatch.setattr(
        trees,
        "_routes",
        lambda nodes: row_counts.append(nodes.shape[1]) or original_routes(nodes),
    )
    tree_batch.leaf_sums(block)
    assert max(row_counts) < 10_000


@pytest.mark.parametrize("by_way", [False, True])
def test_leaf_overlaps_are_exact_and_accumulated_in_one_array(monkeypatch, by_way):
    monkeypatch.setattr(trees, "_share_routes", lambda nodes: by_way)
    block = make_random_block(3_001)
    tree_batch = grow_trees_on_block(block)
    # Warm up before measuring memory, since the first call also loads parts of Arrow.
    tree_batch.leaf_sums(block)
    sums, peak_bytes = measure_peak_memory(lambda: tree_batch.leaf_sums(block))
    pairs = combinations(tree_batch._nodes(block).astype(int), 2)
    weights = block.summands()[1]
    expected = [
        np.bincount(leaves_a * 64 + leaves_b, weights, 64 * 64)
        for leaves_a, leaves_b in pairs
    ]
    assert np.array_equal(
        sums[2 * FULL.trees_at_once :].ravel(), np.concatenate(expected)
    )
    assert peak_bytes < 1.5 * sums.nbytes


def test_traversal_uses_about_one_bit_per_row_per_leaf():
    n_rows, shape = 200_000, (2, 63)
    bins = make_random_block(n_rows).bins
    features = np.zeros(shape, int)
    thresholds = np.full(shape, 15)
    leaves, peak_bytes = measure_peak_memory(
        lambda: list(trees._descend(bins, features, thresholds))
    )
    assert np.array_equal(leaves, [(bins[0] > 15) * 63] * 2)
    assert peak_bytes < 13 * n_rows


def test_tree_predictions_are_accumulated_in_place():
    block = make_random_block(200_001)
    rng = np.random.default_rng(1)
    shape = (9, 3)
    model = trees.Trees(*rng.integers(0, 15, (2, *shape)), rng.normal(size=(9, 4)))
    updated_block, peak_bytes = measure_peak_memory(lambda: model.taken_from(block))
    assert np.array_equal(
        updated_block.residual, block.residual - sum(model.steps(block.bins))
    )
    assert peak_bytes < 2.5 * block.residual.nbytes


@pytest.mark.parametrize("blocks", [4, 40])
def test_partial_aggregation_holds_two_arrays_regardless_of_block_count(blocks):
    partials = (boosting._Sums(np.ones(100_000)) for _ in range(blocks))
    total, peak_bytes = measure_peak_memory(
        lambda: next(boosting._sum_partials(partials)).table
    )
    assert (
        np.array_equal(total, np.full(100_000, blocks))
        and peak_bytes < 2.5 * total.nbytes
    )
