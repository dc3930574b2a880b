"""Tests that job runtime, disk usage and memory scale with input size. All test data is synthetic."""

import tracemalloc
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import RDD

from podiumcast import execution
from podiumcast.jobs import experiments
from podiumcast.model import boosting, per_series, trees
from podiumcast.model.features import Lookups
from podiumcast.model.settings import FULL, PER_SERIES
from podiumcast.operators import encoding
from podiumcast.operators.relational import aggregate_by
from podiumcast.schemas import ENTRY_KEYS, LABELS
from podiumcast.sources.store import CsvStore
from tests.building import PANEL, list_data_files, make_df, append_input_file, records
from tests.comparison import assert_same_rows
from tests.test_scaling import SINGLE_CAR_EXPRS, configured, get_query_plan

STUMPS = replace(FULL, trees=10, max_depth=1)
BINNING = boosting.Binning(0.0, np.tile(np.append(np.arange(31.0), np.inf), (15, 1)))


def make_random_block(num_rows: int) -> trees.Block:
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 32, (15, num_rows), np.uint8)
    residual = (bins[0] > 10) * 6 + bins[3] / 8 - 6 + rng.normal(size=num_rows)
    sampling_hashes = rng.integers(0, 2**64, num_rows, np.uint64)
    return trees.Block(
        bins, residual, rng.choice([0.1, 0.5, 2.0], num_rows), sampling_hashes
    )


def make_training_examples(spark, num_rows: int):
    return spark.range(num_rows).selectExpr(
        "array_repeat(double(id % 31), 15) AS inputs",
        "double(id % 7) AS label",
        "1D AS weight",
        "id AS draw",
    )


def write_store_tables(data_dir: str) -> None:
    results = (2025, "1", 1.0), (2025, "2", 2.0), (2026, "1", 1.0)
    rows = records("season driver_number finish_position", *results)
    for table_name in (
        "stored_features",
        "stored_labels",
        "stored_schedule",
        "race_results",
    ):
        append_input_file(data_dir, table_name, rows)


def make_single_car_telemetry(spark, num_rows: int):
    ts_expr = "timestamp_seconds(id)"
    samples_df = spark.range(num_rows).selectExpr(
        *SINGLE_CAR_EXPRS,
        "1 AS round_number",
        f"{ts_expr} AS sampled_at",
        f"{ts_expr} AS received_at",
        "1D AS speed",
    )
    samples_df = execution.materialize(samples_df)
    return samples_df, aggregate_by(
        samples_df, ENTRY_KEYS, span_start="min(sampled_at)", span_end="max(sampled_at)"
    )


def test_task_written_season_files_match_spark_writer_output(spark, output_dir):
    texts = ["", " a ", 'a,"b"', "a\r\nb", "É", None]
    df = make_df(
        spark,
        LABELS,
        [{"series_id": n, "event_name": text} for n, text in enumerate(texts)] * 3,
    )
    seasons = CsvStore(spark, output_dir).seasons("labels")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        seasons.write(df)
    initial_contents = {
        path.parent: path.read_bytes() for path in list_data_files(output_dir)
    }
    assert [len(list(folder.iterdir())) for folder in initial_contents] == [1] * len(
        texts
    )
    seasons.write(df)
    assert {
        path.parent: path.read_bytes() for path in list_data_files(output_dir)
    } == initial_contents


def test_interrupted_first_write_leaves_no_stale_rows(spark, output_dir, monkeypatch):
    seasons = CsvStore(spark, output_dir).seasons("labels")
    with monkeypatch.context() as patch:
        patch.setattr("podiumcast.sources.dataset.WRITTEN", "_STOPPED")
        seasons.write(make_df(spark, LABELS, [{"series_id": 1}, {"series_id": 2}]))
    seasons.write(make_df(spark, LABELS, [{"series_id": 2}, {"series_id": None}]))
    assert_same_rows(seasons.read().select("series_id"), [(2,), (None,)])


def test_walk_forward_retraining_keeps_no_intermediate_files_except_history(
    spark, tmp_path, data_dir, monkeypatch
):
    write_store_tables(data_dir)
    execution.shared_folder(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    shared_dir = tmp_path / "all"
    monkeypatch.setattr(execution, "shared_folder", lambda session: str(shared_dir))
    before = list_data_files(checkpoint_dir)
    output_dir = str(tmp_path / "output")
    assert (
        experiments.walk_forward_retraining(
            spark, data_dir, output_dir, settings=STUMPS
        ).count()
        == 1
    )
    assert (
        len(
            {
                path.parent
                for path in list_data_files(shared_dir)
                | (list_data_files(checkpoint_dir) - before)
            }
        )
        == 1
    )


@pytest.mark.parametrize("row_sampling", [0.3, 0.85, 1])
def test_shared_node_histograms_match_per_tree_histograms(monkeypatch, row_sampling):
    block = make_random_block(9_001)
    tree_batch = next(trees.Saplings.batches(replace(FULL, row_sampling=row_sampling)))
    for _ in range(4):
        assert len(tree_batch._twin_children()) < tree_batch.lighter.size
        shared_histograms = tree_batch.histograms(block)
        with monkeypatch.context() as patch:
            patch.setattr(trees, "_MAX_VISITS_AT_ONCE", 10**9)
            assert np.array_equal(shared_histograms, tree_batch.histograms(block))
        tree_batch = tree_batch.with_level(shared_histograms)


@pytest.mark.parametrize("depth", [1, 6, 9])
def test_leaf_indices_match_naive_tree_traversal(depth):
    rng = np.random.default_rng(0)
    shape = (3, 2**depth - 1)
    values = rng.normal(size=(4, 21))
    features = rng.integers(0, 4, shape)
    thresholds = rng.normal(size=shape)
    for tree, leaves in enumerate(trees._descend(values, features, thresholds)):
        for row, leaf in zip(values.T, leaves, strict=True):
            node = 0
            for _ in range(depth):
                node = (
                    2 * node + 1 + (row[features[tree, node]] > thresholds[tree, node])
                )
            assert leaf == node - shape[1]


def test_training_rows_are_split_into_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_ROWS_PER_BLOCK", 2_000)
    blocks = boosting._build_block_rdd(
        make_training_examples(spark, 9_000), BINNING, 2
    ).collect()
    assert max(len(block.draw) for block in blocks) <= 2_000
    assert sorted(trees.Block.joined(blocks).draw) == list(range(9_000))


def test_leaf_sums_peak_memory_is_under_four_bytes_per_row_and_tree():
    block = make_random_block(100_000)
    tree_batch = next(trees.Saplings.batches(FULL))
    tree_batch = tree_batch.with_level(tree_batch.histograms(block))
    tracemalloc.start()
    try:
        tree_batch.leaf_sums(block)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * 100_000 * FULL.trees_at_once


def test_large_aggregates_are_merged_into_one_partition_before_collect(
    spark, monkeypatch
):
    block_rdd = boosting._build_block_rdd(
        make_training_examples(spark, 800), BINNING, 5
    )
    merged_block = trees.Block.joined(block_rdd.collect())
    tree_batch = next(trees.Saplings.batches(FULL))
    while not tree_batch.has_all_levels:
        tree_batch = tree_batch.with_level(tree_batch.histograms(merged_block))
    partition_counts, collect = [], RDD.collect
    monkeypatch.setattr(boosting, "_TABLES_PER_MERGE", 3)
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: partition_counts.append(rdd.getNumPartitions()) or collect(rdd),
    )
    sums = boosting._aggregate_blocks(block_rdd, trees.Saplings.leaf_sums, tree_batch)
    assert np.array_equal(
        sums, tree_batch.leaf_sums(merged_block)
    ) and sums.size == tree_batch.table_size(15)
    assert partition_counts == [1]


def test_small_series_subtracts_each_tree_from_residuals_once(spark, monkeypatch):
    examples = make_training_examples(spark, 100).toArrow()
    calls = []
    subtract_trees = trees.Trees.taken_from
    initial_model = {"owner": 1, "baseline_position": 0.0, "edges": BINNING.edges}
    monkeypatch.setattr(
        trees.Trees,
        "taken_from",
        lambda *args: calls.append(1) or subtract_trees(*args),
    )
    monkeypatch.setattr(
        per_series,
        "_map_blocks",
        lambda table, owner, size, func, schema: func(table, owner),
    )
    forest = per_series._fit_in_tasks(
        examples, initial_model, PER_SERIES, 100
    ).to_pylist()[0]
    assert len(forest["leaves"]) == PER_SERIES.trees
    assert len(calls) < PER_SERIES.trees / PER_SERIES.trees_at_once


def test_learning_curve_prepares_training_data_once(spark, data_dir, monkeypatch):
    write_store_tables(data_dir)
    row_counts, apply = [], Lookups.apply
    monkeypatch.setattr(
        Lookups,
        "apply",
        lambda self, df: row_counts.append(df.count()) or apply(self, df),
    )
    assert (
        experiments.boosting_learning_curve(spark, data_dir, settings=STUMPS).count()
        == 10
    )
    assert row_counts == [2, 1]


def test_encoding_uses_one_join_unless_series_exceeds_cardinality_limit(
    spark, monkeypatch, capsys
):
    rows = (1, "A", "T", 1.0), (1, "T", None, 4.0), (1, None, "A", 9.0)
    rows += (2, "A", None, 2.0), (3, "A", "T", None)
    df = make_df(
        spark, PANEL, records("series_id event_name team_name finish_position", *rows)
    )
    encodings = encoding.fit_encodings(df)
    map_encoded_df = encoding.apply_encodings(df, encodings)
    monkeypatch.setattr(encoding, "MAX_NAMES_PER_MAP", 1)
    fallback_df = encoding.apply_encodings(df, encodings)
    assert [
        get_query_plan(encoded, capsys).count("LeftOuter")
        for encoded in (map_encoded_df, fallback_df)
    ] == [1, 2]
    assert_same_rows(map_encoded_df, fallback_df)
