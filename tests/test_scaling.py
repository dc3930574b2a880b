"""Tests for query plan properties that only matter on large or skewed data."""

import re
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from podiumcast.execution import materialize, new_output_path, shared_folder
from podiumcast.model.features import Lookups
from podiumcast.operators import profiling, relational
from podiumcast.operators.form import panel_form
from podiumcast.operators.panel import build_weighted_panel
from podiumcast.operators.relational import (
    skew_aware_join,
    add_row_numbers,
    many_to_many_join,
    aggregate_by,
)
from podiumcast.plans import baselines, feeds, model_inputs, quality
from podiumcast.schemas import FEATURES, LABELS
from podiumcast.sources.tables import conform_to_schema
from tests.comparison import assert_same_rows

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SINGLE_CAR_EXPRS = ["1L AS series_id", "2026 AS season", "'7' AS driver_number"]


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_query_plan(df, capsys, mode="simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, capsys):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.shuffle.partitions": "64",
    }
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS car", "xxhash64(id) AS value"
    )
    with configured(spark, NO_BROADCASTS | skew_settings):
        joined_df = skew_aware_join(
            df, aggregate_by(df, ["car"], least="min(value)"), ["car"]
        )
        counts_df = aggregate_by(joined_df, ["car"], above="count_if(value > least)")
        assert dict(counts_df.collect())[-1] == 29_999
        assert "skew=true" in get_query_plan(counts_df, capsys)


def test_statistics_avoid_join_explosion_on_duplicate_keys(spark):
    duplicates_df = spark.range(200_000).selectExpr(
        *SINGLE_CAR_EXPRS, "id % 2 AS round_number", "'T' AS team_name", "2D AS points"
    )
    store = conform_to_schema(duplicates_df, FEATURES), conform_to_schema(
        duplicates_df, LABELS
    )
    panel_df = build_weighted_panel(*store, "points")
    assert_same_rows(
        profiling.rank_value_counts(panel_df, ["season"], "team_name"),
        [(2026, "T", 2 * 10**10, 1)],
    )
    assert_same_rows(
        panel_form(*store).select("races_so_far", "points_so_far"),
        [(0, 0.0), (10**10, 2e10)],
    )


def with_scan_counter(df):
    """Return an instrumented copy of the DataFrame and a function that reports how many times it was scanned."""
    row_count = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count


def test_training_matrix_scans_history_at_most_four_times(spark, sample):
    history_df, get_scan_count = with_scan_counter(
        model_inputs.stored_history(spark, sample)
    )
    assert Lookups.fit(history_df).apply(history_df).collect() and get_scan_count() <= 4


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(5000).selectExpr("id % 2 AS half", "id")
    with configured(spark, NO_COALESCING):
        numbered_df = add_row_numbers(df.repartition(7), "half", "id", "number")
        assert_same_rows(numbered_df, [(n % 2, n, n // 2) for n in range(5000)])


@pytest.mark.parametrize(
    "report",
    [
        feeds.form_from_feeds,
        feeds.telemetry_quality_report,
        model_inputs.training_matrix,
        model_inputs.inference_matrix,
        quality.correlation_matrix,
        baselines.baseline_regression_metrics,
    ],
)
def test_reports_avoid_cross_joins_and_python_udfs(spark, sample, capsys, report):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas",
        get_query_plan(report(spark, sample), capsys),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, capsys):
    plan = get_query_plan(
        model_inputs.form_snapshot(spark, sample), capsys, "formatted"
    )
    assert "EqualTo(season,2026)" in plan
    assert "finish_status" not in plan


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert shared_dir in new_output_path(spark, "job")
    assert new_output_path(spark, "job") != new_output_path(spark, "job")
    assert materialize(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("large", [False, True])
def test_many_to_many_join_returns_all_pairs_and_splits_hot_key_across_tasks(
    spark, monkeypatch, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(relational, "TILE_ROWS", 20)
    left_df = spark.range(150).selectExpr("greatest(id, 119) AS key", "id % 2 AS a")
    right_df = spark.range(140).selectExpr("greatest(id, 119) AS key", "id AS b")
    joined_df = materialize(
        many_to_many_join(left_df, right_df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert sorted(joined_df.drop("task").collect()) == sorted(
        left_df.join(right_df, "key").collect()
    )
    assert (
        max(row["count"] for row in joined_df.groupBy("task").count().collect())
        < joined_df.count() / 3
    )
