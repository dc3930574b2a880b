"""Tests for model training, saved bundles, and jobs that use a saved model."""

import shutil
from dataclasses import replace

import numpy as np
import pytest

from podiumcast.jobs import from_scratch
from podiumcast.model.settings import COMPACT
from tests.building import records
from tests.comparison import assert_same_rows, run_sql

TINY_CONFIG = replace(COMPACT, trees=6, max_depth=3, learning_rate=0.4)


@pytest.fixture(scope="module")
def recent_positions(larger_sample):
    query = "SELECT * FROM stored_labels WHERE season >= 2025"
    labels_pdf = run_sql(query, larger_sample).to_pandas()
    return labels_pdf.groupby(
        ["series_id", "driver_number"], as_index=False
    ).finish_position.mean()


def test_evaluation_without_races_returns_one_row_of_null_metrics(spark, sample):
    metrics_df = from_scratch.evaluation_headlines(
        spark, sample, seasons=[1999], settings=TINY_CONFIG
    )
    assert_same_rows(metrics_df, [(0, 0, *[None] * 6)])
