"""Tests for training one model per series (championship)."""

from dataclasses import replace

import pytest
from podiumcast.model.bundle import BundleError
from podiumcast.model.per_series import SeriesModels
from podiumcast.model.settings import PER_SERIES
from podiumcast.plans.model_inputs import stored_history
from podiumcast.schemas import ENTRY_KEYS
from tests.building import records
from tests.comparison import assert_same_rows


def test_series_models_are_independent_of_block_size_and_load_individually(
    spark, sample, output_dir
):
    history_df = stored_history(spark, sample)
    row_counts = dict(
        history_df.where("finish_position IS NOT NULL")
        .groupBy("series_id")
        .count()
        .collect()
    )
    settings = replace(PER_SERIES, trees=5, max_depth=2, trees_at_once=3)
    models = SeriesModels.fit(history_df, settings, rows_per_block=100)
    assert min(row_counts.values()) > 100
    assert sorted(models.forests.collect()) == sorted(
        SeriesModels.fit(history_df, settings).forests.collect()
    )
    models.save(spark, output_dir)

    columns = [
        *ENTRY_KEYS,
        "finish_position",
        "baseline_position",
        "predicted_position",
    ]
    scored_pdf = models.predict(history_df).select(columns).dropna().toPandas()
    for series_id, series_pdf in scored_pdf.groupby("series_id"):
        assert len(series_pdf) == row_counts[series_id]
        mae = (
            series_pdf[columns[-2:]]
            .sub(series_pdf.finish_position, axis=0)
            .abs()
            .mean()
        )
        assert mae.predicted_position < mae.baseline_position
        loaded_model = SeriesModels.load(spark, output_dir, series_id)
        assert_same_rows(
            loaded_model.predict(history_df, rows_per_block=2).select(columns).dropna(),
            series_pdf.values,
        )
    with pytest.raises(BundleError, match="no model of series 99"):
        SeriesModels.load(spark, output_dir, 99)
