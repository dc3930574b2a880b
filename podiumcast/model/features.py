"""Feature preparation shared by training, evaluation and forecasting."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumcast.execution import (
    Materializer,
    run_concurrently,
    materialize,
    stage_as_parquet,
)
from podiumcast.operators.encoding import (
    TargetEncodings,
    apply_encodings,
    fit_encodings,
)
from podiumcast.operators.form import (
    panel_with_form,
    with_current_form,
    with_form_before_race,
)
from podiumcast.operators.imputation import (
    GridHistory,
    fill_grid,
    fill_qualifying,
    fit_grid_history,
    without_grid,
)
from podiumcast.operators.upcoming import filter_seasons
from podiumcast.schemas import ENTRY_KEYS, EVENT_KEYS, FORM, QUALIFYING

MODEL_FEATURES = (
    "event_enc",
    "team_enc",
    *QUALIFYING,
    "grid_position",
    "grid_missing",
    *FORM,
)

# Replaces missing feature values. It is lower than any real value, so a tree split can isolate it.
_MISSING_SENTINEL = "-1e9"


class Lookups(NamedTuple):
    """Grid imputation and target encoding tables fitted on the training data."""

    grids: GridHistory
    encodings: TargetEncodings

    @classmethod
    def fit(
        cls,
        panel: DataFrame,
        scope: Sequence[str] = (),
        keep: Materializer = materialize,
    ) -> "Lookups":
        """Fit the lookups on ``panel``. The overall mean and median are computed per ``scope``."""
        jobs = [
            partial(fit_fn, panel, scope, keep=keep)
            for fit_fn in (fit_grid_history, fit_encodings)
        ]
        return cls(*run_concurrently(panel.sparkSession, jobs))

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> "Lookups":
        return cls(
            GridHistory(*(tables[f"grids_{name}"] for name in GridHistory._fields)),
            TargetEncodings(
                *(tables[f"encodings_{name}"] for name in TargetEncodings._fields)
            ),
        )

    def tables(self) -> dict[str, DataFrame]:
        return {
            f"{group}_{name}": table
            for group, tables in self._asdict().items()
            for name, table in tables._asdict().items()
        }

    def materialized(self, keep: Materializer = materialize) -> "Lookups":
        """Return a copy with every lookup table materialized for reuse."""
        tables = self.tables()
        spark = self.grids.driver.sparkSession
        materialized_tables = run_concurrently(
            spark, [partial(keep, table) for table in tables.values()]
        )
        return Lookups.from_tables(dict(zip(tables, materialized_tables)))

    def apply(self, df: DataFrame, unseen: DataFrame | None = None) -> DataFrame:
        """Impute grid positions and apply target encodings. ``unseen`` is passed to ``apply_encodings``."""
        return apply_encodings(fill_grid(df, self.grids), self.encodings, unseen)


def build_race_history(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the panel with form features and stage the columns the model needs as Parquet.

    Form uses only earlier races, so the result can be split into training and test sets at any race.
    """
    return _stage_history(panel_with_form(features, labels))


def build_history_from_pairs(pairs: DataFrame) -> DataFrame:
    """Build the same history as ``build_race_history`` from already joined features and labels."""
    return _stage_history(with_form_before_race(pairs, pairs))


def _stage_history(df: DataFrame) -> DataFrame:
    columns = [
        *ENTRY_KEYS,
        *QUALIFYING,
        *FORM,
        "event_name",
        "team_name",
        "grid_position",
        "finish_position",
    ]
    return stage_as_parquet(df.select(*columns))


def filter_finished(df: DataFrame) -> DataFrame:
    """Return the rows that have a finishing position, for training or evaluation."""
    return df.filter("finish_position IS NOT NULL")


def prepare_post_qualifying_features(
    features: DataFrame, results: DataFrame
) -> DataFrame:
    """Add form from earlier ``results`` to new feature rows and mark the grid position as missing."""
    return without_grid(with_form_before_race(features, results))


def prepare_pre_weekend_features(
    entries: DataFrame, features: DataFrame, labels: DataFrame, season: int
) -> DataFrame:
    """Prepare last season's entries: add current form, impute qualifying and mark the grid position as missing."""
    entries_with_form = materialize(
        with_current_form(entries, filter_seasons(labels, season))
    )
    return without_grid(fill_qualifying(entries_with_form, features, EVENT_KEYS))


def feature_array() -> Column:
    """Assemble a row's ``MODEL_FEATURES`` into an array of finite doubles."""
    values = [
        f"if(abs(double({name})) < double('inf'), {name}, {_MISSING_SENTINEL})"
        for name in MODEL_FEATURES
    ]
    return F.expr(f"array({', '.join(values)})")
