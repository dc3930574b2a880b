"""Season form: a driver's race count, points, mean position, win rate and podium rate.

Form is derived from additive aggregates, which can be rolled up to any grain. Pre-aggregating results
to one row per round keeps the season's window partition small, however many rows a driver has.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podiumcast.operators.panel import (
    ensure_copies_column,
    max_pairs_per_key,
    build_panel,
)
from podiumcast.operators.relational import skew_aware_join, aggregate_by
from podiumcast.schemas import DRIVER_KEYS, ENTRY_KEYS, FORM
from podiumcast.settings import PODIUM_PLACES

MAX_ROWS_PER_WINDOW = 100_000

_DRIVER_SEASON = (*DRIVER_KEYS, "season")

# SQL expressions for a result row's contribution to each additive aggregate.
_TALLY = {
    "starts": "copies",
    "finishes": "if(finish_position IS NULL, 0, copies)",
    "wins": "if(finish_position = 1, copies, 0)",
    "podiums": f"if(finish_position <= {PODIUM_PLACES}, copies, 0)",
    "position_sum": "finish_position * copies",
    "points_sum": "points * copies",
}


def aggregate_results(results: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Compute the per-key totals used to derive form. ``points_sum`` is null if no row has points."""
    return aggregate_by(
        ensure_copies_column(results),
        keys,
        **{name: f"sum({expr})" for name, expr in _TALLY.items()},
    )


def current_form(results: DataFrame) -> DataFrame:
    """Compute each driver's form over all ``results``. A null position counts as a start with no win or podium."""
    return _derive_form_metrics(aggregate_results(results, DRIVER_KEYS), DRIVER_KEYS)


def form_from_totals(totals: DataFrame) -> DataFrame:
    """Compute the same metrics as ``current_form`` from pre-aggregated results."""
    return _derive_form_metrics(
        aggregate_by(totals, DRIVER_KEYS, **{name: f"sum({name})" for name in _TALLY}),
        DRIVER_KEYS,
    )


def form_before_race(
    results: DataFrame, keep: Sequence[str] = (), count_current_start: bool = True
) -> DataFrame:
    """Return one row per entry with the driver's form over the season's earlier rounds.

    Rate denominators include the upcoming race, which shrinks the rates early in a season;
    ``count_current_start=False`` gives unadjusted rates. After a round with null points, the points
    total is reported as 0 and resumes after the next round with known points. Other undefined values
    are null. ``keep`` lists extra columns to retain, which must be constant within an entry.
    """
    return _compute_prior_form(
        aggregate_results(results, [*ENTRY_KEYS, *keep]), int(count_current_start)
    )


def panel_form(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute ``form_before_race`` for the panel without expanding the many-to-many join.

    Each label row is weighted by the number of feature rows for its entry.
    """
    entries = aggregate_results(labels, ENTRY_KEYS).join(
        aggregate_by(features, ENTRY_KEYS, partners="count(*)"), list(ENTRY_KEYS)
    )
    return _compute_prior_form(
        entries.selectExpr(
            *ENTRY_KEYS, *(f"{name} * partners AS {name}" for name in _TALLY)
        )
    )


def fill_cold_start(df: DataFrame) -> DataFrame:
    """Fill null form metrics with 0, the model's encoding for a driver with no results."""
    return df.fillna(0, list(FORM))


def panel_with_form(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the panel with pre-race form on every row.

    If every driver-season partition is small enough, use a single window over the joined rows, which
    takes less than half the time. Otherwise, compute form per entry and join it back.
    """
    if max_pairs_per_key(features, labels, _DRIVER_SEASON) > MAX_ROWS_PER_WINDOW:
        return fill_cold_start(
            build_panel(
                features,
                skew_aware_join(labels, panel_form(features, labels), ENTRY_KEYS),
            )
        )
    contribution_exprs = (f"{expr} AS {name}" for name, expr in _TALLY.items())
    panel = (
        ensure_copies_column(build_panel(features, labels))
        .selectExpr("*", *contribution_exprs)
        .drop("copies")
    )
    return fill_cold_start(_compute_prior_form(panel))


def with_form_before_race(df: DataFrame, results: DataFrame) -> DataFrame:
    """Add the driver's pre-race form to each row.

    The race itself need not be in ``results``, so rows can be prepared for upcoming races.
    """
    outcomes = ensure_copies_column(results).select(
        *ENTRY_KEYS, "finish_position", "points", "copies"
    )
    history = outcomes.unionByName(
        df.selectExpr(*ENTRY_KEYS, "0L AS copies"), allowMissingColumns=True
    )
    return fill_cold_start(skew_aware_join(df, form_before_race(history), ENTRY_KEYS))


def with_current_form(df: DataFrame, results: DataFrame) -> DataFrame:
    """Add the driver's form over all ``results`` to each row."""
    return fill_cold_start(skew_aware_join(df, current_form(results), DRIVER_KEYS))


def _compute_prior_form(totals: DataFrame, extra_starts: int = 1) -> DataFrame:
    """Replace each row's totals with the driver's form over the earlier rounds of that season."""
    prior_rounds_window = (
        Window.partitionBy(*_DRIVER_SEASON)
        .orderBy(F.asc_nulls_last("round_number"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {name: F.sum(name).over(prior_rounds_window) for name in _TALLY}
    last_started_round, last_points_round = (
        F.expr(f"max(if({condition}, round_number, NULL))").over(prior_rounds_window)
        for condition in ("starts > 0", "points_sum IS NOT NULL")
    )
    running_totals["points_sum"] = F.when(
        last_started_round == last_points_round, running_totals["points_sum"]
    )
    return _derive_form_metrics(
        totals.withColumns(running_totals), totals.drop(*_TALLY).columns, extra_starts
    )


def _derive_form_metrics(
    totals: DataFrame, keep: Iterable[str], extra_starts: int = 0
) -> DataFrame:
    return totals.selectExpr(
        *keep,
        "coalesce(starts, 0) AS races_so_far",
        "coalesce(points_sum, 0) AS points_so_far",
        "try_divide(position_sum, finishes) AS avg_position_so_far",
        f"try_divide(wins, starts + {extra_starts}) AS win_rate_so_far",
        f"try_divide(podiums, starts + {extra_starts}) AS podium_rate_so_far",
    )
