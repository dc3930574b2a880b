"""Impute missing grid positions and qualifying values from the most specific history available."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumcast.execution import Materializer, materialize
from podiumcast.operators.panel import ensure_copies_column
from podiumcast.operators.relational import skew_aware_join, aggregate_by
from podiumcast.schemas import DRIVER_KEYS, QUALIFYING

_DRIVER_EVENT_KEYS = (*DRIVER_KEYS, "event_name")


class GridHistory(NamedTuple):
    """Lookup tables of historical grid positions, from most to least specific."""

    driver_event: DataFrame
    driver: DataFrame
    overall: DataFrame


def fit_grid_history(
    panel: DataFrame, scope: Sequence[str] = (), keep: Materializer = materialize
) -> GridHistory:
    """Compute the mean grid position per driver-event and per driver, and the exact median per ``scope``.

    A single scan sums grid positions per driver and event and counts each distinct position. All three
    lookup tables are derived from those two grouping sets.
    """
    non_null_df = (
        ensure_copies_column(panel)
        .filter("grid_position IS NOT NULL")
        .withColumn("place", F.col("grid_position"))
    )
    grouped = non_null_df.groupingSets(
        [list(_DRIVER_EVENT_KEYS), [*scope, "place"]], *_DRIVER_EVENT_KEYS, "place"
    )
    measures = ("sum(copies) AS grids", "sum(grid_position * copies) AS total")
    totals = keep(grouped.agg(*map(F.expr, measures)))
    event_totals = totals.filter("place IS NULL")
    position_counts = totals.filter("place IS NOT NULL")
    named_events = event_totals.filter("event_name IS NOT NULL")
    return GridHistory(
        driver_event=named_events.selectExpr(
            *_DRIVER_EVENT_KEYS, "grids", "total / grids AS driver_event_mean"
        ),
        driver=aggregate_by(
            event_totals, DRIVER_KEYS, driver_mean="sum(total) / sum(grids)"
        ),
        overall=aggregate_by(
            position_counts, scope, overall_median="percentile(place, 0.5, grids)"
        ),
    )


def with_fallback_grids(df: DataFrame, history: GridHistory) -> DataFrame:
    """Add ``driver_mean`` and ``overall_median``, the fallbacks that do not depend on the event."""
    scope = history.overall.drop("overall_median").columns
    return skew_aware_join(
        skew_aware_join(df, history.driver, DRIVER_KEYS), history.overall, scope
    )


def fill_grid(df: DataFrame, history: GridHistory) -> DataFrame:
    """Impute null grid positions; ``grid_missing`` flags them and ``grid_source`` names the fallback used.

    Most grid positions are present, so only rows with a null go through the joins.
    """
    non_null_df = df.filter("grid_position IS NOT NULL").selectExpr(
        "*", "0 AS grid_missing", "'own' AS grid_source"
    )
    missing_df = skew_aware_join(
        df.filter("grid_position IS NULL"), history.driver_event, _DRIVER_EVENT_KEYS
    )
    imputed_df = with_fallback_grids(missing_df, history).withColumns(
        {
            "grid_position": F.coalesce(
                "driver_event_mean", "driver_mean", "overall_median"
            ),
            "grid_missing": F.lit(1),
            "grid_source": F.expr("""
                CASE WHEN driver_event_mean IS NOT NULL THEN 'driver_event'
                     WHEN driver_mean IS NOT NULL THEN 'driver'
                     ELSE 'median' END"""),
        }
    )
    return non_null_df.unionByName(imputed_df.select(*non_null_df.columns))


def without_grid(df: DataFrame) -> DataFrame:
    """Set ``grid_position`` to null, as it is before the starting order is known."""
    return df.withColumn("grid_position", F.lit(None).cast("double"))


def fill_qualifying(
    df: DataFrame, history: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Impute qualifying columns within each group of cars; ``filled`` counts a row's imputed values.

    Times vary more between circuits than between drivers, so a null takes the group mean whenever any
    car has a value. Only an all-null group falls back to each driver's mean in ``history``; its drivers
    with no history get the average of those means. Only rows with a null are shuffled.
    """
    any_null_sql = " OR ".join(f"{column} IS NULL" for column in QUALIFYING)
    complete_df = df.filter(f"NOT ({any_null_sql})")
    driver_means = aggregate_by(
        history,
        DRIVER_KEYS,
        **{f"usual_{column}": f"avg({column})" for column in QUALIFYING},
    )
    incomplete_df = skew_aware_join(df.filter(any_null_sql), driver_means, DRIVER_KEYS)
    group_means = aggregate_by(
        incomplete_df.unionByName(complete_df, allowMissingColumns=True),
        group_cols,
        **{f"field_{column}": f"avg({column})" for column in QUALIFYING},
        **{f"field_usual_{column}": f"avg(usual_{column})" for column in QUALIFYING},
    )
    fill_exprs = {
        column: f"coalesce({column}, field_{column}, usual_{column}, field_usual_{column})"
        for column in QUALIFYING
    }
    imputed_count_sql = " + ".join(
        f"int({column} IS NULL AND {expr} IS NOT NULL)"
        for column, expr in fill_exprs.items()
    )
    imputed_df = skew_aware_join(incomplete_df, group_means, group_cols).selectExpr(
        *(f"{fill_exprs.get(name, name)} AS {name}" for name in df.columns),
        f"{imputed_count_sql} AS filled",
    )
    return imputed_df.unionByName(complete_df.selectExpr("*", "0 AS filled"))


def with_expected_qualifying(
    df: DataFrame, history: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Replace qualifying values with the driver-event means from ``history`` and impute remaining nulls."""
    event_means = aggregate_by(
        history,
        _DRIVER_EVENT_KEYS,
        **{column: f"avg({column})" for column in QUALIFYING},
    )
    expected_df = skew_aware_join(df.drop(*QUALIFYING), event_means, _DRIVER_EVENT_KEYS)
    return fill_qualifying(expected_df, history, group_cols).drop("filled")
