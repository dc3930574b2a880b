"""DuckDB reference queries for the fitted lookup tables."""

from podiumcast.plans.common_sql import PANEL_CTES

_CATEGORIES = (
    "unnest(['event', 'team']) AS encoder, unnest([event_name, team_name]) AS category"
)

GRID_STATISTICS = f"""
    WITH {PANEL_CTES},
    known AS (
        SELECT *, avg(grid_position) OVER (PARTITION BY series_id, driver_number) AS by_driver
        FROM panel WHERE grid_position IS NOT NULL)
    SELECT series_id, driver_number, event_name, count(*) AS grids,
           avg(grid_position) AS driver_event_mean, any_value(by_driver) AS driver_mean,
           (SELECT median(grid_position) FROM known) AS overall_median
    FROM known WHERE event_name IS NOT NULL GROUP BY series_id, driver_number, event_name"""

FIT_TARGET_ENCODINGS = f"""
    WITH {PANEL_CTES}
    SELECT series_id, encoder, category, count(finish_position) AS positions,
           (coalesce(sum(finish_position), 0) + 20 * (SELECT avg(finish_position) FROM panel))
           / (count(finish_position) + 20) AS encoded
    FROM (SELECT series_id, finish_position, {_CATEGORIES} FROM panel)
    WHERE category IS NOT NULL GROUP BY series_id, encoder, category"""

LABEL_ENCODE_CATEGORIES = f"""
    SELECT encoder, category, row_number() OVER (PARTITION BY encoder ORDER BY category) - 1 AS code,
           count(*) AS uses
    FROM (SELECT {_CATEGORIES} FROM stored_features)
    WHERE category IS NOT NULL GROUP BY encoder, category"""
