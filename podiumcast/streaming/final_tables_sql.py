"""DuckDB reference queries for the contents of each streaming table once all input is processed."""

from podiumcast.plans.common_sql import (
    ENTRY_KEYS,
    FORM_OR_ZERO,
    LATEST_RESULTS_CTE,
    PANEL_CTES,
    QUALIFYING,
    RACE_KEYS,
    LAP_SPANS_CTE,
    STORE_CTES,
    build_current_form_cte,
    build_lap_ctes,
)

STREAM_TOP_SPEEDS = f"""
    WITH {LAP_SPANS_CTE}
    SELECT {ENTRY_KEYS}, speed AS top_speed_kmh, sampled_at AS reached_at FROM on_track
    QUALIFY row_number() OVER (PARTITION BY {ENTRY_KEYS} ORDER BY speed DESC, sampled_at) = 1"""

STREAM_SPEED_VIOLATIONS = f"""
    SELECT {RACE_KEYS}, to_timestamp(floor(epoch(sampled_at) / 300) * 300) AS window_start,
           count(*) AS samples, count(*) FILTER (speed > 380) AS violations,
           count(DISTINCT driver_number) FILTER (speed > 380) AS cars, max(speed) AS max_speed_kmh
    FROM (SELECT DISTINCT {ENTRY_KEYS}, sampled_at, speed FROM car_telemetry WHERE NOT isnan(speed))
    GROUP BY ALL HAVING violations > 0"""

STREAM_QUALIFYING_BESTS = f"""
    WITH {build_lap_ctes("(SELECT DISTINCT * EXCLUDE (received_at) FROM quali_laps)")}
    SELECT * FROM bests"""

STREAM_RACE_LABELS = f"""
    WITH {LATEST_RESULTS_CTE}
    SELECT DISTINCT *,
           ((classified_position IN ('1', '1.0')
             OR count(classified_position) OVER (PARTITION BY {RACE_KEYS}) = 0 AND finish_position = 1)
            IS TRUE)::TINYINT AS winner
    FROM latest"""

STREAM_SEASON_FORM = f"""
    WITH {STORE_CTES}, {LATEST_RESULTS_CTE},
    merged AS (
        SELECT * FROM latest UNION ALL BY NAME SELECT * FROM outcomes ANTI JOIN latest USING ({RACE_KEYS})),
    {build_current_form_cte("merged")}
    SELECT series_id, driver_number, {FORM_OR_ZERO} FROM standing"""

STREAM_JOIN_FEATURES_LABELS = f"""
    WITH {PANEL_CTES}
    SELECT {ENTRY_KEYS}, {QUALIFYING}, team_name, event_name, grid_position, finish_position, points
    FROM panel WHERE finish_position IS NOT NULL"""
