"""DuckDB reference queries for the expected output of each ingest job's first run."""

from podiumcast.plans.common_sql import (
    CALENDAR_CTES,
    ENTRY_KEYS,
    IDENTITY,
    LATEST_RESULTS_CTE,
    RACE_KEYS,
    SCHEDULE_CTE,
    LAP_SPANS_CTE,
    build_lap_ctes,
)

_EVENT_NAMES = f"{SCHEDULE_CTE}, names AS (SELECT {RACE_KEYS}, min(event_name) AS title FROM schedule GROUP BY ALL)"

INGEST_SCHEDULE = f"""
    WITH {CALENDAR_CTES}
    SELECT {RACE_KEYS}, coalesce(event_name, 'Round ' || round_number) AS event_name, event_date,
           event_format, country, venue, session5_date AS race_start_local,
           session5_date_utc AS race_start_utc, source
    FROM calendar"""

INGEST_QUALIFYING_FEATURES = f"""
    WITH {build_lap_ctes()}, {LAP_SPANS_CTE}, {_EVENT_NAMES},
    speeds AS (
        SELECT {ENTRY_KEYS}, abbreviation, max(speed) AS q_top_speed_kmh
        FROM quick JOIN on_track USING ({ENTRY_KEYS}) GROUP BY ALL)
    SELECT bests.*, q_top_speed_kmh, {IDENTITY}, coalesce(title, 'Round ' || round_number) AS event_name
    FROM bests
    SEMI JOIN quali_results USING ({RACE_KEYS})
    LEFT JOIN (SELECT DISTINCT * FROM quali_results) USING ({ENTRY_KEYS})
    LEFT JOIN speeds USING ({ENTRY_KEYS}, abbreviation)
    LEFT JOIN names USING ({RACE_KEYS})"""

INGEST_RACE_LABELS = f"""
    WITH {LATEST_RESULTS_CTE}, {_EVENT_NAMES},
    classified AS (
        SELECT *, if(count(classified_position) OVER (PARTITION BY {RACE_KEYS}) > 0, classified_position,
                     try_cast(trunc(finish_position) AS BIGINT)::VARCHAR) AS place
        FROM latest)
    SELECT {ENTRY_KEYS}, grid_position, finish_position, place AS classified_position, finish_status, points,
           coalesce(title, 'Round ' || round_number) AS event_name,
           ((place IN ('1', '1.0')) IS TRUE)::TINYINT AS winner
    FROM classified LEFT JOIN names USING ({RACE_KEYS})"""

BUILD_SEASON_DATASETS = f"""
    WITH {CALENDAR_CTES}
    SELECT {RACE_KEYS}, coalesce(f.found, 0) AS feature_rows, best_lap_s, top_speed_kmh,
           coalesce(l.found, 0) AS label_rows, coalesce(points, 0) AS total_points
    FROM races
    LEFT JOIN (SELECT {RACE_KEYS}, count(*) AS found, min(q_best_lap_s) AS best_lap_s,
                      max(q_top_speed_kmh) AS top_speed_kmh
               FROM ({INGEST_QUALIFYING_FEATURES}) GROUP BY ALL) f USING ({RACE_KEYS})
    LEFT JOIN (SELECT {RACE_KEYS}, count(*) AS found, sum(points) AS points
               FROM ({INGEST_RACE_LABELS}) GROUP BY ALL) l USING ({RACE_KEYS})"""


def _build_refresh_sql(dataset: str, ingest_sql: str) -> str:
    return f"""
    SELECT {RACE_KEYS}, '{dataset}' AS dataset, false AS is_new FROM stored_{dataset}
    UNION ALL
    SELECT {RACE_KEYS}, '{dataset}', true
    FROM ({ingest_sql}) SEMI JOIN races USING ({RACE_KEYS}) ANTI JOIN stored_{dataset} USING ({RACE_KEYS})"""


REFRESH_SEASON_DATASETS = f"""
    WITH {CALENDAR_CTES}
    SELECT series_id, season, dataset, count(DISTINCT round_number) AS races, count(*) AS total_rows,
           count(*) FILTER (is_new) AS added_rows
    FROM ({_build_refresh_sql("features", INGEST_QUALIFYING_FEATURES)}
          UNION ALL {_build_refresh_sql("labels", INGEST_RACE_LABELS)})
    GROUP BY ALL"""
