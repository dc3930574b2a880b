"""DuckDB reference queries for the output of the maintenance jobs."""

from podiumcast.plans.common_sql import (
    ENTRY_KEYS,
    LATEST_RESULTS_CTE,
    QUALIFYING,
    RACE_KEYS,
    RESULT,
    CSV_FILE_CTES,
    STORE_CTES,
    numeric_field_sql,
    text_field_sql,
    integer_field_sql,
)

_IS_WINNER = "((classified_position IN ('1', '1.0')) IS TRUE)"
_FILE_ENTRY = f"""
    series_id, {integer_field_sql("Season")} AS season, {integer_field_sql("Round")} AS round_number,
    {text_field_sql("DriverNumber")} AS driver_number"""

UPSERT_RACE_LABELS = f"""
    WITH {STORE_CTES}, {LATEST_RESULTS_CTE}
    SELECT {ENTRY_KEYS}, {RESULT}, 'feed' AS origin FROM latest
    UNION ALL
    SELECT {ENTRY_KEYS}, {RESULT}, 'store' FROM outcomes ANTI JOIN latest USING ({RACE_KEYS})"""

REPAIR_WINNER_FLAG = f"""
    SELECT {ENTRY_KEYS}, classified_position, l.winner AS old_winner, {_IS_WINNER}::TINYINT AS winner,
           l.winner != {_IS_WINNER}::TINYINT AS changed,
           count(DISTINCT driver_number) FILTER ({_IS_WINNER}) OVER (PARTITION BY {RACE_KEYS}) AS race_winners
    FROM stored_labels l"""

EXPORT_SEASON_FOLDERS = f"""
    WITH {STORE_CTES}
    SELECT {RACE_KEYS}, nullif(driver_number, '') AS driver_number, {QUALIFYING},
           nullif(abbreviation, '') AS abbreviation, nullif(broadcast_name, '') AS broadcast_name,
           nullif(full_name, '') AS full_name, nullif(team_name, '') AS team_name,
           nullif(event_name, '') AS event_name
    FROM features"""

LOAD_FEATURE_FILES = f"""
    WITH {CSV_FILE_CTES}
    SELECT {_FILE_ENTRY},
           {numeric_field_sql("Q_best_lap_s")} AS q_best_lap_s,
           {numeric_field_sql("Q_best_s1_s")} AS q_best_s1_s,
           {numeric_field_sql("Q_best_s2_s")} AS q_best_s2_s,
           {numeric_field_sql("Q_best_s3_s")} AS q_best_s3_s,
           {integer_field_sql("Q_quicklaps", "BIGINT")} AS q_quicklaps,
           {numeric_field_sql("Q_top_speed_kmh")} AS q_top_speed_kmh,
           {text_field_sql("Abbreviation")} AS abbreviation,
           {text_field_sql("BroadcastName")} AS broadcast_name,
           {text_field_sql("FullName")} AS full_name,
           {text_field_sql("TeamName")} AS team_name,
           {text_field_sql("EventName")} AS event_name
    FROM records WHERE file_name = 'features_Q_pre_race.csv'"""

LOAD_LABEL_FILES = f"""
    WITH {CSV_FILE_CTES}
    SELECT {_FILE_ENTRY},
           {numeric_field_sql("GridPosition")} AS grid_position,
           {numeric_field_sql("Position")} AS finish_position,
           if(list_contains(header, 'ClassifiedPosition'), {text_field_sql("ClassifiedPosition")},
              try_cast(trunc(finish_position) AS BIGINT)::VARCHAR) AS classified_position,
           {text_field_sql("Status")} AS finish_status,
           {numeric_field_sql("Points")} AS points,
           {text_field_sql("EventName")} AS event_name,
           {_IS_WINNER}::TINYINT AS winner
    FROM records WHERE file_name = 'labels_R.csv'"""
