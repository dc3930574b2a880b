"""DuckDB reference queries for the output of the profiling jobs."""

from podiumcast.plans.common_sql import CSV_FILE_CTES, numeric_field_sql, text_field_sql
from podiumcast.plans.quality_sql import (
    ENTRY_ALIGNMENT_AUDIT,
    NULL_COUNTS,
    RULE_VIOLATIONS,
)

PROFILE_STORE = f"""
    SELECT series_id, season, coalesce(max(joined_rows), 0) AS joined_rows,
           coalesce(sum(null_rows), 0)::BIGINT AS null_values,
           coalesce(sum(violations), 0)::BIGINT AS violations, count(problem) AS misaligned
    FROM (FROM ({NULL_COUNTS})
          UNION ALL BY NAME FROM ({RULE_VIOLATIONS})
          UNION ALL BY NAME FROM ({ENTRY_ALIGNMENT_AUDIT}))
    GROUP BY series_id, season"""

_KEYS = f"""
    series_id, season, {text_field_sql("DriverNumber")} AS car, {text_field_sql("Season")} AS season_text,
    {text_field_sql("Round")} AS round_text"""

PROFILE_SEASON_FOLDERS = f"""
    WITH {CSV_FILE_CTES},
    pairs AS (
        SELECT *
        FROM (SELECT {_KEYS}, {numeric_field_sql("Q_best_lap_s")} AS lap,
                     {numeric_field_sql("Q_top_speed_kmh")} AS speed, {text_field_sql("TeamName")} AS team,
                     if(list_contains(header, 'Abbreviation'), {text_field_sql("Abbreviation")}, car) AS who
              FROM records WHERE file_name = 'features_Q_pre_race.csv')
        JOIN (SELECT {_KEYS}, {numeric_field_sql("GridPosition")} AS grid, {numeric_field_sql("Position")} AS finish
              FROM records WHERE file_name = 'labels_R.csv')
        USING (series_id, season, car, season_text, round_text)),
    leaders AS (
        SELECT series_id, season, first(who ORDER BY seen DESC, who) AS top_driver
        FROM (SELECT series_id, season, who, count(*) AS seen FROM pairs WHERE who IS NOT NULL GROUP BY ALL)
        GROUP BY ALL)
    SELECT series_id, season, count(car) AS joined_rows,
           if('Q_best_lap_s' IN feature_header, count(*) FILTER (lap <= 0), NULL) AS bad_laps,
           if('Q_top_speed_kmh' IN feature_header, count(*) FILTER (speed > 380), NULL) AS bad_speeds,
           if('GridPosition' IN label_header, count(*) FILTER (grid > 25), NULL) AS bad_grids,
           if('GridPosition' IN label_header, count(car) - count(grid), NULL) AS null_grids,
           if('TeamName' IN feature_header, count(DISTINCT team), NULL) AS teams,
           top_driver, nullif(corr(grid, finish), 'NaN'::DOUBLE) AS grid_finish_corr
    FROM complete LEFT JOIN pairs USING (series_id, season) LEFT JOIN leaders USING (series_id, season)
    GROUP BY series_id, season, feature_header, label_header, top_driver"""
