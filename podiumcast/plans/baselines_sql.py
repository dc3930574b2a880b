"""DuckDB SQL for the baseline predictions and their evaluation metrics."""

from podiumcast.plans.common_sql import (
    PRIOR_SEASON_ENTRIES_CTE,
    ENTRY_KEYS,
    PANEL_CTES,
    RACE_KEYS,
    STORE_CTES,
    build_current_form_cte,
)


def _top_three_sql(column: str) -> str:
    return f"list(driver_number ORDER BY {column} NULLS LAST, driver_number)[:3]"


RANK_WITHIN_RACE = f"""
    WITH {PANEL_CTES}
    SELECT *,
           row_number() OVER (PARTITION BY {RACE_KEYS} ORDER BY score NULLS LAST, driver_number)::INTEGER
               AS predicted_rank,
           row_number() OVER (PARTITION BY {RACE_KEYS}
                              ORDER BY finish_position NULLS LAST, driver_number)::INTEGER AS actual_rank
    FROM (SELECT {ENTRY_KEYS}, min(q_best_lap_s) AS score, min(finish_position) AS finish_position
          FROM panel GROUP BY ALL)"""

PODIUM_OVERLAP = f"""
    WITH {STORE_CTES},
    podiums AS (
        SELECT {RACE_KEYS}, count(*) AS drivers, {_top_three_sql("grid")} AS predicted,
               {_top_three_sql("finish")} AS actual
        FROM (SELECT {ENTRY_KEYS}, min(grid_position) AS grid, min(finish_position) AS finish
              FROM outcomes GROUP BY ALL)
        GROUP BY ALL)
    SELECT {RACE_KEYS}, drivers, array_to_string(predicted, ',') AS predicted_podium,
           array_to_string(actual, ',') AS actual_podium,
           len(list_intersect(predicted, actual))::INTEGER AS overlap,
           predicted[1] = actual[1] AS winner_hit, list_contains(predicted, actual[1]) AS winner_in_top3
    FROM podiums"""

FORM_PODIUM_LINES = f"""
    WITH {STORE_CTES}, {PRIOR_SEASON_ENTRIES_CTE}, {build_current_form_cte("outcomes")},
    ranked AS (
        SELECT series_id, event_name,
               row_number() OVER (PARTITION BY series_id, event_name
                                  ORDER BY avg_position_so_far, driver_number)::INTEGER AS podium_rank,
               driver_number, min(full_name) AS full_name, avg_position_so_far AS expected_position
        FROM borrowed JOIN standing USING (series_id, driver_number)
        WHERE avg_position_so_far IS NOT NULL
        GROUP BY series_id, event_name, driver_number, avg_position_so_far)
    SELECT *, printf('P%d: %s (Expected position: %.2f)',
                     podium_rank, coalesce(full_name, driver_number), expected_position) AS line
    FROM ranked WHERE podium_rank <= 3"""

BASELINE_REGRESSION_METRICS = f"""
    WITH {PANEL_CTES},
    forecasts AS (
        SELECT finish_position, grid_position AS grid, (SELECT avg(finish_position) FROM panel) AS mean,
               avg(finish_position) OVER (
                   PARTITION BY series_id, season, driver_number ORDER BY round_number
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS form
        FROM panel WHERE season IN (2024, 2025))
    """ + " UNION ALL ".join(
    f"""SELECT '{predictor}' AS predictor, count({predictor} - finish_position) AS scored_rows,
               avg(abs({predictor} - finish_position)) AS mae,
               sqrt(avg(pow({predictor} - finish_position, 2))) AS rmse
        FROM forecasts"""
    for predictor in ("grid", "form", "mean")
)

BASELINE_RACE_METRICS = f"""
    WITH {PANEL_CTES},
    podiums AS (
        SELECT {RACE_KEYS}, {_top_three_sql("finish")} AS actual,
               unnest(['grid', 'qualifying']) AS predictor,
               unnest([{_top_three_sql("grid")}, {_top_three_sql("lap")}]) AS predicted
        FROM (SELECT {ENTRY_KEYS}, min(grid_position) AS grid, min(q_best_lap_s) AS lap,
                     min(finish_position) AS finish
              FROM panel WHERE season IN (2024, 2025) GROUP BY ALL)
        GROUP BY {RACE_KEYS})
    SELECT series_id, predictor, count(*) AS races,
           avg((predicted[1] = actual[1])::INTEGER) AS winner_accuracy,
           avg(list_contains(predicted, actual[1])::INTEGER) AS winner_in_top3,
           avg(len(list_intersect(predicted, actual))) AS mean_podium_overlap
    FROM podiums GROUP BY ALL"""
