"""DuckDB SQL for the model inputs."""

from podiumcast.plans.common_sql import (
    PRIOR_SEASON_ENTRIES_CTE,
    ENTRY_KEYS,
    FORM,
    FORM_OR_ZERO,
    PANEL_CTES,
    Q_COLUMNS,
    QUALIFYING,
    RACE_KEYS,
    STORE_CTES,
    build_current_form_cte,
    build_pre_race_form_cte,
)


def _target_encoding_sql(column: str, history_table: str, default: str) -> str:
    """Build an expression for the smoothed mean finish position of row ``r``'s event or team."""
    return f"""coalesce(
        (SELECT (sum(finish_position) + 20 * (SELECT avg(finish_position) FROM {history_table}))
                / (count(finish_position) + 20)
         FROM {history_table} h WHERE h.series_id = r.series_id AND h.{column} = r.{column}),
        {default})"""


_AVG_GRID_QUERY = (
    "SELECT avg(grid_position) FROM panel h WHERE h.series_id = r.series_id"
)
_DRIVER_AVG_GRID = f"({_AVG_GRID_QUERY} AND h.driver_number = r.driver_number)"
_DRIVER_EVENT_AVG_GRID = f"({_AVG_GRID_QUERY} AND h.driver_number = r.driver_number AND h.event_name = r.event_name)"
_FALLBACK_GRID = f"coalesce({_DRIVER_EVENT_AVG_GRID}, {_DRIVER_AVG_GRID}, (SELECT median(grid_position) FROM panel))"


def _build_imputation_cte(table: str, partition_keys: str) -> str:
    """Build the ``filled`` CTE, which imputes qualifying values. ``known`` counts the original non-null values."""
    driver_mean_exprs = ", ".join(
        f"""if(count({column}) OVER (PARTITION BY {partition_keys}) > 0, {column},
               (SELECT avg({column}) FROM features h
                WHERE h.series_id = r.series_id AND h.driver_number = r.driver_number)) AS {column}"""
        for column in Q_COLUMNS
    )
    race_mean_exprs = ", ".join(
        f"coalesce({column}, avg({column}) OVER (PARTITION BY {partition_keys})) AS {column}"
        for column in Q_COLUMNS
    )
    return f"""
    filled AS (
        SELECT * REPLACE ({race_mean_exprs})
        FROM (SELECT * REPLACE ({driver_mean_exprs}), list_count([{QUALIFYING}]) AS known FROM {table} r))"""


SEASON_FORM = (
    f"WITH {PANEL_CTES}, {build_pre_race_form_cte('panel')} SELECT * FROM form"
)

FORM_SNAPSHOT = (
    f"WITH {STORE_CTES}, {build_current_form_cte('outcomes')} SELECT * FROM standing"
)

IMPUTE_GRID = f"""
    WITH {PANEL_CTES}
    SELECT {ENTRY_KEYS}, coalesce(r.grid_position, {_FALLBACK_GRID}) AS grid_position,
           (r.grid_position IS NULL)::INTEGER AS grid_missing,
           CASE WHEN r.grid_position IS NOT NULL THEN 'own'
                WHEN {_DRIVER_EVENT_AVG_GRID} IS NOT NULL THEN 'driver_event'
                WHEN {_DRIVER_AVG_GRID} IS NOT NULL THEN 'driver'
                ELSE 'median' END AS grid_source
    FROM panel r"""

FILL_QUALIFYING_GAPS = f"""
    WITH {STORE_CTES}, {_build_imputation_cte("features", RACE_KEYS)}
    SELECT {ENTRY_KEYS}, {QUALIFYING}, (list_count([{QUALIFYING}]) - known)::INTEGER AS filled FROM filled"""

APPLY_TARGET_ENCODINGS = f"""
    WITH {PANEL_CTES},
    history AS (SELECT * FROM panel WHERE season < 2026),
    encoded AS (
        SELECT {ENTRY_KEYS}, {_target_encoding_sql("event_name", "history", "NULL")} AS by_event,
               {_target_encoding_sql("team_name", "history", "NULL")} AS by_team,
               (SELECT avg(finish_position) FROM outcomes WHERE season < 2026) AS usual
        FROM features r WHERE season = 2026)
    SELECT {ENTRY_KEYS}, coalesce(by_event, usual) AS event_enc, coalesce(by_team, usual) AS team_enc,
           by_event IS NULL AS event_unseen, by_team IS NULL AS team_unseen
    FROM encoded"""

_PANEL_MEAN = "(SELECT avg(finish_position) FROM panel)"

TRAINING_MATRIX = f"""
    WITH {PANEL_CTES}, {build_pre_race_form_cte("panel")}
    SELECT {ENTRY_KEYS}, {_target_encoding_sql("event_name", "panel", _PANEL_MEAN)} AS event_enc,
           {_target_encoding_sql("team_name", "panel", _PANEL_MEAN)} AS team_enc, {QUALIFYING},
           coalesce(r.grid_position, {_FALLBACK_GRID}) AS grid_position,
           (r.grid_position IS NULL)::INTEGER AS grid_missing, {FORM}, finish_position,
           CASE season WHEN 2026 THEN 2.0 WHEN 2025 THEN 0.5 WHEN 2024 THEN 0.2 ELSE 0.1 END::DOUBLE
               AS sample_weight
    FROM panel r JOIN form USING ({ENTRY_KEYS})"""

REMAINING_EVENTS = f"""
    WITH {STORE_CTES}, {PRIOR_SEASON_ENTRIES_CTE}
    SELECT series_id,
           row_number() OVER (PARTITION BY series_id ORDER BY round_number, event_name)::INTEGER
               AS menu_number,
           round_number, event_name
    FROM borrowed GROUP BY series_id, round_number, event_name"""

RACE_ENTRY_LISTS = f"""
    WITH {STORE_CTES}, {PRIOR_SEASON_ENTRIES_CTE}, {build_current_form_cte("outcomes")}
    SELECT series_id, round_number, event_name, driver_number, full_name, team_name, {FORM_OR_ZERO}
    FROM borrowed LEFT JOIN standing USING (series_id, driver_number)"""

_LABEL_MEAN = "(SELECT avg(finish_position) FROM outcomes)"

INFERENCE_MATRIX = f"""
    WITH {PANEL_CTES}, {PRIOR_SEASON_ENTRIES_CTE}, {build_current_form_cte("outcomes")},
    {_build_imputation_cte("borrowed", "series_id, event_name")}
    SELECT series_id, round_number, event_name, driver_number,
           {_target_encoding_sql("event_name", "panel", _LABEL_MEAN)} AS event_enc,
           {_target_encoding_sql("team_name", "panel", _LABEL_MEAN)} AS team_enc, {QUALIFYING},
           {_FALLBACK_GRID} AS grid_position, 1 AS grid_missing, {FORM_OR_ZERO}
    FROM filled r LEFT JOIN standing USING (series_id, driver_number)"""
