"""DuckDB SQL for the exact (non-approximate) data-quality reports."""

from podiumcast.plans.common_sql import ENTRY_KEYS, PANEL_CTES, Q_COLUMNS, STORE_CTES

_NUMERIC_COLUMNS = (*Q_COLUMNS, "grid_position", "finish_position", "points", "winner")
_TEXT_COLUMNS = (
    "abbreviation",
    "broadcast_name",
    "full_name",
    "team_name",
    "event_name",
    "classified_position",
    "finish_status",
)

JOIN_FEATURES_LABELS = f"WITH {PANEL_CTES} SELECT * FROM panel"

ENTRY_ALIGNMENT_AUDIT = f"""
    WITH {STORE_CTES},
    entries AS (
        SELECT {ENTRY_KEYS}, coalesce(f.found, 0) AS feature_rows, coalesce(l.found, 0) AS label_rows, points
        FROM (SELECT {ENTRY_KEYS}, count(*) AS found FROM features GROUP BY ALL) f
        FULL JOIN (SELECT {ENTRY_KEYS}, count(*) AS found, sum(points) AS points FROM outcomes GROUP BY ALL) l
        USING ({ENTRY_KEYS}))
    SELECT {ENTRY_KEYS}, feature_rows, label_rows,
           CASE WHEN sum(feature_rows) OVER whole_season = 0 THEN 'season_without_features'
                WHEN sum(label_rows) OVER whole_season = 0 THEN 'season_without_labels'
                WHEN feature_rows = 0 THEN 'no_features'
                WHEN label_rows = 0 THEN 'no_labels'
                ELSE 'repeated' END AS problem,
           if(feature_rows = 0, coalesce(points, 0), 0) AS lost_points
    FROM entries
    WINDOW whole_season AS (PARTITION BY series_id, season)
    QUALIFY (feature_rows, label_rows) != (1, 1)"""

COLUMN_PROFILE = f"WITH {PANEL_CTES} " + " UNION ALL ".join(
    f"""SELECT series_id, season, '{column}' AS column_name,
               replace(lower(typeof(min({column}))), 'varchar', 'string') AS column_type,
               count(*) AS joined_rows, count(*) - count({column}) AS null_rows
        FROM panel GROUP BY series_id, season"""
    for column in (*_NUMERIC_COLUMNS, *_TEXT_COLUMNS)
)

NULL_COUNTS = f"SELECT * EXCLUDE (column_type) FROM ({COLUMN_PROFILE})"

RULE_VIOLATIONS = f"WITH {PANEL_CTES} " + " UNION ALL ".join(
    f"""SELECT series_id, season, '{rule}' AS rule_name, count({column}) AS checked_rows,
               count(*) FILTER ({column} {condition}) AS violations
        FROM panel GROUP BY series_id, season"""
    for rule, column, condition in [
        ("invalid_lap", "q_best_lap_s", "<= 0"),
        ("excess_speed", "q_top_speed_kmh", "> 380"),
        ("impossible_grid", "grid_position", "> 25"),
    ]
)

_UNPIVOT_CTES = f"""{PANEL_CTES},
    numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM panel),
    cells AS ({" UNION ALL ".join(
        f"SELECT row_id, season, '{column}' AS column_name, "
        f"if(isfinite({column}::DOUBLE), {column}::DOUBLE, NULL) AS v FROM numbered"
        for column in _NUMERIC_COLUMNS
    )})"""

NUMERIC_HISTOGRAMS = f"""
    WITH {_UNPIVOT_CTES},
    bins AS (
        SELECT season, column_name, unnest(range(1, 26))::INTEGER AS bin,
               min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
        FROM cells WHERE v IS NOT NULL GROUP BY season, column_name)
    SELECT season, column_name, bin, lo, hi,
           count(v) FILTER (least(25, floor(25 * (v - lo) / (hi - lo)) + 1) = bin) AS row_count
    FROM bins JOIN cells USING (season, column_name) GROUP BY ALL"""

CORRELATION_MATRIX = f"""
    WITH {_UNPIVOT_CTES},
    pairs AS (
        SELECT season, a.column_name AS column_a, b.column_name AS column_b,
               a.v + 0 * b.v AS x, b.v + 0 * a.v AS y
        FROM cells a JOIN cells b USING (row_id, season))
    SELECT season, column_a, column_b, count(x) AS pair_rows,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM pairs GROUP BY ALL"""

DRIVER_APPEARANCES = f"""
    WITH {PANEL_CTES}
    SELECT series_id, season,
           row_number() OVER (PARTITION BY series_id, season
                              ORDER BY count(*) DESC, abbreviation)::INTEGER AS appearance_rank,
           abbreviation, count(*) AS appearances
    FROM panel WHERE abbreviation IS NOT NULL GROUP BY series_id, season, abbreviation
    QUALIFY appearance_rank <= 10"""

TEAM_APPEARANCES = f"""
    WITH {PANEL_CTES}
    SELECT series_id, season, team_name, count(*) AS appearances,
           row_number() OVER (PARTITION BY series_id, season
                              ORDER BY count(*) DESC, team_name)::INTEGER AS appearance_rank
    FROM panel WHERE team_name IS NOT NULL GROUP BY series_id, season, team_name"""
