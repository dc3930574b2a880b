"""Common table expressions shared by the DuckDB queries. Each input table is a view with the same name.

The queries favor readability over performance and share no logic with the Spark code.
"""

RACE_KEYS = "series_id, season, round_number"
ENTRY_KEYS = f"{RACE_KEYS}, driver_number"
Q_COLUMNS = (
    "q_best_lap_s",
    "q_best_s1_s",
    "q_best_s2_s",
    "q_best_s3_s",
    "q_quicklaps",
    "q_top_speed_kmh",
)
QUALIFYING = ", ".join(Q_COLUMNS)
IDENTITY = "abbreviation, broadcast_name, full_name, team_name"
RESULT = "grid_position, finish_position, classified_position, finish_status, points"
FORM = "races_so_far, points_so_far, avg_position_so_far, win_rate_so_far, podium_rate_so_far"


def _nan_to_null_sql(table: str, *columns: str) -> str:
    replacements = ", ".join(
        f"CASE WHEN NOT isnan({column}) THEN {column} END AS {column}"
        for column in columns
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


def _duration_micros_sql(column: str) -> str:
    pattern = r"'(?:([0-9]+) days )?([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]{1,6})?)'"
    parts = [
        f"('0' || regexp_extract({column}, {pattern}, {group}))::DECIMAL(24, 6) * {seconds_per_unit}"
        for group, seconds_per_unit in enumerate((86400, 3600, 60, 1), start=1)
    ]
    total_seconds = " + ".join(parts)
    return f"CASE WHEN regexp_full_match({column}, {pattern}) THEN (({total_seconds}) * 1000000)::HUGEINT END"


_NUMERIC_RESULT_COLUMNS = ("grid_position", "finish_position", "points")

STORE_CTES = f"""
    features AS ({_nan_to_null_sql("stored_features", *Q_COLUMNS)}),
    outcomes AS ({_nan_to_null_sql("stored_labels", *_NUMERIC_RESULT_COLUMNS)})"""

PANEL_CTES = f"""{STORE_CTES},
    panel AS (
        SELECT {ENTRY_KEYS}, {QUALIFYING}, {IDENTITY}, features.event_name, {RESULT}, winner
        FROM features JOIN outcomes USING ({ENTRY_KEYS}))"""

LATEST_RESULTS_CTE = f"""
    latest AS (
        {_nan_to_null_sql("race_results", *_NUMERIC_RESULT_COLUMNS)}
        QUALIFY published_at = max(published_at) OVER (PARTITION BY {RACE_KEYS}))"""

SCHEDULE_CTE = """
    schedule AS (
        SELECT *, 'fresh' AS source FROM event_schedule
        UNION ALL BY NAME
        SELECT *, 'stored' AS source FROM stored_schedule
        ANTI JOIN event_schedule USING (series_id, season))"""

CALENDAR_CTES = f"""{SCHEDULE_CTE},
    calendar AS (
        SELECT * FROM schedule
        WHERE season BETWEEN 2024 AND 2026
          AND (source = 'stored'
               OR event_date <= DATE '2026-06-30' AND event_format IS DISTINCT FROM 'testing')),
    races AS (SELECT DISTINCT {RACE_KEYS} FROM calendar)"""

LAP_SPANS_CTE = f"""
    spans AS (
        SELECT {ENTRY_KEYS}, min(lap_start_at) AS span_start, max(lap_end_at) AS span_end
        FROM quali_laps GROUP BY ALL),
    telemetry AS ({_nan_to_null_sql("car_telemetry", "speed")}),
    on_track AS (
        SELECT * FROM telemetry JOIN spans USING ({ENTRY_KEYS})
        WHERE speed IS NOT NULL AND sampled_at BETWEEN span_start AND span_end)"""

PRIOR_SEASON_ENTRIES_CTE = """
    borrowed AS (
        SELECT * FROM features
        ANTI JOIN (SELECT * FROM outcomes WHERE season = 2026) USING (series_id, event_name)
        WHERE season = 2025 AND event_name IS NOT NULL)"""


def build_lap_ctes(laps_table: str = "quali_laps") -> str:
    """Build the ``timed``, ``quick`` and ``bests`` CTEs from ``laps_table``."""
    return f"""
    timed AS (
        SELECT *, {_duration_micros_sql("lap_time")} AS micros, micros / 1e6 AS lap_s,
               {_duration_micros_sql("sector1_time")} / 1e6 AS s1_s,
               {_duration_micros_sql("sector2_time")} / 1e6 AS s2_s,
               {_duration_micros_sql("sector3_time")} / 1e6 AS s3_s
        FROM {laps_table}),
    quick AS (
        SELECT *, min(micros) OVER (PARTITION BY {RACE_KEYS}) AS fastest FROM timed
        QUALIFY 100 * micros < 107 * fastest),
    bests AS (
        SELECT {ENTRY_KEYS}, min(lap_s) AS q_best_lap_s, min(s1_s) AS q_best_s1_s,
               min(s2_s) AS q_best_s2_s, min(s3_s) AS q_best_s3_s, count(lap_number) AS q_quicklaps
        FROM quick GROUP BY ALL)"""


def build_pre_race_form_cte(results_table: str) -> str:
    """Build the ``form`` CTE: each entry in ``results_table`` with its form over the season's prior rounds."""
    return f"""
    earlier AS (
        SELECT e.*, r.round_number AS run, r.finish_position, r.points,
               max(r.round_number) OVER (
                   PARTITION BY e.series_id, e.season, e.round_number, e.driver_number) AS last_run
        FROM (SELECT DISTINCT {ENTRY_KEYS} FROM {results_table}) e
        LEFT JOIN {results_table} r ON r.series_id = e.series_id AND r.season = e.season
             AND r.driver_number = e.driver_number AND r.round_number < e.round_number),
    form AS (
        SELECT {ENTRY_KEYS}, count(run) AS races_so_far,
               if(count(points) FILTER (run = last_run) > 0, sum(points), 0) AS points_so_far,
               coalesce(avg(finish_position), 0) AS avg_position_so_far,
               count(*) FILTER (finish_position = 1) / (count(run) + 1) AS win_rate_so_far,
               count(*) FILTER (finish_position <= 3) / (count(run) + 1) AS podium_rate_so_far
        FROM earlier GROUP BY {ENTRY_KEYS})"""


def build_current_form_cte(results_table: str) -> str:
    """Build the ``standing`` CTE: each driver's form over the 2026 rows of ``results_table``."""
    return f"""
    standing AS (
        SELECT series_id, driver_number, count(*) AS races_so_far,
               coalesce(sum(points), 0) AS points_so_far,
               avg(finish_position) AS avg_position_so_far,
               count(*) FILTER (finish_position = 1) / count(*) AS win_rate_so_far,
               count(*) FILTER (finish_position <= 3) / count(*) AS podium_rate_so_far
        FROM {results_table} WHERE season = 2026 GROUP BY ALL)"""


FORM_OR_ZERO = ", ".join(
    f"coalesce({column}, 0) AS {column}" for column in FORM.split(", ")
)

# ``sheets`` has one row per file in a season folder; ``records`` has one row per CSV data line.
CSV_FILE_CTES = r"""
    texts AS (
        SELECT series_id, folder_name, file_name,
               try_cast(regexp_extract(folder_name, '^season_([0-9]{4})$', 1) AS INTEGER) AS season,
               [line FOR line IN regexp_split_to_array(ltrim(csv_text, chr(65279)), '\r?\n')
                IF line != ''] AS lines
        FROM season_files),
    sheets AS (
        SELECT series_id, season, file_name,
               [[if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
                 FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)]
                FOR line IN lines] AS grid,
               coalesce(grid[1], []) AS header
        FROM texts WHERE season IS NOT NULL),
    records AS (SELECT series_id, season, file_name, header, unnest(grid[2:]) AS fields FROM sheets),
    complete AS (
        SELECT series_id, season, f.header AS feature_header, l.header AS label_header
        FROM sheets f JOIN sheets l USING (series_id, season)
        WHERE f.file_name = 'features_Q_pre_race.csv' AND l.file_name = 'labels_R.csv')"""


def text_field_sql(column: str) -> str:
    """Build an expression that extracts a CSV column from ``records``, or null if it is missing or empty."""
    return f"nullif(fields[list_position(header, '{column}')], '')"


def numeric_field_sql(column: str) -> str:
    return f"nullif(try_cast({text_field_sql(column)} AS DOUBLE), 'NaN'::DOUBLE)"


def integer_field_sql(column: str, sql_type: str = "INTEGER") -> str:
    return f"try_cast(CASE WHEN {numeric_field_sql(column)} % 1 = 0 THEN {numeric_field_sql(column)} END AS {sql_type})"
