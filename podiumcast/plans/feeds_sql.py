"""DuckDB SQL for the feed reports."""

from podiumcast.plans.common_sql import (
    CALENDAR_CTES,
    ENTRY_KEYS,
    FORM,
    LATEST_RESULTS_CTE,
    RACE_KEYS,
    LAP_SPANS_CTE,
    build_pre_race_form_cte,
    build_lap_ctes,
)

LAP_SECONDS = f"""
    WITH {build_lap_ctes()}
    SELECT {ENTRY_KEYS}, lap_number, lap_s, s1_s, s2_s, s3_s,
           (list_count([lap_time, sector1_time, sector2_time, sector3_time])
            - list_count([lap_s, s1_s, s2_s, s3_s]))::INTEGER AS unreadable
    FROM timed"""

QUICK_LAPS = f"""
    WITH {build_lap_ctes()}
    SELECT {ENTRY_KEYS}, lap_number, lap_s, fastest / 1e6 AS fastest_s FROM quick"""

QUALIFYING_BESTS = f"WITH {build_lap_ctes()} SELECT * FROM bests"

TOP_SPEEDS = f"""
    WITH {build_lap_ctes()}, {LAP_SPANS_CTE}
    SELECT {ENTRY_KEYS}, spans.span_start, spans.span_end,
           count(speed) AS samples, max(speed) AS top_speed_kmh
    FROM bests JOIN spans USING ({ENTRY_KEYS}) LEFT JOIN on_track USING ({ENTRY_KEYS})
    GROUP BY ALL"""

DRIVER_IDENTITIES = f"""
    SELECT *, count(*) OVER (PARTITION BY {ENTRY_KEYS}) AS identities
    FROM (SELECT DISTINCT * FROM quali_results)"""


def _race_row_count_sql(table: str) -> str:
    return f"""(
        SELECT count(*) FROM {table} t
        WHERE t.series_id = r.series_id AND t.season = r.season AND t.round_number = r.round_number)"""


FEED_COVERAGE = f"""
    WITH {CALENDAR_CTES}
    SELECT *, lap_rows > 0 AND quali_result_rows > 0 AS usable_qualifying
    FROM (SELECT {RACE_KEYS},
                 {_race_row_count_sql("quali_laps")} AS lap_rows,
                 {_race_row_count_sql("car_telemetry")} AS sample_rows,
                 {_race_row_count_sql("quali_results")} AS quali_result_rows,
                 {_race_row_count_sql("race_results")} AS race_result_rows,
                 {_race_row_count_sql("stored_features")} AS feature_rows,
                 {_race_row_count_sql("stored_labels")} AS label_rows
          FROM races r)"""

PENDING_RACES = f"""
    WITH {CALENDAR_CTES},
    named AS (
        SELECT {RACE_KEYS}, coalesce(min(event_name), 'Round ' || round_number) AS event_name,
               min(event_date) AS event_date
        FROM calendar GROUP BY {RACE_KEYS})
    SELECT * FROM (
        SELECT *, {_race_row_count_sql("stored_features")} = 0 AS needs_features,
               {_race_row_count_sql("stored_labels")} = 0 AS needs_labels
        FROM named r)
    WHERE needs_features OR needs_labels"""

TELEMETRY_QUALITY_REPORT = f"""
    WITH {LAP_SPANS_CTE},
    gaps AS (
        SELECT *, epoch_us(sampled_at)
                  - lag(epoch_us(sampled_at)) OVER (PARTITION BY {ENTRY_KEYS} ORDER BY sampled_at) AS gap
        FROM telemetry LEFT JOIN spans USING ({ENTRY_KEYS}))
    SELECT {ENTRY_KEYS}, count(*) AS sample_rows,
           count(*) - count(DISTINCT sampled_at) AS repeated_rows,
           count(*) - count(speed) AS missing_speeds,
           count(*) FILTER (speed > 380) AS excess_speeds,
           count(*) FILTER (epoch_us(received_at) - epoch_us(sampled_at) > 600000000) AS late_rows,
           count(*) - count(*) FILTER (sampled_at BETWEEN span_start AND span_end) AS outside_rows,
           max(nullif(gap, 0)) / 1e6 AS longest_gap_s
    FROM gaps GROUP BY ALL"""

FORM_FROM_FEEDS = f"""
    WITH {build_lap_ctes()}, {LATEST_RESULTS_CTE},
    qualified AS (SELECT * FROM latest SEMI JOIN bests USING ({ENTRY_KEYS})),
    {build_pre_race_form_cte("qualified")}
    SELECT {ENTRY_KEYS}, q_best_lap_s, {FORM} FROM form JOIN bests USING ({ENTRY_KEYS})"""
