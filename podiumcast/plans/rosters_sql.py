"""DuckDB SQL equivalents of the driver and team reports that have exact results."""

from podiumcast.plans.common_sql import ENTRY_KEYS

DRIVER_TEAM_STINTS = f"""
    WITH entries AS (
        SELECT {ENTRY_KEYS}, min(team_name) AS team_name, [season, round_number] AS race
        FROM stored_features WHERE team_name IS NOT NULL GROUP BY {ENTRY_KEYS}),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY series_id, driver_number ORDER BY race)
                  - row_number() OVER (PARTITION BY series_id, driver_number, team_name ORDER BY race)
                  AS island
        FROM entries)
    SELECT series_id, driver_number,
           row_number() OVER (PARTITION BY series_id, driver_number ORDER BY min(race))::INTEGER AS stint,
           team_name, min(race)[1] AS first_season, min(race)[2] AS first_round,
           max(race)[1] AS last_season, max(race)[2] AS last_round, count(*) AS races
    FROM islands GROUP BY series_id, driver_number, team_name, island"""


def _latest_value_sql(column: str, season: int) -> str:
    return f"""first({column} ORDER BY round_number DESC, {column})
               FILTER (season = {season} AND {column} IS NOT NULL)"""


ENTRY_LIST_TURNOVER = f"""
    SELECT series_id, driver_number,
           CASE WHEN count(DISTINCT season) = 2 THEN 'kept'
                WHEN min(season) = 2025 THEN 'departed' ELSE 'new' END AS state,
           {_latest_value_sql("full_name", 2025)} AS name_2025, {_latest_value_sql("full_name", 2026)} AS name_2026,
           {_latest_value_sql("team_name", 2025)} AS team_2025, {_latest_value_sql("team_name", 2026)} AS team_2026,
           (name_2025 != name_2026) IS TRUE AS name_changed,
           (team_2025 != team_2026) IS TRUE AS team_changed
    FROM stored_features WHERE season IN (2025, 2026) GROUP BY series_id, driver_number"""

TEAM_NAME_LINEAGE = """
    WITH RECURSIVE names AS (
        SELECT series_id, team_name, min(season) AS first_season, max(season) AS last_season,
               lower(trim(nfc_normalize(team_name), ' ')) AS spelling
        FROM stored_features WHERE team_name IS NOT NULL GROUP BY series_id, team_name),
    crews AS (
        SELECT names.*, list(DISTINCT driver_number) FILTER (season = first_season) AS first_crew,
               list(DISTINCT driver_number) FILTER (season = last_season) AS last_crew
        FROM names JOIN stored_features USING (series_id, team_name) GROUP BY ALL),
    links AS (
        SELECT series_id, a.team_name AS a, b.team_name AS b
        FROM crews a JOIN crews b USING (series_id)
        WHERE a.spelling = b.spelling
           OR b.first_season = a.last_season + 1 AND len(list_intersect(a.last_crew, b.first_crew)) >= 2
           OR a.first_season = b.last_season + 1 AND len(list_intersect(b.last_crew, a.first_crew)) >= 2),
    reach AS (
        SELECT series_id, team_name, team_name AS relative FROM names
        UNION
        SELECT reach.series_id, team_name, b FROM reach
        JOIN links ON links.series_id = reach.series_id AND a = relative)
    SELECT series_id, team_name, first_season, last_season,
           min(relative) AS lineage, count(*) AS lineage_size
    FROM names JOIN reach USING (series_id, team_name) GROUP BY ALL"""
