"""DuckDB SQL for the season folder reports."""

from podiumcast.plans.common_sql import CSV_FILE_CTES, text_field_sql

DISCOVER_SEASON_FOLDERS = f"""
    WITH {CSV_FILE_CTES}
    SELECT series_id, folder_name, season,
           max(len(lines[2:])) FILTER (file_name = 'features_Q_pre_race.csv') AS feature_records,
           max(len(lines[2:])) FILTER (file_name = 'labels_R.csv') AS label_records,
           max(len(lines[2:])) FILTER (file_name = 'schedule.csv') AS schedule_records,
           CASE WHEN season IS NULL THEN 'misnamed'
                WHEN feature_records + label_records IS NULL THEN 'incomplete'
                ELSE 'complete' END AS state
    FROM texts GROUP BY series_id, folder_name, season"""

LOAD_SCHEDULE_FILES = f"""
    WITH {CSV_FILE_CTES},
    sourced AS (
        SELECT *, coalesce([name FOR name IN ['RoundNumber', 'index', 'Round']
                            IF list_contains(header, name)][1], header[1]) AS round_source
        FROM records WHERE file_name = 'schedule.csv'),
    numbered AS (
        SELECT *, try_cast(fields[list_position(header, round_source)] AS DOUBLE) AS number
        FROM sourced)
    SELECT series_id, season, try_cast(if(number % 1 = 0, number, NULL) AS INTEGER) AS round_number,
           round_source,
           coalesce({text_field_sql("EventName")}, 'Round ' || round_number) AS event_name,
           try_strptime({text_field_sql("EventDate")}, '%Y-%m-%d')::DATE AS event_date,
           {text_field_sql("EventFormat")} AS event_format,
           {text_field_sql("Session5Date")} AS race_start_local,
           try_strptime({text_field_sql("Session5DateUtc")}, '%Y-%m-%d %H:%M:%S') AS race_start_utc
    FROM numbered"""

COMPARE_SEASON_SCHEMAS = f"""
    WITH {CSV_FILE_CTES},
    compared AS (
        SELECT series_id, season, list_concat(feature_header, label_header) AS names FROM complete
        QUALIFY count(*) OVER (PARTITION BY series_id) >= 2),
    every_name AS (SELECT DISTINCT series_id, unnest(names) AS column_name FROM compared),
    checked AS (
        SELECT *, list_contains(names, column_name) AS has_it
        FROM every_name JOIN compared USING (series_id))
    SELECT series_id, column_name, count(*) FILTER (has_it) AS seasons_present,
           coalesce(string_agg(season, ',' ORDER BY season) FILTER (NOT has_it), '') AS missing_seasons,
           bool_and(has_it) AS is_common
    FROM checked GROUP BY ALL"""

INFER_FILE_COLUMN_TYPES = rf"""
    WITH {CSV_FILE_CTES},
    names AS (
        SELECT DISTINCT series_id, season, file_name, unnest(header) AS column_name FROM sheets
        WHERE file_name IN ('features_Q_pre_race.csv', 'labels_R.csv')),
    cells AS (
        SELECT *, nullif(nullif(fields[list_position(header, column_name)], ''), 'nan') AS cell
        FROM names LEFT JOIN records USING (series_id, season, file_name))
    SELECT series_id, season, file_name, column_name, count(fields) AS records,
           count(fields) - count(cell) AS missing,
           CASE WHEN count(cell) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) THEN 'integer'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'float'
                ELSE 'text' END AS inferred_type
    FROM cells GROUP BY ALL"""

_NUMERIC_UNPIVOT_CTES = rf"""{CSV_FILE_CTES},
    paired_files AS (
        SELECT series_id, season, file_name = 'labels_R.csv' AS in_labels, header,
               list_intersect(feature_header, label_header) AS shared,
               [[nullif(nullif(field, ''), 'nan') FOR field IN line] FOR line IN grid[2:]] AS body
        FROM sheets JOIN complete USING (series_id, season)
        WHERE file_name IN ('features_Q_pre_race.csv', 'labels_R.csv')),
    headed AS (SELECT *, unnest(header) AS name, generate_subscripts(header, 1) AS place FROM paired_files),
    numeric_columns AS (
        SELECT series_id, season, in_labels, place,
               name || if(list_contains(shared, name), if(in_labels, '_y', '_x'), '') AS column_name,
               row_number() OVER (PARTITION BY series_id, season ORDER BY in_labels, place) AS nth,
               count(*) OVER (PARTITION BY series_id, season) AS width
        FROM headed
        WHERE place = list_position(header, name) AND name NOT IN ('DriverNumber', 'Season', 'Round')
          AND len([line FOR line IN body IF NOT regexp_full_match(line[place], '-?[0-9]+(\.[0-9]+)?')]) = 0),
    keyed AS (
        SELECT series_id, season, in_labels, fields, {text_field_sql("DriverNumber")} AS car,
               {text_field_sql("Season")} AS own_season, {text_field_sql("Round")} AS own_round
        FROM (SELECT * EXCLUDE (body), unnest(body) AS fields FROM paired_files)),
    pairs AS MATERIALIZED (
        SELECT series_id, season, row_number() OVER () AS pair, f.fields AS features, l.fields AS labels
        FROM keyed f JOIN keyed l USING (series_id, season, car, own_season, own_round)
        WHERE l.in_labels AND NOT f.in_labels),
    cells AS (
        SELECT series_id, season, pair, column_name, nth, width,
               if(in_labels, labels[place], features[place])::DOUBLE AS value
        FROM pairs JOIN numeric_columns USING (series_id, season))"""

SEASON_FOLDER_HISTOGRAMS = f"""
    WITH {_NUMERIC_UNPIVOT_CTES},
    ranges AS (
        SELECT series_id, season, column_name, if(min(value) = max(value), 0.5, 0) AS margin,
               min(value) - margin AS lo, max(value) + margin AS hi
        FROM cells WHERE nth <= 12 AND value IS NOT NULL GROUP BY series_id, season, column_name),
    counts AS (
        SELECT series_id, season, column_name, least(25, floor(25 * (value - lo) / (hi - lo)) + 1) AS bin,
               count(*) AS found
        FROM cells JOIN ranges USING (series_id, season, column_name) WHERE value IS NOT NULL GROUP BY ALL)
    SELECT series_id, season, column_name, bin::INTEGER AS bin, lo, hi, coalesce(found, 0) AS row_count
    FROM (SELECT *, unnest(range(1, 26)) AS bin FROM ranges)
    LEFT JOIN counts USING (series_id, season, column_name, bin)"""

SEASON_FOLDER_CORRELATIONS = f"""
    WITH {_NUMERIC_UNPIVOT_CTES},
    both_values AS (
        SELECT series_id, season, a.column_name AS column_a, b.column_name AS column_b,
               a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
        FROM cells a JOIN cells b USING (series_id, season, pair) WHERE a.width > 1)
    SELECT series_id, season, column_a, column_b, count(x) AS pair_rows,
           if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
    FROM both_values GROUP BY ALL"""
