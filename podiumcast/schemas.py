"""Key columns, column groups and schemas for all input tables.

A schema is a mapping from column name to Spark SQL type, in column order.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

SERIES_KEYS = ("series_id",)
SEASON_KEYS = (*SERIES_KEYS, "season")
RACE_KEYS = (*SEASON_KEYS, "round_number")
ENTRY_KEYS = (*RACE_KEYS, "driver_number")
DRIVER_KEYS = (*SERIES_KEYS, "driver_number")
EVENT_KEYS = (*SERIES_KEYS, "event_name")

RACE_KEY_SCHEMA = {"series_id": "bigint", "season": "int", "round_number": "int"}
ENTRY_KEY_SCHEMA = {**RACE_KEY_SCHEMA, "driver_number": "string"}

LAP_BESTS = {
    "q_best_lap_s": "double",
    "q_best_s1_s": "double",
    "q_best_s2_s": "double",
    "q_best_s3_s": "double",
    "q_quicklaps": "bigint",
}
QUALIFYING = {**LAP_BESTS, "q_top_speed_kmh": "double"}
IDENTITY = {
    "abbreviation": "string",
    "broadcast_name": "string",
    "full_name": "string",
    "team_name": "string",
}
RESULT = {
    "grid_position": "double",
    "finish_position": "double",
    "classified_position": "string",
    "finish_status": "string",
    "points": "double",
}
FORM = {
    "races_so_far": "bigint",
    "points_so_far": "double",
    "avg_position_so_far": "double",
    "win_rate_so_far": "double",
    "podium_rate_so_far": "double",
}

# Keep local session times as strings, because a timestamp would lose the UTC offset.
_SESSION_SUFFIX_TYPES = {"": "string", "_date": "string", "_date_utc": "timestamp_ntz"}

SCHEDULE = {
    "series_id": "bigint",
    "season": "int",
    "row_index": "int",
    "round_number": "int",
    "country": "string",
    "venue": "string",
    "official_event_name": "string",
    "event_date": "date",
    "event_name": "string",
    "event_format": "string",
    **{
        f"session{n}{suffix}": dtype
        for n in range(1, 6)
        for suffix, dtype in _SESSION_SUFFIX_TYPES.items()
    },
    "api_support": "boolean",
}
LAPS = {
    **ENTRY_KEY_SCHEMA,
    "abbreviation": "string",
    "lap_number": "int",
    "lap_time": "string",
    "sector1_time": "string",
    "sector2_time": "string",
    "sector3_time": "string",
    "lap_start_at": "timestamp",
    "lap_end_at": "timestamp",
    "received_at": "timestamp",
}
TELEMETRY = {
    **ENTRY_KEY_SCHEMA,
    "sampled_at": "timestamp",
    "speed": "double",
    "received_at": "timestamp",
}
ENTRANTS = {**ENTRY_KEY_SCHEMA, **IDENTITY}
RESULTS = {**ENTRY_KEY_SCHEMA, **RESULT, "published_at": "timestamp"}
FEATURES = {**ENTRY_KEY_SCHEMA, **QUALIFYING, **IDENTITY, "event_name": "string"}
LABELS = {**ENTRY_KEY_SCHEMA, **RESULT, "event_name": "string", "winner": "tinyint"}
SEASON_FILES = {
    "series_id": "bigint",
    "folder_name": "string",
    "file_name": "string",
    "csv_text": "string",
}

TABLES: Mapping[str, Schema] = {
    "event_schedule": SCHEDULE,
    "quali_laps": LAPS,
    "car_telemetry": TELEMETRY,
    "quali_results": ENTRANTS,
    "race_results": RESULTS,
    "stored_schedule": SCHEDULE,
    "stored_features": FEATURES,
    "stored_labels": LABELS,
    "season_files": SEASON_FILES,
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
