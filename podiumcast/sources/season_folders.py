"""Read series data from manually maintained ``season_<year>`` folders, each with up to three CSV files.

Headers vary between files, so columns are resolved against each file's own header. Each file is loaded
as one DataFrame row, and all files are parsed and cast in a single Spark job.
"""

from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.execution import ensure_min_partitions
from podiumcast.functions.csv_text import (
    csv_fields,
    split_csv_lines,
    parse_csv_records,
    join_fields,
    cast_field,
)
from podiumcast.functions.racing import (
    classification,
    event_name_or_default,
    winner_flag,
)
from podiumcast.operators.relational import skew_aware_join, aggregate_by
from podiumcast.schemas import (
    ENTRY_KEYS,
    FEATURES,
    LABELS,
    SEASON_KEYS,
    SERIES_KEYS,
    Schema,
)
from podiumcast.sources.filesystem import Location
from podiumcast.sources.tables import has_table, read_table

# Expected file names in a season folder.
FEATURES_FILE = "features_Q_pre_race.csv"
LABELS_FILE = "labels_R.csv"
SCHEDULE_FILE = "schedule.csv"

# Mappings from column name to CSV header name.
KEY_HEADERS = {
    "season": "Season",
    "round_number": "Round",
    "driver_number": "DriverNumber",
}
FEATURE_HEADERS = {
    **KEY_HEADERS,
    "q_best_lap_s": "Q_best_lap_s",
    "q_best_s1_s": "Q_best_s1_s",
    "q_best_s2_s": "Q_best_s2_s",
    "q_best_s3_s": "Q_best_s3_s",
    "q_quicklaps": "Q_quicklaps",
    "q_top_speed_kmh": "Q_top_speed_kmh",
    "abbreviation": "Abbreviation",
    "broadcast_name": "BroadcastName",
    "full_name": "FullName",
    "team_name": "TeamName",
    "event_name": "EventName",
}
LABEL_HEADERS = {
    **KEY_HEADERS,
    "grid_position": "GridPosition",
    "finish_position": "Position",
    "classified_position": "ClassifiedPosition",
    "finish_status": "Status",
    "points": "Points",
    "event_name": "EventName",
}
SCHEDULE_HEADERS = {
    "event_name": "EventName",
    "event_date": "EventDate",
    "event_format": "EventFormat",
    "race_start_local": "Session5Date",
    "race_start_utc": "Session5DateUtc",
}
# Candidate headers for a schedule's round number, in priority order. Falls back to the first column.
ROUND_HEADERS = ("RoundNumber", "index", "Round")

# Spark SQL type for each known header in the features and labels files.
HEADER_TYPES = {
    **{header: FEATURES[name] for name, header in FEATURE_HEADERS.items()},
    **{header: LABELS[name] for name, header in LABEL_HEADERS.items()},
}
_SCHEDULE_TYPES = {
    "round_number": "int",
    "event_date": "date",
    "race_start_utc": "timestamp_ntz",
}


def read_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per file from the ``season_files`` table if it exists, otherwise from the folders.

    The folder layout is ``series_<id>/season_<year>``. A single series may omit the first level,
    in which case its ``series_id`` is 0. Zero-byte files have an empty ``csv_text``.
    """
    if has_table(spark, data_dir, "season_files"):
        return read_table(spark, data_dir, "season_files")
    names = Location(spark, data_dir).listing()
    if any(name.startswith("series_") for name in names):
        folder_glob = f"{data_dir}/series_*/*"
        series_id_expr = (
            "try_cast(substr(element_at(parts, -3), length('series_') + 1) AS bigint)"
        )
    elif any(name.startswith("season_") for name in names):
        folder_glob, series_id_expr = f"{data_dir}/*", "0L"
    else:
        raise FileNotFoundError(f"No stored tables or season folders in {data_dir}")
    files_df = spark.read.format("binaryFile").load(f"{folder_glob}/*.csv")

    def parse_paths(df: DataFrame, *extra_exprs: str) -> DataFrame:
        name_exprs = (
            "element_at(parts, -2) AS folder_name",
            "element_at(parts, -1) AS file_name",
        )
        parts_df = df.withColumn("parts", F.split("path", "/"))
        return parts_df.selectExpr(
            f"{series_id_expr} AS series_id", *name_exprs, *extra_exprs
        ).filter("series_id IS NOT NULL")

    # Spark lists zero-byte files, but the scan returns no rows for them.
    paths = pa.array(map(unquote, files_df.inputFiles()), pa.string())
    paths_df = spark.createDataFrame(pa.table({"path": paths}))
    empty_files_df = (
        parse_paths(paths_df)
        .subtract(parse_paths(files_df))
        .withColumn("csv_text", F.lit(""))
    )
    return parse_paths(files_df, "string(content) AS csv_text").unionByName(
        empty_files_df
    )


def _parse_folder_season() -> Column:
    return cast_field(
        F.regexp_extract("folder_name", r"^season_([0-9]{4})\z", 1), "int"
    )


def build_folder_inventory(files_df: DataFrame) -> DataFrame:
    """Return each folder's season, per-file record counts and whether it is usable for training."""
    counted_df = files_df.withColumn(
        "records", F.greatest(F.size(split_csv_lines(F.col("csv_text"))) - 1, F.lit(0))
    )
    count_exprs = {
        f"{file_type}_records": f"bigint(max(if(file_name = '{name}', records, NULL)))"
        for file_type, name in [
            ("feature", FEATURES_FILE),
            ("label", LABELS_FILE),
            ("schedule", SCHEDULE_FILE),
        ]
    }
    state_expr = """CASE WHEN season IS NULL THEN 'misnamed'
                    WHEN feature_records IS NULL OR label_records IS NULL THEN 'incomplete'
                    ELSE 'complete' END AS state"""
    folders_df = aggregate_by(counted_df, [*SERIES_KEYS, "folder_name"], **count_exprs)
    return folders_df.withColumn("season", _parse_folder_season()).selectExpr(
        *SERIES_KEYS, "folder_name", "season", *count_exprs, state_expr
    )


def _filter_season_files(files_df: DataFrame, *file_names: str) -> DataFrame:
    matching_df = files_df.filter(F.col("file_name").isin(*file_names))
    return matching_df.withColumn("season", _parse_folder_season()).filter(
        "season IS NOT NULL"
    )


def find_complete_seasons(files_df: DataFrame) -> DataFrame:
    """Return the seasons whose folder contains both a features file and a labels file."""
    season_files_df = _filter_season_files(files_df, FEATURES_FILE, LABELS_FILE)
    has_both_files = f"bool_or(file_name = '{FEATURES_FILE}') AND bool_or(file_name = '{LABELS_FILE}')"
    return (
        aggregate_by(season_files_df, SEASON_KEYS, complete=has_both_files)
        .filter("complete")
        .drop("complete")
    )


def parse_csv_files(files_df: DataFrame, *file_names: str) -> DataFrame:
    """Split the named files from every season folder into ``lines`` and parse their ``header`` fields."""
    return (
        ensure_min_partitions(_filter_season_files(files_df, *file_names))
        .select(
            *SEASON_KEYS, "file_name", split_csv_lines(F.col("csv_text")).alias("lines")
        )
        .withColumn("header", F.coalesce(csv_fields(F.get("lines", 0)), F.array()))
    )


def _parse_records(
    csv_df: DataFrame, headers: Mapping[str, str | Column], schema: Schema, *keep: str
) -> DataFrame:
    """Return one row per record with the ``keep`` columns, raw ``fields`` and a typed column per header."""
    positions = F.array(
        *(F.array_position("header", header) for header in headers.values())
    )
    records_df = csv_df.withColumn("places", positions).select(
        *keep, "places", F.explode(parse_csv_records(F.col("lines"))).alias("fields")
    )
    typed_columns = [
        cast_field(
            F.expr(f"get(fields, int(places[{i}]) - 1)"), schema.get(name, "string")
        ).alias(name)
        for i, name in enumerate(headers)
    ]
    return records_df.select(*keep, "fields", *typed_columns)


def parse_feature_records(files_df: DataFrame) -> DataFrame:
    """Parse every season's features file into typed rows."""
    return _parse_records(
        parse_csv_files(files_df, FEATURES_FILE),
        FEATURE_HEADERS,
        FEATURES,
        *SERIES_KEYS,
    ).select(*FEATURES)


def parse_label_records(files_df: DataFrame) -> DataFrame:
    """Parse every season's labels file into typed rows. The winner flag is recomputed, not read from the file."""
    csv_df = parse_csv_files(files_df, LABELS_FILE).withColumn(
        "is_classified",
        F.array_contains("header", LABEL_HEADERS["classified_position"]),
    )
    return (
        _parse_records(csv_df, LABEL_HEADERS, LABELS, *SERIES_KEYS, "is_classified")
        .withColumn("classified_position", classification(F.col("is_classified")))
        .withColumn("winner", winner_flag())
        .select(*LABELS)
    )


def parse_schedule_records(
    files_df: DataFrame, round_headers: tuple[str, ...] = ROUND_HEADERS
) -> DataFrame:
    """Parse every season's schedule into typed rows; ``round_source`` is the header used for the round number."""
    round_candidates = [
        F.when(F.array_contains("header", name), name) for name in round_headers
    ]
    csv_df = parse_csv_files(files_df, SCHEDULE_FILE).withColumn(
        "round_source", F.coalesce(*round_candidates, F.get("header", 0))
    )
    headers = {"round_number": F.col("round_source"), **SCHEDULE_HEADERS}
    return (
        _parse_records(csv_df, headers, _SCHEDULE_TYPES, *SEASON_KEYS, "round_source")
        .withColumn("event_name", event_name_or_default())
        .select(*SEASON_KEYS, "round_number", "round_source", *SCHEDULE_HEADERS)
    )


def join_feature_label_records(
    files_df: DataFrame,
    folded: bool = False,
    null_keys: Sequence[str] = (),
    columns: Collection[str] = (),
) -> DataFrame:
    """Build each folder's panel by inner-joining its feature and label records on their raw string keys.

    The season comes from the folder name. ``feature_fields`` and ``label_fields`` hold the raw records
    serialized by ``join_fields``. If ``folded``, identical records are deduplicated before the join and
    ``copies`` counts the pairs each row represents. In that mode only the keys and the given ``columns``
    are cast, since the aggregation would shuffle even unused columns. Join keys that are empty or equal
    to a value in ``null_keys`` never match.
    """
    raw_keys = {f"{name}_text": header for name, header in KEY_HEADERS.items()}

    def prepare_join_input(
        file_name: str, headers: Mapping[str, str], schema: Schema
    ) -> DataFrame:
        column_headers = raw_keys | {
            name: header for name, header in headers.items() if name != "season"
        }
        records_df = _parse_records(
            parse_csv_files(files_df, file_name), column_headers, schema, *SEASON_KEYS
        )
        if null_keys:
            records_df = records_df.replace(list(null_keys), None, list(raw_keys))
        if not folded:
            return records_df.withColumn("fields", join_fields(F.col("fields")))
        selected_columns = [
            name
            for name in column_headers
            if name in (*raw_keys, *ENTRY_KEYS, *columns)
        ]
        projected_df = records_df.select(
            *SEASON_KEYS,
            join_fields(F.col("fields")).alias("fields"),
            *selected_columns,
        )
        return aggregate_by(projected_df, projected_df.columns, copies="count(*)")

    features_df = prepare_join_input(FEATURES_FILE, FEATURE_HEADERS, FEATURES)
    result_headers = {
        name: header for name, header in LABEL_HEADERS.items() if name not in FEATURES
    }
    labels_df = prepare_join_input(LABELS_FILE, result_headers, LABELS)
    joined_df = skew_aware_join(
        features_df.withColumnsRenamed(
            {"fields": "feature_fields", "copies": "partners"}
        ),
        labels_df.withColumnRenamed("fields", "label_fields"),
        [*SEASON_KEYS, *raw_keys],
        "inner",
    )
    if folded:
        joined_df = joined_df.withColumn("copies", F.expr("copies * partners")).drop(
            "partners"
        )
    return joined_df.select(
        *ENTRY_KEYS, *joined_df.drop(*ENTRY_KEYS, *raw_keys).columns
    )
