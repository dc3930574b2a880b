"""Export season folders as single CSV files with fixed names, which Spark's built-in writers cannot produce.

Spark formats and sorts the records. One task then streams each file to a hidden temporary path through
Arrow's file systems (local or mounted, HDFS, S3, GCS) and renames it once complete. Task retries and reruns
are therefore idempotent, and the file list is never collected to the driver.

Combined files concatenate the season files just written, so each record is shuffled and sorted only once.
"""

import shutil
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumcast.execution import ensure_importable_on_workers, materialize
from podiumcast.schemas import IDENTITY, LAP_BESTS, RACE_KEYS, RESULT, SEASON_KEYS
from podiumcast.sources import season_folders as folders
from podiumcast.sources.filesystem import Location

# Column order and CSV header names for each file.
_FEATURE_VALUE_COLUMNS = (*LAP_BESTS, *IDENTITY, "q_top_speed_kmh")
_FEATURE_ORDER = (
    "driver_number",
    *_FEATURE_VALUE_COLUMNS,
    "season",
    "round_number",
    "event_name",
)
_LABEL_ORDER = ("driver_number", *RESULT, "round_number", "season", "event_name")
_SESSION_HEADERS = {"": "", "_date": "Date", "_date_utc": "DateUtc"}
FEATURE_COLUMNS = {name: folders.FEATURE_HEADERS[name] for name in _FEATURE_ORDER}
LABEL_COLUMNS = {name: folders.LABEL_HEADERS[name] for name in _LABEL_ORDER} | {
    "winner": "Winner"
}
SCHEDULE_COLUMNS = {
    "row_index": "index",
    "round_number": "RoundNumber",
    "country": "Country",
    "venue": "Location",
    "official_event_name": "OfficialEventName",
    "event_date": "EventDate",
    "event_name": "EventName",
    "event_format": "EventFormat",
    **{
        f"session{n}{suffix}": f"Session{n}{header_suffix}"
        for n in range(1, 6)
        for suffix, header_suffix in _SESSION_HEADERS.items()
    },
    "api_support": "ApiSupport",
    "season": "Season",
}

_FILE_KEYS = ("series_id", "folder_name", "file_name")
_FILE_SCHEMA = "series_id bigint, folder_name string, file_name string"
_OWNERSHIP_MARKER = "_SEASON_FOLDERS"
_COMBINED_FILE_NAMES = {
    name: name.replace(".csv", "_all.csv")
    for name in (folders.FEATURES_FILE, folders.LABELS_FILE)
}


def write_folders(
    schedule_df: DataFrame,
    features_df: DataFrame,
    labels_df: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write ``series_<id>/season_<year>/`` folders, with each series' combined files alongside them.

    Files with no rows are skipped and keep any existing content. Returns the ``header``, ``records`` count
    and ``csv_text`` of each written file. Raises ``FileExistsError`` if ``output_dir`` is non-empty and
    is not a previous export.
    """
    export_root = Location(schedule_df.sparkSession, output_dir)
    if export_root.listing() and not (export_root / _OWNERSHIP_MARKER).exists():
        raise FileExistsError(
            f"{output_dir} was not written as season folders by this library"
        )
    (export_root / _OWNERSHIP_MARKER).touch()
    uri = export_root.uri().replace("s3a://", "s3://", 1)

    file_specs = {
        folders.SCHEDULE_FILE: (schedule_df, SCHEDULE_COLUMNS),
        folders.FEATURES_FILE: (features_df, FEATURE_COLUMNS),
        folders.LABELS_FILE: (labels_df, LABEL_COLUMNS),
    }
    headers = {
        name: f"{','.join(columns.values())}\n".encode()
        for name, (_, columns) in file_specs.items()
    }
    lines_df = reduce(
        DataFrame.union,
        (_to_csv_lines(name, *spec) for name, spec in file_specs.items()),
    )

    ensure_importable_on_workers(schedule_df.sparkSession)
    season_files_df = materialize(
        lines_df.mapInArrow(
            lambda batches: _write_files(batches, uri, headers),
            f"{_FILE_SCHEMA}, season int",
        )
    )
    # Set the partition count explicitly, or Spark would coalesce the small file list into a single copy task.
    parts_df = (
        season_files_df.filter(F.col("file_name").isin(*_COMBINED_FILE_NAMES))
        .repartition(
            max(1, season_files_df.rdd.getNumPartitions()), "series_id", "file_name"
        )
        .sortWithinPartitions("series_id", "file_name", "season")
    )
    combined_files_df = materialize(
        parts_df.mapInArrow(
            lambda batches: _write_combined_files(batches, uri, headers), _FILE_SCHEMA
        )
    )
    manifest_df = season_files_df.select(*_FILE_KEYS).union(combined_files_df)
    files_df = manifest_df.mapInArrow(
        lambda batches: _read_files(batches, uri), f"{_FILE_SCHEMA}, csv_text string"
    )
    return files_df.selectExpr(
        *_FILE_KEYS,
        r"substring_index(csv_text, '\n', 1) AS header",
        r"""bigint(regexp_count(regexp_replace(csv_text, '"[^"]*+"', ''), '\n') - 1) AS records""",
        "csv_text",
    )


def _to_csv_lines(
    file_name: str, df: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Format rows as CSV lines, repartitioned by series and season and sorted in output order."""
    dtypes = dict(df.dtypes)
    line = F.array_join(
        F.array(*(_format_field(F.col(name), dtypes[name]) for name in columns)),
        ",",
        "",
    )
    sorted_df = (
        df.select(*RACE_KEYS, line.alias("line"))
        .repartition(*SEASON_KEYS)
        .sortWithinPartitions(*RACE_KEYS, "line")
    )
    path_columns = {
        "folder_name": F.format_string("season_%d", "season"),
        "file_name": F.lit(file_name),
    }
    return sorted_df.withColumns(path_columns).select(*_FILE_KEYS, "season", "line")


def _format_field(value: Column, dtype: str) -> Column:
    if dtype == "string":
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(value.rlike('[",\r\n]') | (value == ""), quoted).otherwise(value)
    return (
        F.initcap(value.cast("string")) if dtype == "boolean" else value.cast("string")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _build_directory_path(root: str, series_id: int, folder_name: str) -> str:
    return f"{root.rstrip('/')}/series_{series_id}/{folder_name}".rstrip("/")


@contextmanager
def _open_atomic_output(
    storage: FileSystem, directory: str, file_name: str
) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, then rename it to ``file_name`` on success."""
    temp_path = f"{directory}/.{uuid.uuid4().hex}.draft"
    storage.create_dir(directory)
    with storage.open_output_stream(temp_path, buffer_size=2**16) as stream:
        yield stream
    storage.move(temp_path, f"{directory}/{file_name}")


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, headers: Mapping[str, bytes]
) -> Iterator[pa.RecordBatch]:
    storage, root = FileSystem.from_uri(uri)
    for file_key, records in groupby(
        _iter_rows(batches), itemgetter(*_FILE_KEYS, "season")
    ):
        series_id, folder_name, file_name, season = file_key
        with _open_atomic_output(
            storage, _build_directory_path(root, series_id, folder_name), file_name
        ) as stream:
            stream.write(headers[file_name])
            for record in records:
                stream.write(f"{record['line']}\n".encode())
        columns = [
            [series_id],
            [folder_name],
            [file_name],
            pa.array([season], pa.int32()),
        ]
        yield pa.record_batch(columns, names=[*_FILE_KEYS, "season"])


def _write_combined_files(
    batches: Iterator[pa.RecordBatch], uri: str, headers: Mapping[str, bytes]
) -> Iterator[pa.RecordBatch]:
    """Concatenate the given season files into one combined file per series and file type."""
    storage, root = FileSystem.from_uri(uri)
    for (series_id, file_name), parts in groupby(
        _iter_rows(batches), itemgetter("series_id", "file_name")
    ):
        with _open_atomic_output(
            storage,
            _build_directory_path(root, series_id, ""),
            _COMBINED_FILE_NAMES[file_name],
        ) as stream:
            stream.write(headers[file_name])
            for part in parts:
                directory = _build_directory_path(root, series_id, part["folder_name"])
                with storage.open_input_file(f"{directory}/{file_name}") as source:
                    source.seek(len(headers[file_name]))
                    shutil.copyfileobj(source, stream)
        yield pa.record_batch(
            [[series_id], [""], [_COMBINED_FILE_NAMES[file_name]]], names=_FILE_KEYS
        )


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    storage, root = FileSystem.from_uri(uri)
    for file in _iter_rows(batches):
        directory = _build_directory_path(root, file["series_id"], file["folder_name"])
        with storage.open_input_file(f"{directory}/{file['file_name']}") as stream:
            yield pa.RecordBatch.from_pylist(
                [file | {"csv_text": stream.read().decode()}]
            )
