"""Build small test tables from dictionaries. Missing columns are filled with a default or null."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from podiumcast.schemas import FEATURES, LABELS, TABLES, Schema
from podiumcast.sources.tables import conform_to_schema

NOON = datetime(2026, 5, 2, 12, tzinfo=UTC)
PANEL = FEATURES | LABELS

_DEFAULTS = {
    "series_id": 1,
    "season": 2026,
    "round_number": 1,
    "row_index": 0,
    "driver_number": "1",
    "received_at": NOON,
    "published_at": NOON,
    "winner": 0,
}
_ARROW_TYPES = {
    "tinyint": pa.int8(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def after_noon(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert each tuple to a dictionary keyed by the space-separated ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_arrow_table(schema: Schema, rows: Iterable[Mapping]) -> pa.Table:
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    return pa.Table.from_pylist([_DEFAULTS | dict(row) for row in rows], arrow_schema)


def make_df(spark: SparkSession, schema: Schema, rows: Iterable[Mapping]) -> DataFrame:
    return conform_to_schema(
        spark.createDataFrame(make_arrow_table(schema, rows)), schema
    )


def append_input_file(data_dir: Path | str, name: str, rows: Iterable[Mapping]) -> None:
    """Append ``rows`` to an input table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLES[name], rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def list_data_files(directory: Path | str) -> set[Path]:
    """Recursively list the Spark part files in a directory. Rewritten files get new names."""
    return set(Path(directory).rglob("part-*"))
