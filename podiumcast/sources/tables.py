"""Readers for input tables, stored in a data directory as ``<name>.parquet`` or ``<name>.csv``.

Either may be a single file or a directory. Columns are matched by name to the declared schema:
missing columns are null, extra columns are dropped, and NaN becomes null.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from podiumcast.schemas import TABLES, Schema, to_ddl
from podiumcast.sources.filesystem import Location

# Standard CSV that preserves values exactly, including line breaks and surrounding whitespace.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS][XXX]",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# An unquoted empty field is always read as null. Setting nullValue to a Unicode noncharacter prevents
# a quoted empty field from being read as null too.
_CSV_READ_OPTIONS = {
    **CSV_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "nullValue": "\uffff",
}
# The large feeds contain no free text, so their files are splittable and can be read in parallel.
_SINGLE_LINE_TABLES = ("quali_laps", "car_telemetry", "race_results")


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, replacing NaN with null."""

    def build_cast_expr(name: str, dtype: str) -> str:
        expr = f"cast({name if name in df.columns else 'NULL'} AS {dtype})"
        return (
            f"nanvl({expr}, NULL) AS {name}"
            if dtype == "double"
            else f"{expr} AS {name}"
        )

    return df.selectExpr(
        *(build_cast_expr(name, dtype) for name, dtype in schema.items())
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan."""
    return conform_to_schema(spark.range(0).limit(0), schema)


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: Schema,
    partition_cols: Iterable[str] = (),
    **options,
) -> DataFrame:
    """Read CSV files that share a header, which may list the columns in any order.

    A file with a different header fails the read instead of producing misaligned columns.
    """
    sample_file = next(
        filter(None, (Location(spark, path).any_file() for path in paths)), None
    )
    if sample_file is None:
        return create_empty_df(spark, schema)
    header = [
        name.strip('"') for name in sample_file.first_line().lstrip("\ufeff").split(",")
    ]
    read_schema = {
        name: schema.get(name, "string") for name in [*header, *partition_cols]
    }
    reader = spark.read.schema(to_ddl(read_schema)).options(
        **_CSV_READ_OPTIONS | options
    )
    return conform_to_schema(reader.csv(list(paths)), schema)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists as Parquet or CSV."""
    return any(
        Location(spark, f"{data_dir}/{name}.{extension}").exists()
        for extension in ("parquet", "csv")
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read a declared table, returning an empty DataFrame if it is ``optional`` and missing."""
    schema = TABLES[name]
    base_path = f"{data_dir}/{name}"
    if Location(spark, f"{base_path}.parquet").exists():
        return conform_to_schema(
            spark.read.schema(to_ddl(schema)).parquet(f"{base_path}.parquet"), schema
        )
    if Location(spark, f"{base_path}.csv").exists():
        return read_csv(
            spark,
            [f"{base_path}.csv"],
            schema,
            multiLine=name not in _SINGLE_LINE_TABLES,
        )
    if optional:
        return create_empty_df(spark, schema)
    raise FileNotFoundError(f"No table {name} in {data_dir}")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a declared Parquet table as a streaming file source."""
    schema = TABLES[name]
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    path = f"{data_dir}/{name}.parquet"
    location = Location(spark, path)
    if location.exists() and not location.is_folder():
        # A streaming file source accepts a directory or a glob pattern, but not a single file path.
        path = f"{data_dir}/{{{name}.parquet}}"
    return conform_to_schema(reader.parquet(path), schema)
