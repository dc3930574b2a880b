"""Reports on CSV season folders."""

from pyspark.sql import DataFrame, SparkSession

from podiumcast.execution import materialize
from podiumcast.operators.sheet_columns import (
    compute_column_correlations,
    compute_column_histograms,
    collect_column_lists,
    compare_headers,
    infer_column_types,
    resolve_numeric_columns,
    parse_panel_values,
)
from podiumcast.sources.season_folders import (
    FEATURES_FILE,
    KEY_HEADERS,
    LABELS_FILE,
    find_complete_seasons,
    build_folder_inventory,
    join_feature_label_records,
    read_season_files,
    parse_schedule_records,
    parse_csv_files,
)


def discover_season_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify season folders, count their records and flag those usable for training."""
    return build_folder_inventory(read_season_files(spark, data_dir))


def load_schedule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all schedule files into one typed table, normalizing the round column name."""
    return parse_schedule_records(read_season_files(spark, data_dir))


def compare_season_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are common to all complete seasons of a series and which are missing from some."""
    files = read_season_files(spark, data_dir)
    return compare_headers(
        parse_csv_files(files, FEATURES_FILE, LABELS_FILE), find_complete_seasons(files)
    )


def infer_file_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from each file's values to detect schema drift."""
    files = read_season_files(spark, data_dir)
    return infer_column_types(parse_csv_files(files, FEATURES_FILE, LABELS_FILE)).drop(
        "place"
    )


def season_folder_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms for the first twelve numeric columns in each folder's own schema."""
    return compute_column_histograms(*_load_numeric_values(spark, data_dir))


def season_folder_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations for each folder with at least two numeric columns."""
    values, column_lists = _load_numeric_values(spark, data_dir)
    return compute_column_correlations(values.filter("size(values) > 1"), column_lists)


def _load_numeric_values(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the numeric column values of the joined feature and label records, and the lists of those columns."""
    files = read_season_files(spark, data_dir)
    column_types = infer_column_types(
        parse_csv_files(files, FEATURES_FILE, LABELS_FILE)
    )
    column_lists = materialize(
        collect_column_lists(
            resolve_numeric_columns(column_types, LABELS_FILE, KEY_HEADERS.values())
        )
    )
    return (
        parse_panel_values(
            join_feature_label_records(files, folded=True, null_keys=["nan"]),
            column_lists,
        ),
        column_lists,
    )
