"""Infer and profile the columns of CSV sheets. Schemas are stored as data because they vary by season."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podiumcast.functions.csv_text import parse_csv_records, split_fields, cast_field
from podiumcast.operators.correlation import name_correlations, pairwise_correlations
from podiumcast.operators.panel import ensure_copies_column
from podiumcast.operators.profiling import histograms
from podiumcast.operators.relational import skew_aware_join, aggregate_by
from podiumcast.schemas import SEASON_KEYS, SERIES_KEYS

MAX_HISTOGRAM_COLUMNS = 12


def compare_headers(sheets: DataFrame, seasons: DataFrame) -> DataFrame:
    """Report schema drift: how many of a championship's ``seasons`` have each column, and which lack it.

    Championships with a single season are excluded.
    """
    series_seasons = aggregate_by(
        seasons, SERIES_KEYS, years="collect_set(season)"
    ).filter("size(years) > 1")
    column_names = sheets.select(
        *SEASON_KEYS, F.expr("explode(array_distinct(header)) AS column_name")
    )
    column_seasons = aggregate_by(
        column_names, [*SERIES_KEYS, "column_name"], present="collect_set(season)"
    )
    return (
        skew_aware_join(column_seasons, series_seasons, SERIES_KEYS, "inner")
        .filter("arrays_overlap(years, present)")
        .withColumn("missing", F.expr("sort_array(array_except(years, present))"))
        .selectExpr(
            *SERIES_KEYS,
            "column_name",
            "bigint(size(years) - size(missing)) AS seasons_present",
            "array_join(cast(missing AS array<string>), ',') AS missing_seasons",
            "size(missing) = 0 AS is_common",
        )
    )


def infer_column_types(sheets: DataFrame) -> DataFrame:
    """Return the first header position (``place``), missing count and inferred type per file and column."""
    file_keys = [*SEASON_KEYS, "file_name"]
    column_positions = F.expr("""
        transform(array_distinct(header),
                  name -> struct(name AS column_name, int(array_position(header, name)) - 1 AS place))
    """)
    cells = (
        sheets.withColumn("columns", column_positions)
        .select(
            *file_keys,
            "columns",
            F.explode_outer(parse_csv_records(F.col("lines"))).alias("fields"),
        )
        # Use inline_outer: inline would add a filter on the array that Spark re-evaluates at the scan.
        .selectExpr(*file_keys, "fields", "inline_outer(columns)")
        .filter("place IS NOT NULL")
        .selectExpr("*", "get(fields, place) AS field")
        .selectExpr(
            "*",
            r"""CASE WHEN field IS NULL OR field IN ('', 'nan') THEN 0
                     WHEN NOT field RLIKE r'^-?[0-9]+(\.[0-9]+)?\z' THEN 3
                     WHEN contains(field, '.') THEN 2
                     ELSE 1 END AS breadth""",
        )
    )
    return aggregate_by(
        cells,
        [*file_keys, "column_name", "place"],
        records="count(fields)",
        missing="count_if(fields IS NOT NULL AND breadth = 0)",
        inferred_type="array('empty', 'integer', 'float', 'text')[max(breadth)]",
    )


def resolve_panel_columns(
    inferred_types: DataFrame,
    labels_file: str,
    declared_types: Mapping[str, str],
    keys: Collection[str],
) -> DataFrame:
    """Resolve each season's panel schema, numbering columns by ``index`` with numeric columns first.

    If both files have a column, the features file takes precedence. A column's type comes from
    ``declared_types``, falling back to the inferred type. ``keys`` are identifiers and never count as numeric.
    """
    source_sql = (
        f"min(struct(file_name = '{labels_file}' AS in_labels, place, inferred_type))"
    )
    type_map_args = ", ".join(
        f"'{name}', '{dtype}'" for name, dtype in declared_types.items()
    )
    column_type = F.expr(
        f"""
        coalesce(try_element_at(map({type_map_args}), column_name),
                 decode(inferred_type, 'integer', 'bigint', 'float', 'double', 'string'))"""
    )
    is_numeric = (F.col("column_type") != "string") & ~F.col("column_name").isin(*keys)
    index_window = Window.partitionBy(*SEASON_KEYS).orderBy(
        F.desc("is_numeric"), "in_labels", "place"
    )
    return (
        aggregate_by(inferred_types, [*SEASON_KEYS, "column_name"], source=source_sql)
        .select(*SEASON_KEYS, "column_name", "source.*")
        .withColumn("column_type", column_type)
        .withColumn("is_numeric", is_numeric)
        .withColumn("index", F.row_number().over(index_window) - 1)
    )


def resolve_numeric_columns(
    inferred_types: DataFrame, labels_file: str, keys: Collection[str]
) -> DataFrame:
    """Resolve a schema like ``resolve_panel_columns``, excluding ``keys`` and columns with any text value.

    A name present in both files yields two columns, suffixed ``_x`` for features and ``_y`` for labels.
    """
    in_both_files = (
        F.count("*").over(Window.partitionBy(*SEASON_KEYS, "column_name")) > 1
    )
    resolved_name = F.concat_ws(
        "_", "column_name", F.when(in_both_files, F.expr("if(in_labels, 'y', 'x')"))
    )
    index_window = Window.partitionBy(*SEASON_KEYS).orderBy("in_labels", "place")
    return (
        inferred_types.filter(~F.col("column_name").isin(*keys))
        .withColumn("in_labels", F.col("file_name") == labels_file)
        .withColumn("column_name", resolved_name)
        .filter("inferred_type != 'text'")
        .withColumn("index", F.row_number().over(index_window) - 1)
        .selectExpr("*", "'double' AS column_type", "true AS is_numeric")
    )


def collect_column_lists(column_metadata: DataFrame) -> DataFrame:
    """Collect ``resolve_panel_columns`` output into one ``columns`` array per season, in index order."""
    struct_sql = "struct(index, column_name, in_labels, place, column_type, is_numeric)"
    return aggregate_by(
        column_metadata,
        SEASON_KEYS,
        columns=f"sort_array(collect_list({struct_sql}))",
        numeric_columns="int(count_if(is_numeric))",
    )


def parse_panel_values(
    panel: DataFrame, column_lists: DataFrame, *keep: str
) -> DataFrame:
    """Parse panel records using their season's schema from ``collect_column_lists``.

    ``values`` holds the numeric columns with non-finite values set to null, and ``gaps`` holds a null
    flag for every column. ``keep`` lists extra SQL expressions to select.
    """

    def parse_field(column: Column) -> Column:
        fields = F.when(column.in_labels, F.col("label_fields")).otherwise(
            F.col("feature_fields")
        )
        field = F.get(fields, column.place)
        return (
            F.when(column.column_type == "double", cast_field(field, "double"))
            .when(column.column_type == "string", F.when(field != "", 0.0))
            .otherwise(cast_field(field, "bigint"))
        )

    parsed_df = (
        skew_aware_join(ensure_copies_column(panel), column_lists, SEASON_KEYS, "inner")
        .withColumns(
            {
                name: split_fields(F.col(name))
                for name in ("feature_fields", "label_fields")
            }
        )
        .withColumn("read", F.transform("columns", parse_field))
    )
    return parsed_df.selectExpr(
        *SEASON_KEYS,
        "copies",
        *keep,
        "transform(slice(read, 1, numeric_columns), v -> if(abs(v) < double('inf'), v, NULL)) AS values",
        "transform(read, v -> v IS NULL) AS gaps",
    )


def compute_column_histograms(
    parsed_df: DataFrame, column_lists: DataFrame
) -> DataFrame:
    """Compute histograms of each season's first numeric columns from ``parse_panel_values``, keyed by name."""
    explode_sql = (
        f"posexplode(slice(values, 1, {MAX_HISTOGRAM_COLUMNS})) AS (column_name, value)"
    )
    histograms_by_index = histograms(
        parsed_df.selectExpr(*SEASON_KEYS, "copies", explode_sql), SEASON_KEYS
    )
    return _with_column_names(histograms_by_index, column_lists).selectExpr(
        *SEASON_KEYS,
        "names[column_name] AS column_name",
        "bin",
        "lo",
        "hi",
        "row_count",
    )


def compute_column_correlations(
    parsed_df: DataFrame, column_lists: DataFrame
) -> DataFrame:
    """Compute pairwise correlations of each season's numeric columns from ``parse_panel_values``, keyed by name."""
    return name_correlations(
        _with_column_names(pairwise_correlations(parsed_df, SEASON_KEYS), column_lists),
        SEASON_KEYS,
    )


def _with_column_names(df: DataFrame, column_lists: DataFrame) -> DataFrame:
    return skew_aware_join(
        df,
        column_lists.selectExpr(*SEASON_KEYS, "columns.column_name AS names"),
        SEASON_KEYS,
    )
