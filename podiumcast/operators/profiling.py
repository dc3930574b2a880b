"""Data quality profiling. These operators report statistics without modifying the data."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from podiumcast.execution import materialize
from podiumcast.functions.numbers import finite_or_null
from podiumcast.operators.panel import weighted_count_sql, ensure_copies_column
from podiumcast.operators.relational import skew_aware_join, aggregate_by
from podiumcast.schemas import ENTRY_KEYS
from podiumcast.settings import MAX_GRID_POSITION, MAX_SPEED_KMH

HISTOGRAM_BINS = 25
TOP_DRIVERS = 10
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
_SKETCH_VALUES = QUANTILE_ACCURACY // 2


class Rule(NamedTuple):
    """A data quality rule whose comparison matches a column's implausible values."""

    name: str
    column: str
    comparison: str

    @property
    def is_broken(self) -> str:
        return f"{self.column} {self.comparison}"


INVALID_LAP = Rule("invalid_lap", "q_best_lap_s", "<= 0")
EXCESS_SPEED = Rule("excess_speed", "q_top_speed_kmh", f"> {MAX_SPEED_KMH}")
IMPOSSIBLE_GRID = Rule("impossible_grid", "grid_position", f"> {MAX_GRID_POSITION}")
RULES = (INVALID_LAP, EXCESS_SPEED, IMPOSSIBLE_GRID)


def value_columns(df: DataFrame) -> list[str]:
    """Return all columns except the entry keys and ``copies``, in schema order."""
    return df.drop(*ENTRY_KEYS, "copies").columns


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the ``value_columns`` that have a numeric type."""
    return [
        name
        for name in value_columns(df)
        if isinstance(df.schema[name].dataType, NumericType)
    ]


def summarize_by_subject(
    df: DataFrame,
    group_cols: Sequence[str],
    subject_col: str,
    measures: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Aggregate several subjects in one pass, returning one row per group and subject.

    ``measures`` maps each subject to its named SQL aggregates. Subject names are output in ``subject_col``.
    """
    struct_fields = [
        ", ".join(
            [
                f"'{subject}' AS {subject_col}",
                *(f"{sql} AS {name}" for name, sql in aggregates.items()),
            ]
        )
        for subject, aggregates in measures.items()
    ]
    array_sql = f"array({', '.join(f'struct({fields})' for fields in struct_fields)})"
    return aggregate_by(
        ensure_copies_column(df), group_cols, found=array_sql
    ).selectExpr(*group_cols, "inline(found)")


def profile_columns(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the data type, row count and null count per group and column."""
    dtypes = dict(df.dtypes)
    measures = {
        name: {
            "column_type": f"'{dtypes[name]}'",
            "joined_rows": "sum(copies)",
            "null_rows": weighted_count_sql(f"{name} IS NULL"),
        }
        for name in value_columns(df)
    }
    return summarize_by_subject(df, group_cols, "column_name", measures)


def count_rule_violations(
    df: DataFrame, group_cols: Sequence[str], rules: Iterable[Rule] = RULES
) -> DataFrame:
    """Count checked values and violations per group and rule. Nulls are not violations.

    Rules on columns missing from ``df`` are skipped.
    """
    measures = {
        rule.name: {
            "checked_rows": weighted_count_sql(f"{rule.column} IS NOT NULL"),
            "violations": weighted_count_sql(rule.is_broken),
        }
        for rule in rules
        if rule.column in df.columns
    }
    return summarize_by_subject(df, group_cols, "rule_name", measures)


def rank_value_counts(
    df: DataFrame, group_cols: Sequence[str], column: str, top_n: int | None = None
) -> DataFrame:
    """Count each non-null value per group and rank by descending count, breaking ties by value."""
    non_null_df = ensure_copies_column(df).filter(F.col(column).isNotNull())
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc("appearances"), column)
    ranked_df = aggregate_by(
        non_null_df, [*group_cols, column], appearances="sum(copies)"
    ).withColumn("appearance_rank", F.row_number().over(rank_window))
    return (
        ranked_df
        if top_n is None
        else ranked_df.filter(F.col("appearance_rank") <= top_n)
    )


def unpivot_numeric_columns(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per non-null value, with ``column_name``, ``value`` and ``copies``."""
    cast_exprs = [F.expr(f"double({name}) AS {name}") for name in columns]
    unpivoted_df = ensure_copies_column(df).unpivot(
        [*group_cols, "copies"], cast_exprs, "column_name", "value"
    )
    return unpivoted_df.filter("value IS NOT NULL")


def histograms(
    unpivoted_df: DataFrame, group_cols: Sequence[str], num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms per group and column from ``unpivot_numeric_columns`` output.

    Only finite values are counted. Bins are numbered from 1 and span the minimum to the maximum, which
    falls in the last bin. A constant column is centred in a range of width 1. Empty bins are included.
    """
    keys = [*group_cols, "column_name"]
    finite_df = ensure_copies_column(unpivoted_df).filter(
        finite_or_null("value").isNotNull()
    )
    value_counts = materialize(
        aggregate_by(finite_df, [*keys, "value"], copies="sum(copies)")
    )
    margin = "if(min(value) = max(value), 0.5, 0)"
    bounds = aggregate_by(
        value_counts, keys, lo=f"min(value) - {margin}", hi=f"max(value) + {margin}"
    )
    bin_number = f"int(least({num_bins - 1}, floor(try_divide({num_bins} * (value - lo), hi - lo))) + 1)"
    binned_df = skew_aware_join(value_counts, bounds, keys, "inner").selectExpr(
        "*", f"{bin_number} AS bin"
    )
    bin_counts = aggregate_by(binned_df, [*keys, "bin"], row_count="sum(copies)")
    all_bins = bounds.selectExpr("*", f"explode(sequence(1, {num_bins})) AS bin")
    return all_bins.join(bin_counts, [*keys, "bin"], "left").fillna(0, ["row_count"])


def approx_quantiles(
    df: DataFrame, group_cols: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute a column's exact count and maximum, and approximate percentiles such as ``p50``.

    Each task shuffles one small sketch per group, so a group's values are never collected in one task.
    """
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    stats_df = aggregate_by(
        df.filter(F.col(column).isNotNull()),
        group_cols,
        value_count="count(*)",
        max_value=f"max({column})",
        estimates=f"percentile_approx({column}, array({probabilities}), {QUANTILE_ACCURACY})",
    )
    estimates = [
        f"estimates[{i}] AS p{percentile:02d}"
        for i, percentile in enumerate(percentiles)
    ]
    return stats_df.selectExpr(*group_cols, "value_count", "max_value", *estimates)


def approx_weighted_quantiles(
    df: DataFrame, group_cols: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute the exact count and the percentiles of ``approx_quantiles``, weighted by ``copies``.

    To avoid expanding the rows, those with the same weight are sketched together into evenly spaced
    quantiles, each representing an equal share of their total weight. This at most doubles the error.
    """
    probabilities = ", ".join(
        f"{(i + 0.5) / _SKETCH_VALUES}D" for i in range(_SKETCH_VALUES)
    )
    sketches = aggregate_by(
        ensure_copies_column(df).filter(F.col(column).isNotNull()),
        [*group_cols, "copies"],
        weight="sum(copies)",
        values=f"percentile_approx({column}, array({probabilities}), {QUANTILE_ACCURACY})",
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_df = sketches.selectExpr(
        *group_cols, "weight", "explode(values) AS value"
    ).withColumns(
        {
            "up_to": F.sum("weight").over(group_window.orderBy("value")),
            "total": F.sum("weight").over(group_window),
        }
    )
    estimates = {
        f"p{p:02d}": f"min(value) FILTER (WHERE up_to / total >= {p / 100})"
        for p in percentiles
    }
    return aggregate_by(
        cumulative_df,
        group_cols,
        value_count=f"sum(weight) div {_SKETCH_VALUES}",
        **estimates,
    )


def approx_distinct_counts(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Estimate each column's distinct count, per season and overall (scope ``all``).

    A value is counted once per championship it appears in. The per-season theta sketches are merged for
    the total. A sketch keeps the 2^14 smallest hashes, so it is exact up to that cardinality, has about
    1% error beyond it, and is independent of row order and duplicates.
    """
    sketch_exprs = {
        name: f"theta_sketch_agg(if({column} IS NULL, NULL, xxhash64(series_id, {column})), 14)"
        for name, column in columns.items()
    }
    season_sketches = aggregate_by(df, ["season"], row_count="count(*)", **sketch_exprs)
    merged_sketches = aggregate_by(
        season_sketches,
        [],
        row_count="coalesce(sum(row_count), 0)",
        **{name: f"theta_union_agg({name}, 14)" for name in columns},
    )
    measures = [
        "row_count",
        *(f"theta_sketch_estimate({name}) AS {name}" for name in columns),
    ]
    return season_sketches.selectExpr("string(season) AS scope", *measures).unionByName(
        merged_sketches.selectExpr("'all' AS scope", *measures)
    )
