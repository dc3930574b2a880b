"""Build the panel: the inner join of features and labels on the entry keys.

An entry with m feature rows and n label rows fans out to m * n rows. Statistics can avoid the full
fan-out: ``build_weighted_panel`` collapses duplicate label rows into one with a ``copies`` count, and
the aggregation operators use that column as a row weight when it is present.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumcast.operators.relational import skew_aware_join, aggregate_by
from podiumcast.schemas import ENTRY_KEYS, SEASON_KEYS


def build_panel(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Join features to labels, keeping the feature row's event name. Unmatched rows are dropped."""
    return skew_aware_join(features, labels.drop("event_name"), ENTRY_KEYS, "inner")


def max_pairs_per_key(
    features: DataFrame, labels: DataFrame, keys: Sequence[str]
) -> float:
    """Return an upper bound on the panel row count of any key, without running the join."""
    combined_df = features.selectExpr(*keys, "1D AS is_feature").union(
        labels.selectExpr(*keys, "0D")
    )
    bounds = aggregate_by(
        combined_df, keys, pairs="sum(is_feature) * sum(1 - is_feature)"
    )
    return bounds.agg(F.max("pairs")).first()[0] or 0


def build_weighted_panel(
    features: DataFrame, labels: DataFrame, *label_columns: str
) -> DataFrame:
    """Build the panel with only ``label_columns`` from the labels; each row represents ``copies`` joined rows."""
    return build_panel(
        features, aggregate_by(labels, [*ENTRY_KEYS, *label_columns], copies="count(*)")
    )


def ensure_copies_column(df: DataFrame) -> DataFrame:
    """Add the ``copies`` weight column with a default of 1 if it is missing."""
    return df if "copies" in df.columns else df.selectExpr("*", "1L AS copies")


def weighted_count_sql(condition: str) -> str:
    """Return a SQL aggregate that counts the rows matching ``condition``, weighted by ``copies``."""
    return f"sum(if({condition}, copies, 0))"


def weighted_mean_sql(column: str) -> str:
    """Return a SQL aggregate for the mean of a column's non-null values, weighted by ``copies``."""
    return f"try_divide(sum({column} * copies), {weighted_count_sql(f'{column} IS NOT NULL')})"


def find_misaligned_entries(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the entries that the panel join drops or duplicates, with the reason and the points lost."""
    combined_df = features.selectExpr(*ENTRY_KEYS, "true AS is_feature").unionByName(
        labels.selectExpr(*ENTRY_KEYS, "false AS is_feature", "points"),
        allowMissingColumns=True,
    )
    misaligned_df = aggregate_by(
        combined_df,
        ENTRY_KEYS,
        feature_rows="count_if(is_feature)",
        label_rows="count_if(NOT is_feature)",
        points="coalesce(sum(points), 0)",
    ).filter("feature_rows != 1 OR label_rows != 1")
    season_coverage = aggregate_by(
        combined_df,
        SEASON_KEYS,
        has_features="bool_or(is_feature)",
        has_labels="bool_or(NOT is_feature)",
    )
    problem = F.expr("""
        CASE WHEN NOT has_features THEN 'season_without_features'
             WHEN NOT has_labels THEN 'season_without_labels'
             WHEN feature_rows = 0 THEN 'no_features'
             WHEN label_rows = 0 THEN 'no_labels'
             ELSE 'repeated' END""")
    return skew_aware_join(misaligned_df, season_coverage, SEASON_KEYS).select(
        *ENTRY_KEYS,
        "feature_rows",
        "label_rows",
        problem.alias("problem"),
        F.expr("if(feature_rows = 0, points, 0) AS lost_points"),
    )
