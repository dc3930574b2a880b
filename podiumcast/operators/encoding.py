"""Target encoding and label encoding for event and team names."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumcast.execution import Materializer, materialize
from podiumcast.operators.panel import (
    weighted_count_sql,
    ensure_copies_column,
    weighted_mean_sql,
)
from podiumcast.operators.relational import (
    skew_aware_join,
    add_row_numbers,
    aggregate_by,
)
from podiumcast.schemas import SERIES_KEYS
from podiumcast.settings import SMOOTHING

# Maps each encoder name to its input column.
ENCODERS = {"event": "event_name", "team": "team_name"}
# Spark map lookups are linear scans, so limit the size of each championship's map.
MAX_NAMES_PER_MAP = 500


class TargetEncodings(NamedTuple):
    """Smoothed mean position per category, and the prior mean it is shrunk towards."""

    names: DataFrame
    prior: DataFrame


def _unpivot_categories(rows: DataFrame, *keep: str) -> DataFrame:
    """Unpivot the categorical columns to one row per input row and encoder."""
    category_cols = [
        F.col(column).alias(encoder) for encoder, column in ENCODERS.items()
    ]
    return rows.unpivot(list(keep), category_cols, "encoder", "category")


def mean_position(rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the unweighted mean finishing position per ``scope`` as ``mean_position``."""
    return aggregate_by(
        ensure_copies_column(rows),
        scope,
        mean_position=weighted_mean_sql("finish_position"),
    )


def with_mean_position(rows: DataFrame, means_df: DataFrame) -> DataFrame:
    """Join the output of ``mean_position`` to ``rows`` on its scope columns."""
    return skew_aware_join(rows, means_df, means_df.drop("mean_position").columns)


def fit_encodings(
    panel: DataFrame,
    scope: Sequence[str] = (),
    smoothing: float = SMOOTHING,
    keep: Materializer = materialize,
) -> TargetEncodings:
    """Target-encode each championship's events and teams by mean finishing position.

    Rare categories are shrunk towards the mean of their ``scope``, which is weighted as
    ``smoothing`` additional observations. The panel is scanned once.
    """
    keys = [*SERIES_KEYS, "encoder", "category"]
    totals_df = aggregate_by(
        _unpivot_categories(
            ensure_copies_column(panel), *SERIES_KEYS, "finish_position", "copies"
        ),
        keys,
        positions=weighted_count_sql("finish_position IS NOT NULL"),
        total="coalesce(sum(finish_position * copies), 0)",
    )
    totals_df = keep(totals_df)
    # One encoder is enough for the prior: its totals count every row once, including null categories.
    prior_df = aggregate_by(
        totals_df.filter("encoder = 'event'"),
        scope,
        mean_position="try_divide(sum(total), sum(positions))",
    )
    encoding_sql = f"try_divide(total + {smoothing} * mean_position, positions + {smoothing}) AS encoded"
    categories_df = with_mean_position(
        totals_df.filter("category IS NOT NULL"), prior_df
    )
    return TargetEncodings(
        categories_df.selectExpr(*keys, "positions", encoding_sql), prior_df
    )


def apply_encodings(
    rows: DataFrame, encodings: TargetEncodings, fallback_df: DataFrame | None = None
) -> DataFrame:
    """Add ``event_enc`` and ``team_enc``, each with an ``_unseen`` flag.

    Categories that are null or have no recorded finishing position use ``fallback_df``, an output
    of ``mean_position``. It defaults to the prior the encodings were fitted with.
    """
    rows = with_mean_position(
        rows, encodings.prior if fallback_df is None else fallback_df
    )
    known_df = encodings.names.filter("positions > 0")
    cardinality_df = aggregate_by(known_df, [*SERIES_KEYS, "encoder"], names="count(*)")
    fits_in_maps = cardinality_df.filter(F.col("names") > MAX_NAMES_PER_MAP).isEmpty()
    joined_df = (_lookup_with_maps if fits_in_maps else _lookup_with_joins)(
        rows, known_df
    )
    sql_templates = (
        "coalesce({0}_found, mean_position) AS {0}_enc",
        "{0}_found IS NULL AS {0}_unseen",
    )
    return joined_df.selectExpr(
        *rows.drop("mean_position").columns,
        *(sql.format(encoder) for encoder in ENCODERS for sql in sql_templates),
    )


def _lookup_with_maps(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Look up all encodings in a single join so that ``rows`` is shuffled at most once."""
    map_sql = "map_from_entries(collect_list(struct(category, encoded)) FILTER (WHERE encoder = '{}'))"
    maps_df = aggregate_by(
        names,
        SERIES_KEYS,
        **{f"{encoder}_map": map_sql.format(encoder) for encoder in ENCODERS},
    )
    lookup_exprs = (
        f"try_element_at({encoder}_map, {column}) AS {encoder}_found"
        for encoder, column in ENCODERS.items()
    )
    return skew_aware_join(rows, maps_df, SERIES_KEYS).selectExpr(
        *rows.columns, *lookup_exprs
    )


def _lookup_with_joins(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Look up encodings with one join per encoder, which supports any cardinality."""
    for encoder, column in ENCODERS.items():
        encoder_df = names.filter(f"encoder = '{encoder}'")
        lookup_df = encoder_df.selectExpr(
            *SERIES_KEYS, f"category AS {column}", f"encoded AS {encoder}_found"
        )
        rows = skew_aware_join(rows, lookup_df, [*SERIES_KEYS, column])
    return rows


def fit_codes(rows: DataFrame) -> DataFrame:
    """Assign each encoder's categories zero-based codes in sorted order, with their counts in ``uses``."""
    counts_df = aggregate_by(
        _unpivot_categories(rows).dropna(), ["encoder", "category"], uses="count(*)"
    )
    return add_row_numbers(counts_df, "encoder", "category", "code").select(
        "encoder", "category", "code", "uses"
    )


def apply_codes(rows: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Add ``event_code`` and ``team_code``. Null categories get a null code; unseen ones fail the query."""
    for encoder, column in ENCODERS.items():
        lookup_df = codes_df.filter(f"encoder = '{encoder}'").selectExpr(
            f"category AS {column}", "code"
        )
        raise_error_sql = f"raise_error(concat('Unseen {encoder} name: ', {column}))"
        rows = skew_aware_join(rows, lookup_df, [column]).selectExpr(
            *rows.columns,
            f"if({column} IS NOT NULL AND code IS NULL, {raise_error_sql}, code) AS {encoder}_code",
        )
    return rows
