"""Aggregations and joins that keep partitions balanced under key skew.

Operators avoid windows over raw rows of unchecked size. They reduce rows with ``aggregate_by``, which
combines on the map side, and join the result back with ``skew_aware_join``. Spark broadcasts the
aggregate if it is under the broadcast threshold, and otherwise splits the join's skewed partitions.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podiumcast.execution import materialize, choose_partition_count

# Caps a broadcast at about 100 MB for narrow rows of keys and numbers.
MAX_BROADCAST_ROWS = 500_000
# Size of a row of a few integers, relative to the narrow row assumed above.
KEY_WIDTH = 0.4
# Target rows per side in each tile (pair of salt values) of ``many_to_many_join``.
TILE_ROWS = 2_000


def aggregate_by(df: DataFrame, keys: Iterable[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute a column for each named SQL aggregate."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in measures.items())
    )


def skew_aware_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` so that adaptive query execution (AQE) can split a hot key.

    Spark splits a skewed join only if both inputs come directly from a shuffle and no later step
    relies on the join's partitioning. An aggregation on the same keys, before or after the join,
    silently disables this optimization. Adding the hash of the keys as an extra join key forces a
    dedicated shuffle for the join.

    If ``keys`` is empty, ``other`` must be a single row, whose values are added to every row.
    """
    if not keys:
        return df.withColumns(
            {name: other.select(name).scalar() for name in other.columns}
        )
    dtypes = dict(df.dtypes)
    typed_keys = ", ".join(f"try_cast({key} AS {dtypes[key]})" for key in keys)
    left, right = (
        side.selectExpr("*", f"xxhash64({typed_keys}) AS _hash") for side in (df, other)
    )
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def broadcast_if_small(df: DataFrame, width: float = 1.0) -> DataFrame | None:
    """Return a narrow, materialized DataFrame with a broadcast hint, or None if it has too many rows.

    Spark learns a computed table's actual size only after it has shuffled the other side of the
    join. When that side is an entire feed, counting first is far cheaper. ``width`` is the row size
    relative to the 200 bytes that ``MAX_BROADCAST_ROWS`` assumes.
    """
    return F.broadcast(df) if df.count() * width <= MAX_BROADCAST_ROWS else None


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    width: float = 1.0,
) -> DataFrame:
    """Join a narrow, materialized lookup table by broadcast if small enough, else by ``skew_aware_join``."""
    broadcast_df = broadcast_if_small(lookup_df, width)
    return (
        skew_aware_join(df, lookup_df, keys, how)
        if broadcast_df is None
        else df.join(broadcast_df, list(keys), how)
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two materialized DataFrames whose keys may be heavily duplicated on both sides.

    AQE detects skew by input size, so it misses keys with small inputs but a large fan-out. These keys
    are salted on both sides, splitting their join into tiles of about ``TILE_ROWS`` by ``TILE_ROWS``.
    """
    tagged_keys = left.selectExpr(*keys, "true AS _left").union(
        right.selectExpr(*keys, "false")
    )
    key_counts = aggregate_by(
        tagged_keys, keys, _lefts="count_if(_left)", _rights="count_if(NOT _left)"
    )
    salt_counts = key_counts.selectExpr(
        *keys,
        f"ceil(_lefts / {TILE_ROWS}) AS _rows",
        f"ceil(_rights / {TILE_ROWS}) AS _columns",
    )
    hot_keys = materialize(salt_counts.filter("_rows * _columns > 1"))
    num_tiles = hot_keys.selectExpr("sum(_rows * _columns)").first()[0]
    if not num_tiles:
        return left.join(right, list(keys))
    num_partitions = choose_partition_count(left.sparkSession, num_tiles, 1, 4)
    salted_keys = [*keys, "_rows", "_columns"]

    def salt_hot_keys(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        # Materialize the nondeterministic row IDs so that a retried task assigns the same salts.
        hot_df = join_lookup(df, hot_keys, keys, "inner").withColumn(
            "_lot", F.monotonically_increasing_id()
        )
        salted_df = (
            materialize(hot_df)
            .withColumn(salt_col, F.pmod(F.xxhash64("_lot"), salt_col))
            .drop("_lot")
        )
        replicated_df = salted_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        return replicated_df.repartition(num_partitions, *salted_keys)

    salted_join = salt_hot_keys(left, "_rows", "_columns").join(
        salt_hot_keys(right, "_columns", "_rows").hint("merge"), salted_keys
    )
    left, right = (
        join_lookup(side, hot_keys, keys, "left_anti") for side in (left, right)
    )
    return left.join(right, list(keys)).unionByName(
        salted_join.drop("_rows", "_columns")
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in ``other``."""
    return skew_aware_join(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key does not exist in ``other``."""
    return skew_aware_join(df, other.select(*keys).distinct(), keys, "left_anti")


def add_row_numbers(
    df: DataFrame, group_col: str, order_by: str, name: str
) -> DataFrame:
    """Add zero-based row numbers in sort order within each group, scaling to groups of any size.

    Rows are range-partitioned, sorted and numbered within each partition. The window that computes
    the offsets runs only over the row counts, one row per group and partition.
    """
    partitioned_df = materialize(
        df.repartitionByRange(group_col, order_by)
        .sortWithinPartitions(group_col, order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_sizes = aggregate_by(
        partitioned_df, [group_col, "_range"], _size="count(*)", _first="min(_id)"
    )
    preceding_count = F.sum("_size").over(
        Window.partitionBy(group_col).orderBy("_range")
    ) - F.col("_size")
    offsets = partition_sizes.select(
        group_col, "_range", (preceding_count - F.col("_first")).alias("_offset")
    )
    joined_df = skew_aware_join(partitioned_df, offsets, [group_col, "_range"], "inner")
    return joined_df.select(*df.columns, F.expr("_id + _offset").alias(name))
