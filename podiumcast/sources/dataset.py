"""Output tables stored as plain partitioned Parquet or CSV, readable by any Spark application."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.execution import (
    run_concurrently,
    listing_in_few_tasks,
    materialize,
    choose_partition_count,
)
from podiumcast.operators.relational import anti_join, semi_join, aggregate_by
from podiumcast.schemas import ENTRY_KEYS, Schema, to_ddl
from podiumcast.sources.csv_partitions import build_partition_path, write_partitions
from podiumcast.sources.filesystem import WRITTEN, Location, TempDirectory
from podiumcast.sources.tables import CSV_DIALECT, create_empty_df, read_csv

# A layout maps each partition column to the SQL expression that computes it.
Layout = Mapping[str, str]

BY_SEASON: Layout = {"season": "season"}
BY_SERIES_AND_SEASON: Layout = {"series_id": "series_id", "season": "season"}
# For frequently updated tables: files are large enough to scan efficiently but small enough to rewrite.
BY_SEASON_AND_BLOCK: Layout = {"season": "season", "series_block": "series_id div 1024"}

# Read up to this many partitions by explicit path, which avoids listing the other partitions.
_MAX_NAMED_PARTITIONS = 10_000
_MIN_ROWS_PER_TASK = 500
_MAX_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class Dataset:
    """The table ``name`` in an output folder. Only one job may use it at a time.

    Until the first write completes, reads return the ``initial`` rows, or an empty DataFrame. Writes
    fail if the path already exists and was not created by this library.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: Schema
    layout: Layout = field(default_factory=dict)
    file_format: str = "parquet"
    initial: DataFrame | None = None
    # Precomputed row counts, only set during ``write_counted``.
    _sizes: DataFrame | None = None

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def is_written(self) -> bool:
        return self._inside(WRITTEN).exists()

    def read(self) -> DataFrame:
        return self._scan().select(*self.schema)

    def rows_of(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return stored rows whose key is in ``lookup_df``, reading only the matching partitions."""
        return semi_join(self.partitions_of(lookup_df), lookup_df, keys).select(
            *self.schema
        )

    def write(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving all other partitions untouched."""
        self._finish_stopped_upsert()
        if self.layout and self.is_written():
            self._overwrite_staged(rows)
        else:
            self._overwrite(rows)

    def write_counted(self, rows: DataFrame, sizes_df: DataFrame) -> None:
        """Like ``write``, but reuse precomputed row counts (``size``) at partition grain or finer."""
        self._finish_stopped_upsert()
        replace(self, _sizes=sizes_df).write(rows)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as new files. Not atomic: an interruption may leave a partial append."""
        self._finish_stopped_upsert()
        if self.is_written():
            self._save(rows, "append")
        else:
            self._overwrite(self.read().unionByName(rows.select(*self.schema)))

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> bool:
        """Upsert ``rows``, replacing all stored rows with a matching key. A key must not span partitions.

        Returns whether anything was written.
        """
        rows = materialize(rows.select(*self.schema))
        if not self.is_written():
            self._overwrite(anti_join(self.read(), rows, keys).unionByName(rows))
            return True
        if rows.isEmpty():
            return False
        unchanged_df = anti_join(self.partitions_of(rows), rows, keys).select(
            *self.schema
        )
        self._overwrite_staged(unchanged_df.unionByName(rows))
        return True

    def _inside(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def _with_partitions(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: F.expr(expr) for name, expr in self.layout.items()}
        )

    def _scan(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table or only the given partition directories, including partition columns."""
        if not self.is_written():
            rows = (
                create_empty_df(self.spark, self.schema)
                if self.initial is None
                else self.initial
            )
            return self._with_partitions(rows)
        self._finish_stopped_upsert()
        schema = dict(self.schema) | {
            name: self.schema.get(name, "bigint") for name in self.layout
        }
        paths = [self.path]
        if partitions is not None:
            paths = [
                f"{self.path}/{name}"
                for name in partitions
                if self._inside(name).exists()
            ]
        if not paths:
            return create_empty_df(self.spark, schema)
        if self.file_format == "csv":
            with listing_in_few_tasks(self.spark):
                return read_csv(
                    self.spark,
                    paths,
                    schema,
                    self.layout,
                    lineSep="\n",
                    basePath=self.path,
                )
        return (
            self.spark.read.schema(to_ddl(schema))
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def partitions_of(self, rows: DataFrame) -> DataFrame:
        """Return all stored rows from the partitions present in ``rows``."""
        if not self.layout or not self.is_written():
            return self._scan()
        partitions_df = self._with_partitions(rows).select(*self.layout).distinct()
        partition_values = partitions_df.limit(_MAX_NAMED_PARTITIONS + 1).collect()
        if len(partition_values) > _MAX_NAMED_PARTITIONS:
            return semi_join(self._scan(), partitions_df, list(self.layout))
        return self._scan(
            [
                "/".join(f"{name}={row[name]}" for name in self.layout)
                for row in partition_values
            ]
        )

    def _claim_path(self) -> None:
        ownership_marker = Location(self.spark, f"{self.folder}/_datasets/{self.name}")
        if not ownership_marker.exists():
            if Location(self.spark, self.path).exists():
                raise FileExistsError(f"{self.path} was not written by this library")
            ownership_marker.touch()

    def _overwrite(self, rows: DataFrame) -> None:
        self._save(rows, "overwrite")

    def _save(self, rows: DataFrame, save_mode: str) -> None:
        self._claim_path()
        rows = self._with_partitions(rows.select(*self.schema))
        table_dir = Location(self.spark, self.path)
        use_direct_write = (
            self.file_format == "csv"
            and self.layout == BY_SERIES_AND_SEASON
            and table_dir.on_disk()
        )
        if use_direct_write and not self.is_written():
            if table_dir.exists():
                # Clear partial output from an interrupted first write so it is not read with the new files.
                self._commit(rows.limit(0), "overwrite")
            write_partitions(
                self._clustered(rows), list(self.layout), table_dir.on_disk()
            )
        elif use_direct_write and save_mode == "overwrite":
            self._replace_in_tasks(rows, table_dir.on_disk())
        else:
            self._commit(self._clustered(rows), save_mode)
        self._inside(WRITTEN).touch()

    def _replace_in_tasks(self, rows: DataFrame, folder: str) -> None:
        """Overwrite this run's single-file partitions directly from tasks; use Spark's writer for the rest."""
        keys = list(self.layout)
        with_path_df = rows.select("*", build_partition_path(self.layout))
        sizes_df = materialize(
            self._partition_sizes(rows).select(build_partition_path(keys), "size")
        )
        total_rows, max_rows = _get_total_and_max_size(sizes_df)
        oversized_partitions_df = sizes_df.filter(
            F.col("size") > _MAX_ROWS_PER_TASK
        ).select("partition")
        direct_df = rows
        if max_rows > _MAX_ROWS_PER_TASK:
            direct_df = anti_join(
                with_path_df, oversized_partitions_df, ["partition"]
            ).select(rows.columns)
        num_tasks = choose_partition_count(
            self.spark, total_rows, _MIN_ROWS_PER_TASK, _MAX_ROWS_PER_TASK
        )
        fallback_partitions_df = oversized_partitions_df.union(
            write_partitions(
                direct_df.repartition(num_tasks, *keys), keys, folder, replace=True
            )
        )
        if not fallback_partitions_df.isEmpty():
            fallback_df = semi_join(
                with_path_df, fallback_partitions_df, ["partition"]
            ).select(rows.columns)
            fallback_sizes_df = semi_join(
                sizes_df, fallback_partitions_df, ["partition"]
            )
            self._commit(self._clustered(fallback_df, fallback_sizes_df), "overwrite")

    def _commit(self, rows: DataFrame, save_mode: str) -> None:
        writer = rows.write
        if self.layout:
            # A first write has no partitions to preserve; static mode clears any interrupted attempt's output.
            overwrite_mode = "dynamic" if self.is_written() else "static"
            writer = writer.partitionBy(*self.layout).option(
                "partitionOverwriteMode", overwrite_mode
            )
        if self.file_format == "csv":
            writer = writer.options(**CSV_DIALECT, lineSep="\n")
        writer.mode(save_mode).format(self.file_format).save(self.path)

    def _partition_sizes(self, rows: DataFrame) -> DataFrame:
        if self._sizes is None:
            return aggregate_by(rows, self.layout, size="count(*)")
        return aggregate_by(self._sizes, self.layout, size="sum(size)")

    def _clustered(
        self, rows: DataFrame, sizes_df: DataFrame | None = None
    ) -> DataFrame:
        """Repartition rows so each table partition is written as one file unless it is large."""
        if not self.layout:
            return rows
        if "series_id" not in self.layout:
            return rows.hint("rebalance", *self.layout)
        # With a directory per series, file-open overhead matters more than data volume, so spread even
        # small inputs across tasks. Range partitioning on the entry keys splits oversized seasons.
        total_rows, max_rows = _get_total_and_max_size(
            self._partition_sizes(rows) if sizes_df is None else sizes_df
        )
        num_tasks = choose_partition_count(
            self.spark, total_rows, _MIN_ROWS_PER_TASK, _MAX_ROWS_PER_TASK
        )
        if max_rows <= _MAX_ROWS_PER_TASK:
            return rows.repartition(num_tasks, *self.layout)
        return rows.repartitionByRange(
            num_tasks, *(key for key in ENTRY_KEYS if key in self.schema)
        )

    def _overwrite_staged(self, rows: DataFrame) -> None:
        """Write all new partition data to a staging directory before overwriting any files.

        If the run is interrupted after staging, the next access completes the write from the staged copy.
        """
        staging_dir = TempDirectory(self.spark, f"{self.path}/_staged")
        rows.select(*self.schema).write.parquet(str(staging_dir))
        (staging_dir / WRITTEN).touch()
        self._overwrite_from(staging_dir)
        staging_dir.discard()

    def _overwrite_from(self, staging_dir: Location) -> None:
        self._overwrite(
            self.spark.read.schema(to_ddl(self.schema)).parquet(str(staging_dir))
        )

    def _finish_stopped_upsert(self) -> None:
        staging_root = self._inside("_staged")
        for name in staging_root.listing():
            staging_dir = staging_root / name
            if (staging_dir / WRITTEN).exists() and not (
                staging_dir / "_APPLIED"
            ).exists():
                self._overwrite_from(staging_dir)
                (staging_dir / "_APPLIED").touch()


def _get_total_and_max_size(sizes_df: DataFrame) -> tuple[int, int]:
    return sizes_df.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(max(size), 0)"
    ).first()


def save_table(
    rows: DataFrame, folder: str, name: str, layout: Layout | None = None
) -> DataFrame:
    """Write ``rows`` to the Parquet table ``name`` in ``folder`` and return the resulting table."""
    table = Dataset(rows.sparkSession, folder, name, dict(rows.dtypes), layout or {})
    table.write(rows)
    return table.read()


def save_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Run ``save_table`` for several tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(save_table, rows, folder, name) for name, rows in tables.items()]
    return dict(zip(tables, run_concurrently(spark, writes)))
