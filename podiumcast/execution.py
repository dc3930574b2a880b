"""Utilities for materializing intermediate results and running Spark actions concurrently."""

import math
import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from podiumcast.sources.filesystem import TempDirectory

T = TypeVar("T")
# A function that materializes a DataFrame so it can be reused without recomputation.
Materializer = Callable[[DataFrame], DataFrame]

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4
_LISTING = threading.RLock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs on one machine may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="podiumcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, for jobs with no explicit output directory."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table, by default in the shared folder, and read it back.

    Unlike a checkpoint, the table is compact, has size statistics and supports column pruning.
    """
    path = path or new_output_path(rows.sparkSession, "staged")
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``stage_as_parquet`` wrapper whose tables are deleted when the context exits."""
    temp_dir = TempDirectory(spark, shared_folder(spark).rstrip("/"))
    try:
        yield lambda rows: stage_as_parquet(rows, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        temp_dir.discard()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_value)


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap partition discovery at a few tasks per core. One task per directory is mostly overhead."""
    with _LISTING:
        previous_value = spark.conf.get(_LISTING_TASKS)
        max_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        spark.conf.set(_LISTING_TASKS, min(int(previous_value), max_tasks))
        try:
            yield
        finally:
            spark.conf.set(_LISTING_TASKS, previous_value)


def ensure_importable_on_workers(spark: SparkSession) -> None:
    """Add this package's driver-side location to the workers' ``PYTHONPATH``, in case it is not installed."""
    worker_env = spark.sparkContext.environment
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    worker_env["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys([*paths, str(Path(__file__).parents[1])])
    )


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, for small scans with expensive per-row work.

    Input that already has enough partitions is not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if rows.rdd.getNumPartitions() < num_cores else rows
    )


def choose_partition_count(
    spark: SparkSession, rows: int, fewest_per_task: int, most_per_task: int
) -> int:
    """Return a partition count of one per core, adjusted for the minimum and maximum rows per task."""
    target_partitions = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / fewest_per_task)
    )
    return max(1, target_partitions, math.ceil(rows / most_per_task))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 6
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
