"""Write a CSV dataset with many small partitions to a local or mounted disk.

On these file systems, Spark's built-in writer spawns a process to set permissions on each file and directory
unless Hadoop's native library is installed, and the driver then moves the directories into place serially.
Here Spark formats the records and tasks write them directly to the partition directories. Each file is
renamed once complete, and every task attempt uses the same final name, so retries are idempotent. Tasks
only overwrite files created by the current run.
"""

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumcast.execution import ensure_importable_on_workers, materialize
from podiumcast.sources.tables import CSV_DIALECT

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# File name suffix that identifies files written by the current run.
_OWN_ENDING = f"-{uuid.uuid4().hex}.csv"


def build_partition_path(keys: Iterable[str]) -> Column:
    """Build each row's relative partition path for the integer ``keys``, matching ``partitionBy``."""
    segments = [
        F.expr(f"concat('{key}=', coalesce(string({key}), '{_NULL_PARTITION}'))")
        for key in keys
    ]
    return F.concat_ws("/", *segments).alias("partition")


def write_partitions(
    df: DataFrame, keys: Sequence[str], output_dir: str, replace: bool = False
) -> DataFrame:
    """Write one CSV file with a header per task and partition, in the ``partitionBy`` layout for integer ``keys``.

    With ``replace``, each partition's rows must be in a single task. Non-empty partitions containing anything
    other than a single file from this run are skipped, and their paths (see ``build_partition_path``) are returned.
    """
    columns = df.drop(*keys).columns
    write_id = uuid.uuid4().hex[:12]
    run_suffix = _OWN_ENDING
    header = f"{','.join(columns)}\n".encode()
    lines_df = df.sortWithinPartitions(*keys).select(
        build_partition_path(keys),
        F.to_csv(F.struct(*columns), CSV_DIALECT).cast("binary").alias("line"),
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        file_name = f"part-{task_context.partitionId():05d}-{write_id}{run_suffix}"
        for partition, chunks in groupby(
            _iter_partition_chunks(batches), itemgetter(0)
        ):
            partition_dir = Path(output_dir, partition)
            partition_dir.mkdir(parents=True, exist_ok=True)
            existing_files = (
                [
                    file
                    for file in os.listdir(partition_dir)
                    if not file.endswith(".draft")
                ]
                if replace
                else []
            )
            if len(existing_files) > 1 or not all(
                file.endswith(run_suffix) for file in existing_files
            ):
                yield pa.record_batch({"partition": [partition]})
                continue
            temp_path = (
                partition_dir / f".{file_name}.{task_context.taskAttemptId()}.draft"
            )
            with temp_path.open("wb") as stream:
                stream.write(header)
                stream.writelines(map(itemgetter(1), chunks))
            if existing_files:
                # Keep exactly one complete file in the partition at all times, even if another attempt ran first.
                with suppress(FileNotFoundError):
                    (partition_dir / existing_files[0]).replace(
                        partition_dir / file_name
                    )
            temp_path.replace(partition_dir / file_name)

    ensure_importable_on_workers(df.sparkSession)
    return materialize(lines_df.mapInArrow(write_batches, "partition string"))


def _iter_partition_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Yield the partition path and CSV bytes for each run of same-partition lines within a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["partition"])
        lines = batch["line"]
        grouped_lines = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], lines)
        chunks = pc.binary_join(grouped_lines, pa.scalar(b"\n", lines.type))
        for partition, chunk in zip(runs.values.to_pylist(), chunks.to_pylist()):
            yield partition, chunk + b"\n"
