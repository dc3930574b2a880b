"""Save and load the trees and lookup tables of a training run as one atomic bundle.

Each run gets a new subdirectory of the model directory, and its manifest is written last. An
interrupted run has no manifest, so the previous bundle stays in use. The manifest fingerprints each
artifact's files, whose names are unique to the write that produced them.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Mapping
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from podiumcast.execution import run_concurrently
from podiumcast.schemas import to_ddl
from podiumcast.sources.filesystem import Location

_MANIFEST = "manifest.json"
_RUN_NAME = re.compile(r"run-(\d{6})-\w+")


class BundleError(RuntimeError):
    """Raised when a saved model is missing, is incomplete, or mixes artifacts from different runs."""


class Bundle(NamedTuple):
    """Named tables with JSON-serializable metadata."""

    tables: Mapping[str, DataFrame]
    description: Mapping[str, Any]


def save_bundle(spark: SparkSession, bundle: Bundle, model_dir: str) -> str:
    """Save ``bundle`` as the latest run in ``model_dir`` and return the run directory."""
    root_dir = Location(spark, model_dir)
    run_number = 1 + max(
        (int(_RUN_NAME.fullmatch(name)[1]) for name in _list_runs(root_dir)), default=0
    )
    run_dir = root_dir / f"run-{run_number:06d}-{uuid.uuid4().hex[:8]}"
    writers = {name: table.write.parquet for name, table in bundle.tables.items()}
    run_concurrently(
        spark, [partial(write, str(run_dir / name)) for name, write in writers.items()]
    )
    manifest = {
        "description": bundle.description,
        "tables": {
            name: to_ddl(dict(table.dtypes)) for name, table in bundle.tables.items()
        },
        "fingerprints": {name: _fingerprint(run_dir / name) for name in writers},
    }
    (run_dir / _MANIFEST).publish(json.dumps(manifest))
    return str(run_dir)


def load_bundle(spark: SparkSession, model_dir: str) -> Bundle:
    """Load the latest completed run after validating its artifacts against the manifest."""
    run_dir = find_latest_run(spark, model_dir)
    if run_dir is None:
        raise BundleError(f"No finished training run in {model_dir}")
    manifest = json.loads((run_dir / _MANIFEST).first_line())
    for name, fingerprint in manifest["fingerprints"].items():
        if not (run_dir / name).exists():
            raise BundleError(f"{name} is missing from {run_dir}")
        if _fingerprint(run_dir / name) != fingerprint:
            raise BundleError(
                f"{name} in {run_dir} is damaged or comes from another training run"
            )
    return Bundle(
        {
            name: spark.read.schema(schema).parquet(str(run_dir / name))
            for name, schema in manifest["tables"].items()
        },
        manifest["description"],
    )


def find_latest_run(spark: SparkSession, model_dir: str) -> Location | None:
    """Return the directory of the latest completed run, or None if there is none."""
    root_dir = Location(spark, model_dir)
    run_dirs = (root_dir / name for name in reversed(_list_runs(root_dir)))
    return next(
        (run_dir for run_dir in run_dirs if (run_dir / _MANIFEST).exists()), None
    )


def _list_runs(root_dir: Location) -> list[str]:
    return [name for name in root_dir.listing() if _RUN_NAME.fullmatch(name)]


def _fingerprint(artifact: Location) -> str:
    return hashlib.sha256(
        json.dumps(artifact.file_sizes(), sort_keys=True).encode()
    ).hexdigest()
