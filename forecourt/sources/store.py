"""Versioned output directories with atomic overwrites, on any file system Spark can write to.

Each write goes to a new version subdirectory and is committed by creating a marker file in it.
Readers use the latest committed version. A rerun therefore replaces the previous output, an
interrupted write leaves the previous output readable, and a job can read from the directory it
writes to. Old versions are never deleted.

A small hint file records the last version started and the committed version before it, so lookups
stay fast however many versions a stream has written. Without it, versions are found by listing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.ml.util import DefaultParamsWriter, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from forecourt.runtime import run_concurrently

COMPLETE_MARKER = "_COMPLETE"
HINT_FILE = "_LATEST"
ARTIFACT_FILE = "artifact.json"
VERSION_DIGITS = 9
VERSION_GLOB = "v" + "[0-9]" * VERSION_DIGITS + "-*"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def _last_match(spark: SparkSession, pattern: str) -> str | None:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    sorted_statuses = fs.globStatus(hadoop_path)
    return sorted_statuses[-1].getPath().toString() if sorted_statuses else None


def exists(spark: SparkSession, pattern: str) -> bool:
    return _last_match(spark, pattern) is not None


def iter_file_names(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Lazily list file names recursively, skipping the hidden paths that Spark readers ignore."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    stack = [iter(fs.globStatus(hadoop_path) or [])]
    while stack:
        if (status := next(stack[-1], None)) is None:
            stack.pop()
        elif not (name := status.getPath().getName()).startswith(("_", ".")):
            if status.isDirectory():
                stack.append(iter(fs.listStatus(status.getPath())))
            else:
                yield name


def require_path(spark: SparkSession, path: str) -> str:
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")
    return path


def write_text(
    spark: SparkSession, path: str, text: str, overwrite: bool = False
) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _read_version_hints(spark: SparkSession, base_dir: str) -> list[str]:
    """Return the hint file's version names, latest first, or ``[]`` if it is missing or corrupt."""
    if exists(spark, hint_path := f"{base_dir}/{HINT_FILE}"):
        with suppress(Py4JJavaError, ValueError):
            return json.loads(read_text(spark, hint_path))
    return []


@contextmanager
def new_version(spark: SparkSession, base_dir: str) -> Iterator[str]:
    """Yield the path of a new version and commit it if the block exits without an error."""
    hints = _read_version_hints(spark, base_dir)
    previous = hints[0] if hints else _last_match(spark, f"{base_dir}/{VERSION_GLOB}")
    version_number = (
        int(version_name(previous)[1 : 1 + VERSION_DIGITS]) + 1 if previous else 1
    )
    path = f"{base_dir}/v{version_number:0{VERSION_DIGITS}d}-{uuid.uuid4().hex[:8]}"
    last_committed = previous and current_version(spark, base_dir)
    names = [version_name(version) for version in (path, last_committed) if version]
    write_text(spark, f"{base_dir}/{HINT_FILE}", json.dumps(names), overwrite=True)
    yield path
    write_text(spark, f"{path}/{COMPLETE_MARKER}", "")


def version_name(path: str) -> str:
    return path.rpartition("/")[2]


def current_version(
    spark: SparkSession, base_dir: str, name: str | None = None
) -> str | None:
    """Return the path of committed version ``name`` (the latest by default), or None if absent."""
    for candidate in (
        [name] if name else [*_read_version_hints(spark, base_dir), VERSION_GLOB]
    ):
        if marker := _last_match(spark, f"{base_dir}/{candidate}/{COMPLETE_MARKER}"):
            return marker.rpartition("/")[0]
    return None


def current_versions(spark: SparkSession, dir_pattern: str) -> list[str]:
    """Return the latest committed version path for each directory matching a glob pattern."""
    markers = _glob_paths(spark, f"{dir_pattern}/{VERSION_GLOB}/{COMPLETE_MARKER}")
    latest_by_dir = dict(marker.rsplit("/", 2)[:2] for marker in markers)
    return [f"{base_dir}/{version}" for base_dir, version in latest_by_dir.items()]


def is_written(spark: SparkSession, base_dir: str) -> bool:
    return current_version(spark, base_dir) is not None


def _require_version(
    spark: SparkSession, base_dir: str, name: str | None = None
) -> str:
    path = current_version(spark, base_dir, name)
    if path is None:
        raise FileNotFoundError(f"Nothing is completely saved in {base_dir}")
    return path


def write_table(rows: DataFrame, base_dir: str) -> DataFrame:
    """Write ``rows`` as a new Parquet version and return a DataFrame that reads from it."""
    with new_version(rows.sparkSession, base_dir) as path:
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], base_dir: str
) -> dict[str, DataFrame]:
    """Write tables concurrently, each to a subdirectory named after the table."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, f"{base_dir}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))


def read_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the latest committed version of a table."""
    return spark.read.parquet(_require_version(spark, base_dir))


@dataclass(frozen=True)
class Artifact:
    """A saved encoder or model, stored as a small JSON state and any number of tables."""

    spark: SparkSession
    path: str
    kind: str
    state: dict[str, Any]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")


def save_artifact(
    spark: SparkSession,
    base_dir: str,
    kind: str,
    state: Mapping[str, Any],
    tables: Mapping[str, DataFrame],
) -> str:
    """Save an artifact as a new version and return the version name."""
    with new_version(spark, base_dir) as path:
        writes = [
            partial(df.write.parquet, f"{path}/{name}") for name, df in tables.items()
        ]
        run_concurrently(spark, writes)
        metadata_json = json.dumps({"kind": kind, "state": state}, indent=2)
        write_text(spark, f"{path}/{ARTIFACT_FILE}", metadata_json)
    return version_name(path)


def load_artifact(
    spark: SparkSession, base_dir: str, kind: str, version: str | None = None
) -> Artifact:
    """Load an artifact, raising ``TypeError`` if it is not of the expected ``kind``."""
    path = _require_version(spark, base_dir, version)
    file = f"{path}/{ARTIFACT_FILE}"
    metadata = (
        json.loads(read_text(spark, file)) if exists(spark, file) else {"kind": "table"}
    )
    if metadata["kind"] != kind:
        raise TypeError(
            f"{base_dir} holds a saved {metadata['kind']}, not a saved {kind}"
        )
    return Artifact(spark, path, kind, metadata["state"])


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save(path)


class PipelinePersistenceMixin(MLWritable):
    """Mixin that lets a ``PipelineModel`` persist a stage via the stage's ``save`` and ``load``."""

    def write(self) -> MLWriter:
        return _StageWriter(self)
