"""Shared storage helpers for the corpus operators: materialized intermediate tables and file access from tasks."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from jobaugur.errors import SettingsError
from jobaugur.sources.files import StoragePath
from jobaugur.workspace import create_scratch_folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in shared storage and read it back, truncating lineage and allowing column pruning."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path in the shared scratch folder, which is cleaned up when the application ends."""
    return qualify_path(spark, f"{create_scratch_folder(spark)}/data")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the session's default scheme and host, so that it resolves identically in every task."""
    return str((StoragePath(spark, path) / "child").parent)


def require_empty_folder(spark: SparkSession, folder: str) -> None:
    """Raise ``SettingsError`` if the output folder is not empty."""
    if StoragePath(spark, folder).children():
        raise SettingsError(f"{folder} is not empty and will not be replaced")


def open_for_reading(path: str) -> pa.NativeFile:
    """Open a fully qualified path for random-access reads from within a task."""
    fs, fs_path = _file_system(path)
    return fs.open_input_file(fs_path)


def open_for_writing(path: str) -> pa.NativeFile:
    """Create a file at a fully qualified path from within a task."""
    fs, fs_path = _file_system(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    return fs.open_output_stream(fs_path, compression=None)


def _file_system(path: str) -> tuple[FileSystem, str]:
    scheme, authority, uri_path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(/.*)", path
    ).groups("")
    fs, prefix = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return fs, prefix.rstrip("/") + uri_path
