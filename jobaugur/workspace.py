"""Checkpoint and scratch directories in shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from jobaugur.errors import SettingsError
from jobaugur.sources.files import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_TEMP_FOLDER_PATTERN = re.compile(r"/jobaugur-[0-9a-f]{32}/")


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder. Checkpoints go into a new
    subfolder, which is removed when the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise SettingsError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = _create_temp_subfolder(spark, Path(tempfile.gettempdir()).as_uri())
    if not _TEMP_FOLDER_PATTERN.search(sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(_create_temp_subfolder(spark, folder))
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage to avoid recomputation in plans that read them more than once."""
    ensure_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    return _create_temp_subfolder(spark, ensure_checkpoint_folder(spark))


def _create_temp_subfolder(spark: SparkSession, parent: str) -> str:
    folder = StoragePath(spark, parent) / f"jobaugur-{uuid.uuid4().hex}"
    folder.create_temporary_folder()
    return str(folder)
