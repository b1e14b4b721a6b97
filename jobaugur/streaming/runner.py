"""Shared streaming utilities for storage paths, triggers and table updates."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from jobaugur.settings import DEFAULT_RULES, Rules
from jobaugur.sources.changes import KeyedTable
from jobaugur.sources.footers import validate_required_columns
from jobaugur.sources.schemas import SCORES
from jobaugur.sources.telemetry import stream_files, stream_telemetry

# State is never evicted, so store it on disk rather than on the heap unless the session config overrides this.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Config is shared across the session, so streams must start one at a time.
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamRunner:
    """Configures and runs a streaming job.

    Attributes:
        folder: Directory for the job's tables and checkpoint. Rerunning with the same directory resumes the job.
        interval: Trigger interval, such as ``"1 minute"``. If unset, the job processes all available data and returns.
        files_per_batch: Maximum number of input files per micro-batch. Remaining files go to later batches.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    files_per_batch: int = 10_000

    def telemetry(
        self, path: str, rules: Rules = DEFAULT_RULES, *, labeled: bool = True
    ) -> DataFrame:
        """Read the telemetry under ``path`` as a stream."""
        return stream_telemetry(
            self.spark,
            path,
            rules,
            labeled=labeled,
            files_per_batch=self.files_per_batch,
        )

    def scores(self, path: str) -> DataFrame:
        """Read the submitted scores under ``path`` as a stream."""
        validate_required_columns(self.spark, path, SCORES.names)
        return stream_files(self.spark, path, SCORES, self.files_per_batch)

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        greatest_wins: Sequence[str] = (),
    ) -> KeyedTable:
        """Open and recover an output table partitioned by ``segment``. Each batch writes only its own rows to it."""
        table = KeyedTable(
            self.spark,
            self.path(name),
            schema,
            tuple(keys),
            greatest_wins=tuple(greatest_wins),
        )
        table.recover()
        return table

    def run(self, writer: DataStreamWriter) -> None:
        """Run a streaming query until all available data is processed or, if ``interval`` is set, until stopped."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _STREAM_START_LOCK, _temporary_conf_defaults(
            self.spark, STATE_STORE_DEFAULTS
        ):
            query = (
                writer.option("checkpointLocation", self.path("checkpoint"))
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_batches(
        self, stream_df: DataFrame, batch_fn: Callable[[DataFrame, int], object]
    ) -> None:
        """Call ``batch_fn`` with each non-empty batch of changes and its ID. It must be idempotent to allow replays."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                # Every partition must be computed, or its state would not be committed.
                if batch_df.count():
                    batch_fn(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        self.run(stream_df.writeStream.outputMode("update").foreachBatch(process_batch))


def deduplicate_stream(stream_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit the first occurrence of each combination of ``columns``. Counting the output gives an exact distinct count.

    State holds one small row per key instead of a set per group. Streaming deduplication has no map-side combine, so
    each Arrow batch is deduplicated first to keep a hot key from overloading a single task.
    """
    keys_df = stream_df.select(*columns)
    return keys_df.mapInArrow(_distinct_per_batch, keys_df.schema).dropDuplicates()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A streaming query copies the session config when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _distinct_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct_table = (
            pa.Table.from_batches([batch])
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct_table.cast(batch.schema).to_batches()
