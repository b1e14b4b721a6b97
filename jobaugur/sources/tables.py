"""Parquet table writers for full overwrites, single-segment overwrites and partition-level updates."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobaugur.errors import SettingsError
from jobaugur.sources.files import StoragePath

MAX_ROWS_PER_FILE = 5_000_000

# Matches the entries that a completed or interrupted write leaves in its output directory.
_OUTPUT_ENTRY_PATTERN = re.compile(
    r"part-.*|\w+=.*|_SUCCESS|_temporary|_staged|_changes|\.spark-staging-.*|\..*\.crc"
)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    segment: str | None = None,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the table read back from storage.

    If ``segment`` is given, only that segment is overwritten, and ``segment`` must be the first partition column.
    """
    if segment is None:
        validate_overwrite_path(df.sparkSession, path)
        _create_writer(df, partition_by, "static").parquet(path)
    else:
        segment_df = df.filter(F.col("segment") == segment).drop("segment")
        write_table(segment_df, f"{path}/segment={segment}", partition_by[1:])
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def validate_overwrite_path(spark: SparkSession, path: str) -> None:
    """Raise ``SettingsError`` if ``path`` contains anything other than Spark output. Guards against mistyped paths."""
    names = StoragePath(spark, path).children()
    if unexpected := [
        name for name in names if not _OUTPUT_ENTRY_PATTERN.fullmatch(name)
    ]:
        raise SettingsError(
            f"{path} is not an earlier output and will not be replaced: it holds {unexpected[0]}"
        )


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table whose updates rewrite only the affected partitions.

    Partitions are identified by their relative path, such as ``segment=S/month=2016-06``, so partition values must be
    non-null and must not need escaping. Assumes a single writer at a time.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Return an empty DataFrame if the table does not exist."""
        if not StoragePath(self.spark, self.path).exists():
            return self._no_rows()
        df = (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )
        return (
            df if partitions is None else df.filter(self._partition().isin(*partitions))
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted table partitions present in ``df``."""
        return sorted(self.sizes_of(df))

    def sizes_of(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` per table partition."""
        return dict(
            df.groupBy(*self.partition_by)
            .count()
            .select(self._partition(), "count")
            .collect()
        )

    def overwrite(self, df: DataFrame, sort_by: Sequence[str] = ()) -> None:
        """Overwrite the partitions present in ``df``. Use only for data that can be recomputed after a failure."""
        self.recover()
        self._publish(self.clustered(df, sort_by))

    def update(
        self,
        partitions: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        sort_by: Sequence[str] | None = (),
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their current rows.

        Spark replaces partitions one at a time, so a failure mid-commit could lose the only copy of some rows. The
        updated rows are therefore staged first, and :meth:`recover` completes any staged but uncommitted update.

        Pass ``sort_by=None`` to skip the shuffle and sort when the transform preserves row order.
        """
        if not partitions:
            return
        self.recover()
        if not StoragePath(self.spark, self.path).exists():
            self.overwrite(transform(self._no_rows()), sort_by or ())
            return
        updated_df = transform(self.read(partitions))
        if sort_by is not None:
            updated_df = self.clustered(updated_df, sort_by)
        with self._staging().new_subfolder() as staging_path:
            updated_df.write.parquet(str(staging_path / "rows"))
            (staging_path / "pending.json").write_json(list(partitions))
            self._complete(staging_path)

    def recover(self) -> None:
        """Complete any update that was interrupted after its rows were staged."""
        staging_root = self._staging()
        for name in staging_root.children():
            self._complete(staging_root / name)

    def _complete(self, staging_path: StoragePath) -> None:
        manifest = staging_path / "pending.json"
        if not (partitions := manifest.read_json()):
            return
        staged_df = self.spark.read.schema(self.schema).parquet(
            str(staging_path / "rows")
        )
        self._publish(staged_df)
        for empty_partition in set(partitions) - set(self.partitions_of(staged_df)):
            _create_writer(
                self._no_rows().drop(*self.partition_by), (), "static"
            ).parquet(f"{self.path}/{empty_partition}")
        manifest.write_json([])

    def clustered(self, df: DataFrame, sort_by: Sequence[str]) -> DataFrame:
        """Rebalance and sort ``df`` for writing, coalescing small partitions and splitting large ones across tasks."""
        rebalanced_df = df.select(*self.schema.names).hint(
            "rebalance", *self.partition_by
        )
        return rebalanced_df.sortWithinPartitions(*self.partition_by, *sort_by)

    def _publish(self, df: DataFrame) -> None:
        _create_writer(df, self.partition_by, "dynamic").parquet(self.path)

    def _staging(self) -> StoragePath:
        return StoragePath(self.spark, self.path) / "_staged"

    def _partition(self) -> Column:
        return F.concat_ws(
            "/",
            *[F.concat(F.lit(f"{name}="), F.col(name)) for name in self.partition_by],
        )

    def _no_rows(self) -> DataFrame:
        columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(1).select(*columns).limit(0)


def _create_writer(
    df: DataFrame, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrameWriter:
    writer = df.write.mode("overwrite").partitionBy(*partition_by)
    return writer.options(
        partitionOverwriteMode=overwrite_mode, maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
