"""Keyed merge-on-read Parquet tables whose update cost is proportional to the size of the change.

Each update is written once under ``_changes`` as a small change set of upserted rows and tombstones, and readers apply
the pending change sets to the base table. Small change sets are merged as they accumulate. Once they exceed half the
base row count, they are compacted into the base table, which keeps write amplification low.

``_changes/log.json`` lists the pending change sets and is replaced atomically as the final commit step. Unlisted
change sets are ignored, and their folders are reused.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobaugur.sources.files import StoragePath
from jobaugur.sources.tables import PartitionedTable, write_table

CHANGES_PER_MERGE = 8
MAX_PENDING_FRACTION = 0.5


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, using null-safe key equality. Assumes a single writer at a time.

    Attributes:
        partition_by: Non-null partition columns determined by the key; see :class:`PartitionedTable`.
        greatest_wins: Ordering columns; the greatest row per key is kept. If empty, the latest update is kept.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    partition_by: tuple[str, ...] = ("segment",)
    greatest_wins: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        """Return the current snapshot. Only rows with a pending change are shuffled by key."""
        return self._applied(self._base.read(), self._pending())

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Upsert ``df``, which must have unique keys, and delete the keys in ``replacing`` that are not in ``df``.

        The operation is idempotent, so a restarted stream can safely replay an update.
        """
        self.recover()
        if not StoragePath(self.spark, self.path).exists():
            self._base.overwrite(df, self.keys)
            return
        changes_df = df.select(*self.schema.names).withColumn("_deleted", F.lit(False))
        if replacing is not None:
            id_columns = dict.fromkeys([*self.keys, *self.partition_by])
            tombstones_df = self._by_key(
                replacing.select(*id_columns), df, "left_anti"
            ).withColumn("_deleted", F.lit(True))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)

        change_log = self._log.read_json() or {
            "base_rows": self._base.read().count(),
            "pending": [],
        }
        committed = change_log["pending"]
        if not (new_entry := self._write_change(changes_df, committed, level=0))[
            "rows"
        ]:
            return
        pending = [*committed, new_entry]
        in_use = [*committed, new_entry]
        while (
            len(tail := pending[-CHANGES_PER_MERGE:]) == CHANGES_PER_MERGE
            and tail[0]["level"] == tail[-1]["level"]
        ):
            merged_entry = self._write_change(
                self._winners(self._changes(tail)), in_use, tail[0]["level"] + 1
            )
            pending[-CHANGES_PER_MERGE:], in_use = [merged_entry], [
                *in_use,
                merged_entry,
            ]
        self._log.write_json({**change_log, "pending": pending})
        if (
            sum(entry["rows"] for entry in pending)
            > MAX_PENDING_FRACTION * change_log["base_rows"]
        ):
            self.compact()

    def compact(self) -> None:
        """Merge the pending changes into the base table so that any Parquet reader sees the current snapshot.

        Applying changes is idempotent, so no data is lost if the job is interrupted before the log is cleared.
        """
        if pending := self._pending():
            partitions = self._base.partitions_of(self._changes(pending))
            self._base.update(
                partitions, lambda base_df: self._applied(base_df, pending), self.keys
            )
            self._log.write_json(
                {"base_rows": self._base.read().count(), "pending": []}
            )

    def recover(self) -> None:
        """Complete an interrupted compaction. Writers call this before reading the table."""
        self._base.recover()

    @property
    def _base(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path, self.schema, self.partition_by)

    @property
    def _log(self) -> StoragePath:
        return get_change_log_path(self.spark, self.path)

    def _pending(self) -> list[dict]:
        return (self._log.read_json() or {}).get("pending", [])

    def _write_change(
        self, changes_df: DataFrame, in_use: Sequence[dict], level: int
    ) -> dict:
        folder_id = next(
            number
            for number in count()
            if all(number != entry["folder"] for entry in in_use)
        )
        written_df = write_table(
            changes_df.hint("rebalance"), str(self._log.parent / str(folder_id))
        )
        return {"folder": folder_id, "level": level, "rows": written_df.count()}

    def _changes(self, pending: Sequence[dict]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("_deleted", "boolean")
        )
        change_dfs = [
            reader.parquet(str(self._log.parent / str(entry["folder"])))
            for entry in pending
        ]
        return reduce(
            DataFrame.union,
            [
                df.withColumn("_order", F.lit(order))
                for order, df in enumerate(change_dfs)
            ],
        )

    def _applied(self, base_df: DataFrame, pending: Sequence[dict]) -> DataFrame:
        if not pending:
            return base_df
        candidates_df = changes_df = self._changes(pending)
        if self.greatest_wins:
            candidates_df = changes_df.unionByName(
                self._by_key(base_df, changes_df, "left_semi"), allowMissingColumns=True
            )
        current_df = (
            self._winners(candidates_df)
            .filter(~F.col("_deleted").eqNullSafe(True))
            .drop("_deleted")
        )
        return self._by_key(base_df, changes_df, "left_anti").unionByName(current_df)

    def _winners(self, df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*self.keys).orderBy(
            *map(F.desc, [*self.greatest_wins, "_order"])
        )
        return (
            df.withColumn("_rank", F.row_number().over(key_window))
            .filter("_rank = 1")
            .drop("_rank", "_order")
        )

    def _by_key(self, left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
        join_key = F.struct(*self.keys)
        return left_df.join(
            right_df.select(join_key.alias("_key")), join_key == F.col("_key"), how
        )


def get_change_log_path(spark: SparkSession, table_path: str) -> StoragePath:
    """Return the path of a table's change log. The file does not exist until the table is first updated."""
    return StoragePath(spark, table_path) / "_changes" / "log.json"
