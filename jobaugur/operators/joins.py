"""Many-to-one joins that handle skewed join keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from jobaugur.workspace import checkpoint

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_SALT_BROADCAST_BYTES = 256 * 1024 * 1024
ROWS_PER_SALT = 500_000

_BYTES_PER_FIELD = 16


class SkewAwareLookup:
    """A lookup table with one row per key, for joining to a much larger and possibly skewed DataFrame.

    The table is checkpointed and its size estimated once. A small table is broadcast to avoid shuffling the input.
    Otherwise a sort-merge join is used, with each hot key salted in proportion to its row count.
    Joins are null-safe, so exclude null keys from the table if they should not match.

    Attributes:
        table: The checkpointed lookup table.
        is_broadcast: Whether the table is small enough to broadcast.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        self.table = checkpoint(table)
        self.is_broadcast = _size_in_bytes(self.table) <= MAX_BROADCAST_BYTES

    def attach(
        self,
        rows: DataFrame,
        on: Sequence[Column | str] | None = None,
        prefix: str = "",
    ) -> DataFrame:
        """Left join the table's non-key columns onto ``rows``.

        ``on`` lists the join expressions for ``rows`` in key order and defaults to the key column names.
        """
        value_cols = [
            F.col(name).alias(prefix + name)
            for name in self.table.columns
            if name not in self._keys
        ]
        return self._join(rows, on or self._keys, value_cols, "left")

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the table (left semi join)."""
        return self._join(rows, self._keys, [], "left_semi")

    def not_matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table (left anti join)."""
        return self._join(rows, self._keys, [], "left_anti")

    def _join(
        self,
        rows: DataFrame,
        on: Sequence[Column | str],
        value_cols: list[Column],
        how: str,
    ) -> DataFrame:
        left = rows.withColumn("_key", self._key(on))
        right = self.table.select(self._key(self._keys).alias("_key"), *value_cols)
        if self.is_broadcast:
            return left.join(F.broadcast(right), "_key", how).drop("_key")

        salt_counts = _compute_salt_counts(left)
        n_salts = F.coalesce("_n_salts", F.lit(1))
        # Hashing keeps the salt deterministic across task retries; the partition ID spreads out duplicate rows.
        salt = F.pmod(F.xxhash64(*rows.columns, F.spark_partition_id()), n_salts)
        left = (
            left.join(salt_counts, "_key", "left")
            .withColumn("_salt", salt)
            .drop("_n_salts")
        )
        exploded_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        right = (
            right.join(salt_counts, "_key", "left")
            .withColumn("_salt", exploded_salts)
            .drop("_n_salts")
        )
        return left.join(right.hint("merge"), ["_key", "_salt"], how).drop(
            "_key", "_salt"
        )

    def _key(self, key_exprs: Sequence[Column | str]) -> Column:
        columns = [F.col(expr) if isinstance(expr, str) else expr for expr in key_exprs]
        return F.struct(
            *[
                column.alias(name)
                for column, name in zip(columns, self._keys, strict=True)
            ]
        )


def _compute_salt_counts(rows: DataFrame) -> DataFrame:
    """Compute the number of salt buckets per hot key, adding a broadcast hint if the result is small enough."""
    hot_keys = rows.groupBy("_key").count().filter(F.col("count") > ROWS_PER_SALT)
    salt_counts = checkpoint(
        hot_keys.select(
            "_key", F.ceil(F.col("count") / ROWS_PER_SALT).alias("_n_salts")
        )
    )
    return (
        F.broadcast(salt_counts)
        if _size_in_bytes(salt_counts) <= MAX_SALT_BROADCAST_BYTES
        else salt_counts
    )


def _size_in_bytes(table: DataFrame) -> int:
    """Estimate table size as a fixed overhead per field plus the byte length of non-numeric fields cast to string."""
    non_numeric_cols = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    ]
    byte_lengths = [
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
        for name in non_numeric_cols
    ]
    return (
        table.agg(
            F.sum(sum(byte_lengths, F.lit(_BYTES_PER_FIELD * len(table.columns))))
        ).first()[0]
        or 0
    )
