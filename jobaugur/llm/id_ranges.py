"""Range partitioning of document ids, for operations that need a global ordering of the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLED_IDS_PER_RANGE = 100


class IdRanges:
    """Balanced, contiguous ranges of an integer id, roughly one per shuffle partition.

    Spark's range partitioning would rescan every text to sample its boundaries. These ranges come from a hash-based
    sample of only the id column, and are deterministic across runs.

    Attributes:
        first_ids: The smallest id in each range, in ascending order. Each one exists in the input.
    """

    def __init__(self, rows: DataFrame, id_col: str = "doc_id") -> None:
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ids = rows.select(F.col(id_col).cast("long").alias("id")).dropna()
        n_ids, min_id = ids.agg(F.count("id"), F.min("id")).first()
        sample_modulus = max(1, n_ids // (n_partitions * _SAMPLED_IDS_PER_RANGE))
        sample = sorted(
            row.id
            for row in ids.filter(F.xxhash64("id") % sample_modulus == 0)
            .distinct()
            .collect()
        )
        boundaries = (
            {sample[len(sample) * k // n_partitions] for k in range(1, n_partitions)}
            if sample
            else set()
        )
        self.first_ids = sorted({min_id, *boundaries}) if n_ids else []

    def __len__(self) -> int:
        return max(1, len(self.first_ids))

    def range_of(self, doc_id: Column) -> Column:
        """Find the index of the range containing ``doc_id`` by binary search. A null id maps to range 0."""
        steps = F.array(
            *[F.lit(1 << bit) for bit in reversed(range(len(self).bit_length()))]
        )
        return F.aggregate(
            steps,
            F.lit(0),
            lambda low, step: F.when(
                self.first_id_of(low + step) <= doc_id, low + step
            ).otherwise(low),
        )

    def first_id_of(self, range_idx: Column) -> Column:
        """Return the smallest id in a range, or null if the index is out of bounds."""
        lower_bounds = F.split(
            F.lit(",".join(map(str, self.first_ids)) or None), ","
        ).cast("array<long>")
        return F.get(lower_bounds, range_idx)
