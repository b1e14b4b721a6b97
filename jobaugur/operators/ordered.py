"""Cumulative aggregates, row numbers and exact ranks within groups of any size.

A window sorts each group in one task, which fails when the data is skewed towards one segment, account or model. This
module range-partitions the rows into consecutive blocks, applies window functions within each block, and combines the
results with partial aggregates from the group's other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobaugur.workspace import checkpoint


@dataclass(frozen=True)
class Accumulation:
    """A mergeable aggregate: ``aggregate`` computes a partial result and ``combine`` merges two of them."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    whole_group: bool = False


def running_sum(value: Column | str) -> Accumulation:
    """Define the sum of ``value`` up to and including the current row, or 0 if all those values are null."""
    return Accumulation(value, F.sum, _null_safe_add)


def running_max(value: Column | str) -> Accumulation:
    """Define the maximum non-null ``value`` up to and including the current row."""
    return Accumulation(value, F.max, F.greatest)


def group_sum(value: Column | str) -> Accumulation:
    """Define the sum of ``value`` over the row's whole group."""
    return Accumulation(value, F.sum, _null_safe_add, whole_group=True)


def with_range_blocks(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows by ``keys`` and ``order_by`` and add the partition ID as ``_block``.

    Range boundaries come from a sample, so the result is checkpointed: every consumer must see the same blocks.
    """
    return checkpoint(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
    )


def with_cumulative_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    with_ties: bool = False,
    **columns: Accumulation,
) -> DataFrame:
    """Add the named aggregate columns, computed per group of ``keys`` and ordered by ``order_by``.

    Rows that tie on ``order_by`` stay in one block, so pre-aggregate large ties or add a tie-breaker column.
    Tied rows are processed in arbitrary order, unless ``with_ties`` includes all of them in each row's window frame.
    """
    blocks_df = with_range_blocks(rows, keys, order_by).withColumn(
        "_group", F.struct(*keys) if keys else F.lit(0)
    )

    # Only a block's first and last group can span multiple blocks, so at most two rows per block are broadcast.
    partial_aggs_df = blocks_df.groupBy("_group", "_block").agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in columns.items()]
    )
    group_window = Window.partitionBy("_group")
    preceding_blocks_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_exprs = {
        f"_carried_{name}": spec.aggregate(name).over(
            group_window if spec.whole_group else preceding_blocks_window
        )
        for name, spec in columns.items()
    }
    carryover_df = (
        partial_aggs_df.withColumns(
            {**carryover_exprs, "_pieces": F.count("*").over(group_window)}
        )
        .filter(F.col("_pieces") > 1)
        .select("_group", "_block", *carryover_exprs)
    )

    block_window = Window.partitionBy("_block", *keys)
    frame = (
        block_window.orderBy(*order_by).rangeBetween
        if with_ties
        else block_window.orderBy(*order_by).rowsBetween
    )
    cumulative_window = frame(Window.unboundedPreceding, Window.currentRow)

    def build_agg_expr(name: str, spec: Accumulation) -> Column:
        if spec.whole_group:
            return spec.combine(
                F.coalesce(
                    f"_carried_{name}", spec.aggregate(spec.value).over(block_window)
                ),
                F.lit(None),
            )
        return spec.combine(
            spec.aggregate(spec.value).over(cumulative_window),
            F.col(f"_carried_{name}"),
        )

    agg_exprs = [
        build_agg_expr(name, spec).alias(name) for name, spec in columns.items()
    ]
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return blocks_df.join(
        F.broadcast(carryover_df), ["_group", "_block"], "left"
    ).select(*passthrough_cols, *agg_exprs)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add the 1-based row number within each group as column ``name``. ``order_by`` should leave no ties."""
    return with_cumulative_aggregates(
        rows, keys, order_by, **{name: running_sum(F.lit(1))}
    )


def compute_cumulative_counts(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row of counts per group and distinct non-null value, for computing exact quantiles.

    Columns: ``keys``, ``value``, ``n`` (count), ``n_through`` (cumulative count) and ``n_total`` (group total).
    """
    non_null_df = rows.filter(F.col(value_col).isNotNull())
    counts_df = non_null_df.groupBy(*keys, F.col(value_col).alias("value")).agg(
        F.count("*").alias("n")
    )
    return with_cumulative_aggregates(
        counts_df, keys, ["value"], n_through=running_sum("n"), n_total=group_sum("n")
    )


def value_at(position: Column) -> Column:
    """Aggregate :func:`compute_cumulative_counts` output to the value at a 1-based position in ascending order."""
    return F.min(F.when(F.col("n_through") >= position, F.col("value")))


def interpolated_quantile(q: float) -> Column:
    """Aggregate :func:`compute_cumulative_counts` output to the exact quantile, using linear interpolation."""
    offset = (F.col("n_total") - 1) * q
    lower = value_at(F.floor(offset) + 1)
    upper = value_at(F.ceil(offset) + 1)
    return lower + (upper - lower) * F.max(offset - F.floor(offset))


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
