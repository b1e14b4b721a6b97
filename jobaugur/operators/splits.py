"""Temporal train/validation splits: a model is always evaluated on jobs that start after its training jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobaugur.errors import SettingsError
from jobaugur.functions.identity import lookup_by_segment
from jobaugur.functions.timestamps import start_of_day
from jobaugur.settings import DEFAULT_RULES, Rules
from jobaugur.sources.inputs import SplitRange

SplitRanges = Mapping[str, SplitRange]


@dataclass(frozen=True)
class SplitPlan:
    """Each segment's date ranges, and the segments whose official validation range is trusted."""

    ranges: SplitRanges
    trusted: tuple[str, ...]
    holdout_days: int

    def assign(self, jobs: DataFrame) -> DataFrame:
        """Add ``split`` and ``val_source`` columns, dropping jobs with a null ``start_time``.

        An untrusted segment falls back to validating on the last ``holdout_days`` of its training range, and its
        official validation jobs are marked ``discarded``. Jobs outside both ranges are ``unassigned``.
        """
        is_trusted = F.col("segment").isin(*self.trusted)
        in_holdout = F.col("start_time") > days_before_train_end(
            self.ranges, self.holdout_days
        )
        split = (
            F.when(
                _in_train_range(self.ranges),
                F.when(~is_trusted & in_holdout, "val").otherwise("train"),
            )
            .when(
                _in_val_range(self.ranges),
                F.when(is_trusted, "val").otherwise("discarded"),
            )
            .otherwise("unassigned")
        )
        val_source = F.when(is_trusted, "official").otherwise("fallback")
        return jobs.filter(F.col("start_time").isNotNull()).withColumns(
            {"split": split, "val_source": val_source}
        )


def plan_split(
    jobs: DataFrame, ranges: SplitRanges, rules: Rules = DEFAULT_RULES
) -> SplitPlan:
    """Build a split plan that trusts each validation range with enough labeled jobs and both classes.

    Raises ``SettingsError`` unless every validation range starts after its training range ends.
    """
    if overlapping := [
        segment
        for segment, dates in ranges.items()
        if dates.val_start <= dates.train_end
    ]:
        raise SettingsError(
            f"validation must start after training ends, but does not in {overlapping}"
        )
    trusted_segments = (
        jobs.filter(_in_val_range(ranges))
        .groupBy("segment")
        .agg(
            (
                (F.count("*") >= rules.min_validation_jobs)
                & (F.min("label") < F.max("label"))
            ).alias("trusted")
        )
        .filter("trusted")
    )
    return SplitPlan(
        ranges,
        tuple(sorted(row.segment for row in trusted_segments.collect())),
        rules.holdout_days,
    )


def temporal_split(
    jobs: DataFrame, ranges: SplitRanges, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Plan a split and apply it to the same jobs, which are read twice."""
    return plan_split(jobs, ranges, rules).assign(jobs)


def build_rolling_fold(
    jobs: DataFrame, ranges: SplitRanges, fold: int, days: int
) -> DataFrame:
    """Split at ``fold * days`` days before the end of the training range, validating on the next ``days`` days."""
    start = F.col("start_time")
    cutoff = days_before_train_end(ranges, days * fold)
    split = (
        F.when(
            start.between(range_bound(ranges, lambda dates: dates.train_start), cutoff),
            "train",
        )
        .when(
            (start > cutoff)
            & (start <= days_before_train_end(ranges, days * (fold - 1))),
            "val",
        )
        .otherwise("unassigned")
    )
    return jobs.withColumn("split", split)


def select_split(split_jobs: DataFrame, split_name: str) -> DataFrame:
    """Return the jobs in the given split, without the split metadata columns."""
    return split_jobs.filter(F.col("split") == split_name).drop("split", "val_source")


def build_split_report(split_jobs: DataFrame, ranges: SplitRanges) -> DataFrame:
    """Report split sizes before and after any fallback, failure rates and validation set status per segment."""
    split_col = F.col("split")
    val_status = (
        F.when(F.col("n_val") == 0, "empty")
        .when(F.col("val_rate").isin(0.0, 1.0), "single_class")
        .otherwise("ok")
    )
    split_stats = split_jobs.groupBy("segment").agg(
        F.count("*").alias("n_total"),
        F.count_if(_in_train_range(ranges)).alias("n_train_range"),
        F.count_if(_in_val_range(ranges)).alias("n_val_range"),
        F.when(F.bool_or(F.col("val_source") == "official"), "official")
        .otherwise("fallback")
        .alias("val_source"),
        *[
            F.count_if(split_col == name).alias(f"n_{name}")
            for name in ("train", "val", "discarded", "unassigned")
        ],
        F.avg(F.when(split_col == "train", F.col("label"))).alias("base_rate"),
        F.avg(F.when(split_col == "val", F.col("label"))).alias("val_rate"),
    )
    return split_stats.withColumn("val_status", val_status)


def base_rates(train: DataFrame) -> dict[str, float]:
    """Return the failure rate of each segment's training jobs."""
    return dict(train.groupBy("segment").agg(F.avg("label")).collect())


def range_bound(ranges: SplitRanges, get_date: Callable[[SplitRange], date]) -> Column:
    """Return midnight on the date that ``get_date`` selects for the row's segment, or null if it has no ranges."""
    return lookup_by_segment(
        {segment: start_of_day(get_date(dates)) for segment, dates in ranges.items()},
        "timestamp_ntz",
    )


def days_before_train_end(ranges: SplitRanges, days: int) -> Column:
    """Return midnight ``days`` days before the end of the row's training range."""
    return range_bound(ranges, lambda dates: dates.train_end - timedelta(days=days))


def _in_train_range(ranges: SplitRanges) -> Column:
    train_start = range_bound(ranges, lambda dates: dates.train_start)
    return F.col("start_time").between(
        train_start, range_bound(ranges, lambda dates: dates.train_end)
    )


def _in_val_range(ranges: SplitRanges) -> Column:
    val_start = range_bound(ranges, lambda dates: dates.val_start)
    return F.col("start_time").between(
        val_start, range_bound(ranges, lambda dates: dates.val_end)
    )
