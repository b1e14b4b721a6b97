"""Fallback probabilities for jobs that cannot be scored because they have no readings in the early window."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobaugur.functions.early import within_time_limit_pct
from jobaugur.functions.identity import lookup_by_segment, row_id, segment_of_row_id
from jobaugur.functions.labels import has_eligible_state, label
from jobaugur.operators.joins import SkewAwareLookup
from jobaugur.operators.splits import SplitPlan, select_split
from jobaugur.settings import DEFAULT_RULES, Rules
from jobaugur.workspace import checkpoint

# Grouping keys used to derive fallback rates from training jobs, from most to least specific.
_FALLBACK_GROUP_KEYS = {
    "account_queue": ("account", "queue"),
    "account": ("account",),
    "queue": ("queue",),
    "segment": (),
}


def find_unscorable_jobs(
    readings: DataFrame, required_ids: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return required IDs with no early reading, with a ``reason`` and the account and queue from any other readings."""
    jobs = (
        readings.filter(F.col("jid").isNotNull())
        .groupBy(row_id().alias("row_id"))
        .agg(
            F.lit(True).alias("has_readings"),
            F.bool_or(within_time_limit_pct(rules.window_pct)).alias("early"),
            F.min("account").alias("account"),
            F.min("queue").alias("queue"),
        )
    )
    reason = (
        F.when(F.col("segment").isNull(), "unknown_segment")
        .when(F.col("has_readings").isNull(), "no_readings")
        .when(F.col("early").isNull(), "no_window")
        .otherwise("only_late_readings")
    )
    return (
        required_ids.select("row_id")
        .distinct()
        .join(jobs, "row_id", "left")
        .filter(~F.col("early").eqNullSafe(True))
        .withColumn("segment", segment_of_row_id(rules))
        .select("row_id", "segment", reason.alias("reason"), "account", "queue")
    )


def assign_base_rate_fallbacks(
    unscorable_jobs: DataFrame, base_rates: Mapping[str, float]
) -> DataFrame:
    """Assign each job from :func:`find_unscorable_jobs` its segment's base rate."""
    rate = lookup_by_segment(base_rates, "double").alias("failure_probability")
    return unscorable_jobs.select("row_id", "segment", "reason", rate)


def assign_profile_fallbacks(
    unscorable_jobs: DataFrame, train: DataFrame, min_support: int = 30
) -> DataFrame:
    """Assign each job from :func:`find_unscorable_jobs` the failure rate of its most specific group with enough support."""
    return _with_fallback_groups(unscorable_jobs, train, min_support).select(
        "row_id",
        "account",
        "queue",
        F.coalesce("best_group.basis", F.lit("none")).alias("basis"),
        F.coalesce("best_group.n", F.lit(0)).alias("n_support"),
        F.col("best_group.rate").alias("failure_probability"),
    )


def evaluate_fallbacks(
    readings: DataFrame,
    train: DataFrame,
    split_plan: SplitPlan,
    rules: Rules = DEFAULT_RULES,
    min_support: int = 30,
) -> DataFrame:
    """Compute the Brier scores of the base rate and profile fallbacks per segment.

    Both are evaluated on labeled jobs in the validation period that have no early reading. Lower is better.
    """
    unscorable_jobs = (
        readings.filter(has_eligible_state(rules) & F.col("jid").isNotNull())
        .groupBy("jid", "segment")
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("exitcode", "start_time", "account", "queue")
            ],
            F.count_if(within_time_limit_pct(rules.window_pct)).alias("n_early"),
        )
        .withColumn("label", label(rules))
        .filter((F.col("n_early") == 0) & F.col("label").isNotNull())
    )
    jobs = _with_fallback_groups(
        checkpoint(select_split(split_plan.assign(unscorable_jobs), "val")),
        train,
        min_support,
    )
    return jobs.groupBy("segment").agg(
        F.count("*").alias("n_jobs"),
        F.avg("label").alias("failure_rate"),
        F.avg((F.col("segment_group.rate") - F.col("label")) ** 2).alias("flat_brier"),
        F.avg((F.col("best_group.rate") - F.col("label")) ** 2).alias("profile_brier"),
    )


def _with_fallback_groups(
    jobs: DataFrame, train: DataFrame, min_support: int
) -> DataFrame:
    """Add the size and failure rate of each job's fallback groups, with the most specific match as ``best_group``."""
    join_keys = ["segment", "basis", "account", "queue"]

    def build_group_key(basis: str) -> list[Column]:
        category_cols = [
            F.when(F.lit(name in _FALLBACK_GROUP_KEYS[basis]), F.col(name)).alias(name)
            for name in join_keys[2:]
        ]
        return [F.col("segment"), F.lit(basis).alias("basis"), *category_cols]

    def build_membership_struct(basis: str) -> Column:
        keys_not_null = reduce(
            and_,
            [F.col(name).isNotNull() for name in _FALLBACK_GROUP_KEYS[basis]],
            F.lit(True),
        )
        return F.struct(*build_group_key(basis), keys_not_null.alias("known"))

    group_stats = (
        train.select(
            "label",
            F.inline(F.array(*map(build_membership_struct, _FALLBACK_GROUP_KEYS))),
        )
        .filter("known")
        .groupBy(*join_keys)
        .agg(
            F.struct(
                "basis", F.count("*").alias("n"), F.avg("label").alias("rate")
            ).alias("group")
        )
        .filter((F.col("group.n") >= min_support) | (F.col("basis") == "segment"))
    )
    lookup = SkewAwareLookup(group_stats, join_keys)
    for basis in _FALLBACK_GROUP_KEYS:
        jobs = lookup.attach(jobs, build_group_key(basis), prefix=f"{basis}_")
    return jobs.withColumn(
        "best_group", F.coalesce(*[f"{basis}_group" for basis in _FALLBACK_GROUP_KEYS])
    )
