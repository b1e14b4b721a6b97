"""Streaming jobs over submitted scores that track the latest prediction per job and evaluate it against outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobaugur.functions.early import within_time_limit_pct
from jobaugur.functions.identity import row_id, segment_of_row_id
from jobaugur.functions.labels import has_eligible_state, label
from jobaugur.operators.joins import SkewAwareLookup
from jobaugur.operators.scores import (
    compute_confusion_matrix,
    is_valid_score,
    get_latest_scores,
    latest_score_agg,
)
from jobaugur.settings import DEFAULT_RULES, Rules
from jobaugur.sources.tables import write_table
from jobaugur.streaming.runner import StreamRunner
from jobaugur.workspace import checkpoint

_PREDICTIONS_SCHEMA = "model_name string, row_id string, failure_probability double, scored_at timestamp_ntz, segment string"
_DAILY_KEY = ("segment", "start_date")
_FACT_KEY = ("row_id", "is_score", "model_name")


def track_predictions(
    runner: StreamRunner,
    scores_df: DataFrame,
    required_ids_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert the latest valid score per model and required ID into the ``predictions`` table.

    Invalid scores and IDs that are not required go to ``quarantine`` with a reason. Stored and incoming scores use
    the same ordering, so the stream is stateless and unaffected by arrival order or replays.
    """
    required_lookup = SkewAwareLookup(
        required_ids_df.select("row_id", F.lit(True).alias("wanted")).distinct(),
        ["row_id"],
    )
    order_by = ["scored_at", "failure_probability"]
    table = runner.table(
        "predictions",
        StructType.fromDDL(_PREDICTIONS_SCHEMA),
        ["model_name", "row_id"],
        greatest_wins=order_by,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        reason = F.when(~is_valid_score(), "unusable").when(
            F.col("wanted").isNull(), "not_required"
        )
        validated_df = (
            required_lookup.attach(batch_df).withColumn("reason", reason).drop("wanted")
        )
        write_table(
            validated_df.filter(F.col("reason").isNotNull()),
            runner.path(f"quarantine/batch={batch_id}"),
        )
        table.upsert(
            get_latest_scores(validated_df.filter(F.col("reason").isNull())).withColumn(
                "segment", _partition(rules)
            )
        )

    runner.run_batches(scores_df, upsert_batch)
    return table.read().drop("segment")


def track_outcomes(
    runner: StreamRunner,
    scores_df: DataFrame,
    readings_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Maintain the ``daily`` table with a confusion matrix per model, segment and day.

    Scores and outcomes may arrive in any order and be updated later, and a stream-stream join cannot retract results.
    Both are therefore upserted into a single ``ledger`` fact table. Each batch recomputes and writes only its jobs'
    current and previous start dates. This scans the ledger, but shuffles it only if those dates have too many jobs to
    broadcast.
    """
    facts_df = _get_latest_facts(scores_df, readings_df, rules)
    ledger = runner.table("ledger", facts_df.schema, _FACT_KEY)

    def compute_metrics(ledger_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
        label_lookup = SkewAwareLookup(
            outcomes_df.dropna(subset="label"), ["row_id", "segment"]
        )
        matched_df = label_lookup.attach(ledger_df.filter("is_score")).dropna(
            subset="label"
        )
        return compute_confusion_matrix(
            matched_df, ["model_name", *_DAILY_KEY], threshold
        )

    empty_df = ledger.read().limit(0)
    daily = runner.table(
        "daily",
        compute_metrics(empty_df, _extract_outcomes(empty_df, rules)).schema,
        ["model_name", *_DAILY_KEY],
    )

    def update_daily_metrics(changes_df: DataFrame, _: int) -> None:
        existing_df = ledger.read()
        merged_df = (
            SkewAwareLookup(changes_df.select(*_FACT_KEY), _FACT_KEY)
            .not_matching(existing_df)
            .unionByName(changes_df)
        )
        affected_df = existing_df.join(changes_df, "row_id", "left_semi").unionByName(
            changes_df
        )
        affected_days = SkewAwareLookup(
            _extract_outcomes(affected_df, rules).select(*_DAILY_KEY).distinct(),
            _DAILY_KEY,
        )
        # Update the ledger last so that a replayed batch can still find its jobs' previous start dates.
        daily.upsert(
            checkpoint(
                compute_metrics(
                    merged_df,
                    affected_days.matching(_extract_outcomes(merged_df, rules)),
                )
            ),
            affected_days.matching(daily.read()),
        )
        ledger.upsert(changes_df)

    runner.run_batches(facts_df, update_daily_metrics)
    return daily.read()


def _get_latest_facts(
    scores_df: DataFrame, readings_df: DataFrame, rules: Rules
) -> DataFrame:
    """Return, per job, one row with its final state and start time, and one per model with the latest valid score."""
    early_df = readings_df.filter(
        has_eligible_state(rules)
        & within_time_limit_pct(rules.window_pct)
        & F.col("jid").isNotNull()
    )
    states_df = early_df.select(
        row_id().alias("row_id"),
        F.lit(False).alias("is_score"),
        "exitcode",
        "start_time",
    )
    return (
        scores_df.filter(is_valid_score())
        .withColumn("is_score", F.lit(True))
        .unionByName(states_df, allowMissingColumns=True)
        .groupBy("row_id", "is_score", "model_name")
        .agg(
            latest_score_agg()["failure_probability"].alias("failure_probability"),
            F.min("exitcode").alias("exitcode"),
            F.min("start_time").alias("start_time"),
        )
        .withColumn("segment", _partition(rules))
    )


def _extract_outcomes(facts_df: DataFrame, rules: Rules) -> DataFrame:
    start_date = F.col("start_time").cast("date").alias("start_date")
    return facts_df.filter(~F.col("is_score")).select(
        "row_id", "segment", start_date, label(rules).alias("label")
    )


def _partition(rules: Rules) -> Column:
    return F.coalesce(segment_of_row_id(rules), F.lit("unknown"))
