"""DuckDB reference queries for the streaming jobs' output tables after all input has been processed."""

from jobaugur.plans.dataset_sql import (
    BACKTEST,
    FILE_HOUR,
    READINGS,
    REQUIRED,
    SCORING_READINGS,
    finite_or_null,
    latest_scores,
)

INGESTED_FILES = f"""
SELECT source_file, segment, count(*) AS n_readings, min(time) AS first_time, max(time) AS last_time,
    count(*) FILTER (time < {FILE_HOUR}) AS n_late
FROM {READINGS} GROUP BY source_file, segment"""

KEY_REUSE_ALERTS = f"""
SELECT segment, jid, min(start_time) AS min_start, max(start_time) AS max_start,
    max(start_time)::DATE - min(start_time)::DATE AS span_days
FROM (
    SELECT segment, jid, start_time, false AS streamed FROM {READINGS}
    UNION ALL SELECT segment, jid, start_time, true FROM {SCORING_READINGS})
WHERE jid IS NOT NULL AND start_time IS NOT NULL
GROUP BY segment, jid HAVING bool_or(streamed) AND span_days > 2"""

HOURLY_SIGNALS = f"""
SELECT segment, date_trunc('hour', time) AS hour_start, count(*) AS n_readings, count(DISTINCT jid) AS n_jobs,
    count(DISTINCT host) AS n_hosts, count(*) - count({finite_or_null("value_cpuuser")}) AS n_cpu_missing,
    avg({finite_or_null("value_cpuuser")}) AS mean_cpu
FROM {SCORING_READINGS} WHERE time IS NOT NULL GROUP BY ALL"""

CURRENT_PREDICTIONS = f"""
SELECT model_name, row_id, failure_probability, scored_at
FROM {latest_scores("draft_scores")} WHERE row_id IN {REQUIRED}"""

DAILY_OUTCOMES = f"""
SELECT model_name, segment, start_time::DATE AS start_date,
    count(*) FILTER (failure_probability >= 0.5 AND label = 1) AS n_hits,
    count(*) FILTER (failure_probability >= 0.5 AND label = 0) AS n_false_alarms,
    count(*) FILTER (failure_probability < 0.5 AND label = 1) AS n_misses,
    count(*) FILTER (failure_probability < 0.5 AND label = 0) AS n_quiet
FROM {BACKTEST} GROUP BY ALL"""
