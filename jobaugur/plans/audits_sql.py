"""DuckDB reference queries for the telemetry audits."""

from jobaugur.plans.dataset_sql import (
    EARLY,
    FAILURES,
    FILE_HOUR,
    KEY_USES,
    MICROS_SINCE_START,
    READINGS,
    REQUIRED,
    SCORING_READINGS,
    finite_or_null,
    unpivot,
)
from jobaugur.settings import SIGNALS

JOB_KEY_SPANS = f"""
SELECT segment, jid, min(start_time) AS min_start, max(start_time) AS max_start,
    count(DISTINCT submit_time) AS n_distinct_submits, max(start_time)::DATE - min(start_time)::DATE AS span_days,
    coalesce(span_days > 2, false) AS suspicious
FROM {READINGS} GROUP BY segment, jid"""

KEY_REUSE_AUDIT = f"""
SELECT segment, count(*) AS total_jobs, count(*) FILTER (suspicious) AS suspicious_jobs,
    max(span_days) AS max_span_days, NOT bool_or(suspicious) AS key_is_safe
FROM ({JOB_KEY_SPANS}) GROUP BY segment"""

REUSED_KEY_RESOLUTION = f"""
SELECT segment, jid, use_no, min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS n_starts,
    sum(n)::BIGINT AS n_readings
FROM {KEY_USES} GROUP BY ALL"""

STATIC_ATTRIBUTE_CONFLICTS = " UNION ALL ".join(
    f"""SELECT segment, jid, '{name}' AS attribute, count(DISTINCT {name}) AS n_values,
        count(DISTINCT {name}) FILTER ({EARLY}) AS n_early_values, count(*) - count({name}) AS n_null_readings
    FROM {READINGS} WHERE jid IS NOT NULL GROUP BY segment, jid HAVING n_values > 1"""
    for name in (
        "exitcode",
        "start_time",
        "submit_time",
        "timelimit",
        "nhosts",
        "ncores",
        "account",
        "queue",
    )
)

LABELED_SCORING_OVERLAP = f"""
SELECT segment, jid, max(l.start_time) AS labeled_last_start, min(s.start_time) AS scoring_first_start,
    coalesce(bool_or(l.start_time = s.start_time), false) AS same_job,
    segment || '_' || jid IN {REQUIRED} AS is_required
FROM (SELECT DISTINCT segment, jid, start_time FROM {READINGS}) l
JOIN (SELECT DISTINCT segment, jid, start_time FROM {SCORING_READINGS}) s USING (segment, jid)
GROUP BY segment, jid"""

OUTCOME_CENSUS = f"""
SELECT segment, exitcode,
    CASE WHEN exitcode IS NULL THEN 'missing' WHEN exitcode IN {FAILURES} THEN 'positive'
        WHEN exitcode = 'COMPLETED' THEN 'negative' WHEN exitcode = 'CANCELLED' THEN 'dropped'
        ELSE 'unlisted' END AS treatment,
    count(*) AS n_readings, count(DISTINCT jid) AS n_jobs, count(DISTINCT jid) FILTER ({EARLY}) AS n_early_jobs
FROM {READINGS} GROUP BY segment, exitcode"""

_BOTH_DATASETS = f"""(
    SELECT 'labeled' AS dataset, * FROM {READINGS}
    UNION ALL BY NAME SELECT 'scoring' AS dataset, * FROM {SCORING_READINGS})"""

WINDOW_SWEEP_COVERAGE = f"""
SELECT dataset, segment, window_pct, count(DISTINCT jid) AS n_jobs, count(DISTINCT jid) FILTER (inside) AS n_covered,
    count(*) FILTER (inside) AS n_readings_inside, (n_jobs - n_covered) / nullif(n_jobs, 0) AS uncovered_share
FROM (
    SELECT *, {MICROS_SINCE_START} <= timelimit::HUGEINT * 600000 * window_pct AS inside
    FROM (SELECT *, unnest([5, 10, 15, 20]) AS window_pct FROM {_BOTH_DATASETS})
) GROUP BY dataset, segment, window_pct"""

SIGNAL_PROFILE = f"""
SELECT dataset, segment, signal, count(*) - count(v) AS n_null, count(*) FILTER (NOT isfinite(v)) AS n_not_finite,
    count(*) FILTER (isfinite(v)) AS n_finite, count(*) FILTER (v = 0) AS n_zero,
    min({finite_or_null("v")}) AS min_value, max({finite_or_null("v")}) AS max_value,
    avg({finite_or_null("v")}) AS mean_value, stddev_samp({finite_or_null("v")}) AS std_value
FROM {unpivot(_BOTH_DATASETS, SIGNALS, "signal")} GROUP BY ALL"""

MISSING_FILE_HOURS = f"""
WITH missing AS (
    SELECT segment, unnest(range(train_start::TIMESTAMP, val_end + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS slot
    FROM split_ranges
    EXCEPT SELECT segment, {FILE_HOUR} FROM {READINGS})
SELECT segment, min(slot) AS first_hour, max(slot) AS last_hour, count(*) AS n_hours
FROM (SELECT *, slot - to_hours(row_number() OVER (PARTITION BY segment ORDER BY slot)) AS stretch FROM missing)
GROUP BY segment, stretch"""
