"""DuckDB reference queries for the delivery jobs."""

from jobaugur.plans.dataset_sql import (
    BASE_RATES,
    EARLY,
    FAILURES,
    ID_SEGMENT,
    READINGS,
    REQUIRED,
    SCORING_JOBS,
    SCORING_READINGS,
    SPLIT,
    TRAIN,
    latest_scores,
    join_latest_scores,
)

TOP_RISK_JOBS = f"""
SELECT model_name, segment, start_time::DATE AS start_date,
    row_number() OVER (
        PARTITION BY model_name, segment, start_date ORDER BY failure_probability DESC, jid)::INTEGER AS place,
    jid, failure_probability, account, queue, ncores
FROM {join_latest_scores("draft_scores", SCORING_JOBS)} QUALIFY place <= 5"""

_UNSCORABLE = f"""(
    SELECT *, {ID_SEGMENT} AS segment FROM {REQUIRED}
    ANTI JOIN (SELECT segment || '_' || jid AS row_id FROM {SCORING_JOBS}) USING (row_id)
    LEFT JOIN (
        SELECT segment || '_' || jid AS row_id, min(account) AS account, min(queue) AS queue,
            bool_or(time IS NOT NULL AND start_time IS NOT NULL AND timelimit IS NOT NULL) AS has_window
        FROM {SCORING_READINGS} GROUP BY ALL
    ) USING (row_id))"""

FALLBACK_PREDICTIONS = f"""
SELECT row_id, segment,
    CASE WHEN segment IS NULL THEN 'unknown_segment' WHEN has_window IS NULL THEN 'no_readings'
        WHEN NOT has_window THEN 'no_window' ELSE 'only_late_readings' END AS reason,
    base_rate AS failure_probability
FROM {_UNSCORABLE} LEFT JOIN {BASE_RATES} USING (segment)"""


def _profile_rates(jobs: str) -> str:
    """Return a subquery that joins each job to its most specific training group with enough support.

    Adds the group's ``basis``, size ``n`` and failure ``rate``.
    """
    return f"""(
    WITH unscorable AS MATERIALIZED {jobs},
    memberships AS (
        SELECT row_id, t.label, unnest([1, 2, 3, 4]) AS preference,
            unnest(['account_queue', 'account', 'queue', 'segment']) AS basis,
            unnest([u.account = t.account AND u.queue = t.queue, u.account = t.account, u.queue = t.queue, true])
                AS belongs
        FROM unscorable u JOIN {TRAIN} t USING (segment)),
    chosen AS (
        SELECT row_id, basis, count(*) AS n, avg(label) AS rate FROM memberships WHERE belongs
        GROUP BY row_id, basis, preference HAVING n >= 30 OR basis = 'segment'
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY preference) = 1)
    SELECT * FROM unscorable LEFT JOIN chosen USING (row_id))"""


PROFILE_FALLBACK_PREDICTIONS = f"""
SELECT row_id, account, queue, coalesce(basis, 'none') AS basis, coalesce(n, 0) AS n_support,
    rate AS failure_probability
FROM {_profile_rates(_UNSCORABLE)}"""

_UNSCORABLE_VALIDATION_JOBS = f"""(
    SELECT * FROM (
        SELECT segment, segment || '_' || jid AS row_id, (min(exitcode) IN {FAILURES})::INTEGER AS label,
            min(start_time) AS first_start, min(account) AS account, min(queue) AS queue
        FROM {READINGS} WHERE exitcode <> 'CANCELLED' AND jid IS NOT NULL GROUP BY segment, jid
        HAVING count(*) FILTER ({EARLY}) = 0 AND (label = 1 OR min(exitcode) = 'COMPLETED'))
    JOIN split_ranges USING (segment)
    WHERE CASE WHEN segment IN (SELECT segment FROM {SPLIT} WHERE val_source = 'official')
        THEN first_start BETWEEN val_start AND val_end
        ELSE first_start BETWEEN train_start AND train_end AND first_start > train_end - 60 END)"""

FALLBACK_BACKTEST = f"""
SELECT segment, count(*) AS n_jobs, avg(label) AS failure_rate, avg(pow(base_rate - label, 2)) AS flat_brier,
    avg(pow(rate - label, 2)) AS profile_brier
FROM {_profile_rates(_UNSCORABLE_VALIDATION_JOBS)} LEFT JOIN {BASE_RATES} USING (segment) GROUP BY segment"""

PREDICTION_ASSEMBLY = f"""
SELECT model_name, row_id, coalesce(s.failure_probability, base_rate) AS failure_probability,
    CASE WHEN s.failure_probability IS NOT NULL THEN 'model' WHEN base_rate IS NOT NULL THEN 'fallback'
        ELSE 'none' END AS source
FROM (
    SELECT row_id, {ID_SEGMENT} AS segment, unnest((SELECT list(DISTINCT model_name) FROM draft_scores)) AS model_name
    FROM {REQUIRED})
LEFT JOIN {latest_scores("draft_scores")} s USING (model_name, row_id)
LEFT JOIN {BASE_RATES} USING (segment)"""

PREDICTION_SOURCE_COUNTS = f"""
SELECT model_name, {ID_SEGMENT} AS segment, count(*) AS n_required, count(*) FILTER (source = 'model') AS n_scored,
    count(*) FILTER (source = 'fallback') AS n_fallback
FROM ({PREDICTION_ASSEMBLY}) GROUP BY ALL"""

PREDICTION_COVERAGE_GATE = f"""
SELECT *, n_missing + n_extra + n_repeated + n_invalid = 0 AS passes
FROM (
    SELECT model_name, count(*) AS n_rows, (SELECT count(*) FROM {REQUIRED}) AS n_required,
        (SELECT count(*) FROM {REQUIRED}) - count(DISTINCT row_id) FILTER (wanted) AS n_missing,
        count(DISTINCT row_id) FILTER (NOT wanted) AS n_extra,
        count(DISTINCT row_id) FILTER (copies > 1) AS n_repeated,
        count(*) FILTER (row_id IS NULL OR failure_probability IS NULL OR isnan(failure_probability)
            OR failure_probability NOT BETWEEN 0 AND 1) AS n_invalid
    FROM (
        SELECT *, row_id IN {REQUIRED} AS wanted, count(*) OVER (PARTITION BY model_name, row_id) AS copies
        FROM draft_scores)
    GROUP BY model_name)"""
