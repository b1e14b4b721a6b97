"""DuckDB reference queries for the evaluation jobs that produce exact results."""

from jobaugur.plans.dataset_sql import BACKTEST, RUN_ENDS, VALIDATION_BACKTEST


def _average_precision(scored_jobs: str, group_keys: str) -> str:
    """Return a query that computes average precision as the mean precision at each positive example's score."""
    return f"""
    SELECT {group_keys}, count(*) AS n_jobs, count(*) FILTER (label = 1) AS n_positive,
        CASE WHEN n_positive < n_jobs THEN avg(precision_at) FILTER (label = 1) END AS average_precision
    FROM (SELECT *, avg(label) OVER (PARTITION BY {group_keys} ORDER BY failure_probability DESC) AS precision_at
        FROM {scored_jobs})
    GROUP BY {group_keys}"""


AVERAGE_PRECISION = _average_precision(BACKTEST, "model_name, segment")

MACRO_AVERAGE_PRECISION = f"""
SELECT *, row_number() OVER (ORDER BY round(macro_ap, 9) DESC NULLS LAST, model_name)::INTEGER AS place
FROM (
    SELECT model_name, coalesce(sum(n_jobs), 0)::BIGINT AS n_jobs,
        max(average_precision) FILTER (segment = 'S') AS ap_s, max(average_precision) FILTER (segment = 'C') AS ap_c,
        max(average_precision) FILTER (segment = 'A') AS ap_a, (ap_s + ap_c + ap_a) / 3 AS macro_ap
    FROM (SELECT DISTINCT model_name FROM backtest_scores)
    LEFT JOIN ({_average_precision(VALIDATION_BACKTEST, "model_name, segment")}) USING (model_name)
    GROUP BY model_name)"""

PRECISION_RECALL_CURVE = f"""
SELECT DISTINCT model_name, segment, failure_probability AS threshold, count(*) OVER above AS n_flagged,
    (sum(label) OVER above)::BIGINT AS n_true, n_true / n_flagged AS precision_at,
    n_true / nullif(sum(label) OVER (PARTITION BY model_name, segment), 0) AS recall_at
FROM {BACKTEST} WINDOW above AS (PARTITION BY model_name, segment ORDER BY failure_probability DESC)"""

_SLICES = f"""(
    SELECT * FROM (
        SELECT *, unnest(['month', 'queue', 'account']) AS dimension,
            unnest([strftime(start_time, '%Y-%m'), queue, account]) AS slice_value
        FROM {BACKTEST}
    ) WHERE slice_value IS NOT NULL)"""

SLICED_AVERAGE_PRECISION = f"""
SELECT *, average_precision / (n_positive / n_jobs) AS lift
FROM ({_average_precision(_SLICES, "model_name, segment, dimension, slice_value")})"""

SCORE_CALIBRATION = f"""
SELECT model_name, segment, least(floor(failure_probability * 10), 9)::INTEGER AS score_bin, count(*) AS n_jobs,
    avg(failure_probability) AS mean_probability, avg(label) AS failure_rate,
    avg(pow(failure_probability - label, 2)) AS brier
FROM {BACKTEST} GROUP BY ALL"""

ALERT_THRESHOLD_SAVINGS = f"""
WITH remaining AS (
    SELECT *, (epoch_us(end_time) - epoch_us(start_time) - timelimit_min::HUGEINT * 6000000) / 3.6e9 AS hours_left,
        unnest(range(10, 100, 10))::INTEGER AS threshold_pct
    FROM {BACKTEST} LEFT JOIN {RUN_ENDS} USING (segment, jid, start_time)),
alerts AS (
    SELECT *, failure_probability >= threshold_pct / 100 AS alerted,
        CASE WHEN ncores > 0 AND hours_left > 0 THEN ncores * hours_left END AS core_hours
    FROM remaining)
SELECT model_name, segment, threshold_pct, count(*) FILTER (alerted) AS n_alerts,
    count(*) FILTER (alerted AND label = 1) AS n_true,
    coalesce(sum(core_hours) FILTER (alerted AND label = 1), 0) AS saved_core_hours,
    coalesce(sum(core_hours) FILTER (alerted AND label = 0), 0) AS risked_core_hours
FROM alerts GROUP BY ALL"""
