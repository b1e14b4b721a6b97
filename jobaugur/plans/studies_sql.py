"""DuckDB reference queries for the feature studies."""

from jobaugur.plans.dataset_sql import (
    JOBS,
    NUMERIC_FEATURES,
    RUN_ENDS,
    SCORING_JOBS,
    TRAIN,
    finite_or_null,
    unpivot,
)

_LEAKAGE_WATCHLIST = ("n_rows_in_window", "wait_time_sec", "n_hosts_in_window")
_FEATURE_VALUES = f"(SELECT segment, jid, label, feature, v FROM {unpivot(JOBS, NUMERIC_FEATURES, 'feature')})"

LABEL_BALANCE = f"""
SELECT segment, month, count(*) AS n_jobs, count(*) FILTER (label = 1) AS n_positive,
    count(*) FILTER (label = 0) AS n_negative, avg(label) AS failure_rate
FROM (SELECT segment, label, unnest([strftime(start_time, '%Y-%m'), 'all']) AS month FROM {JOBS}) GROUP BY ALL"""

FEATURE_CORRELATION_STUDY = f"""
SELECT *, row_number() OVER (
        PARTITION BY segment ORDER BY round(abs(corr_with_label), 9) DESC NULLS LAST, feature)::INTEGER AS abs_rank,
    abs_rank <= 15 AS in_top, feature IN {_LEAKAGE_WATCHLIST} AS watched
FROM (
    SELECT segment, feature, {finite_or_null("corr(v, label)")} AS corr_with_label, count(v) AS n_valid,
        count(v) / count(*) AS coverage
    FROM {_FEATURE_VALUES} GROUP BY segment, feature HAVING n_valid >= 30 AND max(v) - min(v) > 1e-9)"""

FEATURE_REDUNDANCY = f"""
WITH present AS (SELECT * FROM {_FEATURE_VALUES} WHERE v IS NOT NULL)
SELECT a.segment, a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_valid, corr(a.v, b.v) AS correlation
FROM present a JOIN present b ON a.segment = b.segment AND a.jid IS NOT DISTINCT FROM b.jid AND a.feature < b.feature
GROUP BY ALL HAVING n_valid >= 30 AND max(a.v) - min(a.v) > 1e-9 AND max(b.v) - min(b.v) > 1e-9"""

EARLY_TERMINATION_AUDIT = f"""
SELECT segment, exitcode, ending, count(*) AS n_jobs,
    count(*) / sum(count(*)) OVER (PARTITION BY segment, exitcode) AS share,
    avg(n_rows_in_window / nullif(n_hosts_in_window, 0)) AS mean_rows_per_host
FROM (
    SELECT *, CASE WHEN end_time IS NULL OR end_time < start_time THEN 'unknown'
        WHEN epoch_us(end_time) - epoch_us(start_time) <= timelimit_min::HUGEINT * 6000000 THEN 'inside'
        ELSE 'after' END AS ending
    FROM {JOBS} LEFT JOIN {RUN_ENDS} USING (segment, jid, start_time) WHERE jid IS NOT NULL
) GROUP BY segment, exitcode, ending"""

LEAKAGE_PROXY_PROFILE = f"""
SELECT segment, feature, bucket, count(*) AS n_jobs, avg(label) AS failure_rate,
    avg(label) / nullif(min(segment_rate), 0) AS lift
FROM (
    SELECT *, avg(label) OVER (PARTITION BY segment) AS segment_rate,
        CASE WHEN v IS NULL THEN -1 WHEN v < 1 THEN 0
            ELSE list_max([1::BIGINT << k FOR k IN range(63) IF (1::BIGINT << k) <= v]) END AS bucket
    FROM {unpivot(JOBS, _LEAKAGE_WATCHLIST, "feature")}
) GROUP BY segment, feature, bucket"""

FEATURE_DRIFT = f"""
WITH train AS (SELECT segment, feature, v FROM {unpivot(TRAIN, NUMERIC_FEATURES, "feature")}),
scoring AS (SELECT segment, feature, v FROM {unpivot(SCORING_JOBS, NUMERIC_FEATURES, "feature")}),
cuts AS (
    SELECT segment, feature, [ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)] AS points
    FROM (SELECT segment, feature, list(v ORDER BY v) AS ordered FROM train WHERE v IS NOT NULL GROUP BY ALL)),
bins AS (
    SELECT segment, feature,
        CASE WHEN v IS NOT NULL THEN coalesce(len([cut FOR cut IN points IF v - cut > 1e-9]), 0) END AS bin,
        count(*) FILTER (in_train) AS n_train, count(*) FILTER (NOT in_train) AS n_scoring
    FROM (SELECT *, true AS in_train FROM train UNION ALL SELECT *, false FROM scoring)
    LEFT JOIN cuts USING (segment, feature) GROUP BY ALL),
shares AS (
    SELECT *, n_train / nullif(sum(n_train) OVER whole, 0) AS t, n_scoring / nullif(sum(n_scoring) OVER whole, 0) AS s
    FROM bins WINDOW whole AS (PARTITION BY segment, feature))
SELECT segment, feature,
    sum((greatest(s, 1e-4) - greatest(t, 1e-4)) * ln(greatest(s, 1e-4) / greatest(t, 1e-4))) AS psi,
    coalesce(sum(t) FILTER (bin IS NULL), 0) AS train_null_share,
    coalesce(sum(s) FILTER (bin IS NULL), 0) AS scoring_null_share
FROM shares WHERE t IS NOT NULL AND s IS NOT NULL GROUP BY segment, feature"""
