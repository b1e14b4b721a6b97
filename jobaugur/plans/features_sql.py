"""DuckDB reference queries for the feature jobs."""

from jobaugur.plans.dataset_sql import (
    EARLY,
    FAILURES,
    JOBS,
    KEY_USES,
    MICROS_SINCE_START,
    READINGS,
    RUNS,
    SCORING_JOBS,
    finite_or_null,
    labeled_features,
    unpivot,
)
from jobaugur.settings import SIGNALS

LABELED_FEATURES = labeled_features()

SCORING_FEATURES = f"SELECT * FROM {SCORING_JOBS}"

EARLY_WINDOW_READINGS = f"""
SELECT segment, jid, host, time, {MICROS_SINCE_START} / 1e6 AS seconds_since_start, {", ".join(SIGNALS)}
FROM {READINGS} WHERE {EARLY}"""

WINDOW_SWEEP_FEATURES = " UNION ALL ".join(
    f"""SELECT {pct} AS window_pct, *
    FROM ({labeled_features(window=f"{MICROS_SINCE_START} <= timelimit::HUGEINT * 600000 * {pct}")})"""
    for pct in (5, 10, 15, 20)
)

FIXED_HORIZON_FEATURES = labeled_features(
    window="time <= start_time + INTERVAL 15 MINUTE",
    extra="(epoch_us(max(time)) - epoch_us(min(start_time))) / 1e6 AS last_seen_sec",
)

CANCELLED_AS_NEGATIVE_FEATURES = labeled_features(keep_cancelled=True)

RESOLVED_KEY_FEATURES = labeled_features(
    f"""(SELECT * REPLACE (coalesce(use_no, 1) AS use_no)
    FROM {READINGS} LEFT JOIN {KEY_USES} USING (segment, jid, start_time))""",
    job="use_no, segment, jid",
)

_COMPLETED_RUNS = f"""(
    SELECT *, (epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS runtime FROM {RUNS}
    WHERE exitcode = 'COMPLETED' AND end_time > start_time
        AND account IS NOT NULL AND queue IS NOT NULL AND ncores IS NOT NULL)"""

TYPICAL_RUNTIME_PROFILES = f"""
SELECT segment, account, queue, ncores, count(*) AS n_runs, avg(runtime) AS mean_runtime_sec,
    quantile_cont(runtime::DOUBLE, 0.5) AS median_runtime_sec, quantile_cont(runtime::DOUBLE, 0.9) AS p90_runtime_sec
FROM {_COMPLETED_RUNS} GROUP BY ALL"""

_READINGS_WITH_TYPICAL_RUNTIME = f"""(
    SELECT * FROM {READINGS} LEFT JOIN (
        SELECT segment, account, queue, ncores, s.start_time, (sum(runtime) // count(*))::BIGINT AS typical
        FROM (SELECT DISTINCT segment, account, queue, ncores, start_time FROM {READINGS}) s
        JOIN {_COMPLETED_RUNS} h USING (segment, account, queue, ncores)
        WHERE h.end_time < s.start_time GROUP BY ALL
    ) USING (segment, account, queue, ncores, start_time))"""

TYPICAL_RUNTIME_WINDOW_FEATURES = labeled_features(
    _READINGS_WITH_TYPICAL_RUNTIME,
    f"CASE WHEN typical IS NULL THEN {EARLY} ELSE {MICROS_SINCE_START} <= typical * 100000 END",
    extra="min(typical) AS typical_runtime_sec",
)

ACCOUNT_HISTORY_FEATURES = f"""
WITH runs AS {RUNS},
finished AS (
    SELECT *, exitcode IN {FAILURES} AS failed FROM runs
    WHERE end_time > start_time AND (exitcode = 'COMPLETED' OR exitcode IN {FAILURES}))
SELECT r.segment, r.jid, r.start_time, count(h.jid) AS n_prior, count(*) FILTER (h.failed) AS n_prior_failed,
    avg(h.failed::INTEGER) AS prior_failure_rate,
    (epoch_us(r.start_time) - epoch_us(max(h.end_time) FILTER (h.failed))) / 1e6 AS sec_since_failure
FROM runs r LEFT JOIN finished h ON r.segment = h.segment AND r.account = h.account
    AND h.end_time < r.start_time AND h.end_time >= r.start_time - INTERVAL 30 DAY
GROUP BY r.segment, r.jid, r.start_time"""

HOST_SPREAD_FEATURES = f"""
SELECT segment, jid, signal, count(*) AS n_hosts, min(mean) AS min_host_mean, max(mean) AS max_host_mean,
    stddev_samp(mean) AS std_host_mean
FROM (
    SELECT segment, jid, host, signal, avg(v) AS mean FROM {unpivot(READINGS, SIGNALS, "signal")}
    WHERE {EARLY} AND jid IS NOT NULL AND host IS NOT NULL AND isfinite(v) GROUP BY ALL
) GROUP BY ALL"""

EARLY_SEQUENCES = f"""
WITH means AS (
    SELECT segment, jid, CASE WHEN timelimit <= 0 THEN 0
            ELSE greatest(0, least(9, {MICROS_SINCE_START} // (timelimit::HUGEINT * 600000))) END AS step,
        {", ".join(f"avg({finite_or_null(signal)}) AS {signal}" for signal in SIGNALS)}
    FROM {READINGS} WHERE {EARLY} AND exitcode <> 'CANCELLED' GROUP BY ALL),
filled AS (
    SELECT g.segment, g.jid, g.label, g.step, m.step AS seen,
        {", ".join(f"last_value({signal} IGNORE NULLS) OVER so_far AS {signal}" for signal in SIGNALS)}
    FROM (SELECT segment, jid, label, unnest(range(10)) AS step FROM {JOBS}) g
    LEFT JOIN means m ON g.segment = m.segment AND g.jid IS NOT DISTINCT FROM m.jid AND g.step = m.step
    WINDOW so_far AS (PARTITION BY g.segment, g.jid ORDER BY g.step))
SELECT segment, jid, label, count(seen)::INTEGER AS n_steps_seen,
    {", ".join(f"list({signal} ORDER BY step) AS {signal}_seq" for signal in SIGNALS)}
FROM filled GROUP BY ALL"""
