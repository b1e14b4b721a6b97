"""DuckDB reference queries for the storage jobs."""

from jobaugur.plans.dataset_sql import (
    FAILURES,
    FILE_NAME,
    READINGS,
    SEGMENT,
    finite_or_null,
    labeled_features,
)
from jobaugur.settings import SIGNALS

TELEMETRY_VALIDATION = f"""
SELECT segment,
    CASE WHEN coalesce(jid, '') = '' THEN 'no_jid'
        WHEN time IS NULL THEN 'no_time'
        WHEN start_time IS NULL THEN 'no_start'
        WHEN coalesce(timelimit, 0) <= 0 THEN 'bad_limit'
        WHEN coalesce(host, '') = '' THEN 'no_host'
        WHEN exitcode IS NULL OR NOT (exitcode IN {FAILURES} OR exitcode IN ('COMPLETED', 'CANCELLED'))
            THEN 'unknown_state'
        WHEN submit_time > start_time OR end_time < start_time THEN 'time_order'
        WHEN {" OR ".join(f"NOT isfinite({signal}) OR {signal} < 0" for signal in SIGNALS)} THEN 'bad_signal'
        ELSE 'ok' END AS verdict,
    count(*) AS n_readings, count(DISTINCT source_file) AS n_files
FROM {READINGS} GROUP BY ALL"""

READING_DEDUP = f"""
SELECT segment, jid, host, time, {FILE_NAME} AS file_name, {", ".join(SIGNALS)},
    count(*) OVER (PARTITION BY segment, jid, host, time) AS n_copies
FROM {READINGS} WHERE jid IS NOT NULL AND host IS NOT NULL AND time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY segment, jid, host, time
    ORDER BY file_name DESC, {", ".join(f"{signal} DESC NULLS LAST" for signal in SIGNALS)}) = 1"""

COMPACT_TELEMETRY = f"""
SELECT segment, coalesce(strftime(time, '%Y-%m'), 'unknown') AS month, count(*) AS n_readings,
    count(DISTINCT source_file) AS n_source_files, count(DISTINCT jid) AS n_jobs
FROM {READINGS} GROUP BY ALL"""

_IS_REISSUED = "source_file IN (SELECT source_file FROM telemetry_reissue)"
_MERGED = f"""(
    SELECT *, {SEGMENT} AS segment
    FROM (SELECT * FROM telemetry WHERE NOT {_IS_REISSUED} UNION ALL BY NAME SELECT * FROM telemetry_reissue))"""

REISSUE_MERGE = f"""
SELECT source_file,
    CASE WHEN NOT {_IS_REISSUED} THEN 'kept' WHEN earlier IS NULL THEN 'added' ELSE 'replaced' END AS action,
    coalesce(earlier, 0) AS n_before, n_after, max_nfs
FROM (SELECT source_file, count(*) AS n_after, max({finite_or_null("value_nfs")}) AS max_nfs FROM {_MERGED} GROUP BY ALL)
LEFT JOIN (SELECT source_file, count(*) AS earlier FROM telemetry GROUP BY ALL) USING (source_file)"""

FEATURE_UPSERT = f"""
SELECT f.*, t.segment IS NOT NULL AS touched
FROM ({labeled_features(_MERGED)}) f
LEFT JOIN (
    SELECT {SEGMENT} AS segment, jid FROM telemetry_reissue
    UNION SELECT {SEGMENT}, jid FROM telemetry WHERE {_IS_REISSUED}
) t ON f.segment = t.segment AND f.jid IS NOT DISTINCT FROM t.jid"""
