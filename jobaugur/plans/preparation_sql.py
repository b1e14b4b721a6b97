"""DuckDB reference queries for the split and encoding jobs."""

from jobaugur.plans.dataset_sql import (
    NUMERIC_FEATURES,
    SCORING_JOBS,
    SPLIT,
    STATISTIC_COLUMNS,
    TRAIN,
)

TEMPORAL_SPLIT = (
    f"SELECT segment, jid, start_time, label, split, val_source FROM {SPLIT}"
)

SPLIT_REPORT = f"""
SELECT segment, count(*) AS n_total, count(*) FILTER (in_train) AS n_train_range,
    count(*) FILTER (in_val) AS n_val_range, val_source,
    count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'val') AS n_val,
    count(*) FILTER (split = 'discarded') AS n_discarded, count(*) FILTER (split = 'unassigned') AS n_unassigned,
    avg(label) FILTER (split = 'train') AS base_rate, avg(label) FILTER (split = 'val') AS val_rate,
    ['empty', 'single_class', 'ok'][1 + count(DISTINCT label) FILTER (split = 'val')] AS val_status
FROM {SPLIT} GROUP BY segment, val_source"""

_LEVEL = (
    "unnest(['account', 'queue']) AS column_name, unnest([account, queue]) AS level"
)

CATEGORY_LEVELS = f"""
SELECT segment, column_name, level,
    (row_number() OVER (PARTITION BY segment, column_name ORDER BY level) - 1)::INTEGER AS code, count(*) AS n_jobs
FROM (SELECT segment, {_LEVEL} FROM {TRAIN}) WHERE level IS NOT NULL GROUP BY segment, column_name, level"""

_SUBSETS = f"""(
    SELECT *, split AS subset FROM {SPLIT} WHERE split IN ('train', 'val')
    UNION ALL BY NAME SELECT *, 'scoring' AS subset FROM {SCORING_JOBS})"""

MODEL_MATRIX = f"""
WITH levels AS ({CATEGORY_LEVELS})
SELECT j.segment, subset, jid, label, timelimit_min, nhosts, ncores, a.code AS account_code, q.code AS queue_code,
    n_rows_in_window, n_hosts_in_window, {", ".join(STATISTIC_COLUMNS)}, wait_time_sec
FROM {_SUBSETS} j
LEFT JOIN levels a ON a.segment = j.segment AND a.column_name = 'account' AND a.level = j.account
LEFT JOIN levels q ON q.segment = j.segment AND q.column_name = 'queue' AND q.level = j.queue"""

UNSEEN_CATEGORIES = f"""
SELECT segment, subset, column_name, level, count(*) AS n_jobs, count(*) / min(n_subset) AS share,
    min(start_time) AS first_start
FROM (SELECT *, {_LEVEL} FROM (SELECT *, count(*) OVER (PARTITION BY segment, subset) AS n_subset FROM {_SUBSETS}))
ANTI JOIN ({CATEGORY_LEVELS}) USING (segment, column_name, level)
WHERE level IS NOT NULL GROUP BY ALL"""

_ENCODINGS = ", ".join(
    f"""(SELECT coalesce(sum(label), 0) + 20 * s.base_rate FROM train t
            WHERE t.segment = j.segment AND t.{name} = j.{name})
        / (SELECT count(*) + 20 FROM train t WHERE t.segment = j.segment AND t.{name} = j.{name}) AS {name}_rate,
    (SELECT count(*) FROM train t WHERE t.segment = j.segment AND t.{name} = j.{name}) / s.n AS {name}_frequency"""
    for name in ("account", "queue")
)

CATEGORY_RATE_ENCODING = f"""
WITH train AS MATERIALIZED {TRAIN}
SELECT j.segment, subset, jid, {_ENCODINGS}
FROM {_SUBSETS} j
LEFT JOIN (SELECT segment, count(*) AS n, avg(label) AS base_rate FROM train GROUP BY ALL) s ON s.segment = j.segment"""

SAVED_SCHEMA_ALIGNMENT = f"""
SELECT segment, jid, features, n_absent, (len(features) - list_count(features))::INTEGER AS n_missing
FROM (
    SELECT segment, jid,
        [CASE input
            WHEN 'account' THEN if(account IS NULL, NULL, list_position(categorical_levels.account, account) - 1)
            WHEN 'queue' THEN if(queue IS NULL, NULL, list_position(categorical_levels.queue, queue) - 1)
            {" ".join(f"WHEN '{name}' THEN {name}::DOUBLE" for name in NUMERIC_FEATURES)}
        END FOR input IN feature_cols] AS features,
        len([input FOR input IN feature_cols
            IF input IS NULL OR input NOT IN {("account", "queue", *NUMERIC_FEATURES)}])::INTEGER AS n_absent
    FROM {SCORING_JOBS} JOIN saved_schemas USING (segment))"""
