"""DuckDB SQL for the intermediate tables that many jobs start from, under the default rules.

The SQL in these modules is written to be obviously right, not fast: it uses plain windows and joins where the jobs use
scalable forms. Input tables are expected as views under their own names.
"""

from jobaugur.settings import SIGNALS, STATISTICS

SEGMENT = """CASE WHEN ends_with(source_file, '_S.parquet') THEN 'S'
    WHEN ends_with(source_file, '_C.parquet') THEN 'C' ELSE 'A' END"""
ID_SEGMENT = "CASE WHEN row_id[:2] IN ('S_', 'C_', 'A_') THEN row_id[:1] END"
FILE_NAME = "string_split(source_file, '/')[-1]"
FILE_HOUR = f"""CASE WHEN regexp_matches({FILE_NAME}, '^[0-9]{{4}}(-[0-9]{{2}}){{3}}')
    THEN try_strptime({FILE_NAME}[:13], '%Y-%m-%d-%H') END"""
MICROS_SINCE_START = "(epoch_us(time) - epoch_us(start_time))"
EARLY = f"({MICROS_SINCE_START} <= timelimit::HUGEINT * 6000000)"
FAILURES = "('FAILED', 'TIMEOUT', 'NODE_FAIL')"

READINGS = f"(SELECT *, {SEGMENT} AS segment FROM telemetry)"
SCORING_READINGS = f"(SELECT *, {SEGMENT} AS segment FROM scoring_telemetry)"
REQUIRED = "(SELECT DISTINCT row_id FROM required_ids)"

STATISTIC_COLUMNS = [
    f"{signal}_{statistic}" for signal in SIGNALS for statistic in STATISTICS
]
NUMERIC_FEATURES = [
    "timelimit_min",
    "nhosts",
    "ncores",
    "n_rows_in_window",
    "n_hosts_in_window",
    *STATISTIC_COLUMNS,
    "wait_time_sec",
]


def finite_or_null(value: str) -> str:
    """The value, or null in place of NaN and infinity."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def unpivot(table: str, columns: list[str] | tuple[str, ...], name: str) -> str:
    """``table`` with one row for each of ``columns``, whose name is in ``name`` and whose value is in ``v``."""
    values = ", ".join(f"{column}::DOUBLE" for column in columns)
    return f"(SELECT *, unnest({list(columns)}) AS {name}, unnest([{values}]) AS v FROM {table})"


def _signal_statistics(signal: str) -> str:
    all_finite = f"bool_and(isfinite({signal}))"
    present = f"FILTER ({signal} IS NOT NULL)"
    return f"""
        CASE WHEN {all_finite} THEN avg({finite_or_null(signal)}) END AS {signal}_mean,
        {finite_or_null(f"max({signal})")} AS {signal}_max,
        {finite_or_null(f"min({signal})")} AS {signal}_min,
        CASE WHEN {all_finite} THEN stddev_samp({finite_or_null(signal)}) END AS {signal}_std,
        {finite_or_null(f"last({signal} ORDER BY time, {signal}) {present}")} AS {signal}_last,
        CASE WHEN {all_finite} AND count(DISTINCT time) {present} > 1
            THEN 1e6 * regr_slope({finite_or_null(signal)}, {signal}_micros) END AS {signal}_slope"""


def _job_summary(kept: str, state: str, extra: str, job: str = "segment, jid") -> str:
    since_first_value = ", ".join(
        f"epoch_us(time) - min(epoch_us(time)) FILTER ({signal} IS NOT NULL) OVER job AS {signal}_micros"
        for signal in SIGNALS
    )
    return f"""
    SELECT {job}, {state} min(start_time) AS start_time, min(submit_time) AS submit_time,
        min(timelimit) AS timelimit_min, min(nhosts) AS nhosts, min(ncores) AS ncores, min(account) AS account,
        min(queue) AS queue, count(*) AS n_rows_in_window, count(DISTINCT host) AS n_hosts_in_window,
        {",".join(map(_signal_statistics, SIGNALS))}, {extra}
    FROM (SELECT *, {since_first_value} FROM {kept} WINDOW job AS (PARTITION BY {job}))
    GROUP BY {job}"""


_WAIT = (
    "(epoch_us(min(start_time)) - epoch_us(min(submit_time))) / 1e6 AS wait_time_sec"
)


def labeled_features(
    readings: str = READINGS,
    window: str = EARLY,
    *,
    keep_cancelled: bool = False,
    extra: str = "",
    job: str = "segment, jid",
) -> str:
    """One labeled row per job, from the ``readings`` that pass ``window``."""
    state = "exitcode IS NOT NULL" if keep_cancelled else "exitcode <> 'CANCELLED'"
    label = f"""CASE WHEN min(exitcode) IN {FAILURES} THEN 1
        WHEN min(exitcode) IN ('COMPLETED', 'CANCELLED') THEN 0 END AS label"""
    kept = f"{readings} WHERE {window} AND {state}"
    jobs = _job_summary(
        kept, "min(exitcode) AS exitcode,", f"{label}, {_WAIT}, {extra}", job
    )
    return f"SELECT * FROM ({jobs}) WHERE label IS NOT NULL"


def split_of(jobs: str) -> str:
    """``jobs`` with the ranges that each falls into, its ``val_source`` and its ``split``."""
    return f"""(
    SELECT *, CASE
        WHEN in_train AND val_source = 'fallback' AND start_time > train_end - INTERVAL 60 DAY THEN 'val'
        WHEN in_train THEN 'train'
        WHEN in_val AND val_source = 'official' THEN 'val'
        WHEN in_val THEN 'discarded'
        ELSE 'unassigned' END AS split
    FROM (
        SELECT *, CASE WHEN count(*) FILTER (in_val) OVER whole >= 500
            AND count(DISTINCT label) FILTER (in_val) OVER whole = 2 THEN 'official' ELSE 'fallback' END AS val_source
        FROM (
            SELECT *, start_time BETWEEN train_start::TIMESTAMP AND train_end::TIMESTAMP AS in_train,
                start_time BETWEEN val_start::TIMESTAMP AND val_end::TIMESTAMP AS in_val
            FROM {jobs} LEFT JOIN split_ranges USING (segment)
        )
        WINDOW whole AS (PARTITION BY segment)
    ))"""


def latest_scores(table: str) -> str:
    """The usable score that counts for each model and id."""
    return f"""(
    SELECT * FROM {table}
    WHERE row_id IS NOT NULL AND NOT isnan(failure_probability) AND failure_probability BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY model_name, row_id ORDER BY scored_at DESC NULLS LAST, failure_probability DESC) = 1)"""


def join_latest_scores(scores: str, jobs: str) -> str:
    """Each job with each model's latest usable score."""
    return f"(SELECT * FROM {latest_scores(scores)} JOIN {jobs} ON row_id = segment || '_' || jid)"


JOBS = f"({labeled_features()})"
SCORING_JOBS = f"({_job_summary(f'{SCORING_READINGS} WHERE {EARLY}', '', _WAIT)})"
SPLIT = split_of(JOBS)
TRAIN = f"(SELECT * FROM {SPLIT} WHERE split = 'train')"
BASE_RATES = f"(SELECT segment, avg(label) AS base_rate FROM {TRAIN} GROUP BY segment)"
BACKTEST = join_latest_scores("backtest_scores", JOBS)
VALIDATION_BACKTEST = join_latest_scores(
    "backtest_scores", f"(SELECT * FROM {SPLIT} WHERE split = 'val')"
)
RUNS = f"""(
    SELECT segment, jid, start_time, min(end_time) AS end_time, min(exitcode) AS exitcode, min(account) AS account,
        min(queue) AS queue, min(ncores) AS ncores
    FROM {READINGS} WHERE jid IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL)"""
KEY_USES = f"""(
    SELECT *, (1 + count(*) FILTER (pause > 2) OVER (PARTITION BY segment, jid ORDER BY start_time))::INTEGER AS use_no
    FROM (
        SELECT segment, jid, start_time, count(*) AS n,
            start_time::DATE - lag(start_time::DATE) OVER (PARTITION BY segment, jid ORDER BY start_time) AS pause
        FROM {READINGS} WHERE jid IS NOT NULL AND start_time IS NOT NULL GROUP BY segment, jid, start_time))"""
RUN_ENDS = f"(SELECT segment, jid, start_time, end_time FROM {RUNS})"
