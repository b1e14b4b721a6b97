"""Builders for small test datasets. All rows are synthetic, and invalid values are intentional."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobaugur.settings import SIGNALS, Boosting, Rules
from jobaugur.sources import schemas
from jobaugur.sources.telemetry import with_segment

START = datetime(2016, 6, 1)
SUFFIXES = {"S": "_S.parquet", "C": "_C.parquet", "A": ".parquet"}
RANGE_DATES = {
    "train_start": date(2016, 1, 1),
    "train_end": date(2016, 12, 31),
    "val_start": date(2017, 1, 1),
    "val_end": date(2017, 3, 31),
}
SMALL_BOOSTING_CONFIG = Boosting(trees=3, max_depth=2, min_leaf_jobs=1)
FAST_TRAINING_RULES = Rules(
    boosting=SMALL_BOOSTING_CONFIG, screening=SMALL_BOOSTING_CONFIG
)

TABLE_SCHEMAS = {
    "telemetry": schemas.consolidated_schema(),
    "telemetry_reissue": schemas.consolidated_schema(),
    "scoring_telemetry": schemas.consolidated_schema(labeled=False),
    "required_ids": schemas.REQUIRED_IDS,
    "backtest_scores": schemas.SCORES,
    "draft_scores": schemas.SCORES,
    "split_ranges": schemas.SPLIT_RANGES,
    "saved_schemas": schemas.SAVED_SCHEMAS,
}


def make_reading(
    seconds: float = 0, *, segment: str = "S", start: datetime = START, **columns: Any
) -> dict[str, Any]:
    """Build a reading taken ``seconds`` into a failed job whose 100-minute limit gives a 600-second window."""
    timestamp = start + timedelta(seconds=seconds)
    return {
        "time": timestamp,
        "submit_time": start - timedelta(minutes=2),
        "start_time": start,
        "end_time": start + timedelta(hours=1),
        "timelimit": 100,
        "nhosts": 1,
        "ncores": 16,
        "account": "a",
        "queue": "q",
        "host": "h1",
        "jid": "1",
        "exitcode": "FAILED",
        "source_file": f"{timestamp:%Y-%m/%Y-%m-%d-%H}{SUFFIXES[segment]}",
        **columns,
    }


def score(
    row_id: str | None, probability: float | None, day: int | None = 1, model: str = "m"
) -> dict[str, Any]:
    """Build a submitted score record for the given day in July 2016."""
    scored_at = None if day is None else datetime(2016, 7, day)
    return {
        "row_id": row_id,
        "failure_probability": probability,
        "model_name": model,
        "scored_at": scored_at,
    }


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Columns missing from a dictionary are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def telemetry(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a telemetry DataFrame with the schema that the readers return."""
    return with_segment(make_df(spark, rows, schemas.consolidated_schema()))


def write_file(path: Path, rows: Iterable[dict | tuple], schema: StructType) -> str:
    """Write one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def write_folder(
    data_dir: Path, *, parts: int = 1, **tables: Sequence[dict | tuple]
) -> str:
    """Write a data directory with ``parts`` files per table. Omitted tables are empty, except ``split_ranges``."""
    tables.setdefault(
        "split_ranges", [{"segment": segment, **RANGE_DATES} for segment in SUFFIXES]
    )
    for name, schema in TABLE_SCHEMAS.items():
        for part in range(parts):
            write_file(
                data_dir / f"{name}.parquet" / f"{part}.parquet",
                tables.get(name, [])[part::parts],
                schema,
            )
    return str(data_dir)


def write_edge_case_folder(data_dir: Path) -> str:
    """Write a low-cardinality dataset that repeatedly exercises every tie-breaking, boundary and null rule.

    Segment A has no date ranges, one skewed job holds a third of the readings, and some start times fall in the
    hour skipped when US daylight saving time begins.
    """
    rng = random.Random(7)
    labeled = _make_edge_case_readings(rng, 900, 0)
    scoring = _make_edge_case_readings(rng, 250, 700)
    source_files = sorted({row["source_file"] for row in labeled})
    reissued_files = set(rng.sample(source_files, len(source_files) // 6))
    corrections = [
        {
            **row,
            "value_nfs": rng.choice([1.5, math.inf, None]),
            "exitcode": rng.choice(["COMPLETED", "CANCELLED"]),
        }
        for row in labeled
        if row["source_file"] in reissued_files and rng.random() < 0.6
    ]
    unmatched_ids = ["X_1", "s_1", " S_1", "S_", "", "A_unknown"]
    return write_folder(
        data_dir,
        parts=3,
        telemetry=labeled,
        telemetry_reissue=corrections + _make_edge_case_readings(rng, 20, 2_000),
        scoring_telemetry=scoring,
        required_ids=[
            (row_id,)
            for row_id in [*rng.choices(_get_row_ids(scoring), k=400), *unmatched_ids]
        ],
        backtest_scores=_make_edge_case_scores(
            rng, _get_row_ids(labeled) + unmatched_ids
        ),
        draft_scores=_make_edge_case_scores(rng, _get_row_ids(scoring) + unmatched_ids),
        split_ranges=[
            {"segment": segment, **RANGE_DATES} for segment in ("S", "C", "Z")
        ],
        saved_schemas=[
            (
                "S",
                ["queue", "gone", "account", "ncores", "account", None, "jid"],
                (["7", None, "", "7", "a"], None),
            ),
            ("A", [], ([], ["q"])),
        ],
    )


def make_learnable_readings(n_jobs: int) -> list[dict]:
    """Generate readings for jobs spread over the training range, where low CPU usage predicts failure."""
    rng, rows = random.Random(0), []
    for job in range(n_jobs):
        start = datetime(2016, 1, 2) + timedelta(days=360 * job / n_jobs)
        fails = rng.random() < 0.3
        attributes = {
            "account": rng.choice("abc"),
            "exitcode": "FAILED" if fails else "COMPLETED",
            "jid": f"{job:03}",
        }
        for seconds in (0, 60, 120):
            cpu_usage = rng.gauss(15 if fails else 80, 5)
            rows.append(
                make_reading(
                    seconds, start=start, value_cpuuser=cpu_usage, **attributes
                )
            )
    return rows


def _make_edge_case_readings(
    rng: random.Random, n_runs: int, first_id: int
) -> list[dict]:
    days = [
        datetime(2016, 3, 13),
        datetime(2016, 4, 12),
        datetime(2016, 11, 1),
        datetime(2016, 12, 31),
    ]
    exit_codes = (
        ["COMPLETED"] * 9
        + ["FAILED", "TIMEOUT", "NODE_FAIL"] * 2
        + ["CANCELLED", "completed", "FAILED ", ""]
    )
    accounts = ["a"] * 8 + ["007", "7", "1e3", "NA", "", " a ", "A", 'x,"y"']
    accounts += ["l1\nl2", "c\r\nd", "\\N", "é", "\U0001f600", "￮"]
    edge_values = [None, math.nan, math.inf, -math.inf, -1.0, 0.0]
    rows = []
    for run in range(n_runs):
        start = rng.choice(days) + timedelta(
            days=rng.choice([0, 0, 1, 2, 3]), minutes=30 * rng.randrange(8)
        )
        start += timedelta(microseconds=rng.choice([0, 0, 0, 0, 250_001]))
        job = {
            "segment": rng.choice("SSCCA"),
            "start": start,
            "jid": rng.choice([f"{first_id + rng.randrange(n_runs):05}"] * 40 + [""]),
            "end_time": start
            + timedelta(minutes=rng.choice([-30, 0, 1, 10, 30, 30, 60, 90.01])),
            "submit_time": start
            - timedelta(seconds=rng.choice([-5, 0, 0.5, 1, 8, 1023.9, 1024])),
            "timelimit": rng.choice([100] * 8 + [10, 7, 0, -10, 2**32 - 1]),
            "ncores": rng.choice([16, 16, 16, 32, -1]),
            "account": rng.choice(accounts),
            "queue": rng.choice(["q", "q", "q", "Q", ""]),
            "exitcode": rng.choice(exit_codes),
        }
        for _ in range(n_runs * 2 if run == 0 else rng.choice([1, 2, 4, 8])):
            signals = {
                name: (
                    rng.choice(edge_values)
                    if rng.random() < 0.1
                    else rng.randrange(400) / 4
                )
                for name in SIGNALS
            }
            seconds = rng.choice(
                [
                    -60,
                    0,
                    0,
                    42,
                    59.999999,
                    60,
                    60,
                    300,
                    600,
                    600.000001,
                    900,
                    1200,
                    4000,
                ]
            )
            row = make_reading(
                seconds, host=rng.choice(["h1", "h1", "h2", "H1", ""]), **job, **signals
            )
            if rng.random() < 0.15:
                row[rng.choice([name for name in row if name != "source_file"])] = None
            if rng.random() < 0.05:
                row |= rng.choice(
                    [{"exitcode": "CANCELLED"}, {"timelimit": 50}, {"queue": "other"}]
                )
            if rng.random() < 0.03:
                stem = rng.choice(
                    ["NODES", "2016-13-01-00_S", "2016-04-12-24_C", "2017-02-01-05_S"]
                )
                row["source_file"] = f"late/deeper/{stem}.parquet"
            rows += [row] * rng.choice([1] * 9 + [2])
    return rows


def _make_edge_case_scores(rng: random.Random, row_ids: list[str]) -> list[dict]:
    def sample_probability(model: str) -> float | None:
        if model == "broken" or rng.random() < 0.08:
            return rng.choice([None, math.nan, -0.1, 1.5, math.inf])
        return rng.randrange(11) / 10 if model == "coarse" else rng.random()

    return [
        score(
            rng.choice([*row_ids, None]),
            sample_probability(model),
            rng.choice([None, 1, 1, 2]),
            model,
        )
        for model, count in [
            ("coarse", 2 * len(row_ids)),
            ("fine", 2 * len(row_ids)),
            ("", 3),
            ("broken", 5),
        ]
        for _ in range(count)
    ]


def _get_row_ids(rows: list[dict]) -> list[str]:
    return sorted(
        {
            f"{Rules().segment_of(row['source_file'])}_{row['jid']}"
            for row in rows
            if row["jid"] is not None
        }
    )


def _to_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
