"""Tests that streaming output matches batch output regardless of micro-batch boundaries, arrival order or restarts."""

from __future__ import annotations

import os
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from queue import Queue

import pytest
from jobaugur.sources import schemas
from jobaugur.streaming.runner import STATE_STORE_DEFAULTS, StreamRunner
from tests.builders import score, write_file, write_folder


def copy_partition_files(files: list[Path], target_dir: Path) -> None:
    for file in files:
        (target_dir / file.parent.name).mkdir(parents=True, exist_ok=True)
        shutil.copy(file, target_dir / file.parent.name)


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, tmp_path
):
    runner = StreamRunner(
        spark, str(tmp_path / "state"), "100 milliseconds", files_per_batch=1
    )
    batch_sizes = Queue()

    def publish_score_file(name: str) -> None:
        staging_path = write_file(
            tmp_path / "scores" / f".{name}", [score(name, 0.5)], schemas.SCORES
        )
        os.rename(staging_path, tmp_path / "scores" / f"{name}.parquet")

    publish_score_file("a")
    publish_score_file("b")
    with ThreadPoolExecutor(1) as pool:
        scores_df = runner.scores(str(tmp_path / "scores"))
        stream_future = pool.submit(
            runner.run_batches,
            scores_df,
            lambda batch_df, _: batch_sizes.put(batch_df.count()),
        )
        try:
            assert [batch_sizes.get(timeout=60), batch_sizes.get(timeout=60)] == [1, 1]
            publish_score_file("c")
            assert batch_sizes.get(timeout=60) == 1
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    stream_future.result()
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)
