"""Test that the CLI exposes every job and its parameters."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from jobaugur import cli
from jobaugur.reporting import log
from jobaugur.session import get_or_create_session
from jobaugur.sources.csv import read_csv
from tests.builders import make_reading, write_folder


@pytest.fixture(autouse=True)
def shared_session(spark):
    """Run commands in the shared SparkSession and restore the log level after each test."""
    original_level = log.level
    yield
    log.setLevel(original_level)


@pytest.mark.parametrize(
    "command", [[], ["end-to-end-run"], ["average-precision-interval"]]
)
def test_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: jobaugur" in capsys.readouterr().out


def test_existing_session_keeps_its_config(spark):
    memory = spark.conf.get("spark.driver.memory")
    assert (
        get_or_create_session("joined") is spark
        and spark.conf.get("spark.driver.memory") == memory
    )


def test_readme_lists_every_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert cli.commands().keys() <= set(re.findall(r"`([a-z-]+)`", readme))


def test_options_and_rules_are_passed_to_job(spark, tmp_path):
    data_dir = write_folder(tmp_path / "data", telemetry=[make_reading(300)])
    output_path = str(tmp_path / "result.csv")
    (tmp_path / "rules.toml").write_text('[segment_suffixes]\nSite = "_S.parquet"\n')
    options = [
        "--percents",
        "1",
        "5",
        "--rules",
        str(tmp_path / "rules.toml"),
        "--save",
        output_path,
    ]
    assert cli.main(["window-sweep-coverage", data_dir, *options]) == 0
    coverage_df = read_csv(spark, output_path).select(
        "segment", "window_pct", "n_covered"
    )
    assert sorted(coverage_df.collect()) == [("Site", 1, 0), ("Site", 5, 1)]


def test_audit_prints_result_and_logs_warning(hostile_tables, capsys, caplog):
    assert (
        cli.main(
            ["audit-keys", f"{hostile_tables}/telemetry.parquet", "--segment", "C"]
        )
        == 0
    )
    assert re.findall(r"^\|(\w) ", capsys.readouterr().out, re.MULTILINE) == ["C"]
    assert "resolve this reuse before training" in caplog.text


def test_unknown_segment_exits_with_error_message(empty_tables, caplog):
    assert (
        cli.main(["audit-keys", f"{empty_tables}/telemetry.parquet", "--segment", "X"])
        == 1
    )
    assert "unknown segment 'X'" in caplog.text
