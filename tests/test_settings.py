"""Tests for validating rules on construction and loading them from a config file."""

from __future__ import annotations

from pathlib import Path

import pytest

from jobaugur.errors import SettingsError
from jobaugur.settings import DEFAULT_RULES, Boosting, Rules, load_rules


@pytest.mark.parametrize(
    "values",
    [
        {"statistics": ("mean", "median")},
        {"signals": ("value cpu",)},
        {"negative_states": ("COMPLETED", "FAILED")},
        {"default_segment": "S"},
        {"default_segment": "A_1"},
        {"window_pct": -1},
    ],
)
def test_invalid_rules_are_rejected(values):
    with pytest.raises(SettingsError):
        Rules(**values)


@pytest.mark.parametrize(
    "values", [{"trees": 0}, {"max_bins": 2}, {"learning_rate": 0}]
)
def test_invalid_boosting_params_are_rejected(values):
    with pytest.raises(SettingsError):
        Boosting(**values)


def test_unknown_segment_is_rejected():
    assert DEFAULT_RULES.chosen_segments(None) == ("S", "C", "A")
    with pytest.raises(SettingsError, match="unknown segment 's'"):
        DEFAULT_RULES.chosen_segments("s")


def test_override_applies_zero_and_ignores_none():
    assert DEFAULT_RULES.override(window_pct=0).window_pct == 0
    assert DEFAULT_RULES.override(window_pct=None).window_pct == 10


def test_config_file_overrides_only_specified_keys(tmp_path):
    (tmp_path / "rules.toml").write_text(
        'statistics = ["max"]\n[screening]\nmax_depth = 3\n'
    )
    assert load_rules(tmp_path / "rules.toml") == Rules(
        statistics=("max",), screening=Boosting(trees=20, max_depth=3)
    )


def test_unknown_config_key_is_rejected(tmp_path):
    (tmp_path / "rules.toml").write_text("[boosting]\ndepth = 3\n")
    with pytest.raises(SettingsError, match="depth"):
        load_rules(tmp_path / "rules.toml")


def test_example_config_matches_defaults():
    assert load_rules(Path(__file__).parents[1] / "rules.example.toml") == DEFAULT_RULES
