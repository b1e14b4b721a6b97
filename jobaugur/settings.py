"""Configuration shared by all pipeline stages, and its TOML loader."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any

from jobaugur.errors import SettingsError

# Per-host resource metrics and the statistics available to aggregate them.
SIGNALS = (
    "value_cpuuser",
    "value_gpu",
    "value_memused",
    "value_memused_minus_diskcache",
    "value_nfs",
    "value_block",
)
STATISTICS = ("mean", "max", "min", "std", "last", "slope")


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters of a gradient-boosted tree model.

    Attributes:
        min_leaf_jobs: Minimum number of training jobs per leaf.
        max_bins: Histogram bins per numeric feature. Each account and queue has its own bin regardless of cardinality.
    """

    trees: int = 300
    max_depth: int = 6
    learning_rate: float = 0.05
    seed: int = 42
    min_leaf_jobs: int = 10
    max_bins: int = 64

    def __post_init__(self) -> None:
        if min(self.trees, self.max_depth, self.min_leaf_jobs) < 1 or self.max_bins < 4:
            raise SettingsError(
                f"tree settings must be positive, with at least 4 bins: {self}"
            )
        if not 0 < self.learning_rate <= 1:
            raise SettingsError(
                f"learning_rate must lie in (0, 1], not {self.learning_rate}"
            )


@dataclass(frozen=True)
class Rules:
    """All tunable settings, shared by training and scoring to keep them consistent.

    Attributes:
        segment_suffixes: File name suffix that identifies each computing site.
        default_segment: Site assigned to files that match no suffix.
        positive_states: Final states labeled as failures.
        negative_states: Final states labeled as successes.
        dropped_states: Final states whose readings are excluded from labeled features.
        banned_columns: Columns that leak the label and must never be model inputs.
        window_pct: Length of the early window as a percentage of the job's time limit.
        watch_list: Features suspected of label leakage.
        max_key_span_days: A job ID whose start times span more days than this is flagged as likely reused.
        min_validation_jobs: Minimum number of jobs required to use the official validation range.
        holdout_days: Days held out from the end of the training data when the validation range has too few jobs.
        boosting: Hyperparameters of the production models.
        screening: Hyperparameters of the small models used to compare variants in experiments.
    """

    segment_suffixes: Mapping[str, str] = field(
        default_factory=lambda: {"S": "_S.parquet", "C": "_C.parquet"}
    )
    default_segment: str = "A"
    positive_states: tuple[str, ...] = ("FAILED", "TIMEOUT", "NODE_FAIL")
    negative_states: tuple[str, ...] = ("COMPLETED",)
    dropped_states: tuple[str, ...] = ("CANCELLED",)
    banned_columns: tuple[str, ...] = ("exitcode", "end_time")
    window_pct: float = 10
    signals: tuple[str, ...] = SIGNALS
    statistics: tuple[str, ...] = STATISTICS
    watch_list: tuple[str, ...] = (
        "n_rows_in_window",
        "wait_time_sec",
        "n_hosts_in_window",
    )
    max_key_span_days: int = 2
    min_validation_jobs: int = 500
    holdout_days: int = 60
    boosting: Boosting = Boosting()
    screening: Boosting = Boosting(trees=20, max_depth=4)

    def __post_init__(self) -> None:
        if unknown := [name for name in self.statistics if name not in STATISTICS]:
            raise SettingsError(
                f"unknown statistics {unknown}; choose from {list(STATISTICS)}"
            )
        if not all(name.isidentifier() for name in self.signals):
            raise SettingsError(
                f"signals must be plain column names: {list(self.signals)}"
            )
        states = [*self.positive_states, *self.negative_states, *self.dropped_states]
        if len(set(states)) < len(states):
            raise SettingsError(
                "a final state may be in only one of the positive, negative and dropped lists"
            )
        if len(set(self.segments)) < len(self.segments) or not all(
            name.isalnum() for name in self.segments
        ):
            raise SettingsError(
                f"segment names must be distinct and alphanumeric: {list(self.segments)}"
            )
        if self.window_pct < 0 or self.holdout_days < 0:
            raise SettingsError("window_pct and holdout_days may not be negative")

    @property
    def segments(self) -> tuple[str, ...]:
        """All segment names."""
        return (*self.segment_suffixes, self.default_segment)

    @property
    def statistic_columns(self) -> list[str]:
        """Names of the per-signal feature columns, in schema order."""
        return [
            f"{signal}_{statistic}"
            for signal in self.signals
            for statistic in self.statistics
        ]

    def segment_of(self, file_name: str) -> str:
        """Return the segment matching the file name's suffix, or the default segment."""
        matches = (
            name
            for name, suffix in self.segment_suffixes.items()
            if file_name.endswith(suffix)
        )
        return next(matches, self.default_segment)

    def chosen_segments(self, segment: str | None) -> tuple[str, ...]:
        """Return the requested segment, or all segments if None. Raise ``SettingsError`` for an unknown name."""
        if segment is None:
            return self.segments
        if segment not in self.segments:
            raise SettingsError(
                f"unknown segment {segment!r}; choose from {list(self.segments)}"
            )
        return (segment,)

    def override(self, **overrides: Any) -> Rules:
        """Return a copy with the given overrides. None is ignored, but other falsy values such as 0 are applied."""
        return replace(
            self,
            **{name: value for name, value in overrides.items() if value is not None},
        )

    def keeping_dropped_as_negative(self) -> Rules:
        """Return a copy that keeps jobs in dropped states (cancelled, by default) and labels them as successes."""
        return replace(
            self,
            negative_states=(*self.negative_states, *self.dropped_states),
            dropped_states=(),
        )


DEFAULT_RULES = Rules()


def load_rules(path: str) -> Rules:
    """Load rules from a TOML file, using defaults for omitted settings."""
    with open(path, "rb") as file:
        return _apply_overrides(DEFAULT_RULES, tomllib.load(file))


def _apply_overrides(defaults: Any, overrides: Mapping[str, Any]) -> Any:
    if unknown := sorted(
        overrides.keys() - {setting.name for setting in fields(defaults)}
    ):
        raise SettingsError(f"unknown settings {unknown}")
    changes = {}
    for name, value in overrides.items():
        if is_dataclass(section := getattr(defaults, name)):
            changes[name] = _apply_overrides(section, value)
        else:
            changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(defaults, **changes)
