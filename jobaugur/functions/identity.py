"""Derive segments, delivery hours and global job ids from file names and id columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobaugur.settings import Rules


def segment_of_file(path: Column, rules: Rules) -> Column:
    """Return a file's segment using a literal, case-sensitive suffix match on its name."""
    suffix_cases = [
        F.when(path.endswith(suffix), name)
        for name, suffix in rules.segment_suffixes.items()
    ]
    return F.coalesce(*suffix_cases, F.lit(rules.default_segment))


def lookup_by_segment(
    values: Mapping[str, Column | float | None],
    data_type: str,
    segment: Column | None = None,
) -> Column:
    """Look up ``segment`` (default: the ``segment`` column) in ``values``, returning null for unmapped segments."""
    segment = F.col("segment") if segment is None else segment
    cases = [F.when(segment == name, value) for name, value in values.items()]
    return F.coalesce(*cases, F.lit(None).cast(data_type))


def file_name(path: Column) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def file_hour(path: Column) -> Column:
    """Parse the delivery hour from a ``yyyy-MM-dd-HH...`` file name, or return null if it has no valid hour."""
    name = file_name(path)
    timestamp_str = F.concat(
        F.substring(name, 1, 10), F.lit(" "), F.substring(name, 12, 2), F.lit(":00:00")
    )
    return F.when(
        name.rlike(r"^\d{4}-\d{2}-\d{2}-\d{2}"), timestamp_str.try_cast("timestamp_ntz")
    )


def row_id() -> Column:
    """Build the global job id ``<segment>_<jid>``, or null if ``jid`` is null."""
    return F.concat("segment", F.lit("_"), "jid")


def segment_of_row_id(rules: Rules) -> Column:
    """Extract the segment prefix from ``row_id``, or return null for an unknown prefix."""
    return F.coalesce(
        *[
            F.when(F.col("row_id").startswith(f"{name}_"), name)
            for name in rules.segments
        ]
    )
