"""Summary reports for job runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from jobaugur.sources.tables import write_table

log = logging.getLogger("jobaugur")


def get_report_path(output_path: str, suffix: str = "report") -> str:
    """Return the report path for an output, e.g. ``features_report`` for ``features`` or ``features.csv``."""
    return f"{output_path.rstrip('/').removesuffix('.csv')}_{suffix}"


def write_report(title: str, summary_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with the full summary, log its rows at INFO level, and return it."""
    report_df = write_table(summary_df, path)
    if log.isEnabledFor(logging.INFO):
        for row in report_df.orderBy(*report_df.columns).toLocalIterator():
            log.info(
                "%s: %s",
                title,
                ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
            )
    return report_df
