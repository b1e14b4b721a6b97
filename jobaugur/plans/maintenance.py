"""Maintenance jobs for stored telemetry and features: ingestion, compaction, export and merging new releases."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobaugur.errors import IncompleteOutputError
from jobaugur.functions.early import within_time_limit_pct
from jobaugur.operators import inventory
from jobaugur.operators.features import select_feature_inputs, labeled_features
from jobaugur.operators.joins import SkewAwareLookup
from jobaugur.operators.releases import JOB, Release, file_sizes
from jobaugur.session import create_bulk_copy_session
from jobaugur.settings import DEFAULT_RULES, Rules
from jobaugur.sources.changes import KeyedTable
from jobaugur.sources.csv import read_csv, write_csv
from jobaugur.sources.inputs import read_features
from jobaugur.sources.layouts import read_mixed_telemetry
from jobaugur.sources.schemas import consolidated_schema
from jobaugur.sources.tables import PartitionedTable, write_table
from jobaugur.sources.telemetry import filter_by_segment, read_telemetry, read_tree
from jobaugur.workspace import checkpoint

# Clustering readings by job improves compression of repeated job attributes and lets aggregation finish map-side.
_READING_SORT_COLUMNS = ("jid", "time")


def scan_tree(
    spark: SparkSession,
    root: str,
    *,
    segment: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Read a directory tree of hourly files as one table and count readings and jobs per segment and month."""
    return inventory.build_monthly_inventory(
        read_tree(spark, root, rules, segment=segment)
    )


def estimate_distinct(
    spark: SparkSession,
    monthly_sketches: str,
    first_month: str,
    last_month: str,
    *,
    segment: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate distinct job, host, account and user counts for a range of ``yyyy-MM`` months from stored sketches."""
    sketches = filter_by_segment(spark.read.parquet(monthly_sketches), segment, rules)
    return inventory.estimate_distinct_in_range(sketches, first_month, last_month)


def ingest_mixed_layouts(
    spark: SparkSession, root: str, output: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Ingest files with differing columns, column order and types into one table with the declared schema.

    The job fails if any value cannot be cast to its declared type. Returns control totals per segment.
    """
    return inventory.build_segment_inventory(
        write_table(read_mixed_telemetry(spark, root, rules), output), rules
    )


def compact(
    spark: SparkSession,
    telemetry: str,
    output: str,
    *,
    months: tuple[str, ...] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compact small files into a table partitioned by segment and month, and verify its row counts.

    Only partitions with input readings are overwritten, limited to ``months`` if given. Returns their inventory.
    """
    readings = inventory.with_month(
        read_telemetry(create_bulk_copy_session(spark), telemetry, rules)
    )
    if months is not None:
        readings = readings.filter(F.col("month").isin(*months))
    table = _get_compacted_table(spark, output, rules)
    expected_counts = table.sizes_of(readings)
    table.overwrite(readings, _READING_SORT_COLUMNS)
    stored_readings = table.read(list(expected_counts))
    actual_counts = table.sizes_of(stored_readings)
    if mismatched := [
        key
        for key in sorted(expected_counts)
        if actual_counts.get(key) != expected_counts[key]
    ]:
        raise IncompleteOutputError(
            f"{output} does not hold as many readings as its input in {mismatched}"
        )
    return inventory.build_partition_inventory(stored_readings)


def merge_release(
    spark: SparkSession, compacted: str, release: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge a new release into compacted telemetry, fully replacing reissued files and adding new ones.

    The merge is idempotent and rewrites only partitions that gain or lose readings. Returns a change summary per file.
    Existing readings keep their sort order, so only the release's readings are shuffled.
    """
    table = _get_compacted_table(spark, compacted, rules)
    bulk_table = _get_compacted_table(create_bulk_copy_session(spark), compacted, rules)
    bulk_table.recover()
    existing_readings = table.read()
    new_release = Release(inventory.with_month(read_telemetry(spark, release, rules)))
    sizes_before = checkpoint(file_sizes(existing_readings))
    affected_partitions = table.partitions_of(
        new_release.affected(existing_readings, table.partition_by)
    )
    cluster_readings = partial(table.clustered, sort_by=_READING_SORT_COLUMNS)
    bulk_table.update(
        affected_partitions,
        partial(new_release.applied_to, arrange=cluster_readings),
        sort_by=None,
    )
    return new_release.file_changes(sizes_before, table.read())


def refresh_features(
    spark: SparkSession,
    feature_table: str,
    telemetry: str,
    release: str,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally refresh a stored feature table, recomputing only the jobs affected by a release.

    ``telemetry`` must be the pre-release snapshot, because only the replaced files show which jobs were removed.
    Only changed rows are written, as a pending update that all jobs in this package merge on read.
    Returns the updated table, with ``touched`` flagging the recomputed rows. Extra columns are null in those rows.
    """
    existing_readings = read_telemetry(spark, telemetry, rules)
    new_release = Release(read_telemetry(spark, release, rules))
    affected_jobs = SkewAwareLookup(
        new_release.affected(existing_readings, JOB).withColumn("touched", F.lit(True)),
        JOB,
    )
    early_readings = select_feature_inputs(
        existing_readings, rules, keep=["source_file"]
    ).filter(within_time_limit_pct(rules.window_pct))
    recomputed = checkpoint(
        labeled_features(
            new_release.applied_to(affected_jobs.matching(early_readings)), rules
        )
    )
    stored_features = read_features(spark, feature_table, rules, complete=True)
    table = KeyedTable(spark, feature_table, stored_features.schema, JOB)
    table.upsert(
        stored_features.limit(0).unionByName(recomputed, allowMissingColumns=True),
        replacing=affected_jobs.table,
    )
    return affected_jobs.attach(table.read()).fillna(False, ["touched"])


def compact_features(
    spark: SparkSession, feature_table: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge a feature table's pending updates into its base files, for tools that read it as plain Parquet."""
    table = KeyedTable(
        spark, feature_table, read_features(spark, feature_table, rules).schema, JOB
    )
    table.compact()
    return table.read()


def export_features(
    spark: SparkSession,
    feature_table: str,
    output: str,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export a stored feature table as CSV files with headers and return the rows read back from them."""
    jobs = read_features(spark, feature_table, rules)
    write_csv(jobs, output)
    return read_csv(spark, output, jobs.schema)


def _get_compacted_table(
    spark: SparkSession, path: str, rules: Rules
) -> PartitionedTable:
    schema = consolidated_schema(rules).add("segment", "string").add("month", "string")
    return PartitionedTable(spark, path, schema, ("segment", "month"))
