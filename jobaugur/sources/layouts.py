"""Schema drift handling for telemetry files whose columns differ in order, presence or type."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from jobaugur.errors import SchemaError
from jobaugur.functions.casts import strict_cast
from jobaugur.functions.identity import segment_of_file
from jobaugur.reporting import log
from jobaugur.settings import DEFAULT_RULES, Rules
from jobaugur.sources.footers import (
    RECURSIVE_PARQUET_OPTIONS,
    read_footer_schema,
    list_files,
    open_files,
)
from jobaugur.sources.schemas import telemetry_schema
from jobaugur.sources.telemetry import relative_file_path, read_tree, with_segment
from jobaugur.workspace import checkpoint


@dataclass(frozen=True)
class Layout:
    """A group of files with the same segment (derived from the file name) and physical schema.

    Attributes:
        example: Path of a sample file in the group.
        files: One row per file, with its ``path`` and ``relative_path``. Never collected to the driver.
    """

    segment: str
    schema: StructType
    n_files: int
    example: str
    files: DataFrame

    def differences(self, expected: StructType) -> dict[str, list[str]]:
        """Return the ``absent``, ``extra`` and ``retyped`` columns, omitting empty categories."""
        actual = {
            field.name: field.dataType
            for field in self.schema
            if field.name != "source_file"
        }
        schema_diff = {
            "absent": [name for name in expected.names if name not in actual],
            "extra": [name for name in actual if name not in expected.names],
            "retyped": [
                name
                for name in expected.names
                if name in actual and actual[name] != expected[name].dataType
            ],
        }
        return {kind: names for kind, names in schema_diff.items() if names}


def find_layouts(
    spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES
) -> list[Layout]:
    """Group Parquet files by segment and schema. Executors read the footers; only one row per group is collected."""
    files_df = checkpoint(
        list_files(spark, root).select(
            "path",
            relative_file_path(spark, root).alias("relative_path"),
            segment_of_file(F.col("path"), rules).alias("segment"),
            F.sha2(F.to_json(read_footer_schema(F.col("path"))), 256).alias("digest"),
        )
    )
    groups_df = files_df.groupBy("segment", "digest").agg(F.count("*"), F.min("path"))
    layouts = []
    for segment, digest, n_files, example in groups_df.collect():
        group_df = files_df.where(
            (F.col("segment") == segment) & (F.col("digest") == digest)
        )
        layouts.append(
            Layout(
                segment,
                _to_ntz_schema(spark.read.parquet(example).schema),
                n_files,
                example,
                group_df,
            )
        )
    return sorted(layouts, key=lambda layout: layout.example)


def validate_file_schemas(
    spark: SparkSession, root: str, expected_schema: StructType
) -> None:
    """Raise ``SchemaError`` if any file under ``root`` is missing an expected column or has a type mismatch."""
    for layout in find_layouts(spark, root):
        violations = {
            kind: names
            for kind, names in layout.differences(expected_schema).items()
            if kind != "extra"
        }
        if violations:
            raise SchemaError(
                f"{layout.n_files} files such as {layout.example} break the schema: {violations}"
            )


def read_mixed_telemetry(
    spark: SparkSession,
    root: str,
    rules: Rules = DEFAULT_RULES,
    *,
    labeled: bool = True,
) -> DataFrame:
    """Read files with mixed layouts and conform them to the telemetry schema, using one scan per layout.

    Columns are matched by name: missing columns are filled with null, extra columns are dropped and mismatched types
    are cast, each with a warning. A value that cannot be cast fails the Spark job that reads it.
    """
    target_schema = telemetry_schema(rules, labeled=labeled)
    layouts = find_layouts(spark, root, rules)
    dfs = []
    n_layouts = Counter(layout.segment for layout in layouts)
    for layout in layouts:
        if schema_diff := layout.differences(target_schema):
            log.warning(
                "%d files such as %s have columns that are %s",
                layout.n_files,
                layout.example,
                schema_diff,
            )
        df = (
            _scan_segment(spark, root, layout, rules)
            if n_layouts[layout.segment] == 1
            else _scan_listed_files(layout)
        )
        dfs.append(_conform_to_schema(df, layout.schema, target_schema))
    if not dfs:
        return read_tree(spark, root, rules, labeled=labeled)
    return with_segment(reduce(DataFrame.unionByName, dfs), rules)


def _scan_segment(
    spark: SparkSession, root: str, layout: Layout, rules: Rules
) -> DataFrame:
    """Scan a segment that has a single layout, letting Spark prune files by name."""
    df = (
        spark.read.schema(layout.schema)
        .options(**RECURSIVE_PARQUET_OPTIONS)
        .parquet(root)
    )
    segment_df = df.where(
        segment_of_file(F.col("_metadata.file_name"), rules) == layout.segment
    )
    return segment_df.withColumn("_relative_path", relative_file_path(spark, root))


def _scan_listed_files(layout: Layout) -> DataFrame:
    """Scan a layout that is identifiable only by file footers. Each task reads its partition of the file list."""
    schema = StructType(list(layout.schema)).add("_relative_path", "string")
    arrow_schema = to_arrow_schema(schema)

    def read_files(listings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for listing in listings:
            for rel_path, file in zip(
                listing["relative_path"],
                open_files(listing["path"].to_pylist()),
                strict=True,
            ):
                for batch in file.iter_batches(use_threads=False):
                    batch_with_path = batch.append_column(
                        "_relative_path", pa.repeat(rel_path, len(batch))
                    )
                    yield batch_with_path.cast(arrow_schema)

    return layout.files.mapInArrow(read_files, schema)


def _conform_to_schema(
    df: DataFrame, source_schema: StructType, target_schema: StructType
) -> DataFrame:
    columns = [
        (
            strict_cast(source_schema[field.name].dataType, field)
            if field.name in source_schema.names
            else F.lit(None).cast(field.dataType).alias(field.name)
        )
        for field in target_schema
    ]
    source_file = F.col(
        "source_file" if "source_file" in source_schema.names else "_relative_path"
    )
    return df.select(*columns, source_file.alias("source_file"))


def _to_ntz_schema(schema: StructType) -> StructType:
    """Replace zoned timestamp types with NTZ so values are read as UTC wall-clock time, as in the other readers."""
    return StructType(
        [
            (
                StructField(field.name, TimestampNTZType())
                if field.dataType == TimestampType()
                else field
            )
            for field in schema
        ]
    )
