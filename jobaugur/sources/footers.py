"""Schema inspection and validation using Parquet footers.

Spark fills a declared column with nulls when it is missing from a file. Jobs therefore check the footers first, so a
renamed column cannot produce an empty result that overwrites valid output.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import islice

import pandas as pd
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetFile
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobaugur.errors import SchemaError
from jobaugur.sources.files import StoragePath

RECURSIVE_PARQUET_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.parquet",
}

# Up to this many footers are read sequentially on the driver, which is faster than starting Python workers.
FILE_COUNT_THRESHOLD = 8


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return one row with the ``path`` of each Parquet file at or below ``root``, without opening any files."""
    return (
        spark.read.format("binaryFile")
        .options(**RECURSIVE_PARQUET_OPTIONS)
        .load(root)
        .select("path")
    )


def read_footer_schema(path: Column) -> Column:
    """Return a struct of the column ``names`` and ``types`` in a file's footer, read on the executors."""
    return F.pandas_udf(_read_footers, "names array<string>, types array<string>")(path)


def open_files(uris: Iterable[str]) -> Iterator[ParquetFile]:
    """Open and yield each Parquet file within a task, closing it when the iterator advances."""
    get_filesystem = cache(FileSystem.from_uri)
    for uri in uris:
        scheme, authority, path = re.fullmatch(
            r"([^:]+):(?://([^/]*))?(/.*)", uri
        ).groups("")
        fs, prefix = get_filesystem(
            f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        )
        with ParquetFile(
            prefix.rstrip("/") + path, filesystem=fs, coerce_int96_timestamp_unit="us"
        ) as file:
            yield file


def validate_required_columns(
    spark: SparkSession,
    root: str,
    required_columns: Sequence[str],
    name_filter: Callable[[str], bool] = bool,
) -> None:
    """Fail if a Parquet file under ``root`` matching ``name_filter`` lacks a required column (case-insensitive)."""
    sample_paths = list(
        islice(
            StoragePath(spark, root).parquet_files(name_filter),
            FILE_COUNT_THRESHOLD + 1,
        )
    )

    def find_missing_columns(columns: Iterable[str]) -> list[str]:
        existing_columns = {name.lower() for name in columns}
        return [
            name for name in required_columns if name.lower() not in existing_columns
        ]

    def find_invalid_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = [
                path for path in batch["path"] if name_filter(path.rpartition("/")[2])
            ]
            for path, file in zip(paths, open_files(paths), strict=True):
                if missing_columns := find_missing_columns(file.schema_arrow.names):
                    yield pd.DataFrame({"path": [path], "names": [missing_columns]})

    if len(sample_paths) <= FILE_COUNT_THRESHOLD:
        results = [
            (path, find_missing_columns(StoragePath(spark, path).parquet_columns()))
            for path in sample_paths
        ]
    else:
        invalid_files_df = list_files(spark, root).mapInPandas(
            find_invalid_files, "path string, names array<string>"
        )
        results = invalid_files_df.orderBy("path").take(1)
    for path, missing_columns in results:
        if missing_columns:
            raise SchemaError(f"{path} lacks the columns {missing_columns}")


def _read_footers(paths: pd.Series) -> pd.DataFrame:
    schemas = [file.schema_arrow for file in open_files(paths)]
    rows = [(schema.names, list(map(str, schema.types))) for schema in schemas]
    return pd.DataFrame(rows, columns=["names", "types"])
