"""CSV import and export in a dialect that round-trips all values losslessly.

Null is written as an empty field and an empty string as ``""``. Quotes are escaped by doubling, leading and trailing
whitespace is preserved, and timestamps keep microsecond precision.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from jobaugur.errors import SchemaError
from jobaugur.functions.casts import strict_cast
from jobaugur.sources.files import StoragePath
from jobaugur.sources.tables import validate_overwrite_path
from jobaugur.workspace import ensure_checkpoint_folder

# Multiline CSV files are not splittable across tasks, so keep them small.
MAX_ROWS_PER_FILE = 250_000

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": MAX_ROWS_PER_FILE,
    "partitionOverwriteMode": "static",
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a folder of CSV files with headers, overwriting any existing output."""
    validate_overwrite_path(df.sparkSession, path)
    df.write.mode("overwrite").partitionBy(*partition_by).options(**_WRITE_OPTIONS).csv(
        path, header=True
    )


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a single CSV file with a header, overwriting any existing file.

    Part files are written in parallel and then concatenated. The target file is replaced atomically.
    """
    spark = df.sparkSession
    with StoragePath(
        spark, ensure_checkpoint_folder(spark)
    ).new_subfolder() as staging_dir:
        parts_dir = staging_dir / "parts"
        df.write.options(**_WRITE_OPTIONS).csv(
            str(parts_dir), header=False, compression="none"
        )
        StoragePath(spark, path).write_joined(
            f"{','.join(df.columns)}\n".encode(),
            [
                parts_dir / name
                for name in parts_dir.children()
                if name.startswith("part-")
            ],
        )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file or folder with headers.

    With ``schema``, columns are matched by header name and extra columns are ignored; a missing column or invalid value
    raises an error. Without it, types are inferred, which is only suitable for exploration: ``007`` becomes 7.
    """
    if schema is None:
        return _create_reader(spark).csv(path, inferSchema=True)
    raw_df = _create_reader(spark).csv(path, enforceSchema=False, mode="FAILFAST")
    if missing_columns := [name for name in schema.names if name not in raw_df.columns]:
        raise SchemaError(f"the header of {path} lacks {missing_columns}")
    return raw_df.select(*[strict_cast(StringType(), field) for field in schema])


def csv_schema(spark: SparkSession, path: str, known_schema: StructType) -> StructType:
    """Return a CSV table's schema in header order, using the types in ``known_schema`` and inferring the rest.

    Inference scans all rows and is skipped if every column is known. Undeclared all-null columns are typed as double.
    """
    raw_df = _create_reader(spark).csv(path)
    types = {field.name: field.dataType for field in known_schema}
    if extra_columns := [name for name in raw_df.columns if name not in types]:
        inferred = read_csv(spark, path).schema
        counts = raw_df.select(*[F.count(name) for name in extra_columns]).first()
        types |= {
            name: inferred[name].dataType if n else DoubleType()
            for name, n in zip(extra_columns, counts, strict=True)
        }
    return StructType([StructField(name, types[name]) for name in raw_df.columns])


def _create_reader(spark: SparkSession) -> DataFrameReader:
    # Spark reads "" as null by default, so set nullValue to a random sentinel that no real field will match.
    return spark.read.options(
        **_DIALECT, header=True, multiLine=True, nullValue=uuid.uuid4().hex
    )
