"""Strict casts that fail instead of silently changing a value, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructField


def strict_cast(source_type: DataType, target_field: StructField) -> Column:
    """Cast the column ``target_field.name`` to its declared type, failing the job if a value does not fit."""
    value = F.col(target_field.name)
    if source_type == target_field.dataType:
        return value
    converted = value.try_cast(target_field.dataType)
    is_lossy = value.isNotNull() & converted.isNull()
    if isinstance(source_type, FractionalType) and isinstance(
        target_field.dataType, IntegralType
    ):
        is_lossy |= converted != value
    error_prefix = f"cannot convert {target_field.name} to {target_field.dataType.simpleString()}: "
    cast_error = F.raise_error(F.concat(F.lit(error_prefix), value.cast("string")))
    return F.when(is_lossy, cast_error).otherwise(converted).alias(target_field.name)
