"""Read stored tables under their declared schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adplan.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``: one Parquet file or folder per table."""
    return posixpath.join(data_dir, f"{name}.parquet")


def _same_type(declared: T.DataType, found: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    if isinstance(declared, T.ArrayType):
        return isinstance(found, T.ArrayType) and _same_type(declared.elementType, found.elementType)
    return declared == found


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Select the declared columns in declared order; fail on a missing column or wrong type."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _same_type(field.dataType, found[field.name]):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` and check it against its declared schema.

    Only the declared columns are selected, so Parquet reads no other column
    and later projections prune further.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return check_schema(df, SCHEMAS[name], name)
