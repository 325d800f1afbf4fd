"""Parquet and CSV scans with declared schemas.

Parquet carries its own schema; we still project onto the declared one so that a file
written by another tool with extra or reordered columns reads the same. CSV is never
inferred: inference costs a full scan, narrows BIGINT to INT and drops the zoneless
timestamp type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from featureline.sources.schemas import SCHEMAS
from featureline.workspace import table_path

# Text form of zoneless timestamps in CSV, keeping microseconds through a round trip.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
CSV_WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet file or folder (local path or any Hadoop URI such as s3a://).

    The compression codec comes from each file's footer, so plain and gzip Parquet read
    alike. With ``schema`` the scan is projected to those columns in that order.
    """
    df = spark.read.parquet(path)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read delivered table ``name`` from ``<folder>/<name>.parquet`` in its declared schema."""
    return read_parquet(spark, table_path(folder, name), SCHEMAS.get(name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with a header line using a declared schema.

    Empty fields are nulls. Malformed values fail the job (FAILFAST) instead of turning
    silently into nulls, and timestamps keep their microseconds.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("enforceSchema", False)
        .csv(path)
    )
