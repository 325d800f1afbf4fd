"""Whole-table row order: dense positions, equal chunks and a seeded shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.columns import WIDE_MEASURES, WIDE_TIME
from featureline.operators.ordering import shuffle_rows as shuffle
from featureline.operators.ordering import with_chunks, with_positions
from featureline.sinks.files import write_chunks
from featureline.sources.files import read_csv, read_table
from featureline.sources.schemas import WIDE_SCHEMA
from featureline.workspace import fresh_dir

# Time order of a series: time (nulls last), then site, arrival and measures.
WIDE_ORDER = [WIDE_TIME, "site_id", "ingest_time", *WIDE_MEASURES]
CHUNKS = 16
SHUFFLE_SEED = 42


def sequence_number(spark: SparkSession, folder: str) -> DataFrame:
    """Dense positions 1..N of the wide series in time order."""
    wide = read_table(spark, folder, "wide_readings")
    return with_positions(wide, WIDE_ORDER).select("position", "site_id", WIDE_TIME, "ingest_time")


def chunk_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The wide series in time order cut into 16 numbered chunks, each written as a CSV file."""
    wide = read_table(spark, folder, "wide_readings")
    chunked = with_chunks(wide, WIDE_ORDER, CHUNKS)
    out = fresh_dir(spark, "chunk_assignment")
    write_chunks(chunked.select("chunk", "position", *WIDE_SCHEMA.fieldNames()), out, "chunk", ["position"])
    schema = T.StructType([T.StructField("position", T.LongType()), *WIDE_SCHEMA.fields])
    back = read_csv(spark, out, schema)
    return back.select("position", F.col("chunk").cast("int").alias("chunk"), "site_id", WIDE_TIME, "ingest_time")


def shuffle_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded random permutation of the wide series, with each row's new position."""
    wide = read_table(spark, folder, "wide_readings")
    return shuffle(wide, SHUFFLE_SEED).select("position", *WIDE_SCHEMA.fieldNames())


_ORDER_SQL = "event_time1 ASC NULLS LAST, site_id, ingest_time, " + ", ".join(
    f"{c} ASC NULLS LAST" for c in WIDE_MEASURES
)
SEQUENCE_NUMBER_SQL = (
    f"SELECT row_number() OVER (ORDER BY {_ORDER_SQL}) AS position, site_id, event_time1, ingest_time "
    "FROM wide_readings"
)
CHUNK_ASSIGNMENT_SQL = (
    f"SELECT position, CAST(floor((position - 1) / ceil(n / {CHUNKS}.0)) + 1 AS INTEGER) AS chunk, "
    f"site_id, event_time1, ingest_time FROM (SELECT row_number() OVER (ORDER BY {_ORDER_SQL}) AS position, "
    "count(*) OVER () AS n, * FROM wide_readings)"
)
