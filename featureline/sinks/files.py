"""File sinks.

Every writer replaces earlier output at its path (``overwrite``). Spark's commit protocol
stages task output and publishes it at job commit, so a failed or stopped write leaves no
partial files visible to readers, and a rerun with the same arguments gives the same
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.functions.times import ntz_to_utc_instant, utc_instant_to_ntz
from featureline.sources.files import CSV_WRITE_TIMESTAMP_FORMAT


def write_parquet(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write Parquet, replacing earlier output; ``compression`` such as "gzip" or "snappy"."""
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str | None = None) -> None:
    """Write CSV with a header line, nulls as empty fields, timestamps to the microsecond.

    With ``compression`` "gzip" the files are packed at the fastest level.
    """
    writer = (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", CSV_WRITE_TIMESTAMP_FORMAT)
        .option("timestampFormat", CSV_WRITE_TIMESTAMP_FORMAT)
    )
    if compression:
        writer = writer.option("compression", compression).option("zlib.compress.level", "BEST_SPEED")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_time_ranges(
    df: DataFrame, path: str, time_col: str, files: int, compression: str | None = None
) -> None:
    """Write ``files`` Parquet files covering disjoint, ascending ranges of ``time_col``.

    Range boundaries come from Spark's sampling of the time column, so files hold roughly
    equal row counts; all rows of one instant land in one file and null times sort last,
    into the last file. Each file is sorted by time, which keeps row-group min/max
    statistics tight for later time-range pruning.
    """
    order = F.col(time_col).asc_nulls_last()
    ranged = df.repartitionByRange(files, order).sortWithinPartitions(order)
    write_parquet(ranged, path, compression)


def write_int96(df: DataFrame, path: str, time_cols: list[str], compression: str | None = None) -> None:
    """Write Parquet with ``time_cols`` in the legacy 96-bit timestamp encoding.

    Only instant timestamps can be stored as INT96, so each zoneless column is converted
    as if it were UTC, independent of the session time zone; ``read_int96`` undoes it.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.parquet.outputTimestampType")
    try:
        spark.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
        out = df.withColumns({c: ntz_to_utc_instant(F.col(c)) for c in time_cols})
        write_parquet(out, path, compression)
    finally:
        spark.conf.set("spark.sql.parquet.outputTimestampType", previous)


def read_int96(spark, path: str, time_cols: list[str]) -> DataFrame:
    """Read files written by ``write_int96``, returning the zoneless times unchanged."""
    df = spark.read.parquet(path)
    return df.withColumns({c: utc_instant_to_ntz(F.col(c)) for c in time_cols})


def write_chunks(df: DataFrame, path: str, chunk_col: str, order_cols: list[str]) -> None:
    """Write each chunk as one CSV file with a header under ``<path>/<chunk_col>=<k>/``, its
    rows in ``order_cols`` order.

    The number of chunks, which the caller chooses, sets the size of the files. Chunks are
    dealt to tasks by range, so neighbouring chunks spread evenly, and a task sorts its
    chunk on disk where memory does not hold it.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    write_csv(df.repartitionByRange(n, chunk_col).sortWithinPartitions(chunk_col, *order_cols), path, partition_by=[chunk_col])


def file_manifest(spark, path: str, fmt: str = "parquet") -> DataFrame:
    """One row per non-empty data file of a dataset: full path, size in bytes and row count.

    The listing comes from the scan's own file metadata, so markers, checksums and hidden
    files (names starting with "_" or ".") are never included, and a file with no rows
    produces no row. Counting is a distributed aggregate over file metadata columns.
    """
    df = spark.read.format(fmt).load(path)
    return df.groupBy(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").cast(T.LongType()).alias("file_bytes"),
    ).agg(F.count(F.lit(1)).alias("rows"))
