"""Series conversion: CSV exports to time-ordered, multi-file Parquet.

The converter reads CSV with a declared schema (malformed time text fails the job),
range-partitions on the event time and writes one sorted file per range, so files cover
disjoint ascending time spans and their row-group statistics let later readers skip
whole files for a time filter. The wide series goes to 16 files and the narrow one to 8.

Output is published by Spark's commit protocol: task files are staged under
``_temporary`` (ignored by readers) and moved into place only when the job commits, and
an overwrite clears what a stopped attempt left behind. A conversion stopped at any
point and started again with the same arguments therefore ends exactly like one
uninterrupted run.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureline.columns import NARROW_TIME, WIDE_TIME
from featureline.sinks.files import file_manifest, read_int96, write_csv, write_int96, write_time_ranges
from featureline.sources.files import read_csv, read_table
from featureline.sources.schemas import NARROW_SCHEMA, WIDE_SCHEMA
from featureline.workspace import fresh_dir

# Files per converted series.
WIDE_FILES = 16
NARROW_FILES = 8


def convert_csv_to_parquet(
    spark: SparkSession, src: str, dst: str, schema, time_col: str, files: int, compression: str | None = None
) -> None:
    """CSV folder ``src`` to ``files`` time-ranged Parquet files at ``dst`` (replaced)."""
    write_time_ranges(read_csv(spark, src, schema), dst, time_col, files, compression)


def convert_wide(spark: SparkSession, src: str, dst: str, compression: str | None = None) -> None:
    convert_csv_to_parquet(spark, src, dst, WIDE_SCHEMA, WIDE_TIME, WIDE_FILES, compression)


def convert_narrow(spark: SparkSession, src: str, dst: str, compression: str | None = None) -> None:
    convert_csv_to_parquet(spark, src, dst, NARROW_SCHEMA, NARROW_TIME, NARROW_FILES, compression)


def file_ranges(spark: SparkSession, path: str, time_col: str) -> DataFrame:
    """Per data file of a time-ranged dataset: file_no (1.. in time order), rows, min/max time, path.

    One aggregate over file metadata; the numbering window runs over one row per file.
    """
    df = spark.read.parquet(path)
    per_file = df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(time_col).alias("min_time"), F.max(time_col).alias("max_time")
    )
    order = Window.orderBy(F.col("min_time").asc_nulls_last(), F.col("file_path"))
    return per_file.select(
        F.row_number().over(order).cast("int").alias("file_no"), "rows", "min_time", "max_time", "file_path"
    )


# ---------------------------------------------------------------------------------------
# Runnable entry points: (spark, folder of delivered tables) -> DataFrame.


def _export_wide_csv(spark: SparkSession, folder: str, run: str) -> str:
    write_csv(read_table(spark, folder, "wide_readings"), f"{run}/csv")
    return f"{run}/csv"


def series_csv_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The wide series exported as CSV, converted to 16 time-ranged Parquet files, read back."""
    run = fresh_dir(spark, "series_csv_to_parquet")
    convert_wide(spark, _export_wide_csv(spark, folder, run), f"{run}/parquet")
    return spark.read.schema(WIDE_SCHEMA).parquet(f"{run}/parquet")


def narrow_csv_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The narrow series exported as CSV, converted to 8 time-ranged Parquet files and read
    back, each row with the number of its file in time order."""
    run = fresh_dir(spark, "narrow_csv_to_parquet")
    write_csv(read_table(spark, folder, "narrow_readings"), f"{run}/csv")
    convert_narrow(spark, f"{run}/csv", f"{run}/parquet")
    files = file_ranges(spark, f"{run}/parquet", NARROW_TIME).select(F.col("file_no").alias("file"), "file_path")
    rows = spark.read.schema(NARROW_SCHEMA).parquet(f"{run}/parquet").select("*", F.col("_metadata.file_path").alias("file_path"))
    # One row per file.
    return rows.join(F.broadcast(files), "file_path").select("file", *NARROW_SCHEMA.fieldNames())


def series_csv_to_parquet_gzip(spark: SparkSession, folder: str) -> DataFrame:
    """As ``series_csv_to_parquet`` with every output file gzip-compressed."""
    run = fresh_dir(spark, "series_csv_to_parquet_gzip")
    convert_wide(spark, _export_wide_csv(spark, folder, run), f"{run}/parquet", compression="gzip")
    return spark.read.schema(WIDE_SCHEMA).parquet(f"{run}/parquet")


def series_parquet_int96_export(spark: SparkSession, folder: str) -> DataFrame:
    """The wide series written with INT96 timestamps and read back as zoneless times."""
    out = fresh_dir(spark, "series_parquet_int96_export")
    write_int96(read_table(spark, folder, "wide_readings"), out, [WIDE_TIME, "ingest_time"])
    return read_int96(spark, out, [WIDE_TIME, "ingest_time"]).select(*WIDE_SCHEMA.fieldNames())


def range_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """The wide series in 16 event-time ranges; one row per written file."""
    out = fresh_dir(spark, "range_partitioned_write")
    write_time_ranges(read_table(spark, folder, "wide_readings"), out, WIDE_TIME, WIDE_FILES)
    return file_ranges(spark, out, WIDE_TIME).drop("file_path")


def file_manifest_of_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Data files of the converted wide series with their sizes and row counts."""
    run = fresh_dir(spark, "file_manifest")
    convert_wide(spark, _export_wide_csv(spark, folder, run), f"{run}/parquet")
    return file_manifest(spark, f"{run}/parquet")


def stop_part_way(spark: SparkSession, work: Callable[[], None]) -> bool:
    """Run ``work()`` and cancel its jobs once their first task has ended; True if it was stopped."""
    context = spark.sparkContext
    group, finished = f"stoppable-{uuid.uuid4().hex}", []

    def target() -> None:
        context.setJobGroup(group, "stoppable run", interruptOnCancel=True)
        try:
            work()
            finished.append(True)
        except Exception:
            if not cancelled.is_set():
                raise

    def begun() -> bool:
        tracker = context.statusTracker()
        jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(group)]
        stages = [tracker.getStageInfo(stage) for job in jobs if job for stage in job.stageIds]
        return any(stage and stage.numCompletedTasks for stage in stages)

    cancelled = threading.Event()
    thread = InheritableThread(target=target, daemon=True)
    thread.start()
    while thread.is_alive():
        if begun():
            cancelled.set()
            # A job may start between two others, so cancelling goes on until the work gives up.
            context.cancelJobGroup(group)
        thread.join(0.01)
    return not finished


def series_conversion_resume(spark: SparkSession, folder: str) -> DataFrame:
    """The wide conversion stopped part-way, then started again with the same arguments."""
    run = fresh_dir(spark, "series_conversion_resume")
    src = _export_wide_csv(spark, folder, run)
    stop_part_way(spark, lambda: convert_wide(spark, src, f"{run}/parquet"))
    convert_wide(spark, src, f"{run}/parquet")
    return spark.read.schema(WIDE_SCHEMA).parquet(f"{run}/parquet")


# Reference SQL (DuckDB dialect): a lossless conversion returns exactly the source rows.
SERIES_ROUND_TRIP_SQL = (
    "SELECT site_id, event_time1, C1, C2, C3, C4, C5, C6, C7, C8, C9, C10, ingest_time FROM wide_readings"
)
NARROW_ROUND_TRIP_SQL = f"SELECT {', '.join(NARROW_SCHEMA.fieldNames())} FROM narrow_readings"
