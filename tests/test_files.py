import glob
import os

import pyarrow.parquet as pq
import pytest

from featureline.plans import conversion
from featureline.sinks.files import read_int96, write_csv, write_int96, write_parquet, write_time_ranges
from featureline.sources.files import read_csv, read_table
from featureline.sources.schemas import WIDE_SCHEMA
from featureline.workspace import fresh_dir


def _local(p):
    return p.replace("file:", "")


def _data_files(path):
    return sorted(glob.glob(os.path.join(_local(path), "part-*")))


def test_time_ranges_are_disjoint_sorted_and_balanced(spark, sf01):
    wide = read_table(spark, sf01, "wide_readings")
    out = fresh_dir(spark, "ranges")
    write_time_ranges(wide, out, "event_time1", 16)
    files = _data_files(out)
    assert len(files) == 16
    n = wide.count()
    spans, total = [], 0
    for f in files:
        times = pq.read_table(f, columns=["event_time1"]).column(0).to_pylist()
        total += len(times)
        nonnull = [t for t in times if t is not None]
        assert nonnull == sorted(nonnull)
        assert times[: len(nonnull)] == nonnull  # nulls only at the end
        assert 0.5 * n / 16 <= len(times) <= 1.5 * n / 16
        spans.append((nonnull[0], nonnull[-1], len(times) - len(nonnull)))
    assert total == n
    spans.sort()
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    assert all(s[2] == 0 for s in spans[:-1])
    ranges = conversion.file_ranges(spark, out, "event_time1").orderBy("file_no").collect()
    assert [r["file_no"] for r in ranges] == list(range(1, 17))
    assert sum(r["rows"] for r in ranges) == n


def test_int96_round_trip_is_lossless_in_any_zone(spark, sf01):
    wide = read_table(spark, sf01, "wide_readings")
    out = fresh_dir(spark, "int96")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        write_int96(wide, out, ["event_time1", "ingest_time"])
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        back = read_int96(spark, out, ["event_time1", "ingest_time"]).select(*WIDE_SCHEMA.fieldNames())
        assert back.exceptAll(wide).count() == 0 and wide.exceptAll(back).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    f = _data_files(out)[0]
    schema = pq.ParquetFile(f).schema
    assert schema.column(schema.names.index("event_time1")).physical_type == "INT96"


def test_csv_keeps_microseconds_and_fails_on_bad_time(spark, sf01):
    wide = read_table(spark, sf01, "wide_readings")
    out = fresh_dir(spark, "csv")
    write_csv(wide, out)
    back = read_csv(spark, out, WIDE_SCHEMA)
    assert back.exceptAll(wide).count() == 0 and wide.exceptAll(back).count() == 0
    bad = fresh_dir(spark, "csv-bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "x.csv"), "w") as fh:
        fh.write(",".join(WIDE_SCHEMA.fieldNames()) + "\n1,2025-13-45 99:00:00,1,2,3,4,5,6,7,8,9,10,2025-01-01 00:00:00\n")
    with pytest.raises(Exception):
        read_csv(spark, bad, WIDE_SCHEMA).collect()


def test_second_write_replaces_the_first(spark):
    out = fresh_dir(spark, "overwrite")
    write_parquet(spark.range(10), out)
    write_parquet(spark.range(3), out)
    assert spark.read.parquet(out).count() == 3


def test_manifest_counts_every_row(spark, sf01):
    df = conversion.file_manifest_of_conversion(spark, sf01)
    rows = df.collect()
    assert sum(r["rows"] for r in rows) == read_table(spark, sf01, "wide_readings").count()
    assert all(r["file_bytes"] > 0 and r["rows"] > 0 for r in rows)
    assert all(os.path.basename(r["file_path"]).startswith("part-") for r in rows)


def test_stopped_conversion_restarts_cleanly(spark, sf01):
    run = fresh_dir(spark, "resume")
    wide = read_table(spark, sf01, "wide_readings")
    write_csv(wide, f"{run}/csv")
    assert conversion.stop_part_way(spark, lambda: conversion.convert_wide(spark, f"{run}/csv", f"{run}/pq"))
    assert not os.path.exists(f"{run}/pq/_SUCCESS")
    conversion.convert_wide(spark, f"{run}/csv", f"{run}/pq")
    back = spark.read.schema(WIDE_SCHEMA).parquet(f"{run}/pq")
    assert back.exceptAll(wide).count() == 0 and wide.exceptAll(back).count() == 0
    assert len(_data_files(f"{run}/pq")) == 16


def test_narrow_series_converts_into_eight_files(spark, sf01):
    run = fresh_dir(spark, "narrow")
    narrow = read_table(spark, sf01, "narrow_readings")
    write_csv(narrow, f"{run}/csv")
    conversion.convert_narrow(spark, f"{run}/csv", f"{run}/pq")
    back = spark.read.schema(narrow.schema).parquet(f"{run}/pq")
    assert back.exceptAll(narrow).count() == 0 and narrow.exceptAll(back).count() == 0
    assert len(_data_files(f"{run}/pq")) == 8
