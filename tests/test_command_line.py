import os

import pytest

from featureline.__main__ import main
from featureline.columns import WIDE_TIME
from featureline.sinks.files import write_csv
from featureline.sources.files import read_table
from featureline.workspace import table_path


def test_features_from_paths(spark, sf001, tmp_path):
    wide, narrow, out = table_path(sf001, "wide_readings"), table_path(sf001, "narrow_readings"), str(tmp_path / "out")
    main(["features", wide, narrow, out, "--compression", "gzip"])
    assert spark.read.parquet(out).count() > 0
    assert all(".gz." in name for name in os.listdir(out) if name.startswith("part-"))


def test_each_chunk_is_one_file(spark, sf001, tmp_path):
    wide, narrow, out = table_path(sf001, "wide_readings"), table_path(sf001, "narrow_readings"), tmp_path / "out"
    main(["chunks", wide, narrow, str(out), "--chunks", "3"])
    assert sorted(p.name for p in out.glob("chunk=*")) == ["chunk=1", "chunk=2", "chunk=3"]
    assert all(len(list(p.glob("part-*"))) == 1 for p in out.glob("chunk=*"))


def test_conversion_of_an_export(spark, sf001, tmp_path):
    source, out = str(tmp_path / "csv"), str(tmp_path / "parquet")
    rows = read_table(spark, sf001, "wide_readings")
    write_csv(rows, source)
    main(["convert", "wide", source, out])
    assert spark.read.parquet(out).exceptAll(rows).isEmpty() and spark.read.parquet(out).count() == rows.count()
    assert WIDE_TIME in spark.read.parquet(out).columns


def test_staff_batches(spark, sf001, tmp_path):
    main(["staff", table_path(sf001, "staff_batches"), "--database", "command_line_staff", "--location", str(tmp_path)])
    assert spark.table("command_line_staff.employee").count() > 0
    spark.sql("DROP DATABASE command_line_staff CASCADE")


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["unknown"])
