import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from featureline.operators.ordering import running_max, shuffle_rows, with_chunks, with_positions
from featureline.plans import row_order
from featureline.sources.files import read_table


def test_positions_equal_global_row_number_at_any_partitioning(spark, sf01):
    wide = read_table(spark, sf01, "wide_readings")
    order = [F.col(c).asc_nulls_last() for c in row_order.WIDE_ORDER]
    expected = wide.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    exp = sorted(tuple(r) for r in expected.select("position", "site_id", "event_time1", "ingest_time", "C1").collect())
    for parts in (1, 3, 17):
        got = with_positions(wide.repartition(parts), row_order.WIDE_ORDER, partitions=parts)
        rows = sorted(tuple(r) for r in got.select("position", "site_id", "event_time1", "ingest_time", "C1").collect())
        assert rows == exp


def test_chunk_sizes(spark):
    df = spark.range(10_000).withColumnRenamed("id", "k")
    sizes = {r["chunk"]: r["count"] for r in with_chunks(df, ["k"], 32).groupBy("chunk").count().collect()}
    assert sorted(sizes) == list(range(1, 33)) and sizes[32] == 297 and all(sizes[i] == 313 for i in range(1, 32))
    sizes16 = with_chunks(df, ["k"], 16).groupBy("chunk").count().collect()
    assert sorted(r["count"] for r in sizes16) == [625] * 16


def test_chunks_never_empty(spark):
    df = spark.range(5).withColumnRenamed("id", "k")
    chunks = [r["chunk"] for r in with_chunks(df, ["k"], 16).collect()]
    assert sorted(chunks) == [1, 2, 3, 4, 5]


def test_shuffle_is_a_seeded_permutation(spark, sf01):
    wide = read_table(spark, sf01, "wide_readings")
    a = shuffle_rows(wide, 42)
    b = shuffle_rows(wide.repartition(7), 42)
    c = shuffle_rows(wide, 7)
    cols = ["position", "site_id", "event_time1", "ingest_time", "C1", "C2"]
    ra = sorted(tuple(r) for r in a.select(*cols).collect())
    rb = sorted(tuple(r) for r in b.select(*cols).collect())
    rc = sorted(tuple(r) for r in c.select(*cols).collect())
    assert ra == rb
    assert ra != rc
    assert [r[0] for r in ra] == list(range(1, wide.count() + 1))
    orig = sorted(repr(tuple(r)) for r in wide.select(*cols[1:]).collect())
    assert sorted(repr(r[1:]) for r in ra) == orig


def test_running_max_matches_window(spark):
    rows = [(i, (i * 37) % 11 if i % 3 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r["k"]: r["m"] for r in running_max(df, ["k"], "v", "m", partitions=5).collect()}
    best = None
    for k, v in rows:
        if v is not None:
            best = v if best is None else max(best, v)
        assert got[k] == (None if best is None else float(best))


@pytest.mark.parametrize("entry", [row_order.chunk_assignment])
def test_chunk_files(spark, sf01, entry):
    import glob
    import os

    df = entry(spark, sf01)
    assert df.select(F.max("chunk")).first()[0] == 16
    root = os.path.join(spark.conf.get("spark.checkpoint.dir").replace("file:", ""), "featureline-runs")
    run = sorted(glob.glob(os.path.join(root, "chunk_assignment-*")), key=os.path.getmtime)[-1]
    for k in range(1, 17):
        files = glob.glob(os.path.join(run, f"chunk={k}", "*.csv"))
        assert len(files) == 1
        with open(files[0]) as fh:
            assert fh.readline().startswith("position,")
