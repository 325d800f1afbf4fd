import datetime

import pyarrow.parquet as pq
import pytest

from featureline.plans import staff
from featureline.workspace import fresh_dir
from tests.sequential_staff_load import sequential_load


def _load(spark, rows_df, **kw):
    run = fresh_dir(spark, "staff-test")
    db = "staff_" + run.rsplit("-", 1)[-1]
    staff.load_batches(spark, rows_df, db, run, **kw)
    return db, run


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_load_equals_sequential_fold(spark, data_root, scale):
    import os

    folder = os.path.join(data_root, scale)
    rows = pq.read_table(os.path.join(folder, "staff_batches.parquet")).to_pylist()
    expected = sequential_load(rows)
    got = {r["employee_id"]: (r["name"], r["city"]) for r in staff.employee_batch_load(spark, folder).collect()}
    assert got == expected


def test_resume_equals_uninterrupted(spark, sf01):
    a = sorted(tuple(r) for r in staff.employee_batch_load(spark, sf01).collect())
    b = sorted(tuple(r) for r in staff.employee_load_resume(spark, sf01).collect())
    assert a == b


def _batches(spark, rows):
    schema = "batch_id long, line_no int, employee_id long, name string, city string, submitted_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def test_three_batches_of_two_get_ids_one_to_six(spark):
    t = datetime.datetime(2025, 1, 1)
    # Made-up staff rows for the test.
    rows = [(b, i, None, f"P{b}{i}", "X", t + datetime.timedelta(days=b)) for b in (1, 2, 3) for i in (1, 2)]
    db, _ = _load(spark, _batches(spark, rows))
    got = sorted(tuple(r) for r in staff.staff_table(spark, db).collect())
    assert [g[0] for g in got] == [1, 2, 3, 4, 5, 6]
    assert got[0][1] == "P11" and got[5][1] == "P32"


def test_refused_batch_leaves_table_unchanged(spark):
    t = datetime.datetime(2025, 1, 1)
    # Made-up staff rows: batch 2 reuses id 1, batch 3 has a 256-character name.
    rows = [
        (1, 1, None, "A", "X", t), (1, 2, None, "B", "Y", t),
        (2, 1, 1, "C", "Z", t + datetime.timedelta(days=1)),
        (3, 1, None, "D" * 256, "Z", t + datetime.timedelta(days=2)),
        (4, 1, None, "E", None, t + datetime.timedelta(days=3)),
        (4, 1, None, "E", None, t + datetime.timedelta(days=3)),
    ]
    db, _ = _load(spark, _batches(spark, rows))
    got = sorted(tuple(r) for r in staff.staff_table(spark, db).collect())
    assert got == [(1, "A", "X"), (2, "B", "Y"), (3, "E", None)]
    log = {r["batch_id"]: r["reason"] for r in spark.table(f"`{db}`.employee_load_log").collect()}
    assert log == {2: "id_taken", 3: "too_long"}


def test_key_violations_report(spark):
    t = datetime.datetime(2025, 1, 1)
    # Made-up staff rows with one violation of each kind.
    rows = [
        (1, 1, 5, "A", "X", t), (1, 2, 5, "B", "Y", t),
        (2, 1, 5, "C", "Z" * 300, t + datetime.timedelta(days=1)),
    ]
    got = sorted(tuple(r) for r in staff.key_violations(_batches(spark, rows)).collect())
    assert got == [(1, 1, "id_repeated"), (1, 2, "id_repeated"), (2, 1, "city_too_long"), (2, 1, "id_reused")]
