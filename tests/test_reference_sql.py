"""Every library entry point with reference SQL, compared with DuckDB over the same tables."""

import pytest

from featureline.plans import  keyed_merge
from tests.support import assert_matches_sql


def test_keyed_merge_any_batching(spark, sf01):
    from pyspark.sql import functions as F

    from featureline.sources.files import read_table
    from featureline.workspace import fresh_dir

    wide = read_table(spark, sf01, "wide_readings")
    table = fresh_dir(spark, "merge-batching")
    hour = F.hour("ingest_time")
    keyed_merge.merge_arrivals(table, wide.filter(hour < 12))
    keyed_merge.merge_arrivals(table, wide.filter(hour >= 12))
    keyed_merge.merge_arrivals(table, wide.filter(hour < 6))
    assert_matches_sql(keyed_merge.stored_table(spark, table).select(*wide.columns), keyed_merge.LATEST_PER_KEY_SQL, sf01)


def test_align_on_raw_tables_fails(spark, sf01):
    from featureline.operators.joins import DuplicateKeyError, align_on_key
    from featureline.sources.files import read_table

    wide = read_table(spark, sf01, "wide_readings").drop("ingest_time")
    narrow = read_table(spark, sf01, "narrow_readings").drop("ingest_time")
    with pytest.raises(DuplicateKeyError):
        align_on_key(wide, narrow, "event_time1", "event_time2").collect()
