"""Declared schemas of the delivered tables, so no reader ever infers types."""

from pyspark.sql import types as T

from featureline.columns import NARROW_MEASURES, WIDE_MEASURES


def _series(time_col, measures):
    return T.StructType(
        [T.StructField("site_id", T.LongType()), T.StructField(time_col, T.TimestampNTZType())]
        + [T.StructField(c, T.LongType()) for c in measures]
        + [T.StructField("ingest_time", T.TimestampNTZType())]
    )


WIDE_SCHEMA = _series("event_time1", WIDE_MEASURES)
NARROW_SCHEMA = _series("event_time2", NARROW_MEASURES)

SITES_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("commissioned_at", T.TimestampNTZType()),
        T.StructField("notes", T.StringType()),
    ]
)

READING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

STAFF_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "wide_readings": WIDE_SCHEMA,
    "narrow_readings": NARROW_SCHEMA,
    "sites": SITES_SCHEMA,
    "reading_lines": READING_LINES_SCHEMA,
    "staff_batches": STAFF_BATCHES_SCHEMA,
}
