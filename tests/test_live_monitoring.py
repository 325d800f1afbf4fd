"""Alarms for silent sites and hourly statistics over hand-made arrivals."""

from datetime import datetime, timedelta

from featureline.sources.schemas import WIDE_SCHEMA
from featureline.streaming import monitoring
from featureline.streaming.readings import series_stream

START = datetime(2025, 7, 1)
SIGN = "site_id long, event_time timestamp_ntz, ingest_time timestamp_ntz"


def at(minutes):
    return START + timedelta(minutes=minutes)


def test_one_alarm_per_silence_across_restarts(spark, tmp_path):
    inbox, out, checkpoint = (str(tmp_path / name) for name in ("inbox", "out", "checkpoint"))
    # Site 1 falls silent at 10; site 2 reports every hour, which is no silence.
    batches = [
        [(1, 0, 0), (1, 10, 10), (1, 10, 10), (2, 5, 5)],
        [(2, 65, 65), (1, 0, 66)],  # a late reading is no sign of life
        [(2, 125, 125)],
        [(2, 185, 185), (1, 190, 190)],
        [(1, None, 400)],
    ]
    seen = []
    for rows in batches:
        spark.createDataFrame([(s, None if e is None else at(e), at(i)) for s, e, i in rows], SIGN).coalesce(1).write.mode("append").parquet(inbox)
        # Each start continues from the checkpoint of the one before.
        monitoring.silence_stream(series_stream(spark, inbox, SIGN), out, checkpoint).awaitTermination()
        seen.append(sorted((r["site_id"], r["silent_since"], r["resumed_at"]) for r in monitoring.silences(spark, out).collect()))
    assert seen[:2] == [[], []]
    assert seen[2] == [(1, at(10), None)] and seen[3] == [(1, at(10), at(190))]
    assert seen[4] == [(1, at(10), at(190)), (1, at(190), None), (2, at(185), None)]


def test_an_hour_is_written_when_it_can_no_longer_change(spark, tmp_path):
    inbox, out, checkpoint = (str(tmp_path / name) for name in ("inbox", "out", "checkpoint"))
    row = lambda event, value, arrival: (1, at(event), *[value] * 10, at(arrival))
    written = []
    for rows in ([row(50, 10_000, 50), row(50, 90_000, 51)], [row(59, 20_000, 69), row(65, 0, 65)], [row(75, 30_000, 75)]):
        spark.createDataFrame(rows, WIDE_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        monitoring.hourly_statistics_stream(series_stream(spark, inbox, WIDE_SCHEMA), out, checkpoint).awaitTermination()
        written.append(spark.read.parquet(f"{out}/hours").count())
    assert written == [0, 0, 10]
    rows = monitoring.hourly_statistics(spark, out, checkpoint).where("column_name = 'C3'").orderBy("hour").collect()
    assert [(r["hour"], r["n"], r["mean"], r["min_value"], r["max_value"]) for r in rows] == [
        (at(0), 2, 15_000.0, 10_000, 20_000), (at(60), 1, 30_000.0, 30_000, 30_000)
    ]
    assert abs(rows[0]["stddev_samp"] - 7071.0678) < 1e-3 and rows[1]["stddev_samp"] is None
