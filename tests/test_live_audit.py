from datetime import datetime

from featureline.plans.live_audit import MEASURES, audit_live_pairs


def test_each_instant_counts_once(spark):
    day, next_day = datetime(2025, 3, 1, 12), datetime(2025, 3, 2)
    measures = ", ".join(f"{c} long" for c in MEASURES)

    def row(site, at, first):
        return (site, at, first, *[10_000] * (len(MEASURES) - 2), None)

    live = [
        row(1, day, 1), row(1, day, 2), row(1, day, 2),  # one of several pairs is the final one
        row(1, next_day, 1), row(1, next_day, 3),  # none of them is
        row(2, day, None),  # a null measure equals a null
        row(3, day, 1),  # no final pair
    ]
    final = [row(1, day, 2), row(1, next_day, 2), row(2, day, None), row(2, day.replace(hour=13), 1)]
    result = audit_live_pairs(
        spark.createDataFrame(live, f"site_id long, event_time2 timestamp_ntz, {measures}"),
        spark.createDataFrame(final, f"site_id long, event_time timestamp_ntz, {measures}"),
    )
    assert sorted((r["site_id"], r["day"].day, r["same"], r["outdated"], r["missed"], r["withdrawn"]) for r in result.collect()) == [
        (1, 1, 1, 0, 0, 0), (1, 2, 0, 1, 0, 0), (2, 1, 1, 0, 1, 0), (3, 1, 0, 0, 0, 1),
    ]
