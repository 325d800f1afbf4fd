"""Column roles of the two measurement series and the validity range of a measure."""

WIDE_MEASURES = [f"C{i}" for i in range(1, 11)]
NARROW_MEASURES = [f"C{i}" for i in range(21, 26)]

WIDE_TIME = "event_time1"
NARROW_TIME = "event_time2"
SITE = "site_id"
INGEST = "ingest_time"

# Valid measure values lie in [VALID_LOW, VALID_HIGH]; anything else is a glitch.
VALID_LOW = 9999
VALID_HIGH = 999998

SCALED_SUFFIX = "_scaled"


def scaled(names):
    return [f"{c}{SCALED_SUFFIX}" for c in names]
