"""Conversions between zoneless timestamps and instants, independent of the session zone.

A zoneless value is read as a UTC wall-clock reading. The mapping is one-to-one and
monotone, so the instant form can serve as a streaming watermark or an INT96 value and
be converted back to exactly the same zoneless value, microseconds included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ntz_to_utc_instant(col: Column) -> Column:
    """The instant whose UTC wall-clock reading equals the zoneless value."""
    seconds = F.date_part(F.lit("SECOND"), col)
    return F.make_timestamp_ltz(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col), seconds, F.lit("UTC")
    )


def utc_instant_to_ntz(col: Column) -> Column:
    """The zoneless value equal to the instant's UTC wall-clock reading."""
    micros = F.unix_micros(col)
    day = 86_400_000_000
    days = F.floor(micros / F.lit(day)).cast("long")
    rest = (micros - days * F.lit(day)).cast("decimal(18,0)") / F.lit(1_000_000)
    epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
    return epoch + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), rest.cast("decimal(18,6)"))
