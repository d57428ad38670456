"""Time conversions for bars whose ``timestamp`` is epoch milliseconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone of the local wall-clock column; the column keeps its historic name.
DEFAULT_LOCAL_ZONE = "Asia/Seoul"
LOCAL_DATETIME_COLUMN = "datetime_kst"

# Text formats of the anomaly listings (24-hour clock, zero padded, UTC).
DATETIME_LABEL_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_LABEL_FORMAT = "HH:mm:ss"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_wall_clock(ms: Column) -> Column:
    """Epoch milliseconds as a ``TIMESTAMP_NTZ`` UTC wall clock, independent of the session zone."""
    return F.expr(_EPOCH_NTZ) + F.make_dt_interval(secs=ms.cast("decimal(20,3)") / F.lit(1000))


def utc_datetime(ms: Column) -> Column:
    """Epoch milliseconds as a ``TIMESTAMP`` instant (millisecond precision)."""
    return F.timestamp_millis(ms)


def local_datetime(ms: Column, zone: str = DEFAULT_LOCAL_ZONE) -> Column:
    """Wall-clock time in ``zone`` at the instant, using the zone's historic offsets."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ms))


def hour_of_day(ms: Column) -> Column:
    """UTC hour (0-23) of the instant."""
    return F.hour(utc_wall_clock(ms)).cast("int")


def datetime_label(ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of the UTC instant, fractions dropped."""
    return F.date_format(utc_wall_clock(ms), DATETIME_LABEL_FORMAT)


def time_label(ms: Column) -> Column:
    """``HH:mm:ss`` text of the UTC instant."""
    return F.date_format(utc_wall_clock(ms), TIME_LABEL_FORMAT)


def local_datetime_in(ms: Column, zone: Column) -> Column:
    """Wall-clock time at the instant in the IANA zone named by the column ``zone`` (null zone: null)."""
    return F.convert_timezone(F.lit("UTC"), zone, utc_wall_clock(ms))
