"""Calendar maths in UTC that does not depend on ``spark.sql.session.timeZone``.

Timestamps are instants; days and weeks are taken from microseconds since the epoch,
so a job gives the same days whatever time zone its session is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC date holding the instant."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_week_start(ts: Column | str) -> Column:
    """The Monday (UTC) of the week holding the instant. 1970-01-01 was a Thursday,
    so day numbers shifted by 3 are multiples of 7 on Mondays."""
    d = utc_day_number(ts)
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))


def utc_day_start(ts: Column | str) -> Column:
    """Midnight UTC of the day holding the instant, as a timestamp."""
    return F.timestamp_micros(utc_day_number(ts).cast("long") * F.lit(MICROS_PER_DAY))


# Archive keys carry the run time as predictions/predictions_yyyyMMdd_HHmmss.csv.
RUN_STAMP_PATTERN = r"predictions_([0-9]{8}_[0-9]{6})"


def run_stamp(key: Column | str) -> Column:
    """The yyyyMMdd_HHmmss stamp written in an archive key ('' when absent). Stamps
    sort in time order, so they can order runs without parsing."""
    return F.regexp_extract(_col(key), RUN_STAMP_PATTERN, 1)


def run_time_from_stamp(stamp: Column | str) -> Column:
    """A yyyyMMdd_HHmmss stamp read as a UTC timestamp; NULL when not a valid time.
    Built from the calendar date and the time of day as epoch microseconds, which
    needs no time-zone lookup per row."""
    stamp = _col(stamp)
    day = F.unix_date(F.try_to_date(F.substring(stamp, 1, 8), "yyyyMMdd")).cast("long")
    h, mi, s = (F.substring(stamp, pos, 2).try_cast("int") for pos in (10, 12, 14))
    valid = (F.length(stamp) == 15) & (h < 24) & (mi < 60) & (s < 60)
    micros = (day * F.lit(MICROS_PER_DAY) + h.cast("long") * F.lit(3_600_000_000)
              + mi.cast("long") * F.lit(60_000_000) + s.cast("long") * F.lit(1_000_000))
    return F.when(valid, F.timestamp_micros(micros))


def run_time_from_key(key: Column | str) -> Column:
    """The run time written in an archive key as yyyyMMdd_HHmmss, read as UTC;
    NULL when the key holds no valid stamp."""
    return run_time_from_stamp(run_stamp(key))
