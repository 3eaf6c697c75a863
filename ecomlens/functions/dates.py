"""Time parsing and calendar parts, all on a UTC clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of event times in the exports, e.g. '2019-10-01 00:00:04 UTC'.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss z"
DATE_FORMAT = "yyyy-MM-dd"
MICROS_PER_DAY = 86_400_000_000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c) -> Column:
    """Export text such as '2019-10-01 00:00:04 UTC' to a timestamp; bad text gives null."""
    return F.try_to_timestamp(_col(c), F.lit(EVENT_TIME_FORMAT))


def parse_date(c) -> Column:
    """'YYYY-MM-DD' text to a date; bad text gives null."""
    return F.try_to_timestamp(_col(c), F.lit(DATE_FORMAT)).cast("date")


def utc_timestamp(value: str | dt.datetime) -> Column:
    """A timestamp literal read in UTC, whatever the session time zone."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(f"{value} UTC"), EVENT_TIME_FORMAT)


def fractional_days(later, earlier) -> Column:
    """Days between two timestamps, with the fraction kept."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(MICROS_PER_DAY)


def utc_date(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86_400)).cast("int"))


def utc_hour(ts) -> Column:
    """The UTC hour of day of a timestamp."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / F.lit(3_600)), F.lit(24)).cast("int")


def hour_start(ts) -> Column:
    """The full UTC hour that a timestamp falls in."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / F.lit(3_600)) * F.lit(3_600))


def utc_iso_time(ts) -> Column:
    """A timestamp as 'YYYY-MM-DDTHH:MM:SS' text on the UTC clock."""
    second = F.pmod(F.unix_seconds(_col(ts)), F.lit(86_400))
    parts = [F.floor(second / 3_600), F.pmod(F.floor(second / 60), F.lit(60)), F.pmod(second, F.lit(60))]
    clock = F.concat_ws(":", *[F.lpad(p.cast("string"), 2, "0") for p in parts])
    return F.concat(utc_date(ts).cast("string"), F.lit("T"), clock)


def hour_id(ts) -> Column:
    """yyyyMMddHH of a timestamp in UTC as a long."""
    day = utc_date(ts)
    return (F.year(day) * 1_000_000 + F.month(day) * 10_000 + F.dayofmonth(day) * 100 + utc_hour(ts)).cast("long")


def sunday_week_of_year(d) -> Column:
    """Week number with weeks starting on Sunday, as two-digit text.

    Days before the first Sunday of the year are week '00'.
    """
    d = _col(d)
    week = F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7))
    return F.lpad(week.cast("string"), 2, "0")


def quarter_label(d) -> Column:
    return F.concat(F.lit("Q"), F.quarter(_col(d)).cast("string"))
