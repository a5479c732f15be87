"""Event-time parsing.  Times are zoneless text read in the session time zone (UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from careflow.config import EVENT_TIME_PATTERN


def parse_event_time(text: Column, pattern: str = EVENT_TIME_PATTERN) -> Column:
    """Read text laid out exactly as `pattern`; any other form or an impossible date is null."""
    return F.try_to_timestamp(text, F.lit(pattern))


def timestamp_literal(value: dt.datetime) -> Column:
    """A timestamp constant read in the session time zone, independent of the Python process zone."""
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S")), "yyyy-MM-dd HH:mm:ss")


def date_literal(value: dt.date) -> Column:
    return F.to_date(F.lit(value.isoformat()))


def subject_id_of(patient_id: Column) -> Column:
    """The number after the leading P of a patient id, as a long; null when it is not one."""
    return F.regexp_extract(patient_id, r"^P(\d+)$", 1).try_cast("bigint")
