"""Calendar labels used by the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Korean weekday names, Monday to Sunday, as the report prints them.
WEEKDAY_LABELS = ["월", "화", "수", "목", "금", "토", "일"]

# Suffix after the two-digit hour of a slot time ("18시" is 6 p.m.).
HOUR_SUFFIX = "시"


def timestamp_literal(moment: dt.datetime) -> Column:
    """A point in time without a zone, the same whatever zone the machine or session is in."""
    return F.lit(moment.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def hour_label(time_text: Column) -> Column:
    """First two characters of an ``HH:mm:ss`` text plus '시'; NULL stays NULL."""
    return F.concat(F.substring(time_text, 1, 2), F.lit(HOUR_SUFFIX))


def weekday_index(date: Column) -> Column:
    """0 for Monday through 6 for Sunday; NULL for a NULL date."""
    return F.weekday(date)


def weekday_label(date: Column) -> Column:
    """Korean weekday name of a date; NULL for a NULL date."""
    return weekday_label_of_index(weekday_index(date))


def weekday_label_of_index(index: Column) -> Column:
    """Korean weekday name of a Monday-based index; NULL stays NULL."""
    label = F.lit(None).cast("string")
    for i, name in reversed(list(enumerate(WEEKDAY_LABELS))):
        label = F.when(index == i, F.lit(name)).otherwise(label)
    return label


def month_label(date: Column) -> Column:
    """``yyyy-MM`` of a date or timestamp; NULL stays NULL."""
    return F.date_format(date, "yyyy-MM")


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (59 s is 0, -90 s is -1)."""
    return F.timestamp_diff("MINUTE", start, end)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end)
