"""Calendar helpers: Monday weeks, week labels, ISO weeks and UTC dates of timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def monday(d: Column) -> Column:
    """The Monday on or before date ``d``."""
    return F.date_trunc("week", d).cast("date")


def week_label(d: Column) -> Column:
    """Monday-to-Sunday label ``yyyy-MM-dd/yyyy-MM-dd`` of the week holding ``d``."""
    m = monday(d)
    return F.concat(F.date_format(m, "yyyy-MM-dd"), F.lit("/"), F.date_format(F.date_add(m, 6), "yyyy-MM-dd"))


def iso_year_week(d: Column) -> Column:
    """ISO week-numbering year * 100 + ISO week number."""
    return (F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(d: Column) -> Column:
    """00:00 UTC of date ``d`` as a timestamp instant."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))
