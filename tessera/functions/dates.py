"""Date parsing and calendar expressions.

Feeds carry dates as text. A value parses only when it has the expected
shape and names a real calendar day; anything else (blanks, ``00/00/0000``,
ISO text in a US-dated column, 30 February) becomes NULL instead of failing
the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names in calendar order.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

US_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_us_date(c: str | Column) -> Column:
    """month/day/year with optional leading zeros, else NULL."""
    c = _col(c)
    return F.when(c.rlike(US_DATE_SHAPE), F.try_to_date(c, "M/d/yyyy"))


def parse_iso_date(c: str | Column) -> Column:
    """year-month-day with optional leading zeros, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-M-d"))


def is_blank(c: str | Column) -> Column:
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def month_number(name: str | Column) -> Column:
    """1..12 for a full English month name, case and edge spaces ignored; else NULL."""
    names = F.array(*[F.lit(m.upper()) for m in MONTH_NAMES])
    pos = F.array_position(names, F.upper(F.trim(_col(name))))
    return F.when(pos > 0, pos.cast("int"))


def year_start(as_of: dt.date, years_back: int) -> dt.date:
    return dt.date(as_of.year - years_back, 1, 1)


def previous_years_window(as_of: dt.date, years: int) -> tuple[dt.date, dt.date]:
    """The last ``years`` complete calendar years before ``as_of``, both ends included."""
    return dt.date(as_of.year - years, 1, 1), dt.date(as_of.year - 1, 12, 31)


def to_date_value(value: dt.date | dt.datetime | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def to_timestamp_value(value: dt.date | dt.datetime | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp-without-time-zone literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
