"""Date column builders: parsing, parts, keys and the two month durations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Average Gregorian month in days (365.2425 / 12), the divisor of the
# file lane's fractional month count.
AVERAGE_MONTH_DAYS = 30.436875

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_date(d: dt.date | str | Column) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def parse_iso_date(c: Column | str) -> Column:
    """Date from text that is exactly yyyy-MM-dd and a real calendar day;
    anything else (other layouts, padding, 2021-02-30) becomes null."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def month_name(d: Column | str, names: list[str] | None = None) -> Column:
    """Full month name: English ('February') by default, or ``names[month - 1]``
    from a list of twelve names in calendar order."""
    if names is None:
        return F.date_format(_col(d), "MMMM")
    if len(names) != 12:
        raise ValueError("month names must list twelve months")
    month = F.month(_col(d))
    return F.when(month.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in names]), month))


def day_name(d: Column | str, names: list[str] | None = None) -> Column:
    """Full weekday name: English ('Sunday') by default, or
    ``names[weekday - 1]`` from seven names starting on Sunday."""
    if names is None:
        return F.date_format(_col(d), "EEEE")
    if len(names) != 7:
        raise ValueError("weekday names must list seven days")
    weekday = F.dayofweek(_col(d))
    return F.when(weekday.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in names]), weekday))


def semester(d: Column | str) -> Column:
    """1 for January-June, otherwise 2; a null date gives 2."""
    return F.when(F.month(_col(d)) <= 6, 1).otherwise(2)


def date_key(d: Column | str) -> Column:
    """Integer yyyymmdd key of a date (2024-02-29 -> 20240229)."""
    d = _col(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def month_boundaries(start: Column | str, end: Column | str) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end``
    (31 January to 1 February is 1); negative when end precedes start."""
    s, e = _col(start), _col(end)
    return (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)


def months_since(start: Column | str, as_of: dt.date | str, end: Column | str | None = None) -> Column:
    """Month boundaries from ``start`` to ``end``, or to ``as_of`` when end is null."""
    e = _lit_date(as_of) if end is None else F.coalesce(_col(end), _lit_date(as_of))
    return month_boundaries(start, e)


def elapsed_months(start: Column | str, end: Column | str, as_of: dt.date | str) -> Column:
    """Average months from ``start`` to ``end`` (or ``as_of`` when end is null),
    one decimal, negatives clipped to 0.0, null without a start."""
    days = F.datediff(F.coalesce(_col(end), _lit_date(as_of)), _col(start))
    clipped = F.when(days < 0, F.lit(0)).otherwise(days)
    return F.round(clipped.cast("double") / F.lit(AVERAGE_MONTH_DAYS), 1)


def months_between_days(start: Column | str, end: Column | str) -> Column:
    """Unrounded average months between two dates."""
    return F.datediff(_col(end), _col(start)).cast("double") / F.lit(AVERAGE_MONTH_DAYS)


def year_range(first_year: int, last_year: int) -> tuple[dt.date, dt.date]:
    """1 January of ``first_year`` to 31 December of ``last_year``: a plain
    date range that Parquet scans can prune on, unlike ``year(d) = y``."""
    return dt.date(first_year, 1, 1), dt.date(last_year, 12, 31)


def week_of_year(d: Column | str) -> Column:
    """Week number where week 1 holds 1 January and weeks start on Sunday."""
    d = _col(d)
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))
    return F.floor((F.dayofyear(d) + jan1_weekday - 2) / 7).cast("int") + 1
