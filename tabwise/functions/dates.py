"""Date parsing and calendar labels as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a week date, tried in this order.
WEEK_DATE_FORMATS = ("dd/MM/yyyy", "yyyy-MM-dd")


def parse_date(col: Column | str, formats: tuple[str, ...] = WEEK_DATE_FORMATS) -> Column:
    """First format that parses wins; text that parses in none gives null (no error)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def year_label(d: Column) -> Column:
    """Calendar year as ``CY2010``."""
    return F.concat(F.lit("CY"), F.year(d).cast("string"))


def quarter_label(d: Column) -> Column:
    """Quarter as ``Q1`` .. ``Q4``."""
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"))


def month_name(d: Column) -> Column:
    """Full English month name, e.g. ``February``."""
    return F.date_format(d, "MMMM")


def weekday_name(d: Column) -> Column:
    """Full English weekday name, e.g. ``Friday``."""
    return F.date_format(d, "EEEE")


def weekday_number(d: Column) -> Column:
    """Monday = 1 .. Sunday = 7."""
    return (F.weekday(d) + 1).cast("int")


def holiday_name(friday: Column) -> Column:
    """Sales holiday in the week ending on this Friday (Saturday .. Friday), or null.

    ``super_bowl`` is the first Sunday of February, ``labor_day`` the first Monday of
    September, ``thanksgiving`` the fourth Thursday of November, ``christmas`` 25 December.
    """
    sunday, monday, thursday = F.date_sub(friday, 5), F.date_sub(friday, 4), F.date_sub(friday, 1)
    saturday = F.date_sub(friday, 6)
    super_bowl = (F.month(sunday) == 2) & (F.dayofmonth(sunday) <= 7)
    labor_day = (F.month(monday) == 9) & (F.dayofmonth(monday) <= 7)
    thanksgiving = (F.month(thursday) == 11) & F.dayofmonth(thursday).between(22, 28)
    xmas_a = F.make_date(F.year(saturday), F.lit(12), F.lit(25))
    xmas_b = F.make_date(F.year(friday), F.lit(12), F.lit(25))
    christmas = xmas_a.between(saturday, friday) | xmas_b.between(saturday, friday)
    return F.when(super_bowl, "super_bowl").when(labor_day, "labor_day").when(thanksgiving, "thanksgiving").when(christmas, "christmas")


def holiday_week(friday: Column) -> Column:
    """True when the week ending on this Friday (Saturday .. Friday) holds a sales holiday."""
    return holiday_name(friday).isNotNull()
